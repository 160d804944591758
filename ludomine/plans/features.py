"""The labelled feature table used to train all models, and its train/test splits."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.errors import MissingColumnError
from ludomine.functions.cells import (
    nullify_missing_markers,
    log_count,
    to_flag,
    to_number,
)
from ludomine.functions.labels import RATING_CLASSES
from ludomine.functions.names import column, numeric_columns, existing_columns
from ludomine.functions.vectors import assemble, name_at
from ludomine.operators import splits
from ludomine.operators.learning.task import FINAL_FIT, LearningTask
from ludomine.operators.profiling import aggregate_per_column
from ludomine.operators.scaling import scale_by_index
from ludomine.plans.labels import (
    count_labelled_and_dropped,
    filter_labelled,
    with_rating_class,
)
from ludomine.plans.preparation import repaired
from ludomine.runtime import create_small_table
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_catalogue, read_games


def target_value(name: str) -> Column:
    """Return a regression target column of a cleaned table, log-transformed if it is modelled on a log scale."""
    return (
        log_count(column(name))
        if name in catalogue.LOG_TARGETS
        else column(name).cast("double")
    )


def cast_to_numeric(games: DataFrame, column_names: Collection[str]) -> DataFrame:
    """Cast the string columns in `column_names` to numeric; unparseable values become null."""
    string_columns = (
        name
        for name, dtype in games.dtypes
        if dtype == "string" and name in column_names
    )
    return games.withColumns({name: to_number(column(name)) for name in string_columns})


def _convert_usable_text_columns(games: DataFrame) -> DataFrame:
    """Cast string columns to numeric where their values are usable for modelling; leave the rest as strings.

    This covers targets, columns with cleaning rules, fully numeric columns, and columns that are binary across all
    games with a `rating_class`. Category columns containing other text are coerced to 0 or 1.
    """
    games = cast_to_numeric(
        games, [*catalogue.REGRESSION_TARGETS, *catalogue.MEDIAN_IMPUTED_COLUMNS]
    )
    excluded = {*catalogue.TEXT_COLUMNS, catalogue.RATING, "rating_class"}
    type_checks = {}
    for name in (
        name
        for name, dtype in games.dtypes
        if dtype == "string" and name not in excluded
    ):
        is_present = nullify_missing_markers(column(name)).isNotNull()
        parsed = to_number(column(name))
        is_flag = F.when(
            is_present & F.isnotnull("rating_class"),
            parsed.isNotNull() & parsed.isin(0, 1),
        )
        type_checks[name] = {
            "has_text": F.bool_or(is_present & parsed.isNull()),
            "is_flag": F.bool_and(is_flag),
        }

    converted = {}
    for name, has_text, is_flag in (
        aggregate_per_column(games, "name", type_checks).collect()
        if type_checks
        else ()
    ):
        if is_flag or not has_text:
            converted[name] = to_number(column(name))
        elif name.startswith(catalogue.CATEGORY_PREFIX):
            converted[name] = to_flag(to_number(column(name)))
    return games.withColumns(converted)


@dataclass(frozen=True)
class FeatureRoles:
    """Feature column names, with the subsets that are binary flags or log-transformed counts."""

    features: Sequence[str]
    binary: Sequence[str]
    logarithmic: Sequence[str]

    @classmethod
    def fit(cls, games: DataFrame) -> FeatureRoles:
        """Infer feature roles from a cleaned table. Targets are excluded, as are ranks, which leak the rating."""
        excluded = {
            catalogue.ID_COLUMN,
            catalogue.RATING,
            *catalogue.REGRESSION_TARGETS,
        }
        features = [
            name
            for name in numeric_columns(games)
            if name not in excluded and not name.startswith(catalogue.RANK_PREFIX)
        ]
        long_df = games.select(
            F.posexplode(assemble(features)).alias("index", "value")
        ).dropna()
        checks_df = long_df.groupBy("index").agg(
            F.bool_and(F.col("value").isin(0, 1)), F.min("value") >= 0
        )

        binary, logarithmic = [], []
        for index, is_binary, is_non_negative in sorted(checks_df.collect()):
            if is_binary:
                binary.append(features[index])
            elif is_non_negative and features[index].startswith(catalogue.COUNT_PREFIX):
                logarithmic.append(features[index])
        return cls(features, binary, logarithmic)

    def value(self, name: str) -> Column:
        """Return a cleaned column transformed according to its role, before imputation and scaling."""
        if name in self.logarithmic:
            return log_count(column(name))
        return (to_flag(column(name)) if name in self.binary else column(name)).cast(
            "double"
        )

    def values(self) -> Column:
        """Return all features as one array column."""
        return F.array(*map(self.value, self.features))


@dataclass(frozen=True)
class ModellingData:
    """Cleaned games that have a rating class, together with their feature roles."""

    games: DataFrame
    roles: FeatureRoles

    @classmethod
    def of(cls, games: DataFrame) -> ModellingData:
        """Build modelling data from a raw catalogue, whose columns may be strings."""
        games = repaired(
            filter_labelled(_convert_usable_text_columns(with_rating_class(games)))
        )
        return cls(games, FeatureRoles.fit(games))

    def table(self) -> DataFrame:
        """Return features and regression targets in catalogue column order, before imputation."""
        selected_names = {*self.roles.features, *catalogue.REGRESSION_TARGETS}
        value_columns = [
            self.roles.value(name).alias(name)
            for name in self.games.columns
            if name in selected_names
        ]
        return self.games.select(catalogue.ID_COLUMN, "rating_class", *value_columns)

    def rating_task(self) -> LearningTask:
        """Build the rating classification task on a stratified split."""
        split_df = splits.stratified_split(
            self._examples(F.col("rating_class"), self.roles), "id", "y"
        )
        return LearningTask.of(
            split_df, self.roles.features, self.roles.binary, RATING_CLASSES
        )

    def regression_task(self, target: str) -> LearningTask:
        """Build a regression task from the games with a non-null target."""
        roles = replace(
            self.roles,
            features=[name for name in self.roles.features if name != target],
        )
        split_df = splits.random_split(
            self._examples(target_value(target), roles).filter(F.isnotnull("y")), "id"
        )
        return LearningTask.of(split_df, roles.features, roles.binary)

    def _examples(self, target: Column, roles: FeatureRoles) -> DataFrame:
        if not roles.features:
            raise MissingColumnError(
                "The input has no numeric column that could serve as a feature."
            )
        return self.games.select(
            F.col(catalogue.ID_COLUMN).alias("id"),
            target.alias("y"),
            roles.values().alias("raw"),
        )


def load_modelling_data(spark: SparkSession, data_dir: str) -> ModellingData:
    """Load modelling data from the catalogue in `data_dir`."""
    return ModellingData.of(read_games(spark, data_dir))


def input_counts(games: DataFrame, data: ModellingData) -> DataFrame:
    """Return a single-row summary of kept and dropped row counts, and feature counts by role."""
    n_features = len(data.roles.features)
    n_binary = len(data.roles.binary)
    return create_small_table(
        games.sparkSession,
        [
            (
                *count_labelled_and_dropped(games),
                n_features,
                n_features - n_binary,
                n_binary,
            )
        ],
        "n_rows_kept bigint, n_rows_dropped bigint, n_features int, n_numeric_features int, n_binary_features int",
    )


def model_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    id_column: str | None = catalogue.ID_COLUMN,
) -> DataFrame:
    """Return the features the model jobs would derive from a table, in long format. The input may be all strings."""
    games = read_catalogue(spark, input_path, id_column, keep_text=True)
    data = ModellingData.of(games)
    output = OutputFolder.at(spark, output_dir, "model-features")
    output.write_reports({"input_counts": input_counts(games, data)})
    long_df = data.games.select(
        catalogue.ID_COLUMN,
        "rating_class",
        F.posexplode(data.roles.values()).alias("index", "x"),
    )
    roles = [
        "binary" if name in data.roles.binary else "numeric"
        for name in data.roles.features
    ]
    features_df = long_df.select(
        F.col(catalogue.ID_COLUMN).alias(id_column or catalogue.ID_COLUMN),
        name_at(data.roles.features, F.col("index")).alias("feature"),
        name_at(roles, F.col("index")).alias("feature_role"),
        "rating_class",
        F.col("x").cast("double"),
    )
    return output.store("features", features_df)


def supervised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table: nullify placeholders, log-transform counts and drop target leakage columns."""
    return load_modelling_data(spark, data_dir).table()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of each rating class and assign the rest to four stratified folds."""
    games = filter_labelled(read_games(spark, data_dir)).select(
        catalogue.ID_COLUMN, "rating_class"
    )
    return splits.stratified_split(games, catalogue.ID_COLUMN, "rating_class")


def regression_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each regression target, hold out 20% of games with a non-null value and split the rest into four folds."""
    games = repaired(filter_labelled(read_games(spark, data_dir)))
    targets = [
        target_value(name).alias(name)
        for name in existing_columns(games, catalogue.REGRESSION_TARGETS)
    ]
    long_df = (
        games.select(catalogue.ID_COLUMN, *targets)
        .unpivot(catalogue.ID_COLUMN, None, "target_name", "y")
        .dropna()
    )
    return splits.random_split(
        long_df.select("target_name", catalogue.ID_COLUMN, "y"),
        catalogue.ID_COLUMN,
        ["target_name"],
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale features using training statistics only, with binary features both unscaled and scaled."""
    task = load_modelling_data(spark, data_dir).rating_task()
    index, value = F.col("index"), F.col("value")
    return task.rows.select(
        "id", "fold", F.posexplode("raw").alias("index", "value")
    ).select(
        F.col("id").alias(catalogue.ID_COLUMN),
        name_at(task.features, index).alias("feature"),
        F.when(F.col("fold") == FINAL_FIT, "test")
        .otherwise("train")
        .alias("split_name"),
        scale_by_index(value, index, task.scales(FINAL_FIT)).alias("x_plain"),
        scale_by_index(value, index, task.with_scaled_flags().scales(FINAL_FIT)).alias(
            "x_scaled"
        ),
    )
