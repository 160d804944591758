"""Catalogue profiling: row and column counts, missing values, distributions and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.cells import log_count
from ludomine.functions.names import (
    column,
    numeric_columns,
    existing_columns,
    filter_by_prefix,
)
from ludomine.operators import profiling
from ludomine.operators.cleaning import FillValues
from ludomine.operators.correlation import Correlations, correlate
from ludomine.operators.distributed.ordering import take_top_n
from ludomine.operators.distributed.quantiles import summarise_columns
from ludomine.plans.features import FeatureRoles
from ludomine.plans.labels import filter_labelled, with_rating_class
from ludomine.plans.preparation import clean_catalogue, drop_unused_columns, repaired
from ludomine.sources.tables import read_games, read_table

CORRELATION_THRESHOLD = 0.85
PLAUSIBLE_YEARS = (1900, 2021)

# Columns included in the data dictionary, in addition to all rank and category columns.
DICTIONARY_COLUMNS = (
    catalogue.ID_COLUMN,
    "year_published",
    "game_weight",
    "min_players",
    "max_players",
    "num_owned",
    "num_user_ratings",
    "mfg_playtime",
    "com_age_rec",
    catalogue.FAMILY_COLUMN,
    catalogue.RATING,
)


def summarise_catalogue(games: DataFrame) -> DataFrame:
    """Return a single-row summary of a raw catalogue's row, column, label and feature counts."""
    with_rating = (
        games
        if catalogue.RATING in games.columns
        else games.withColumn(catalogue.RATING, F.lit(None))
    )
    with_rating = with_rating.withColumn(
        catalogue.RATING, F.col(catalogue.RATING).cast("string")
    )
    roles = FeatureRoles.fit(repaired(filter_labelled(with_rating)))
    n_rows = F.zeroifnull(F.sum("count"))
    n_labelled = F.zeroifnull(
        F.sum(F.when(F.isnotnull("rating_class"), F.col("count")))
    )
    return with_rating_class(with_rating.groupBy(catalogue.RATING).count()).agg(
        n_rows.alias("n_rows"),
        F.lit(len(games.columns)).alias("cols_original"),
        F.lit(
            len(
                drop_unused_columns(clean_catalogue(games, fills={}))
                .drop(catalogue.ID_COLUMN)
                .columns
            )
        ).alias("cols_after_clean_and_drops"),
        F.lit(len(filter_by_prefix(games.columns, catalogue.CATEGORY_PREFIX))).alias(
            "num_cat_cols"
        ),
        F.lit(len(filter_by_prefix(games.columns, catalogue.RANK_PREFIX))).alias(
            "num_rank_cols"
        ),
        F.array_join(F.sort_array(F.collect_list(catalogue.RATING)), ", ").alias(
            "rating_classes"
        ),
        n_labelled.alias("n_labelled"),
        (n_rows - n_labelled).alias("n_dropped"),
        F.lit(len(roles.binary)).alias("n_binary_features"),
        F.lit(len(roles.features) - len(roles.binary)).alias("n_numeric_features"),
    )


def compute_statistics_and_fill_values(
    games: DataFrame,
) -> tuple[DataFrame, FillValues]:
    """Return post-cleaning statistics for a raw catalogue's key variables, and the medians used for imputation."""
    key_variables = existing_columns(games, catalogue.KEY_VARIABLES)
    imputed_columns = existing_columns(games, catalogue.MEDIAN_IMPUTED_COLUMNS)
    summaries = summarise_columns(
        repaired(games), list(dict.fromkeys([*key_variables, *imputed_columns]))
    )
    summaries |= {name: summaries[name].after_filling() for name in imputed_columns}
    statistics = profiling.describe(
        games.sparkSession, {name: summaries[name] for name in key_variables}
    )
    return statistics, {name: summaries[name].median for name in imputed_columns}


def dictionary_columns(games: DataFrame) -> list[str]:
    """Return the raw catalogue columns to include in the data dictionary."""
    prefixed_columns = [
        name
        for name in games.columns
        if name.startswith((catalogue.RANK_PREFIX, catalogue.CATEGORY_PREFIX))
    ]
    return [*existing_columns(games, DICTIONARY_COLUMNS), *prefixed_columns]


def build_data_dictionary(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the declared type, range and missing percentage of each of `columns`, in the given order."""
    position = F.array_position(
        F.lit(list(columns)).cast("array<string>"), F.col("variable_name")
    )
    entries = profile.filter(position > 0).orderBy(position)
    missing_pct = F.round("missing_pct", 2).alias("missing_pct")
    return entries.select(
        "variable_name", "value_type", "min_value", "max_value", missing_pct
    )


def build_missingness_report(
    profile: DataFrame, n_columns: int, notes: DataFrame | None
) -> DataFrame:
    """Rank columns by most missing values and add the analyst's `decision` and `justification` (empty if absent)."""
    missingness = profile.select("variable_name", "n_missing", "missing_pct")
    note_columns = ["decision", "justification"]
    missingness = take_top_n(
        missingness, [F.desc("n_missing"), "variable_name"], n_columns
    )
    if notes is None:
        return missingness.withColumns({name: F.lit("") for name in note_columns})
    return missingness.join(
        notes.select("variable_name", *note_columns), "variable_name", "left"
    ).fillna("", note_columns)


def build_histograms(cleaned_games: DataFrame) -> DataFrame:
    """Compute histograms of year, complexity and ownership, skipping absent columns."""
    year = F.col("year_published")
    owned = F.col("num_owned")
    specs_by_column = {
        "year_published": {"year": (F.when(year.between(*PLAUSIBLE_YEARS), year), 40)},
        "game_weight": {"weight": (F.col("game_weight"), 30)},
        "num_owned": {
            "owned": (F.when(owned < 0, 0).otherwise(owned), 60),
            "owned_log_40": (log_count(owned), 40),
            "owned_log_60": (log_count(owned), 60),
        },
    }
    series = {
        name: spec
        for source in existing_columns(cleaned_games, specs_by_column)
        for name, spec in specs_by_column[source].items()
    }
    return profiling.compute_histograms(cleaned_games, series, "n_games")


def build_scatter_data(cleaned_games: DataFrame) -> DataFrame:
    """Return each game's complexity and log rating count; the result is empty if either column is absent."""
    weight, n_ratings = (
        F.col(name) if name in cleaned_games.columns else F.lit(None).cast("double")
        for name in ("game_weight", "num_user_ratings")
    )
    coordinates = [
        weight.alias("game_weight"),
        log_count(n_ratings).alias("num_user_ratings_log1p"),
    ]
    return cleaned_games.select(catalogue.ID_COLUMN, *coordinates).dropna()


def compute_correlations(cleaned_games: DataFrame) -> Correlations:
    """Compute pairwise correlations between all numeric columns."""
    return correlate(cleaned_games, numeric_columns(cleaned_games))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the catalogue's row and column counts before and after preparation."""
    return summarise_catalogue(read_games(spark, data_dir))


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the cleaned key variables: count, missing values, central tendency, dispersion, range and skewness."""
    return compute_statistics_and_fill_values(read_games(spark, data_dir))[0]


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the type, range and missing percentage of the raw catalogue's main columns."""
    games = read_games(spark, data_dir)
    columns = dictionary_columns(games)
    return build_data_dictionary(
        profiling.profile_columns(games.select(*map(column, columns)), ranged=columns),
        columns,
    )


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all columns by missing value count, with the analyst's decision for each."""
    games = read_games(spark, data_dir)
    return build_missingness_report(
        profiling.profile_columns(games),
        len(games.columns),
        read_table(spark, data_dir, "variable_notes"),
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every column, and flag constant and binary columns."""
    return profiling.compute_cardinality(read_games(spark, data_dir))


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in a single scan, with approximate quartiles and distinct counts."""
    return profiling.compute_approx_profile(read_games(spark, data_dir))


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games in equal-width bins of year, complexity, ownership and log ownership."""
    return build_histograms(clean_catalogue(read_games(spark, data_dir)))


def weight_popularity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for complexity against popularity."""
    return build_scatter_data(clean_catalogue(read_games(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the cleaned numeric columns using pairwise-complete observations."""
    return compute_correlations(clean_catalogue(read_games(spark, data_dir))).table()


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List highly correlated pairs of numeric columns."""
    return compute_correlations(
        clean_catalogue(read_games(spark, data_dir))
    ).strong_pairs(CORRELATION_THRESHOLD)


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify columns to drop so that no remaining pair is highly correlated."""
    games = clean_catalogue(read_games(spark, data_dir))
    candidates = games.drop(
        catalogue.ID_COLUMN, *filter_by_prefix(games.columns, catalogue.RANK_PREFIX)
    )
    return compute_correlations(candidates).redundancy(CORRELATION_THRESHOLD)
