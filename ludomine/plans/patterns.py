"""Frequent itemset and association rule mining on game flags, quantile bins and ratings."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.errors import SettingError
from ludomine.functions.names import find_header, numeric_columns, existing_columns
from ludomine.operators import profiling, splits
from ludomine.operators.evaluation import classification
from ludomine.operators.patterns import binning
from ludomine.operators.patterns.itemsets import (
    Itemsets,
    format_itemset,
    mine,
    mine_with_fp_growth,
)
from ludomine.operators.patterns.rules import (
    derive_rules,
    get_top_rules,
    with_best_rule,
)
from ludomine.operators.patterns.transactions import ItemScheme, zero_one_columns
from ludomine.runtime import run_concurrently, materialise, create_small_table, spread
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_games

logger = logging.getLogger(__name__)

# Columns binned by default, if present in the catalogue.
BINNED_COLUMNS = (
    "weight_average",
    "mfg_playtime",
    "num_owned",
    "year_published",
    "avg_rating",
    "num_user_ratings",
)
MODERATE_CONFIDENCE = 0.4
RULE_HISTOGRAM_BINS = 30
MIN_RATED_GAMES = 50


@dataclass(frozen=True)
class MiningSettings:
    """Input columns and thresholds for itemset and rule mining."""

    rating_column: str = catalogue.RATING
    binned_columns: Sequence[str] = BINNED_COLUMNS
    n_bins: int = 4
    max_length: int = 3
    supports: Sequence[float] = (0.01, 0.02, 0.03)
    confidences: Sequence[float] = (0.3, 0.4, 0.5, 0.6)
    rule_cap: int = 5000

    def __post_init__(self) -> None:
        for name, thresholds in (
            ("supports", self.supports),
            ("confidences", self.confidences),
        ):
            if (
                not thresholds
                or len(set(thresholds)) < len(thresholds)
                or not all(0 < value <= 1 for value in thresholds)
            ):
                raise SettingError(
                    f"The {name} must be different shares above 0 and up to 1, not {list(thresholds)}."
                )
        if self.n_bins < 2 or self.max_length < 1 or self.rule_cap < 0:
            raise SettingError(
                "Mining needs at least 2 bins, a length of at least 1 and a rule cap of at least 0."
            )

    @property
    def rule_support(self) -> float:
        """The middle support threshold, used to derive rules."""
        return sorted(self.supports)[len(self.supports) // 2]

    @property
    def working_confidence(self) -> float:
        """The lowest threshold at or above `MODERATE_CONFIDENCE`, used by the histograms and the classifier."""
        return min(
            (
                min_conf
                for min_conf in self.confidences
                if min_conf >= MODERATE_CONFIDENCE
            ),
            default=MODERATE_CONFIDENCE,
        )


DEFAULTS = MiningSettings()


def fit_item_scheme(
    games: DataFrame, settings: MiningSettings = DEFAULTS
) -> ItemScheme:
    """Detect flag columns and compute bin edges, skipping requested columns that are absent or have too many ties."""
    numeric_names = [
        name for name in numeric_columns(games) if name != catalogue.ID_COLUMN
    ]
    column_indices = dict.fromkeys(
        find_header(numeric_names, [name]) for name in settings.binned_columns
    )
    binned_columns = [
        numeric_names[index] for index in column_indices if index is not None
    ]
    flags, edges = run_concurrently(
        games.sparkSession,
        lambda: zero_one_columns(games, numeric_names),
        lambda: binning.compute_quantile_edges(games, binned_columns, settings.n_bins),
    )
    label_index = find_header(games.columns, [settings.rating_column])
    return ItemScheme(
        flags, edges, None if label_index is None else games.columns[label_index]
    )


def build_transactions(games: DataFrame, scheme: ItemScheme | None = None) -> DataFrame:
    """Build one transaction (`item_list`) per game."""
    return games.select(
        catalogue.ID_COLUMN,
        (scheme or fit_item_scheme(games)).item_list().alias("item_list"),
    )


def itemsets_by_support(itemsets: Itemsets, supports: Sequence[float]) -> DataFrame:
    """Format frequent itemsets for display, with one row for each `min_sup` threshold an itemset meets."""
    reports = [
        _format_itemsets(itemsets.at_least(min_sup)).select(
            F.lit(min_sup).alias("min_sup"), "*"
        )
        for min_sup in supports
    ]
    return reduce(DataFrame.union, reports)


def _format_itemsets(itemsets: Itemsets) -> DataFrame:
    return itemsets.table().select(
        format_itemset("item_list").alias("itemset"),
        "n_items",
        "support_count",
        "support",
    )


def rules_by_confidence(rules: DataFrame, settings: MiningSettings) -> DataFrame:
    """Format the top rules for display, up to `rule_cap` per `min_conf` threshold."""
    formatted_rules = rules.withColumn("len_lhs", F.size("lhs")).withColumn(
        "lhs", format_itemset("lhs")
    )
    reports = [
        get_top_rules(
            formatted_rules.filter(F.col("confidence") >= min_conf), settings.rule_cap
        ).select(F.lit(min_conf).alias("min_conf"), "*")
        for min_conf in settings.confidences
    ]
    return reduce(DataFrame.union, reports)


def count_rules(rules: DataFrame, settings: MiningSettings) -> dict[float, int]:
    """Count the rules that meet each confidence threshold, before `rule_cap` is applied."""
    counts = rules.agg(
        *(
            F.count_if(F.col("confidence") >= min_conf)
            for min_conf in settings.confidences
        )
    ).first()
    return dict(zip(settings.confidences, counts))


def rule_count_report(
    spark: SparkSession, counts: Mapping[float, int], settings: MiningSettings
) -> DataFrame:
    """Report the total and saved rule counts for each confidence threshold."""
    return create_small_table(
        spark,
        [
            (settings.rule_support, min_conf, total, min(total, settings.rule_cap))
            for min_conf, total in counts.items()
        ],
        "min_sup_for_rules double, min_conf double, n_rules_total bigint, n_rules_saved bigint",
    )


def compute_rule_histograms(rules: DataFrame) -> DataFrame:
    """Compute histograms of rule confidence and lift."""
    series = {
        name: (F.col(name), RULE_HISTOGRAM_BINS) for name in ("confidence", "lift")
    }
    return profiling.compute_histograms(rules, series, "n_rules")


@dataclass(frozen=True)
class RuleExperiment:
    """A train/test split of rated games for evaluating association rules as a rating classifier."""

    games: DataFrame
    label: str

    @classmethod
    def split(
        cls, transactions: DataFrame, label: str = catalogue.RATING
    ) -> RuleExperiment:
        """Hold out 20% of the games that have a `<label>=` item, extracting that item's value as `rating`."""
        prefix = f"{label}="
        label_items = transactions.withColumn("item", F.explode("item_list")).filter(
            F.col("item").startswith(prefix)
        )
        rated = label_items.select(
            catalogue.ID_COLUMN,
            "item_list",
            F.substr("item", F.lit(len(prefix) + 1)).alias("rating"),
        )
        return cls(materialise(splits.random_split(rated, catalogue.ID_COLUMN)), label)

    def part(self, split_name: str) -> DataFrame:
        """Return the games in the 'train' or 'test' split."""
        return self.games.filter(F.col("split_name") == split_name).select(
            catalogue.ID_COLUMN, "rating", "item_list"
        )

    def predict(self, rules: DataFrame) -> DataFrame:
        """Predict each test game's rating from its best matching rule, falling back to the majority training class.

        Return an empty DataFrame if too few games are rated or no rule has a rating as its consequent.
        """
        prefix = f"{self.label}="
        rating_rules = materialise(rules.filter(F.col("rhs").startswith(prefix)))
        rating_counts = self.part("train").groupBy("rating").count()
        n_rules, n_games, majority_class = run_concurrently(
            rules.sparkSession,
            rating_rules.count,
            self.games.count,
            lambda: rating_counts.agg(
                F.min_by("rating", F.struct(-F.col("count"), "rating"))
            ).first()[0],
        )
        test_games = self.part("test")
        if not n_rules or n_games < MIN_RATED_GAMES:
            logger.warning(
                "Rule classifier skipped: %d rating rules for %d rated games.",
                n_rules,
                n_games,
            )
            test_games = test_games.limit(0)
        predicted = F.coalesce(
            F.substr("rule_rhs", F.lit(len(prefix) + 1)), F.lit(majority_class)
        )
        return with_best_rule(test_games, rating_rules, n_rules).select(
            catalogue.ID_COLUMN,
            "rating",
            predicted.alias("predicted_rating"),
            "rule_lhs",
            "score",
            F.lit(n_rules).cast("bigint").alias("n_rules"),
        )


def score_rule_predictions(
    variants: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the metrics and confusion matrix for each `mined_on` variant of `RuleExperiment.predict`."""
    tagged = [
        predictions.withColumn("mined_on", F.lit(name))
        for name, predictions in variants.items()
    ]
    all_predictions = materialise(reduce(DataFrame.union, tagged))
    confusion = classification.count_cases(
        all_predictions, ["mined_on"], F.col("rating"), F.col("predicted_rating")
    )
    counts = all_predictions.groupBy("mined_on", "n_rules").agg(
        F.count("*").alias("n_test"),
        F.count_if(F.isnull("rule_lhs")).alias("n_fallback"),
    )
    scores = classification.summary_scores(confusion, ["mined_on"]).select(
        "mined_on", "accuracy", "f1_macro"
    )
    return counts.join(scores, "mined_on"), confusion


def _mine_default_rules(transactions: DataFrame, min_confidence: float) -> DataFrame:
    return derive_rules(
        mine(transactions, DEFAULTS.rule_support, DEFAULTS.max_length), min_confidence
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each measure column into quartiles; columns with many ties get fewer bins or none."""
    games = read_games(spark, data_dir)
    edges = binning.compute_quantile_edges(
        games, existing_columns(games, catalogue.MEASURE_COLUMNS), DEFAULTS.n_bins
    )
    return binning.count_rows_per_bin(games, edges, "n_games")


def game_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each game as a transaction of its flags, quartile bins and rating."""
    return build_transactions(read_games(spark, data_dir)).withColumn(
        "n_items", F.size("item_list")
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine frequent itemsets of up to three items and write one report per support threshold."""
    itemsets = mine(
        build_transactions(read_games(spark, data_dir)),
        min(DEFAULTS.supports),
        DEFAULTS.max_length,
    )
    result = itemsets_by_support(itemsets, DEFAULTS.supports)
    OutputFolder.at(spark, output_dir, "itemsets").write_report_per(
        "min_sup", "frequent_itemsets", result
    )
    return result


def itemsets_any_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any length with FP-growth."""
    transactions = spread(
        build_transactions(read_games(spark, data_dir)), catalogue.ID_COLUMN
    )
    return _format_itemsets(mine_with_fp_growth(transactions, min(DEFAULTS.supports)))


def association_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top association rules, and write a report and a rule count per confidence threshold."""
    rules = materialise(
        _mine_default_rules(
            build_transactions(read_games(spark, data_dir)), min(DEFAULTS.confidences)
        )
    )
    result = rules_by_confidence(rules, DEFAULTS)
    output = OutputFolder.at(spark, output_dir, "rules")
    output.write_report_per("min_conf", "association_rules", result)
    output.write_reports(
        {
            "rule_counts": rule_count_report(
                spark, count_rules(rules, DEFAULTS), DEFAULTS
            )
        }
    )
    return result


def rule_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift histograms for rules that meet the default `working_confidence` threshold."""
    rules = _mine_default_rules(
        build_transactions(read_games(spark, data_dir)), DEFAULTS.working_confidence
    )
    return compute_rule_histograms(materialise(rules))


def rule_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out games' ratings from the best matching rule, with rules mined on all games."""
    transactions = build_transactions(read_games(spark, data_dir))
    experiment, rules = run_concurrently(
        spark,
        lambda: RuleExperiment.split(transactions),
        lambda: _mine_default_rules(transactions, DEFAULTS.working_confidence),
    )
    return experiment.predict(rules).drop("n_rules")


def rule_classifier_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the classifier with rules mined on all games (which leaks test data) and on the training split only."""
    transactions = build_transactions(read_games(spark, data_dir))
    experiment = RuleExperiment.split(transactions)
    predictions_from_all, predictions_from_train = run_concurrently(
        spark,
        lambda: experiment.predict(
            _mine_default_rules(transactions, DEFAULTS.working_confidence)
        ),
        lambda: experiment.predict(
            _mine_default_rules(experiment.part("train"), DEFAULTS.working_confidence)
        ),
    )
    metrics, confusion = score_rule_predictions(
        {"all": predictions_from_all, "train": predictions_from_train}
    )
    OutputFolder.at(spark, output_dir, "rule-classifier").write_report_per(
        "mined_on", "confusion_matrix", confusion
    )
    return metrics
