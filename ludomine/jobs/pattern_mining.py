"""Mine frequent itemsets and association rules at several thresholds, and evaluate the rules as a rating classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.names import find_header
from ludomine.operators.patterns.itemsets import mine
from ludomine.operators.patterns.rules import derive_rules
from ludomine.operators.patterns.transactions import ItemScheme
from ludomine.plans import patterns
from ludomine.plans.patterns import MiningSettings, RuleExperiment
from ludomine.plans.reports import ITEMSETS
from ludomine.runtime import run_concurrently, materialise, create_small_table
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import read_catalogue, table_path


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    settings: MiningSettings = patterns.DEFAULTS,
    id_column: str | None = catalogue.ID_COLUMN,
) -> DataFrame:
    """Write itemsets, rules and their reports, and return the counts per support level.

    The catalogue is mined once at the lowest support; all other thresholds are applied by filtering that result.
    """
    games = read_catalogue(spark, input_path, id_column)
    output = OutputFolder.at(spark, output_dir, "pattern-mining")
    scheme = patterns.fit_item_scheme(games, settings)
    transactions = patterns.build_transactions(games, scheme)
    itemsets, experiment = run_concurrently(
        spark,
        lambda: mine(transactions, min(settings.supports), settings.max_length),
        lambda: RuleExperiment.split(
            transactions, scheme.label or settings.rating_column
        ),
    )
    min_confidence = min(*settings.confidences, settings.working_confidence)
    rules = materialise(
        derive_rules(itemsets.at_least(settings.rule_support), min_confidence)
    )
    working_rules = rules.filter(F.col("confidence") >= settings.working_confidence)
    frequent_itemsets = patterns.itemsets_by_support(itemsets, settings.supports)
    top_rules = patterns.rules_by_confidence(rules, settings)

    (metrics, confusion), n_patterns, n_rules, *_ = run_concurrently(
        spark,
        lambda: patterns.score_rule_predictions(
            {"all": experiment.predict(working_rules)}
        ),
        lambda: dict(frequent_itemsets.groupBy("min_sup").count().collect()),
        lambda: patterns.count_rules(rules, settings),
        lambda: output.write_report_per(
            "min_sup", "frequent_itemsets", ITEMSETS.ordered(frequent_itemsets)
        ),
        lambda: output.write_report_per(
            "min_conf", "association_rules", top_rules.orderBy("min_conf", "place")
        ),
        lambda: output.write_reports(
            {"rule_histograms": patterns.compute_rule_histograms(working_rules)}
        ),
    )
    rule_columns = ", ".join(
        f"`n_rules_minconf_{100 * confidence:g}` bigint" for confidence in n_rules
    )
    summary = create_small_table(
        spark,
        [
            (
                support,
                itemsets.n_transactions,
                n_patterns.get(support, 0),
                settings.rule_support,
                *n_rules.values(),
            )
            for support in sorted(settings.supports)
        ],
        f"min_sup double, n_transactions bigint, n_patterns bigint, min_sup_for_rules double, {rule_columns}",
    )
    output.write_reports(
        {
            "configuration": _build_config_table(
                spark, settings, scheme, itemsets.n_transactions
            ),
            "rule_classifier_metrics": metrics,
            "rule_classifier_confusion_matrix": confusion,
            "rule_counts": patterns.rule_count_report(spark, n_rules, settings),
            "pattern_counts": summary.select("min_sup", "n_patterns"),
            "summary": summary,
        }
    )
    return summary


def _build_config_table(
    spark: SparkSession,
    settings: MiningSettings,
    scheme: ItemScheme,
    n_transactions: int,
) -> DataFrame:
    binned_columns = list(scheme.edges)
    config = {
        "n_transactions": [n_transactions],
        "rating_column": [scheme.label or f"{settings.rating_column} (not found)"],
        "binary_columns": scheme.flags,
        "binned_columns": binned_columns,
        "skipped_columns": [
            name
            for name in settings.binned_columns
            if find_header(binned_columns, [name]) is None
        ],
        "n_bins": [settings.n_bins],
        "max_length": [settings.max_length],
        "supports": settings.supports,
        "confidences": settings.confidences,
        "rule_cap": [settings.rule_cap],
    }
    rows = [(name, ", ".join(map(str, values))) for name, values in config.items()]
    return create_small_table(spark, rows, "setting string, value string")


def pattern_mining_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run pattern mining on the `games` table in `data_dir`."""
    return run(spark, table_path(data_dir, "games"), output_dir)
