"""Single-consequent association rules, and rule-based classification and recommendation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine.operators.distributed.ordering import take_top_n, with_position
from ludomine.operators.patterns.itemsets import Itemsets, format_itemset
from ludomine.runtime import broadcast_if_small, materialise


def rule_metric_columns(
    joint_count: Column, lhs_count: Column, rhs_count: Column, n_transactions: int
) -> list[Column]:
    """Build support, confidence and lift columns from a rule's joint, antecedent and consequent counts."""
    joint_count = joint_count.cast("double")
    return [
        (joint_count / n_transactions).alias("support"),
        (joint_count / lhs_count).alias("confidence"),
        F.try_divide(
            joint_count * n_transactions, lhs_count.cast("double") * rhs_count
        ).alias("lift"),
    ]


def derive_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Generate rules meeting `min_confidence`, with each item of an itemset as consequent `rhs` and the rest as `lhs`."""
    counts_df = itemsets.counts
    n_transactions = itemsets.n_transactions
    items = F.col("item_list")
    count = F.col("support_count")
    candidates_df = counts_df.filter(F.size(items) > 1).withColumn(
        "rhs", F.explode(items)
    )
    candidates_df = candidates_df.select(
        F.array_remove(items, F.col("rhs")).alias("lhs"), "rhs", count
    )
    lhs_counts_df = counts_df.select(items.alias("lhs"), count.alias("lhs_count"))
    rhs_counts_df = counts_df.filter(F.size(items) == 1).select(
        items[0].alias("rhs"), count.alias("rhs_count")
    )
    rules_df = (
        candidates_df.join(lhs_counts_df, "lhs")
        .join(rhs_counts_df, "rhs")
        .select(
            "lhs",
            "rhs",
            *rule_metric_columns(
                count, F.col("lhs_count"), F.col("rhs_count"), n_transactions
            ),
            (F.col("lhs_count") / n_transactions).alias("lhs_support"),
            (F.col("rhs_count") / n_transactions).alias("rhs_support"),
        )
    )
    return rules_df.filter(F.col("confidence") >= min_confidence)


def get_top_rules(rules_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rules by lift, confidence and support, with their rank in `place`."""
    return take_top_n(
        rules_df,
        [F.desc("lift"), F.desc("confidence"), F.desc("support"), "lhs", "rhs"],
        n,
    )


def with_best_rule(
    transactions_df: DataFrame, rules_df: DataFrame, n_rules: int
) -> DataFrame:
    """Replace `item_list` with the best matching rule's `rule_lhs`, `rule_rhs` and `score`, or nulls if none matches.

    A rule's score is confidence times lift. A transaction is compared only with rules whose first
    antecedent item it contains. The other columns of `transactions_df` must form a unique key.
    """
    key_cols = [name for name in transactions_df.columns if name != "item_list"]
    scored_rules_df = rules_df.select(
        "lhs",
        F.struct(*_rule_sort_keys(), format_itemset("lhs").alias("lhs"), "rhs").alias(
            "rule"
        ),
    )
    candidates_df = _with_matching_rules(
        transactions_df, broadcast_if_small(scored_rules_df, n_rules)
    )
    return (
        candidates_df.groupBy(*key_cols)
        .agg(F.min("rule").alias("rule"))
        .select(
            *key_cols,
            F.col("rule.lhs").alias("rule_lhs"),
            F.col("rule.rhs").alias("rule_rhs"),
            (-F.col("rule.negated_score")).alias("score"),
        )
    )


def recommend_items(
    transactions_df: DataFrame, key_col: str, rules_df: DataFrame, n_rules: int
) -> DataFrame:
    """Recommend `rhs` items not in each transaction, with the matching rule count `n_rules` and the best rule's metrics.

    `place` ranks a transaction's recommendations by descending score. There is at most one per frequent item.
    """
    # Identify rules by rank so that selecting the best one is a hash aggregation over numeric columns.
    scored_rules_df = rules_df.select(*_rule_sort_keys(), "lhs", "rhs")
    lhs = F.col("lhs")
    ranked_rules_df = materialise(
        with_position(scored_rules_df, scored_rules_df.columns)
    )
    join_keys = F.array_min(lhs).alias("first"), F.array_max(lhs).alias("last")
    lookup_df = ranked_rules_df.select(
        *join_keys,
        F.when(F.size(lhs) > 2, lhs).alias("long_lhs"),
        "rhs",
        "position",
        "negated_score",
    )
    contains_lhs = F.isnull("long_lhs") | (
        F.size(F.array_except("long_lhs", "item_list")) == 0
    )
    best_rules_df = (
        transactions_df.select(
            key_col, "item_list", F.explode("item_list").alias("first")
        )
        .join(
            broadcast_if_small(lookup_df.select("first").distinct(), n_rules),
            "first",
            "semi",
        )
        .withColumn("last", F.explode("item_list"))
        .filter(F.col("first") <= F.col("last"))
        .join(broadcast_if_small(lookup_df, n_rules), ["first", "last"])
        .filter(contains_lhs & ~F.array_contains("item_list", F.col("rhs")))
        .groupBy(key_col, "rhs")
        .agg(
            F.count("*").alias("n_rules"),
            *(F.min(name).alias(name) for name in ("position", "negated_score")),
        )
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy(key_col).orderBy("negated_score", "rhs"))
        .alias("place")
    )
    recommendations_df = best_rules_df.select(
        key_col, rank, "n_rules", "position"
    ).join(broadcast_if_small(ranked_rules_df, n_rules), "position")
    metrics = (
        (-F.col(f"negated_{name}")).alias(name)
        for name in ("confidence", "lift", "score")
    )
    return recommendations_df.select(
        key_col, "rhs", "place", "n_rules", "lhs", *metrics
    )


def _rule_sort_keys() -> list[Column]:
    """Return negated score, confidence and lift, so that an ascending sort puts the best rule first."""
    metrics = {
        "score": F.col("confidence") * F.col("lift"),
        "confidence": F.col("confidence"),
        "lift": F.col("lift"),
    }
    return [(-metric).alias(f"negated_{name}") for name, metric in metrics.items()]


def _with_matching_rules(transactions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    join_condition = (F.col("item") == F.col("lhs")[0]) & (
        F.size(F.array_except("lhs", "item_list")) == 0
    )
    return transactions_df.withColumn("item", F.explode_outer("item_list")).join(
        rules_df, join_condition, "left"
    )
