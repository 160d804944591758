"""Frequent itemset mining on transactions whose `item_list` is sorted and deduplicated."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.runtime import broadcast_if_small, materialise

ITEM_SEPARATOR = " & "


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets as (`item_list`, `support_count`) rows, with the total transaction count."""

    counts: DataFrame
    n_transactions: int

    def at_least(self, min_support: float) -> Itemsets:
        """Filter the itemsets by a higher minimum support without mining again."""
        is_frequent = F.col("support_count") >= min_support_count(
            min_support, self.n_transactions
        )
        return Itemsets(self.counts.filter(is_frequent), self.n_transactions)

    def table(self) -> DataFrame:
        """Return the itemsets with their length `n_items` and their `support` as a fraction of all transactions."""
        return self.counts.select(
            "item_list",
            F.size("item_list").alias("n_items"),
            "support_count",
            (F.col("support_count") / self.n_transactions).alias("support"),
        )


def min_support_count(min_support: float, n_transactions: int) -> int:
    """Convert `min_support` to a minimum transaction count using exact arithmetic, so 7% of 100 is 7, not 8."""
    if not 0 < min_support <= 1:
        raise SettingError(
            f"A minimum support must be above 0 and at most 1, not {min_support}."
        )
    return max(1, math.ceil(Fraction(str(min_support)) * n_transactions))


def format_itemset(items_col: str) -> Column:
    """Format an itemset for display. The result is never parsed, since an item may contain the separator."""
    return F.array_join(items_col, ITEM_SEPARATOR)


def mine(
    transactions_df: DataFrame,
    min_support: float,
    max_length: int,
    extra_counts: Mapping[str, Column] | None = None,
) -> Itemsets:
    """Mine all frequent itemsets of up to `max_length` items, with one scan per length.

    Identical transactions are aggregated first. Each scan extends only frequent itemsets, and only with later
    frequent items from the same transaction; it shuffles partial counts, never transactions. Each entry in
    `extra_counts` adds a column counting the transactions that contain the itemset and meet a condition.
    """
    if max_length < 1:
        raise SettingError(f"Itemsets need a length of at least 1, not {max_length}.")
    conditions = {"support_count": F.lit(True), **(extra_counts or {})}
    baskets_df = materialise(
        transactions_df.groupBy("item_list").agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
    )
    n_transactions = baskets_df.agg(F.sum("support_count")).first()[0] or 0
    threshold = min_support_count(min_support, n_transactions)

    level_dfs, lookup_dfs = [], []
    prefixes_df = baskets_df.withColumn("next", F.lit(0))
    for length in range(1, max_length + 1):
        item_cols = [f"item_{index}" for index in range(length)]
        candidates_df = _extend_prefixes(prefixes_df, item_cols[-1])
        if lookup_dfs:
            candidates_df = _prune_candidates(
                candidates_df, item_cols[-1:], lookup_dfs[0]
            )
        if length > 2:
            candidates_df = _prune_candidates(
                candidates_df, item_cols[1:], lookup_dfs[-1]
            )
        counts_df = candidates_df.groupBy(*item_cols).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )
        frequent_df = materialise(counts_df.filter(F.col("support_count") >= threshold))
        level_dfs.append(
            frequent_df.select(F.array(*item_cols).alias("item_list"), *conditions)
        )
        if length == max_length or not (n_frequent := frequent_df.count()):
            break
        lookup_dfs.append(
            broadcast_if_small(frequent_df.select(*item_cols), n_frequent)
        )
        prefixes_df = _prune_candidates(candidates_df, item_cols, lookup_dfs[-1])
    return Itemsets(reduce(DataFrame.union, level_dfs), n_transactions)


def _extend_prefixes(prefixes_df: DataFrame, item_col: str) -> DataFrame:
    """Explode each prefix into one row per subsequent item in its transaction."""
    start, size = F.col("next"), F.size("item_list")
    extended_df = prefixes_df.filter(start < size).withColumn(
        "next", F.explode(F.sequence(start + 1, size))
    )
    return extended_df.withColumn(item_col, F.element_at("item_list", F.col("next")))


def _prune_candidates(
    candidates_df: DataFrame, item_cols: Sequence[str], frequent_df: DataFrame
) -> DataFrame:
    return candidates_df.join(
        frequent_df.toDF(*item_cols), list(item_cols), "left_semi"
    )


def mine_with_fp_growth(transactions_df: DataFrame, min_support: float) -> Itemsets:
    """Mine all frequent itemsets with Spark's parallel FP-growth, which does not support a maximum length."""
    n_transactions = transactions_df.count()
    if not n_transactions:
        return mine(transactions_df, min_support, max_length=1)
    # FP-growth computes ceil(support * n) in floating point. Subtract 0.5 so it rounds up to the exact count.
    support = (min_support_count(min_support, n_transactions) - 0.5) / n_transactions
    model = FPGrowth(itemsCol="item_list", minSupport=support).fit(
        transactions_df.select("item_list")
    )
    counts_df = model.freqItemsets.select(
        F.sort_array("items").alias("item_list"), F.col("freq").alias("support_count")
    )
    return Itemsets(counts_df, n_transactions)
