"""Frequent itemset and association rule mining on game tags, which are high-cardinality and heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.labels import RATING_CLASSES
from ludomine.operators.patterns.itemsets import Itemsets, min_support_count, mine
from ludomine.operators.patterns.rules import (
    derive_rules,
    rule_metric_columns,
    get_top_rules,
    recommend_items,
)
from ludomine.operators.patterns.transactions import MAX_ITEMS, gather
from ludomine.plans.labels import filter_labelled
from ludomine.runtime import prepare_lookup_table, materialise, materialise_with_metrics
from ludomine.sources.tables import read_games, read_table

MIN_SUPPORT = 0.01
MAX_LENGTH = 3
TOP_RULES = 5000
TOP_RULE_CONFIDENCE = 0.3
RATING_RULE_CONFIDENCE = 0.4


def tag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tags into one transaction per game, flagging games that exceed `MAX_ITEMS` distinct tags."""
    transactions = gather(
        read_table(spark, data_dir, "game_tags"), catalogue.ID_COLUMN, "tag_text"
    )
    return transactions.withColumnRenamed("n_distinct", "n_tags").withColumn(
        "is_cut", F.col("n_tags") > MAX_ITEMS
    )


def _mine_tag_itemsets(spark: SparkSession, data_dir: str) -> Itemsets:
    return mine(tag_transactions(spark, data_dir), MIN_SUPPORT, MAX_LENGTH)


def tag_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of up to three tags."""
    return _mine_tag_itemsets(spark, data_dir).table()


def tag_top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top tag association rules by lift, along with the total rule count."""
    rules = materialise(
        derive_rules(_mine_tag_itemsets(spark, data_dir), TOP_RULE_CONFIDENCE)
    )
    n_rules = F.lit(rules.count()).cast("bigint")
    return get_top_rules(rules, TOP_RULES).select(
        "place", *rules.columns, n_rules.alias("n_rules_total")
    )


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend missing tags for each game using all rules whose antecedents it matches."""
    rules, (n_rules,) = materialise_with_metrics(
        derive_rules(_mine_tag_itemsets(spark, data_dir), TOP_RULE_CONFIDENCE),
        F.count("*"),
    )
    # Only tags that occur in a rule affect the result; filtering to them bounds the array size per game.
    rule_tags = prepare_lookup_table(
        rules.select(
            F.explode(F.array_append("lhs", F.col("rhs"))).alias("tag_text")
        ).distinct()
    )
    tags = (
        read_table(spark, data_dir, "game_tags")
        .filter(F.isnotnull(catalogue.ID_COLUMN))
        .join(rule_tags, "tag_text", "semi")
    )
    transactions = tags.groupBy(catalogue.ID_COLUMN).agg(
        F.collect_set("tag_text").alias("item_list")
    )
    return recommend_items(
        transactions, catalogue.ID_COLUMN, rules, n_rules
    ).withColumnRenamed("rhs", "suggested_tag")


def tag_rating_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict a rating class from one or two tags.

    Classes are counted per tag itemset instead of being mined as items, which saves one level of mining.
    """
    games = filter_labelled(read_games(spark, data_dir)).select(
        catalogue.ID_COLUMN, "rating_class"
    )
    class_sizes = dict(games.groupBy("rating_class").count().collect())
    transactions = games.join(
        tag_transactions(spark, data_dir), catalogue.ID_COLUMN, "left"
    )
    transactions = transactions.withColumn(
        "item_list", F.coalesce("item_list", F.array())
    )
    class_predicates = {name: F.col("rating_class") == name for name in RATING_CLASSES}
    itemsets = mine(transactions, MIN_SUPPORT, MAX_LENGTH - 1, class_predicates)

    consequents = [
        F.struct(
            F.lit(name).alias("rating_class"),
            F.col(name).alias("support_count"),
            F.lit(class_sizes.get(name, 0)).cast("bigint").alias("class_size"),
        )
        for name in RATING_CLASSES
    ]
    antecedents = itemsets.counts.withColumnsRenamed(
        {"item_list": "lhs", "support_count": "lhs_count"}
    )
    metrics = rule_metric_columns(
        F.col("support_count"),
        F.col("lhs_count"),
        F.col("class_size"),
        itemsets.n_transactions,
    )
    return (
        antecedents.select("lhs", "lhs_count", F.inline(F.array(*consequents)))
        .filter(
            F.col("support_count")
            >= min_support_count(MIN_SUPPORT, itemsets.n_transactions)
        )
        .select("lhs", "rating_class", "support_count", *metrics)
        .filter(F.col("confidence") >= RATING_RULE_CONFIDENCE)
    )
