"""Tests for the physical plan properties that queries need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from ludomine import runtime
from ludomine.operators.distributed import components
from ludomine.plans import features, forecasts, ingest, patterns
from tests.support.tables import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_scans_prune_unused_columns(spark, awkward, plan_of):
    plan = plan_of(forecasts.confusion_matrix(spark, awkward.path))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "game_id:bigint,rating:string",
        "game_id:bigint,forecaster:string,forecast_class:string",
    }


def test_coercion_avoids_shuffles_and_python_udfs(spark, awkward, plan_of):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(ingest.coerce_numbers(spark, awkward.path))
    )


def test_stratified_split_partitions_window_by_class_and_slice(spark, awkward, plan_of):
    plan = plan_of(features.stratified_split(spark, awkward.path))
    assert re.search(r"Window .* \[rating_class#\d+, _slice#\d+\], \[_draw", plan)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session with broadcast and skew thresholds low enough to treat 30,000 rows as a large table."""
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    return session


def test_hot_key_triggers_skew_join_when_lookup_is_too_large_to_broadcast(
    without_broadcasts, plan_of
):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    fact_df = without_broadcasts.range(0, 30_000, 1, 8).select(
        join_key.alias("key"), F.md5(F.hex("id"))
    )
    lookup_df = runtime.prepare_lookup_table(
        without_broadcasts.range(30_000).toDF("key")
    )
    assert "skew=true" in plan_of(fact_df.join(lookup_df, "key"))


def test_relabelling_giant_component_triggers_skew_join(
    without_broadcasts, plan_of, monkeypatch
):
    monkeypatch.setattr(components, "MAX_LOCAL_EDGES", 29_000)
    dst_id = F.when(F.col("id") % 2 == 0, F.col("id") + 2).otherwise(-F.col("id"))
    edges = (
        without_broadcasts.range(0, 30_000, 1, 8)
        .select(F.lit(0), "id", dst_id)
        .toDF("graph", "a", "b")
    )
    assert "skew=true" in plan_of(components.connected_components(edges))


def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = patterns.association_rules(session, awkward.path).toArrow()
    assert_same_rows(actual, awkward.sql_table("association_rules"))
