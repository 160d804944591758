from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludomine.operators.distributed import passes
from ludomine.operators.distributed.batches import to_record_batch, column_to_vector
from ludomine.operators.distributed.components import connected_components
from ludomine.operators.distributed.ordering import with_running_totals
from ludomine.operators.distributed.quantiles import SeriesSummary, summarise_columns
from ludomine.operators.distributed.tiles import map_tiles


def test_quantiles_and_moments_are_exact_for_any_distribution(spark):
    rng, n = np.random.default_rng(0), 20_000
    columns = {
        "normal": rng.normal(size=n),
        "narrow": 1e9 + rng.random(n),
        "nested_scales": 1 + 10.0 ** -rng.uniform(1, 14, n),
        "wide": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-30, 30, n),
        "one_third_tied": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
        "gappy": np.where(
            rng.random(n) < 0.3, rng.choice([np.nan, np.inf, -np.inf], n), rng.random(n)
        ),
    }
    probabilities = [
        Fraction(0),
        Fraction(1, 4),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(1),
    ]
    summaries = summarise_columns(
        spark.createDataFrame(pa.table(columns)).repartition(5),
        list(columns),
        probabilities,
    )
    for name, values in columns.items():
        finite_values, summary = values[np.isfinite(values)], summaries[name]
        assert (summary.n_values, summary.n_missing) == (
            len(finite_values),
            n - len(finite_values),
        )
        expected = np.quantile(finite_values, [float(p) for p in probabilities])
        np.testing.assert_allclose(
            [summary.quantiles[p] for p in probabilities], expected, rtol=1e-13
        )
        skewness = (
            (finite_values - finite_values.mean()) ** 3
        ).mean() / finite_values.var() ** 1.5
        assert (summary.mean, summary.variance) == pytest.approx(
            (finite_values.mean(), finite_values.var()), rel=1e-5
        )
        assert summary.skewness == pytest.approx(skewness, abs=1e-4)


def test_summarises_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 0.1)] * 3, "`no.values` double, constant double")
    summaries = summarise_columns(df, df.columns)
    assert summaries["no.values"] == SeriesSummary(n_missing=3)
    assert summaries["constant"].is_constant and summaries["constant"].median == 0.1
    assert summarise_columns(df.limit(0), ["constant"]) == {"constant": SeriesSummary()}
    assert summarise_columns(df, []) == {}


def test_running_totals_accumulate_across_partitions(spark):
    pdf = pd.DataFrame(
        {
            "team": ["big"] * 900 + ["small"] * 3,
            "score": np.random.default_rng(0).permutation(903),
        }
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals = with_running_totals(
        session.createDataFrame(pdf),
        [F.desc("score")],
        {"so_far": F.col("score")},
        ["team"],
    )
    actual = totals.toPandas().sort_values("score", ascending=False)
    assert list(actual.so_far) == list(actual.groupby("team").score.cumsum())
    assert list(actual.so_far_total) == list(
        actual.groupby("team").score.transform("sum")
    )
    assert len(actual) == len(pdf)


def test_partition_summaries_are_merged_by_tree_reduce(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    merged = passes.reduce_batches(
        spark.range(0, 10, 1, 14),
        lambda batch: [("ids", column_to_vector(batch, "id").tolist())],
    )
    assert merged == {"ids": list(range(10))}


def test_map_tiles_bounds_tile_size_and_covers_each_pair_once(spark):
    def summarise_tile(probes, members):
        size = max(probes.num_rows, members.num_rows)
        id_sum = column_to_vector(members, "id").sum()
        yield to_record_batch(
            id=column_to_vector(probes, "id"),
            met=np.full(len(probes), id_sum),
            size=np.full(len(probes), size),
        )

    df = spark.range(600).withColumn(
        "key", F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 7 + 1)
    )
    members_df = df.where("key != 3")
    tiles = map_tiles(
        df,
        members_df,
        ["key"],
        summarise_tile,
        "id bigint, met bigint, size bigint",
        50,
        50,
    ).toPandas()
    expected = (
        members_df.toPandas()
        .set_index("id", drop=False)
        .groupby("key")
        .id.transform("sum")
    )
    assert tiles.groupby("id").met.sum().to_dict() == expected.to_dict()
    assert tiles["size"].max() < 80
