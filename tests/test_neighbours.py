import numpy as np
import pytest

from ludomine.operators.distributed import tiles


def make_points_df(spark, points):
    rows = [(0, point_id, point.tolist(), 0.0) for point_id, point in enumerate(points)]
    return spark.createDataFrame(
        rows, "space int, id bigint, x array<double>, y double"
    )


def test_map_tiles_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TASK", 100)
    n_keys = 3 * tiles.get_max_tasks(spark)
    df = spark.range(50 * n_keys).selectExpr("id", f"id % {n_keys} as key")
    assert (
        tiles.map_tiles(
            df, df, ["key"], lambda *_: (), "id bigint"
        ).rdd.getNumPartitions()
        == n_keys
    )
