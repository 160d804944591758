"""Input points for clustering and helpers for cluster labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.operators.distributed.batches import vectorised_udf
from ludomine.operators.distributed.ordering import with_position
from ludomine.operators.distributed.passes import repartition_for_passes
from ludomine.operators.spatial.distances import nearest_centres
from ludomine.runtime import (
    prepare_lookup_table,
    materialise,
    materialise_with_metrics,
    spread,
)

NOISE = -1
MAX_HOT_POINTS = 10_000


@dataclass(frozen=True)
class Points:
    """`rows` holds every (`id`, `x`). `distinct` is deduplicated on `x`, with the smallest id and the count `w`.

    The algorithms work on `distinct`, so even a heavily duplicated point is processed as a single row.
    """

    rows: DataFrame
    distinct: DataFrame
    width: int
    n_rows: int
    n_distinct: int

    @classmethod
    def of(cls, df: DataFrame, n_features: int, n_rows: int) -> Points:
        """Materialise and deduplicate `n_rows` rows of (`id`, `x`), where `x` has `n_features` finite elements."""
        df = materialise(spread(df.select("id", "x"), "id"))
        distinct_df = df.groupBy("x").agg(
            F.min("id").alias("id"), F.count("*").cast("double").alias("w")
        )
        distinct_df, (n_distinct,) = materialise_with_metrics(
            repartition_for_passes(distinct_df, n_rows), F.count("*")
        )
        return cls(df, distinct_df, n_features, n_rows, n_distinct)

    def for_all_rows(self, per_point_df: DataFrame) -> DataFrame:
        """Join the columns of a materialised table of distinct points back to the original rows on `x`.

        Hot keys (points with more than 1 / `MAX_HOT_POINTS` of the rows) are broadcast to avoid
        shuffle skew. There can be at most `MAX_HOT_POINTS` of them.
        """
        hot_points_df = F.broadcast(
            per_point_df.filter(F.col("w") * MAX_HOT_POINTS > self.n_rows).drop(
                "id", "w"
            )
        )
        non_hot_rows_df = self.rows.join(hot_points_df, "x", "left_anti").join(
            per_point_df.drop("id", "w"), "x"
        )
        return self.rows.join(hot_points_df, "x").union(non_hot_rows_df).drop("x")


def nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """Return the index of the nearest centre, breaking ties by lowest index."""
    return vectorised_udf(partial(nearest_centres, centres=centres), "int")(point)


def build_labelling_map(clusters: Mapping[int, Column]) -> Column:
    """Build the `clusters` column, which maps each labelling to the row's cluster in that labelling."""
    entries = (
        expr
        for labelling, cluster in clusters.items()
        for expr in (F.lit(labelling), cluster)
    )
    return F.create_map(*entries).cast("map<int, bigint>").alias("clusters")


def explode_labellings(df: DataFrame) -> DataFrame:
    """Explode the `clusters` map into one row per entry, with columns `labelling` and `cluster`."""
    return df.select("*", F.explode("clusters").alias("labelling", "cluster")).drop(
        "clusters"
    )


def assign_cluster_ids(labels_df: DataFrame, order_by: str) -> DataFrame:
    """Add a 0-based `cluster_id` within each labelling, ordered by each cluster's minimum `order_by`.

    Rows with a null `cluster` are labelled as noise.
    """
    keys = ["labelling", "cluster"]
    clusters_df = (
        labels_df.filter(F.isnotnull("cluster"))
        .groupBy(*keys)
        .agg(F.min(order_by).alias("first"))
    )
    ranked_df = with_position(clusters_df, ["first"], ["labelling"])
    cluster_ids_df = ranked_df.select(
        *keys, (F.col("position") - 1).cast("int").alias("cluster_id")
    )
    return labels_df.join(prepare_lookup_table(cluster_ids_df), keys, "left").fillna(
        NOISE, ["cluster_id"]
    )
