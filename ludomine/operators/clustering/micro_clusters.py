"""Micro-clusters that summarise all points as a fixed number of weighted means.

Centres are sampled over a few rounds, weighted by squared distance to the nearest existing centre
(Bahmani et al., "Scalable k-means++", 2012), so small outlying groups get their own micro-clusters.
K-means chooses its initial centres from this summary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ludomine.functions.draws import SEED, uniform
from ludomine.operators.clustering.points import Points
from ludomine.operators.distributed.batches import column_to_matrix, column_to_vector
from ludomine.operators.distributed.passes import reduce_batches
from ludomine.operators.spatial.distances import nearest_centres, norms

N_MICRO_CLUSTERS = 1024
SEEDING_ROUNDS = 4
AVERAGING_ROUNDS = 2


@dataclass(frozen=True)
class MicroClusters:
    """Micro-cluster i contains `weights[i]` points with mean `means[i]`."""

    means: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.weights)


def build_micro_clusters(
    points: Points, at_least: int = 0, seed: int = SEED
) -> MicroClusters:
    """Summarise the points. The result is lossless if there are fewer distinct points than micro-clusters."""
    samples_per_round = max(N_MICRO_CLUSTERS, at_least) // SEEDING_ROUNDS
    draws = F.array(
        *(uniform(F.col("id"), seed + round_no) for round_no in range(SEEDING_ROUNDS))
    )
    df = points.distinct.withColumn("draws", draws)

    def take_smallest_keys(*candidates: np.ndarray) -> np.ndarray:
        stacked = np.vstack(candidates)
        return stacked[np.argsort(stacked[:, 0], kind="stable")[:samples_per_round]]

    def sample_batch(
        batch: pa.RecordBatch, round_no: int, seeds: np.ndarray
    ) -> list[tuple[str, np.ndarray]]:
        """Take a weighted sample without replacement by keeping the smallest keys -ln(draw) / weight."""
        x = column_to_matrix(batch)
        sampling_weights = column_to_vector(batch, "w")
        if len(seeds):
            sampling_weights = (
                sampling_weights * norms(x - seeds[nearest_centres(x, seeds)]) ** 2
            )
        sort_keys = (
            -np.log(column_to_matrix(batch, "draws")[sampling_weights > 0, round_no])
            / sampling_weights[sampling_weights > 0]
        )
        return [
            (
                "winners",
                take_smallest_keys(
                    np.column_stack([sort_keys, x[sampling_weights > 0]])
                ),
            )
        ]

    means = np.empty((0, points.width))
    if not points.n_rows:
        return MicroClusters(means, np.empty(0))
    for round_no in range(SEEDING_ROUNDS):
        samples = reduce_batches(
            df,
            partial(sample_batch, round_no=round_no, seeds=means),
            take_smallest_keys,
        )["winners"]
        means = np.vstack([means, samples[:, 1:]])
        is_exact = len(samples) < samples_per_round
        if is_exact:
            break
    for _ in range(1 if is_exact else AVERAGING_ROUNDS):
        updated_means, weights = compute_cluster_means(points.distinct, means)
        means = updated_means[weights > 0]
        weights = weights[weights > 0]
    return MicroClusters(means, weights)


def compute_cluster_means(
    points_df: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and count of each centre's nearest points in one scan. Empty clusters keep their centre."""

    def aggregate_batch(batch: pa.RecordBatch) -> list[tuple[str, np.ndarray]]:
        x = column_to_matrix(batch)
        return [
            (
                "sums",
                _cluster_sums(
                    x,
                    column_to_vector(batch, "w"),
                    nearest_centres(x, centres),
                    len(centres),
                ),
            )
        ]

    sums = reduce_batches(points_df, aggregate_batch)["sums"]
    weights = sums[:, -1:]
    return (
        np.divide(sums[:, :-1], weights, out=centres.copy(), where=weights > 0),
        weights[:, 0],
    )


def _cluster_sums(
    x: np.ndarray, weights: np.ndarray, labels: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the weighted sum of its points, followed by its total weight."""
    return np.column_stack(
        [
            np.bincount(labels, values, n_clusters)
            for values in (*(x.T * weights), weights)
        ]
    )
