"""K-means for many values of k and many initialisations at once.

Spark ML fits one run per job sequence and does not accept initial centres. Here all runs for all
k are updated in the same scan, so a grid of 220 runs costs about as many scans as one run. Each run is
warm-started on the micro-clusters, which reduces the iterations needed on the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.functions.cells import zero_below
from ludomine.functions.draws import SEED
from ludomine.functions.vectors import DISTANCE_TOLERANCE, constant, distance
from ludomine.operators.clustering.micro_clusters import (
    MicroClusters,
    compute_cluster_means,
    build_micro_clusters,
)
from ludomine.operators.clustering.points import Points, nearest_centre
from ludomine.operators.distributed.batches import (
    column_to_matrix,
    chunk_slices,
    column_to_vector,
)
from ludomine.operators.distributed.passes import reduce_batches
from ludomine.runtime import cached

N_STARTS = 20
CANDIDATES_PER_CENTRE = 8
MICRO_CLUSTERS_PER_CENTRE = 4
MAX_ITERATIONS = 300
# A run has converged when an iteration reduces its inertia by less than this fraction.
TOLERANCE = 1e-5
CHUNK_ROWS = 512

# For each k, an array indexed by run, cluster and coordinate.
ArraysByK = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class KMeansModel:
    """Assigns points to the nearest of `centres`; `means` are the exact means of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def around(cls, centres: ArrayLike) -> KMeansModel:
        """Create a model from fixed centres."""
        return cls(np.asarray(centres), np.asarray(centres))

    def cluster_of(self, point: Column) -> Column:
        """Return the index of a point's cluster."""
        return nearest_centre(point, self.centres)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `cluster` of each `x` and its `distance` to that cluster's mean."""
        return (
            df.withColumn("cluster", self.cluster_of(F.col("x")))
            .withColumn("mean", constant(self.means)[F.col("cluster")])
            .withColumn("distance", distance("x", "mean", self.means.shape[-1]))
            .select(
                *df.columns,
                "cluster",
                zero_below(F.col("distance"), DISTANCE_TOLERANCE).alias("distance"),
            )
        )


def fit_best_of_starts(
    points: Points, k_values: Sequence[int], n_starts: int = N_STARTS, seed: int = SEED
) -> dict[int, KMeansModel]:
    """Return the lowest-inertia model of `n_starts` runs for each k, skipping k above the distinct point count."""
    micro_clusters = build_micro_clusters(
        points, at_least=MICRO_CLUSTERS_PER_CENTRE * max(k_values, default=0)
    )

    def aggregate_micro_clusters(centres: ArraysByK) -> ArraysByK:
        return {
            k: _compute_cluster_sums(
                micro_clusters.means, micro_clusters.weights, run_centres
            )
            for k, run_centres in centres.items()
        }

    def aggregate_points(df: DataFrame, centres: ArraysByK) -> ArraysByK:
        return reduce_batches(
            df,
            lambda batch: [
                (
                    k,
                    _compute_cluster_sums(
                        column_to_matrix(batch),
                        column_to_vector(batch, "w"),
                        run_centres,
                    ),
                )
                for k, run_centres in centres.items()
            ],
        )

    initial_centres = {
        k: np.stack(
            [
                _init_kmeans_plus_plus(
                    micro_clusters, k, np.random.default_rng([seed, k, run])
                )
                for run in range(n_starts)
            ]
        )
        for k in k_values
        if 0 < k <= points.n_distinct
    }
    warm_start_states = _run_lloyd_iterations(initial_centres, aggregate_micro_clusters)
    with cached(points.distinct.select("x", "w")) as df:
        final_states = _run_lloyd_iterations(
            {k: state.means for k, state in warm_start_states.items()},
            partial(aggregate_points, df),
        )
    return {k: state.best() for k, state in final_states.items()}


def fit_from_centres(points: Points, centres: np.ndarray) -> KMeansModel:
    """Run Lloyd's algorithm from the given centres until cluster assignments stop changing.

    Sums are accumulated in a fixed order, so unchanged clusters produce exactly the same means.
    """
    means = centres
    with cached(points.distinct.select("x", "w")) as df:
        for _ in range(MAX_ITERATIONS if len(centres) else 0):
            centres = means
            means, _ = compute_cluster_means(df, centres)
            if np.array_equal(centres, means):
                break
    return KMeansModel(centres, means)


class _RunState:
    """The state of all runs for one k."""

    def __init__(self, initial_centres: np.ndarray):
        self.centres = initial_centres.copy()
        self.means = initial_centres.copy()
        self.inertia = np.full(len(initial_centres), np.inf)
        self.active = np.arange(len(initial_centres))

    def advance(self, sums: np.ndarray) -> None:
        """Update active runs from their cluster sums. A run with an empty cluster stops at its previous state."""
        has_all_clusters = (sums[..., -2] > 0).all(axis=1)
        runs = self.active[has_all_clusters]
        sums = sums[has_all_clusters]
        means = sums[..., :-2] / sums[..., -2:-1]
        inertia = np.maximum(
            (sums[..., -1] - (means * sums[..., :-2]).sum(axis=2)).sum(axis=1), 0
        )
        improvement = self.inertia[runs] - inertia
        self.centres[runs], self.means[runs], self.inertia[runs] = (
            self.means[runs],
            means,
            inertia,
        )
        self.active = runs[improvement > TOLERANCE * inertia]

    def best(self) -> KMeansModel:
        best_run = self.inertia.argmin()
        return KMeansModel(self.centres[best_run], self.means[best_run])


def _run_lloyd_iterations(
    initial_centres: ArraysByK, compute_sums: Callable[[ArraysByK], ArraysByK]
) -> dict[int, _RunState]:
    states = {k: _RunState(run_centres) for k, run_centres in initial_centres.items()}
    for _ in range(MAX_ITERATIONS):
        active_centres = {
            k: state.means[state.active]
            for k, state in states.items()
            if len(state.active)
        }
        if not active_centres:
            break
        for k, sums in compute_sums(active_centres).items():
            states[k].advance(sums)
    return states


def _compute_cluster_sums(
    x: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return weighted sums of the assigned points' coordinates, counts and squared norms per run and cluster."""
    n_runs, k, n_features = centres.shape
    flat_centres = centres.transpose(1, 0, 2).reshape(k * n_runs, n_features)
    coefficients = np.column_stack(
        [-2 * flat_centres, (flat_centres * flat_centres).sum(axis=1)]
    )
    terms = np.column_stack([x, np.ones(len(x)), (x * x).sum(axis=1)])
    sums = np.zeros((k * n_runs, n_features + 2))
    for chunk in chunk_slices(len(x), CHUNK_ROWS):
        scores = (coefficients @ terms[chunk, :-1].T).reshape(k, n_runs, -1)
        is_nearest = scores == scores.min(axis=0)
        is_nearest[1:] &= ~np.logical_or.accumulate(is_nearest[:-1], axis=0)
        sums += is_nearest.reshape(k * n_runs, -1).astype(float) @ (
            terms[chunk] * weights[chunk, None]
        )
    return sums.reshape(k, n_runs, -1).transpose(1, 0, 2)


def _init_kmeans_plus_plus(
    micro_clusters: MicroClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose centres with greedy k-means++: each is the best of a few candidates sampled by squared distance."""
    x = micro_clusters.means
    weights = micro_clusters.weights
    centre_indices = []
    min_sq_distances = np.full(len(x), np.inf)
    sampling_weights = weights
    for step in range(k):
        candidates = rng.choice(
            len(x),
            size=CANDIDATES_PER_CENTRE if step else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, ((x - x[candidates, None]) ** 2).sum(axis=2)
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
        sampling_weights = candidate_sq_distances[best] * weights
    return x[centre_indices]
