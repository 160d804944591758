"""A supervised learning task split into folds, with imputation and scaling fitted separately for each fit.

Fits 0 to 3 are each validated on the matching fold and trained on the other three. `FINAL_FIT` is trained on
all four and evaluated on the test rows, which have `FINAL_FIT` as their fold and are never used for training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.operators.distributed.batches import (
    column_to_matrix,
    column_to_vector,
    vectorised_udf,
)
from ludomine.operators.distributed.passes import (
    repartition_for_passes,
    choose_splits_per_group,
)
from ludomine.operators.distributed.quantiles import summarise_pools
from ludomine.operators.scaling import ScalingParams, build_scaling_matrix, standardise
from ludomine.operators.splits import N_FOLDS
from ludomine.runtime import run_concurrently, materialise

FINAL_FIT = N_FOLDS
ALL_FITS = tuple(range(N_FOLDS + 1))


@dataclass(frozen=True)
class LearningTask:
    """A dataset whose `rows` hold (`id`, `fold`, `y`, `raw`). For classification, `y` indexes the sorted `classes`."""

    rows: DataFrame
    features: Sequence[str]
    flags: Sequence[str]
    classes: Sequence[str]
    fold_sizes: np.ndarray
    standard_scales: Sequence[Sequence[ScalingParams]]
    scale_flags: bool = False

    @classmethod
    def of(
        cls,
        split_df: DataFrame,
        features: Sequence[str],
        flags: Sequence[str] = (),
        classes: Sequence[str] = (),
    ) -> LearningTask:
        """Create a task from (`id`, `y`, `raw`, `fold`). `fold` is null for test rows, and `raw` may contain nulls."""
        classes = sorted(classes)
        y = F.array_position(F.lit(classes), F.col("y")) - 1 if classes else F.col("y")
        df = split_df.select(
            "id",
            F.coalesce("fold", F.lit(FINAL_FIT)).alias("fold"),
            y.cast("double").alias("y"),
            "raw",
        )
        df = materialise(df)

        counts_df = df.groupBy(
            "fold", (F.col("y") if classes else F.lit(0.0)).cast("int")
        ).count()
        scales, counts = run_concurrently(
            df.sparkSession, lambda: _fit_scales(df, len(features)), counts_df.collect
        )

        fold_sizes = np.zeros((len(ALL_FITS), max(len(classes), 1)), dtype=np.int64)
        for fold, label, count in counts:
            fold_sizes[fold, label] = count
        return cls(df, list(features), list(flags), classes, fold_sizes, scales)

    def with_scaled_flags(self) -> LearningTask:
        """Return a copy of the task that also scales binary flags, which suits distance-based models."""
        return replace(self, scale_flags=True)

    @property
    def n_rows(self) -> int:
        return int(self.fold_sizes.sum())

    @property
    def n_outputs(self) -> int:
        return self.fold_sizes.shape[1]

    @property
    def trainable_fits(self) -> list[int]:
        return [fit for fit in ALL_FITS if self.n_training(fit)]

    @property
    def validation_fits(self) -> list[int]:
        return [
            fit
            for fit in self.trainable_fits
            if fit != FINAL_FIT and self.n_held_out(fit)
        ]

    def n_held_out(self, fit: int) -> int:
        return int(self.fold_sizes[fit].sum())

    def n_training(self, fit: int) -> int:
        return int(self.class_sizes(fit).sum())

    def class_sizes(self, fit: int) -> np.ndarray:
        """Return the number of training rows per class for this fit."""
        return self.fold_sizes[_training_folds(fit)].sum(axis=0)

    def class_weights(self, fit: int, weighting: str) -> np.ndarray:
        """Return class weights: 1 for 'none', or equal total weight per class for 'balanced'.

        In both cases, the weights of the training rows sum to the row count.
        """
        sizes = self.class_sizes(fit)
        if weighting == "none":
            return np.ones(len(sizes))
        return sizes.sum() / (np.count_nonzero(sizes) * np.maximum(sizes, 1))

    def scales(self, fit: int) -> list[ScalingParams]:
        """Return each feature's imputation and scaling parameters for this fit."""
        return [
            params.for_flag(self.scale_flags) if name in self.flags else params
            for name, params in zip(self.features, self.standard_scales[fit])
        ]

    def training(self, fits: Sequence[int]) -> DataFrame:
        """Return training rows as (`fit`, `id`, `y`, `x`), replicated and scaled for each fit that uses them."""
        return self._scaled(_replicate_training_rows(self.rows, fits))

    def training_for_passes(
        self, fits: Sequence[int] | None = None, min_splits: int = 1
    ) -> DataFrame:
        """Return the `training` rows with one fit per partition, for iterative learners. Defaults to all trainable fits."""
        fits = self.trainable_fits if fits is None else fits
        replicated_df = _replicate_training_rows(self.rows, fits)
        fit_index = (
            F.array_position(F.lit(list(fits)).cast("array<int>"), F.col("fit")) - 1
        )
        return self._scaled(
            repartition_for_passes(
                replicated_df,
                self.n_training(FINAL_FIT),
                fit_index,
                max(len(fits), 1),
                min_splits,
            )
        )

    def training_in_full_waves(
        self, fits: Sequence[int], min_splits: int = 1
    ) -> DataFrame:
        """Return `training_for_passes` partitioned to keep every core busy throughout a compute-heavy scan."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_splits = choose_splits_per_group(
            n_cores, self.n_training(FINAL_FIT), max(len(fits), 1)
        )
        return self.training_for_passes(fits, max(min_splits, n_splits))

    def held_out(self, fits: Sequence[int]) -> DataFrame:
        """Return each fit's held-out rows as (`fit`, `id`, `y`, `x`), scaled for that fit."""
        return self._scaled(
            self.rows.filter(F.col("fold").isin(*fits)).withColumn("fit", F.col("fold"))
        )

    def _scaled(self, df: DataFrame) -> DataFrame:
        scaling_matrices = np.stack(
            [build_scaling_matrix(self.scales(fit)) for fit in ALL_FITS]
        )
        scale_udf = vectorised_udf(
            lambda fits, x: standardise(x, scaling_matrices[fits]), "array<double>"
        )
        return df.select("fit", "id", "y", scale_udf("fit", "raw").alias("x"))


def _training_folds(fit: int) -> list[int]:
    return [fold for fold in range(N_FOLDS) if fold != fit]


def _fit_scales(df: DataFrame, n_features: int) -> list[list[ScalingParams]]:
    """Compute scaling parameters for all fits, counting each value once and pooling each fit's training folds."""
    exploded_df = df.filter(F.col("fold") != FINAL_FIT).select(
        "fold", F.posexplode("raw").alias("feature", "value")
    )
    values_df = exploded_df.select(
        (F.col("fold") * n_features + F.col("feature")).alias("series"), "value"
    )
    pools = {
        (fit, feature): [fold * n_features + feature for fold in _training_folds(fit)]
        for fit in ALL_FITS
        for feature in range(n_features)
    }
    summaries = summarise_pools(values_df, pools)
    return [
        [
            ScalingParams.standard(summaries[fit, feature])
            for feature in range(n_features)
        ]
        for fit in ALL_FITS
    ]


def _replicate_training_rows(df: DataFrame, fits: Sequence[int]) -> DataFrame:
    replicated_df = df.filter(F.col("fold") != FINAL_FIT).withColumn(
        "fit", F.explode(F.lit(list(fits)).cast("array<int>"))
    )
    return replicated_df.filter(F.col("fit") != F.col("fold"))


def by_fit(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each fit in a batch with its `id`, `x` and `y` arrays. Runs on executors."""
    fits = column_to_vector(batch, "fit")
    columns = (
        column_to_vector(batch, "id"),
        column_to_matrix(batch),
        column_to_vector(batch, "y"),
    )
    for fit in np.unique(fits):
        yield int(fit), *(values[fits == fit] for values in columns)
