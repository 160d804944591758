"""Median imputation and standardisation, fitted on one dataset and applicable to any other."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomine.functions.vectors import constant
from ludomine.operators.distributed.quantiles import SeriesSummary


@dataclass(frozen=True)
class ScalingParams:
    """Imputation and scaling parameters for one feature: `(coalesce(value, fill) - centre) / spread`."""

    fill: float
    centre: float
    spread: float

    @classmethod
    def standard(cls, summary: SeriesSummary) -> ScalingParams:
        """Return parameters that give mean 0 and population variance 1 after median imputation.

        A feature with no observed values gets an infinite spread, so all later values scale to 0.
        """
        if not summary.n_values:
            return cls(0.0, 0.0, math.inf)
        if summary.is_constant:
            return cls(summary.minimum, summary.minimum, 1.0)
        imputed_stats = summary.after_filling()
        return cls(
            summary.median, imputed_stats.mean, math.sqrt(imputed_stats.variance) or 1.0
        )

    def for_flag(self, is_scaled: bool) -> ScalingParams:
        """Return parameters for a binary feature, which is never centred and is scaled only if `is_scaled`."""
        return replace(self, centre=0.0, spread=self.spread if is_scaled else 1.0)

    def filled(self, value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(self.fill))

    def scaled(self, value: Column) -> Column:
        return (self.filled(value) - self.centre) / self.spread


def build_scaling_matrix(scaling_params: Sequence[ScalingParams]) -> np.ndarray:
    """Return a matrix with rows fill, centre and spread, and one column per feature."""
    return np.array([astuple(params) for params in scaling_params]).reshape(-1, 3).T


def scale_by_index(
    value: Column, index: Column, scaling_params: Sequence[ScalingParams]
) -> Column:
    """Impute and scale a long-format value column using the parameters at `index`."""
    fill, centre, spread = (
        constant(row)[index] for row in build_scaling_matrix(scaling_params)
    )
    return (F.coalesce(value, fill) - centre) / spread


def standardise(points: np.ndarray, scaling_matrix: np.ndarray) -> np.ndarray:
    """Impute and scale points within a task, using a shared or per-point matrix from `build_scaling_matrix`."""
    fill, centre, spread = np.moveaxis(scaling_matrix, -2, 0)
    return (np.where(np.isnan(points), fill, points) - centre) / spread
