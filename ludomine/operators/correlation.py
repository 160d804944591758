"""Pearson correlation of every pair of columns, using pairwise-complete observations.

Forty columns give about 800 pairs, too many for one aggregate each. A batch's moments for all pairs
come from four matrix products instead, and batches are merged with the pairwise update of Chan,
Golub and LeVeque, which is numerically stable for large values with a small variance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ludomine.functions.vectors import assemble
from ludomine.operators.distributed.batches import column_to_matrix
from ludomine.operators.distributed.passes import reduce_batches
from ludomine.runtime import create_small_table

# A centred sum of squares below this fraction of the uncentred one indicates catastrophic cancellation.
CANCELLATION_LIMIT = 1e-5


@dataclass(frozen=True)
class Correlations:
    """Square matrices over `names`: pairwise-complete counts, and coefficients with NaN where undefined."""

    spark: SparkSession
    names: Sequence[str]
    n_pairs: np.ndarray
    coefficients: np.ndarray

    def table(self) -> DataFrame:
        """Return one row per ordered pair of columns."""
        rows = [
            (
                self.names[a],
                self.names[b],
                int(self.n_pairs[a, b]),
                None if np.isnan(value) else value,
            )
            for (a, b), value in np.ndenumerate(self.coefficients)
        ]
        return create_small_table(
            self.spark,
            rows,
            "variable_a string, variable_b string, n_pairs bigint, correlation double",
        )

    def strong_pairs(self, threshold: float) -> DataFrame:
        """Return pairs with absolute correlation above the threshold, strongest first, each once in column order."""
        abs_correlations = np.abs(self.coefficients)
        pairs = sorted(
            zip(*np.nonzero(np.triu(abs_correlations > threshold, 1))),
            key=lambda pair: -abs_correlations[pair],
        )
        return create_small_table(
            self.spark,
            [
                (
                    self.names[a],
                    self.names[b],
                    self.coefficients[a, b],
                    abs_correlations[a, b],
                )
                for a, b in pairs
            ],
            "variable_a string, variable_b string, correlation double, abs_correlation double",
        )

    def redundancy(self, threshold: float) -> DataFrame:
        """Flag a column as redundant if its absolute correlation with an earlier kept column exceeds the threshold."""
        is_kept = np.zeros(len(self.names), dtype=bool)
        rows = []
        for index, name in enumerate(self.names):
            correlated_indices = np.flatnonzero(
                is_kept & (np.abs(self.coefficients[index]) > threshold)
            )
            if len(correlated_indices):
                rows.append(
                    (
                        name,
                        False,
                        self.names[correlated_indices[0]],
                        self.coefficients[index, correlated_indices[0]],
                    )
                )
            else:
                is_kept[index] = True
                rows.append((name, True, None, None))
        return create_small_table(
            self.spark,
            rows,
            "variable_name string, is_kept boolean, redundant_with string, correlation double",
        )


def correlate(df: DataFrame, column_names: Sequence[str]) -> Correlations:
    """Correlate the columns in one scan; a pair is undefined if either column is constant on their complete rows."""
    merged = reduce_batches(
        df.select(assemble(column_names).alias("x")),
        _compute_pairwise_moments,
        _merge_moments,
    )
    count, _, m2, comoment = merged.get(
        "moments", np.zeros((4, len(column_names), len(column_names)))
    )
    scale = np.sqrt(m2) * np.sqrt(m2.T)
    coefficients = np.divide(
        comoment + comoment.T,
        2 * scale,
        out=np.full_like(scale, np.nan),
        where=scale > 0,
    )
    np.fill_diagonal(coefficients, np.sign(coefficients.diagonal()))
    return Correlations(
        df.sparkSession, column_names, count, np.clip(coefficients, -1, 1)
    )


def _compute_pairwise_moments(batch: pa.RecordBatch) -> list[tuple[str, np.ndarray]]:
    """Compute a batch's moment matrices; entry [a, b] describes column a on rows where both a and b are finite."""
    values = column_to_matrix(batch)
    is_finite = np.isfinite(values)
    mask = is_finite.astype(float)
    # Shifting by one of a column's own values leaves a constant column exactly 0.
    shift = np.where(
        is_finite.any(axis=0),
        values[is_finite.argmax(axis=0), np.arange(values.shape[1])],
        0.0,
    )
    shifted = np.where(is_finite, values - shift, 0.0)

    count = mask.T @ mask
    sums = shifted.T @ mask
    sum_squares = (shifted * shifted).T @ mask
    shifted_mean = sums / np.maximum(count, 1)
    mean = shift[:, None] + shifted_mean
    m2 = sum_squares - sums * shifted_mean
    comoment = shifted.T @ shifted - sums * shifted_mean.T

    for a, b in zip(*np.nonzero(m2 < CANCELLATION_LIMIT * sum_squares)):
        pair = values[:, [a, b]][is_finite[:, a] & is_finite[:, b]]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        products = (pair - pair_mean).T @ (pair - pair_mean)
        mean[a, b], m2[a, b] = pair_mean[0], products[0, 0]
        comoment[a, b] = comoment[b, a] = products[0, 1]
    return [("moments", np.stack([count, mean, m2, comoment]))]


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    count, _, m2, comoment = left + right
    delta = right[1] - left[1]
    right_fraction = right[0] / np.maximum(count, 1)
    weight = left[0] * right_fraction
    return np.stack(
        [
            count,
            left[1] + delta * right_fraction,
            m2 + weight * delta * delta,
            comoment + weight * delta * delta.T,
        ]
    )
