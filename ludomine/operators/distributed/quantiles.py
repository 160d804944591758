"""Moments and exact quantiles of many series at once, without sorting or shuffling their values.

Spark's exact `percentile` collects every distinct value of a series in one task. Instead, one scan
builds a histogram per series, with buckets about 3% wide and each bucket's minimum and maximum. This
resolves every target rank that is first or last in its bucket, or in a bucket of equal values. For the
remaining ranks, the next scan splits only their bucket into 1,024 finer ones, and so on: three scans are
enough for tens of millions of distinct values, and five for any table.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.functions.cells import finite_or_null
from ludomine.functions.vectors import assemble

HALF = Fraction(1, 2)
BUCKETS_PER_E_FOLD = 32
FINER_BUCKETS = 1024
MOMENTS = ("avg", "var_pop", "skewness")

SeriesPools = Mapping[Hashable, Sequence[int]]


@dataclass(frozen=True)
class SeriesSummary:
    """Statistics for one series, with population `variance` and `skewness`. They are None if it has no values."""

    n_values: int = 0
    n_missing: int = 0
    mean: float | None = None
    variance: float | None = None
    skewness: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    quantiles: Mapping[Fraction, float] = field(default_factory=dict)

    @property
    def median(self) -> float | None:
        return self.quantiles.get(HALF)

    @property
    def is_constant(self) -> bool:
        return self.minimum == self.maximum

    def after_filling(self) -> SeriesSummary:
        """Return the summary after median imputation, derived from this one without another scan."""
        if not self.n_values or not self.n_missing:
            return self
        observed = (
            self.n_values,
            self.minimum,
            self.maximum,
            self.mean,
            self.variance,
            self.skewness or 0.0,
        )
        imputed = (self.n_missing, self.median, self.median, self.median, 0.0, 0.0)
        buckets = np.rec.fromrecords(
            [observed, imputed], names=("n", "low", "high", *MOMENTS)
        )
        return SeriesSummary(
            self.n_values + self.n_missing,
            0,
            *_pooled_moments(buckets),
            quantiles={HALF: self.median},
        )


def summarise_columns(
    df: DataFrame, column_names: Sequence[str], shares: Iterable[Fraction] = (HALF,)
) -> dict[str, SeriesSummary]:
    """Summarise numeric columns; NaN and infinities count as missing."""
    values_df = df.select(F.posexplode(assemble(column_names)).alias("series", "value"))
    return summarise_pools(
        values_df, {name: [series] for series, name in enumerate(column_names)}, shares
    )


def summarise_pools(
    values_df: DataFrame, pools: SeriesPools, shares: Iterable[Fraction] = (HALF,)
) -> dict[Hashable, SeriesSummary]:
    """Summarise each pool of series from rows of (`series`, `value`).

    A series represents a column, or a column within one fold; series are few and numbered from 0. Pools
    may overlap at no extra cost. For each q in `shares`, the quantile is at position q * (n - 1) of the
    sorted values, with linear interpolation.
    """
    value = F.col("value")
    values_df = values_df.select("series", finite_or_null(value).alias("value"))
    bucket_id = (F.signum(value) * F.ln(1 + F.abs(value)) * BUCKETS_PER_E_FOLD).cast(
        "int"
    )
    buckets = _count_buckets(
        values_df.withColumn("bucket", bucket_id), "series", MOMENTS
    )
    buckets_by_pool = {
        pool: buckets[np.isin(buckets.series, series_ids)]
        for pool, series_ids in pools.items()
    }
    non_null_buckets = {
        pool: pool_buckets[~np.isnan(pool_buckets.low)]
        for pool, pool_buckets in buckets_by_pool.items()
    }
    sizes = {
        pool: int(pool_buckets.n.sum())
        for pool, pool_buckets in non_null_buckets.items()
    }

    positions = {
        (pool, q): q * (size - 1)
        for q in shares
        for pool, size in sizes.items()
        if size
    }
    target_ranks = {
        (pool, round_fn(position))
        for (pool, _), position in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(
        values_df, pools, non_null_buckets, target_ranks
    )
    quantiles = defaultdict(dict)
    for (pool, q), position in positions.items():
        lower = values_by_rank[pool, math.floor(position)]
        upper = values_by_rank[pool, math.ceil(position)]
        fraction = float(position % 1)
        quantiles[pool][q] = (
            lower if lower == upper else lower * (1 - fraction) + upper * fraction
        )

    summaries = {}
    for pool, size in sizes.items():
        moments = _pooled_moments(non_null_buckets[pool]) if size else ()
        summaries[pool] = SeriesSummary(
            size,
            int(buckets_by_pool[pool].n.sum()) - size,
            *moments,
            quantiles=quantiles[pool],
        )
    return summaries


def _count_buckets(
    values_df: DataFrame, key: str, moments: Sequence[str] = ()
) -> np.recarray:
    """Collect `n`, `low`, `high` and the named aggregates per key and bucket, in ascending value order."""
    histogram_df = values_df.groupBy(key, "bucket").agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *(F.call_function(name, "value").alias(name) for name in moments),
    )
    return histogram_df.toArrow().to_pandas().sort_values(["low", key]).to_records()


def _pooled_moments(
    buckets: np.recarray,
) -> tuple[float, float, float | None, float, float]:
    """Combine per-bucket statistics into the overall mean, variance, skewness, minimum and maximum."""
    weights = buckets.n / buckets.n.sum()
    mean = weights @ buckets.avg
    deltas = buckets.avg - mean
    variance = weights @ (buckets.var_pop + deltas**2)
    bucket_third_moments = np.nan_to_num(buckets.skewness) * buckets.var_pop**1.5
    third_moment = weights @ (
        bucket_third_moments + 3 * deltas * buckets.var_pop + deltas**3
    )
    skewness = float(third_moment / variance**1.5) if variance else None
    return (
        float(mean),
        float(variance),
        skewness,
        float(buckets.low.min()),
        float(buckets.high.max()),
    )


def _find_values_at_ranks(
    values_df: DataFrame,
    pools: SeriesPools,
    non_null_buckets: Mapping[Hashable, np.recarray],
    target_ranks: Iterable[tuple[Hashable, int]],
) -> dict[tuple[Hashable, int], float]:
    """Return the value at each target (pool, rank). Ranks are 0-based."""
    values_by_rank = {}
    unresolved_ranks = {
        (pool, rank): (non_null_buckets[pool], rank) for pool, rank in target_ranks
    }
    while True:
        spans = defaultdict(dict)
        for (pool, rank), (buckets, offset) in unresolved_ranks.items():
            bucket_id = buckets.bucket[
                np.searchsorted(buckets.n.cumsum(), offset, side="right")
            ]
            matching_buckets, offset = (
                buckets[buckets.bucket == bucket_id],
                offset - buckets.n[buckets.bucket < bucket_id].sum(),
            )
            low = float(matching_buckets.low.min())
            high = float(matching_buckets.high.max())
            if low == high or offset in (0, matching_buckets.n.sum() - 1):
                values_by_rank[pool, rank] = high if offset else low
            else:
                spans[pool, low, high][pool, rank] = offset
        if not spans:
            return values_by_rank
        refined_buckets = _count_buckets(
            _bucket_values_in_spans(
                values_df, [(pools[pool], *bounds) for pool, *bounds in spans]
            ),
            "span",
        )
        unresolved_ranks = {
            rank_key: (refined_buckets[refined_buckets.span == span], offset)
            for span, ranks in enumerate(spans.values())
            for rank_key, offset in ranks.items()
        }


def _bucket_values_in_spans(
    values_df: DataFrame, spans: Sequence[tuple[Sequence[int], float, float]]
) -> DataFrame:
    """Return the values within each (series ids, low, high) span, with the `span` index and a finer `bucket`."""
    spans_by_series = [
        [] for _ in range(1 + max(max(series_ids) for series_ids, _, _ in spans))
    ]
    for span, (series_ids, low, high) in enumerate(spans):
        for series in series_ids:
            spans_by_series[series].append({"span": span, "low": low, "high": high})
    span_lookup = F.from_json(
        F.lit(json.dumps(spans_by_series)),
        "array<array<struct<span: int, low: double, high: double>>>",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    in_range_df = values_df.select(value, F.inline(F.get(span_lookup, "series"))).where(
        value.between(low, high)
    )
    return in_range_df.withColumn(
        "bucket", ((value - low) / (high - low) * FINER_BUCKETS).cast("int")
    )
