"""Equal-frequency binning using exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.functions.cells import finite_or_null
from ludomine.functions.names import column
from ludomine.operators.distributed.quantiles import SeriesSummary, summarise_columns
from ludomine.runtime import create_small_table

Edges = Mapping[str, Sequence[float]]


def compute_quantile_edges(
    df: DataFrame, col_names: Sequence[str], n_bins: int
) -> Edges:
    """Compute bin edges per column, skipping columns with too many tied values to bin.

    If ties produce duplicate edges, the column is rebinned using the number of bins left after
    deduplication. Quantiles for all smaller bin counts are computed in the same scans.
    """
    probabilities = {
        Fraction(step, count)
        for count in range(2, n_bins + 1)
        for step in range(1, count)
    }
    edges_by_col = {}
    for name, summary in summarise_columns(df, col_names, probabilities).items():
        if summary.n_values:
            edges = _edges_from_summary(
                summary, len(set(_edges_from_summary(summary, n_bins))) - 1
            )
            if len(set(edges)) == len(edges) > 2:
                edges_by_col[name] = edges
    return edges_by_col


def _edges_from_summary(summary: SeriesSummary, n_bins: int) -> list[float]:
    inner_edges = [
        summary.quantiles[Fraction(step, n_bins)] for step in range(1, n_bins)
    ]
    return [summary.minimum, *inner_edges, summary.maximum]


def bin_label(col_name: str, edges: Sequence[float]) -> Column:
    """Return the bin label ('Q1', 'Q2', ...), or null for a missing value. Bins include their upper edge."""
    value = finite_or_null(column(col_name).cast("double"))
    label = F.when(value.isNull(), None)
    for bin_no, upper_edge in enumerate(edges[1:-1], start=1):
        label = label.when(value <= upper_edge, f"Q{bin_no}")
    return label.otherwise(f"Q{len(edges) - 1}")


def count_rows_per_bin(df: DataFrame, edges_by_col: Edges, count_col: str) -> DataFrame:
    """Return the edges and row count of every bin in each binned column, including empty bins."""
    bins_df = create_small_table(
        df.sparkSession,
        [
            (index, name, f"Q{bin_no}", lower, upper)
            for index, name in enumerate(edges_by_col)
            for bin_no, (lower, upper) in enumerate(
                pairwise(edges_by_col[name]), start=1
            )
        ],
        "index int, variable_name string, bin_label string, lower_edge double, upper_edge double",
    )
    labels = F.array(
        *(bin_label(name, edges) for name, edges in edges_by_col.items())
    ).cast("array<string>")
    counts_df = (
        df.select(F.posexplode(labels).alias("index", "bin_label"))
        .groupBy("index", "bin_label")
        .count()
    )
    return bins_df.join(counts_df, ["index", "bin_label"], "left").select(
        "variable_name",
        "bin_label",
        "lower_edge",
        "upper_edge",
        F.zeroifnull("count").alias(count_col),
    )
