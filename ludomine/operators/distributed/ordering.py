"""Row numbers and running totals within groups that are too large for one task.

A plain window processes a whole group in one task. Here the sort order is split into consecutive
slices; each slice is summed by its own window and then offset by the totals of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine.functions.draws import SEED, draw
from ludomine.runtime import materialise, get_shuffle_partitions

SLICES_PER_PARTITION = 4

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total as `<name>` and its group total as `<name>_total`.

    The sort order must have no ties within a group, and group keys must not be null.
    """
    # Range bounds are resampled on each evaluation, so materialise the slices before reading them twice.
    sliced_df = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    return _compute_running_totals(sliced_df, order_by, measures, group_by)


def with_position(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as `position` and the group size as `position_total`."""
    return with_running_totals(df, order_by, {"position": F.lit(1)}, group_by)


def with_rank(
    df: DataFrame, order_by: SortOrder, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based rank in the given order as `place`."""
    return with_position(df, order_by, group_by).select(
        *df.columns, F.col("position").cast("int").alias("place")
    )


def with_shuffled_position(
    df: DataFrame,
    id_column: str,
    group_by: Sequence[str] = (),
    seed: int | Column = SEED,
) -> DataFrame:
    """Add `position` and `position_total` for a reproducible random ordering of each group."""
    # Draws are uniform, so their leading hex digits split any table evenly without sampling it.
    n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sliced_df = df.withColumn("_draw", draw(F.col(id_column), seed))
    sliced_df = sliced_df.withColumn(
        "_slice", F.substring("_draw", 1, math.ceil(math.log(n_slices, 16)))
    )
    return _compute_running_totals(
        sliced_df, ["_draw", id_column], {"position": F.lit(1)}, group_by
    ).drop("_draw")


def take_top_n(
    df: DataFrame, order_by: SortOrder, n: int, place: str = "place"
) -> DataFrame:
    """Return the top `n` rows, ranked from 1; each partition emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(place, F.row_number().over(Window.orderBy(*order_by)))
    )


def _compute_running_totals(
    sliced_df: DataFrame,
    order_by: SortOrder,
    measures: Mapping[str, Column],
    group_by: Sequence[str],
) -> DataFrame:
    slice_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *slice_keys,
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"_before_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        sliced_df.join(offsets_df, slice_keys)
        .withColumns(totals)
        .drop("_slice", *(f"_before_{name}" for name in measures))
    )
