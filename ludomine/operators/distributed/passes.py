"""Single-scan tree aggregation of a table into a few fixed-size matrices.

Iterative fits use this to update every model of a grid in the same scan. Each partition aggregates
its Arrow batches; the partial aggregates are merged in a tree of Spark stages, so neither a task nor
the driver receives more than `FAN_IN` of them. Merging follows partition order, which makes
floating-point sums deterministic.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 32
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 500_000

Part = TypeVar("Part")


def reduce_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], Iterable[tuple[Hashable, Part]]],
    merge: Callable[[Part, Part], Part] = operator.add,
) -> dict[Hashable, Part]:
    """Apply `aggregate_batch` to each batch and merge the resulting (key, partial aggregate) pairs by key.

    Keys identify models or statistics; neither their number nor an aggregate's size may grow with the table.
    """

    def merge_by_key(pairs: Iterable[tuple[Hashable, Part]]) -> dict:
        merged = {}
        for key, value in pairs:
            merged[key] = merge(merged[key], value) if key in merged else value
        return merged

    def merge_serialised(serialised: pa.Table) -> dict:
        blobs = serialised.sort_by("source")["parts"]
        return merge_by_key(
            pair for blob in blobs for pair in pickle.loads(blob.as_buffer()).items()
        )

    def serialise(source_id: int, partials: dict) -> pa.Table:
        return pa.table(
            {
                "source": [source_id],
                "parts": [pickle.dumps(partials, pickle.HIGHEST_PROTOCOL)],
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = merge_by_key(
            pair
            for batch in batches
            if batch.num_rows
            for pair in aggregate_batch(batch)
        )
        yield from serialise(TaskContext.get().partitionId(), partials).to_batches()

    schema = "source bigint, parts binary"
    partials_df = df.mapInArrow(aggregate_partition, schema)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > FAN_IN:
        n_partials = math.ceil(n_partials / FAN_IN)
        partials_df = (
            partials_df.withColumn("target", F.floor(F.col("source") / FAN_IN))
            .groupBy("target")
            .applyInArrow(
                lambda key, serialised: serialise(
                    key[0].as_py(), merge_serialised(serialised)
                ),
                schema,
            )
        )
    return merge_serialised(partials_df.toArrow())


def choose_splits_per_group(n_cores: int, n_rows: int, n_groups: int) -> int:
    """Return the splits per group that leave no core idle in the last task wave, or 1 if one wave is enough."""
    splits_per_wave = max(n_cores // n_groups, 1)
    min_splits = math.ceil(n_rows / MAX_PARTITION_ROWS)
    return (
        1
        if min_splits <= splits_per_wave
        else splits_per_wave * math.ceil(min_splits / splits_per_wave)
    )


def repartition_for_passes(
    df: DataFrame,
    n_rows: int,
    group_id: Column | int = 0,
    n_groups: int = 1,
    min_splits: int = 1,
) -> DataFrame:
    """Repartition into partitions large enough to justify a task, with row order independent of the input order.

    Groups are numbered from 0 and have up to `n_rows` rows each. No partition contains more than one group.
    """
    # Round down, since slightly more tasks than cores would add a second task wave to every scan.
    cores_per_group = df.sparkSession.sparkContext.defaultParallelism // n_groups
    n_splits = max(
        min_splits,
        min(cores_per_group, math.ceil(n_rows / MIN_PARTITION_ROWS)),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )
    partition_id = (
        F.lit(group_id) * n_splits + F.pmod(F.xxhash64("id"), F.lit(n_splits))
    ).cast("int")
    return df.repartitionById(n_groups * n_splits, partition_id).sortWithinPartitions(
        "id"
    )
