"""Apply a NumPy kernel to groups of rows, salting skewed groups into chunks of bounded size.

Kernels return per-row aggregates, such as the k nearest neighbours or a sum, never the pairs they compare.
Inputs are read twice, once to compute group sizes, so they should be cheap to recompute or materialised.
Rows are assigned to chunks by a hash of their `id`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludomine.runtime import (
    broadcast_if_small,
    materialise_with_metrics,
    get_shuffle_partitions,
)

PIECE_ROWS = 4096
TASKS_PER_CORE = 2
# A task sorts all of its groups before processing the first, so going far above this row count would spill to disk.
ROWS_PER_TASK = 250_000

Batches = Iterable[pa.RecordBatch]


def get_max_tasks(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-heavy kernels."""
    return max(
        get_shuffle_partitions(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return `get_max_tasks`, increased if necessary to sort `n_rows` wide rows in memory."""
    return max(get_max_tasks(spark), math.ceil(n_rows / ROWS_PER_TASK))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Batches],
    schema: str,
    n_groups: float = math.inf,
    part: Column | int = 0,
    n_rows: int = 0,
) -> DataFrame:
    """Apply `kernel` to each group, or each numbered `part` of one. The caller must ensure their size is bounded.

    Kernels cost far more than their input size suggests, so the task count is set explicitly rather than
    by adaptive query execution. The first key must be numeric, such as a fold index: groups and parts are
    assigned to tasks round-robin, since hash partitioning would put several slow ones in the same task.
    If `n_rows` is given, the task count scales with it.
    """
    spark = df.sparkSession
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    n_tasks = min(choose_task_count(spark, n_rows), max(n_groups, 1))
    task_offset = F.hash(F.floor(F.col(keys[0]) / n_tasks), *keys[1:])
    task_id = F.pmod(
        task_offset.cast("bigint") + F.col(keys[0]) + part, F.lit(n_tasks)
    ).cast("int")

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in kernel(group)], arrow_schema
        )

    partitioned_df = df.withColumns(
        {"_task": task_id, "_part": F.lit(part)}
    ).repartitionById(n_tasks, "_task")
    return partitioned_df.groupBy("_task", *keys, "_part").applyInArrow(
        apply_kernel, spark_schema
    )


def map_chunks(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Batches],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to chunks of about `PIECE_ROWS` rows with the same keys."""
    return map_tiles(df.limit(0), df, keys, lambda _, chunk: kernel(chunk), schema)


def map_tiles(
    probes_df: DataFrame,
    members_df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Batches],
    schema: str,
    probe_chunk_size: int | None = None,
    member_chunk_size: int | None = None,
) -> DataFrame:
    """Apply `kernel(probes, members)` per tile, covering each probe-member pair with matching keys exactly once.

    For each key, both sides are split into chunks, and a tile pairs one chunk from each side. The kernel
    always receives members but may receive no probes.
    """
    is_probe = F.col("_is_probe")
    combined_df = probes_df.withColumn("_is_probe", F.lit(True)).unionByName(
        members_df.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    sizes_df = combined_df.groupBy(*keys).agg(
        _chunk_count(F.count_if(is_probe), probe_chunk_size or PIECE_ROWS).alias(
            "_probe_pieces"
        ),
        _chunk_count(F.count_if(~is_probe), member_chunk_size or PIECE_ROWS).alias(
            "_member_pieces"
        ),
        F.count_if(is_probe).alias("_n_probes"),
        F.count_if(~is_probe).alias("_n_members"),
    )
    tiles_per_key = F.col("_probe_pieces") * F.col("_member_pieces")
    rows_per_key = F.col("_n_probes") * F.col("_member_pieces") + F.col(
        "_n_members"
    ) * F.col("_probe_pieces")
    totals = (
        F.zeroifnull(F.sum(count_col)) for count_col in (tiles_per_key, rows_per_key)
    )
    sizes_df, (n_hot_keys, n_tiles, n_rows) = materialise_with_metrics(
        sizes_df, F.count_if(tiles_per_key > 1), *totals
    )
    sizes_df = sizes_df.drop("_n_probes", "_n_members")
    tile_id = 0
    if n_hot_keys:
        combined_df = (
            combined_df.join(
                broadcast_if_small(sizes_df.where(tiles_per_key > 1), n_hot_keys),
                list(keys),
                "left",
            )
            .fillna(1, ["_probe_pieces", "_member_pieces"])
            .withColumn(
                "_probe_piece", _assign_or_replicate_chunks(is_probe, "_probe_pieces")
            )
            .withColumn(
                "_member_piece",
                _assign_or_replicate_chunks(~is_probe, "_member_pieces"),
            )
        )
        tile_id = F.col("_probe_piece") * F.col("_member_pieces") + F.col(
            "_member_piece"
        )

    def apply_kernel(tile: pa.Table) -> Batches:
        tile_members = tile.filter(pc.invert(tile["_is_probe"]))
        return (
            kernel(tile.filter(tile["_is_probe"]), tile_members)
            if tile_members.num_rows
            else ()
        )

    return map_groups(combined_df, keys, apply_kernel, schema, n_tiles, tile_id, n_rows)


def _chunk_count(n_rows: Column, chunk_size: int) -> Column:
    return F.greatest(F.ceil(n_rows / chunk_size), F.lit(1))


def _hash_chunk_id(n_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(n_chunks_col))


def _assign_or_replicate_chunks(is_salted_side: Column, n_chunks_col: str) -> Column:
    all_chunk_ids = F.sequence(F.lit(0), F.col(n_chunks_col) - 1)
    return F.explode(
        F.when(is_salted_side, F.array(_hash_chunk_id(n_chunks_col))).otherwise(
            all_chunk_ids
        )
    )
