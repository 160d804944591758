"""Utilities for Spark sessions, checkpointing to shared storage, and concurrent actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludomine.errors import SettingError

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three reduce query planning time, which adds up over wide tables and iterative fits.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}
# Streaming deduplication keeps every update id in state, so use RocksDB to keep large state off the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)
BROADCAST_ROW_LIMIT = 200_000
MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: Mapping[str, str] = CLUSTER_SETTINGS) -> SparkSession:
    """Start a session with the recommended settings; master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName("ludomine")
        .config(map={**SESSION_SETTINGS, **settings})
        .getOrCreate()
    )


def build_local_session(memory: str = "8g", cores: int | None = None) -> SparkSession:
    """Start a local-mode session, using all available cores by default."""
    cores = cores or os.cpu_count()
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Forest models send gigabytes to their Python workers, enough for loopback TCP to drop packets.
            "spark.python.unix.domain.socket.enabled": "true",
        }
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session, which has no other machines, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise SettingError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ludomine-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path on shared storage."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = table.sparkSession
    get_shared_dir(spark)
    checkpointed_df = table.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the number of digits
    # would double on every iteration until planning stalls, so drop the estimate once it exceeds the 64-bit range.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def materialise_and_clean_shuffle(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = materialise(table)
    table.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialise_with_metrics(
    table: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and collect numeric aggregates as observed metrics, avoiding extra jobs."""
    observed_df = table.observe(
        "figures", *(aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates))
    )
    checkpointed_df = materialise(observed_df)
    # An `Observation` would wait for a listener event, which a busy application may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("figures")
    return checkpointed_df, [metrics.get(i) for i in range(len(aggregates))]


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, such as an iterative fit."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def broadcast_if_small(table: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within `BROADCAST_ROW_LIMIT`.

    Otherwise hint a sort-merge join, whose skewed partitions adaptive query execution can split.
    """
    return F.broadcast(table) if n_rows <= BROADCAST_ROW_LIMIT else table.hint("merge")


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Checkpoint and count a lookup table (one row per key), marking it for broadcast only if it is small."""
    checkpointed_df, (n_rows,) = materialise_with_metrics(table, F.count("*"))
    return broadcast_if_small(checkpointed_df, n_rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if there are fewer partitions, so heavy per-row work uses all cores."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(parallelism, *keys)
        if table.rdd.getNumPartitions() < parallelism
        else table
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side rows, so that it is written as one file."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *calls: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]
