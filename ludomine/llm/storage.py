"""Helpers for materialising corpus-sized intermediate results and accessing files directly from tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine.runtime import materialise, materialise_with_metrics, new_shared_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving partitions and row order, and delete its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialise(df.select("*"))


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table, with a broadcast hint only if its measured size is within the session's threshold.

    Larger tables use a sort-merge join, where adaptive query execution (AQE) splits skewed partitions. AQE does this
    only when both join inputs are plain shuffles, which is another reason to materialise the table first.
    """
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        materialised, (n_bytes,) = materialise_with_metrics(
            df.select("*"),
            F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*"))))),
        )
    can_broadcast = (
        n_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return materialised.hint("broadcast" if can_broadcast else "merge")


def store(df: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write compressed Parquet, for data that compresses well or benefits from column pruning."""
    spark = df.sparkSession
    path = new_shared_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.select("*").write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark-style path, which is not percent-encoded."""
    uri_match = re.fullmatch(r"(\w+):(//[^/]*)?(/.*)", str(path))
    if not uri_match:
        return FileSystem.from_uri(os.path.abspath(path))
    scheme, authority, uri_path = uri_match.groups(default="//")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}{quote(uri_path)}"
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files of DataFrames built in this context once computed, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
