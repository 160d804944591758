"""Helpers for reading the update feed and running streaming queries on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ludomine import catalogue
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import table_path
from ludomine.sources.versions import UPDATE_ID

UPDATE_TYPES = {
    UPDATE_ID: "bigint",
    "sent_at": "timestamp",
    "received_at": "timestamp",
    **catalogue.COLUMN_TYPES,
}
# By default, Spark skips files more than a week older than the newest file it has seen.
SOURCE_OPTIONS = {"maxFilesPerTrigger": 1000, "maxFileAge": "36500d"}


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `game_updates` table from a data directory as a stream."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in UPDATE_TYPES.items())
    # The file source rejects a single-file path, but a glob can match either a file or a directory.
    glob_pattern = table_path(data_dir, "{game_updates}")
    return (
        spark.readStream.schema(schema).options(**SOURCE_OPTIONS).parquet(glob_pattern)
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by update id. Redeliveries can be arbitrarily late, so there is no watermark and all ids stay in state."""
    return updates.dropDuplicates([UPDATE_ID])


def load_or_fit_parameters(
    output: OutputFolder, name: str, fit: Callable[[], dict]
) -> dict:
    """Load a stream's parameters, fitting and saving them first if this is its first run."""
    if output.load_parameters(name) is None:
        output.save_parameters(name, fit())
    return output.load_parameters(name)


def run_available_now(
    writer: DataStreamWriter, output: OutputFolder, name: str
) -> None:
    """Run the named streaming query from its checkpoint until all available data is processed."""
    writer = writer.option("checkpointLocation", output.claim(f"{name}_checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_table(stream_df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", output.claim(name)),
        output,
        name,
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path(name))
