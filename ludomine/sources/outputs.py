"""Output directory management for jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ludomine.errors import SettingError
from ludomine.runtime import run_concurrently, new_shared_path, create_small_table
from ludomine.sources.csv_files import write_csv

# Subdirectory with an empty marker file for each output written by this library.
OWNERSHIP_MARKER = "_ludomine"

# A DataFrame, or a callable that runs its own Spark actions to build one.
Report = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class OutputFolder:
    """A directory with one subdirectory per output. Only outputs written by this library can be overwritten."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, purpose: str) -> OutputFolder:
        """Return the output directory at `path`, defaulting to a new one on the session's shared storage."""
        return cls(
            spark, str(path).rstrip("/") if path else new_shared_path(spark, purpose)
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def claim(self, name: str) -> str:
        """Mark an output as owned by this library and return its path; raise if it exists without a marker."""
        file_system, marker_path = self._locate(f"{OWNERSHIP_MARKER}/{name}")
        if not file_system.exists(marker_path):
            if self._exists(name):
                raise SettingError(
                    f"{self.path(name)} is not an earlier result; choose another output folder."
                )
            file_system.createNewFile(marker_path)
        return self.path(name)

    def write_reports(self, reports: Mapping[str, Report]) -> None:
        """Build the reports and write them as CSV concurrently."""

        def write_report(name: str, report: Report) -> None:
            write_csv(
                report if isinstance(report, DataFrame) else report(),
                self.claim(name),
                "overwrite",
            )

        run_concurrently(
            self.spark, *(partial(write_report, *item) for item in reports.items())
        )

    def write_report_per(self, partition_column: str, name: str, df: DataFrame) -> None:
        """Write a CSV report partitioned into `<partition_column>=<value>` subdirectories."""
        write_csv(df, self.claim(name), "overwrite", partition_by=[partition_column])

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write a DataFrame as Parquet, overwriting any earlier output, and read it back."""
        df.write.parquet(self.claim(name), "overwrite", partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows to a partitioned Parquet table as new files."""
        df.write.parquet(self.claim(name), "append", partition_by)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the Parquet partitions present in `df` (dynamic partition overwrite)."""
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.claim(name), "overwrite", partition_by
        )

    def save_parameters(self, name: str, parameters: dict) -> None:
        """Save a fitted model's parameters as one line of JSON."""
        json_df = create_small_table(
            self.spark, [(json.dumps(parameters),)], "value string"
        )
        json_df.write.mode("overwrite").text(self.claim(name))

    def load_parameters(self, name: str) -> dict | None:
        """Load the parameters written by `save_parameters`, or return None if no write has completed."""
        if not self._exists(f"{name}/_SUCCESS"):
            return None
        return json.loads(self.spark.read.text(self.path(name)).first().value)

    def _exists(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def _locate(self, name: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop FileSystem and Path for `name`; PySpark has no public storage-agnostic file API."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
