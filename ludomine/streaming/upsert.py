"""Streaming upserts into a merge-on-read copy of the catalogue.

Each batch appends to the delta layer, so write volume is proportional to batch size; readers merge the delta into
the base. Both layers are partitioned by a hash bucket of the game id, and a bucket is compacted once its delta is large.

Plain Parquet has no transactions. Duplicate appends are deduplicated on read, and compacted buckets are fully staged
first: if a crash interrupts the partition overwrite, the retried batch repeats it without reading the partial table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import GAMES_TABLE, read_games
from ludomine.sources.versions import (
    BASE,
    DELTA,
    UPDATE_ID,
    VERSION_TYPES,
    changed_at,
    get_current_snapshot,
    get_latest_versions,
)
from ludomine.streaming.feed import (
    run_available_now,
    read_updates,
    load_or_fit_parameters,
)

STAGED_ROWS = "games_staged_rows"
STAGED_BATCH = "games_staged_batch"
BUCKET_ROWS = 250_000
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536
# A bucket is compacted when its ratio of delta rows to base rows exceeds this threshold.
MAX_DELTA_RATIO = 0.25

STORED_TYPES = {**catalogue.COLUMN_TYPES, **VERSION_TYPES}
PARTITION_COLUMNS = ["layer", "bucket"]


@dataclass(frozen=True)
class CatalogueStore:
    """A Parquet-backed catalogue that supports upserts and compaction."""

    output: OutputFolder
    n_buckets: int

    @classmethod
    def open(cls, output: OutputFolder, games: DataFrame) -> CatalogueStore:
        """Open the store, initialising it from `games` on first use."""

        def initialise_store() -> dict:
            n_buckets = min(
                max(math.ceil(games.count() / BUCKET_ROWS), MIN_BUCKETS), MAX_BUCKETS
            )
            initial_df = games.withColumns(
                {UPDATE_ID: F.lit(None), "changed_at": F.lit(None)}
            )
            base_df = cls(output, n_buckets)._in_layer(initial_df, BASE)
            output.store(
                GAMES_TABLE,
                base_df.repartitionById(n_buckets, "bucket"),
                PARTITION_COLUMNS,
            )
            return {"n_buckets": n_buckets}

        return cls(
            output, **load_or_fit_parameters(output, "games_layout", initialise_store)
        )

    def stored(self) -> DataFrame:
        """Read all row versions from the base and delta layers."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in STORED_TYPES.items())
        return self.output.spark.read.schema(schema).parquet(
            self.output.path(GAMES_TABLE)
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch of updates, compacting buckets as needed."""
        delta_df = get_latest_versions(
            self._in_layer(updates.withColumn("changed_at", changed_at()), DELTA)
        )
        if self.output.load_parameters(STAGED_BATCH) != {"batch_id": batch_id}:
            self.output.append(
                GAMES_TABLE, delta_df.repartition("bucket"), PARTITION_COLUMNS
            )
            if not (buckets_to_compact := self._overgrown_buckets()):
                return
            self.output.store(STAGED_ROWS, self._compacted(buckets_to_compact))
            self.output.save_parameters(STAGED_BATCH, {"batch_id": batch_id})
        staged_df = self.output.spark.read.schema(delta_df.schema).parquet(
            self.output.path(STAGED_ROWS)
        )
        self.output.replace_partitions(GAMES_TABLE, staged_df, PARTITION_COLUMNS)

    def _overgrown_buckets(self) -> list[int]:
        """Return the buckets that need compaction, reading only the files' row counts."""
        n_base, n_delta = (
            F.count_if(F.col("layer") == layer) for layer in (BASE, DELTA)
        )
        compaction_flags = (
            self.stored().groupBy("bucket").agg(n_delta > MAX_DELTA_RATIO * n_base)
        )
        return [
            bucket
            for bucket, needs_compaction in compaction_flags.collect()
            if needs_compaction
        ]

    def _compacted(self, buckets: list[int]) -> DataFrame:
        latest_df = get_latest_versions(
            self.stored()
            .filter(F.col("bucket").isin(buckets))
            .repartitionById(self.n_buckets, "bucket")
        )
        # Dynamic overwrite only replaces partitions that receive rows, so keep one game per bucket in the delta.
        is_first = (
            F.row_number().over(
                Window.partitionBy("bucket").orderBy(catalogue.ID_COLUMN)
            )
            == 1
        )
        return latest_df.withColumn("layer", F.when(is_first, DELTA).otherwise(BASE))

    def _in_layer(self, df: DataFrame, layer: str) -> DataFrame:
        partition_exprs = {
            "layer": F.lit(layer),
            "bucket": F.pmod(F.xxhash64(catalogue.ID_COLUMN), F.lit(self.n_buckets)),
        }
        return df.withColumns(partition_exprs).select(
            *(F.col(name).cast(dtype) for name, dtype in STORED_TYPES.items())
        )


def stream_upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into a stored copy of the catalogue, keyed by game id.

    The output directory can be used as the data directory of any job or query. Returns the current snapshot,
    in which `update_id` is null for games that were never updated.
    """
    output = OutputFolder.at(spark, output_dir, "current-games")
    store = CatalogueStore.open(output, read_games(spark, data_dir))
    run_available_now(
        read_updates(spark, data_dir).writeStream.foreachBatch(store.apply),
        output,
        "games",
    )
    return get_current_snapshot(store.stored()).select(
        *catalogue.COLUMN_TYPES, UPDATE_ID
    )
