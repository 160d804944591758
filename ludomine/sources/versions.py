"""Merge-on-read for a catalogue stored as a base layer and a delta layer of updated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine import catalogue

UPDATE_ID = "update_id"
BASE, DELTA = "base", "delta"
# Each row records its source update, so an older update cannot overwrite it. The last two are partition columns.
VERSION_TYPES = {
    UPDATE_ID: "bigint",
    "changed_at": "timestamp",
    "layer": "string",
    "bucket": "int",
}


def changed_at() -> Column:
    """Return an update's event time: `sent_at`, falling back to `received_at`."""
    return F.coalesce("sent_at", "received_at").cast("timestamp")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per game. Spark also applies the limit before the shuffle, reducing skew from hot keys."""
    latest_first = Window.partitionBy("bucket", catalogue.ID_COLUMN).orderBy(
        F.desc("changed_at"), F.desc(UPDATE_ID)
    )
    return (
        versions.withColumn("age", F.row_number().over(latest_first))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def get_current_snapshot(versions: DataFrame) -> DataFrame:
    """Merge the layers into one row per game. Base ids are unique, so only games in the delta need deduplicating."""
    base, delta = (versions.filter(F.col("layer") == layer) for layer in (BASE, DELTA))
    unchanged, updated = (
        base.join(delta.select(catalogue.ID_COLUMN), catalogue.ID_COLUMN, how)
        for how in ("anti", "semi")
    )
    return unchanged.unionByName(get_latest_versions(updated.unionByName(delta)))
