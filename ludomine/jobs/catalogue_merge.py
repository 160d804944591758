"""Merge the catalogue, its updates, CSV exports and manually entered sheets into one catalogue for downstream jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.cells import finite_or_null, nullify_missing_markers
from ludomine.functions.vectors import name_at
from ludomine.plans.ingest import parse_and_validate_records, cast_catalogue_columns
from ludomine.runtime import run_concurrently
from ludomine.sources.csv_records import ACCEPTED
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import GAMES_TABLE, read_games, read_table
from ludomine.sources.versions import UPDATE_ID, changed_at

# In order of precedence.
SOURCES = ("update", "catalogue", "csv", "sheet")
MISSING_ID_REASON = "no_game_id"


def catalogue_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per game, taken entirely from its highest-precedence source, and quarantine invalid rows.

    Within a source, the latest version is kept. `n_versions` counts a game's rows across all `SOURCES`, counting
    redelivered updates once. The output folder can be used as the `data_dir` of other jobs.
    """
    records = parse_and_validate_records(read_table(spark, data_dir, "game_csv"))
    sheets = read_table(spark, data_dir, "game_sheets")
    sheets = cast_catalogue_columns(
        sheets.withColumns(
            {
                name: nullify_missing_markers(F.col(name))
                for name in catalogue.COLUMN_TYPES
            }
        )
    )
    source_dfs = [
        _to_versioned_records(
            read_table(spark, data_dir, "game_updates"),
            F.unix_micros(changed_at()),
            F.col(UPDATE_ID),
        ),
        _to_versioned_records(read_games(spark, data_dir), F.lit(0), F.lit(0)),
        _to_versioned_records(records, F.col("file_id"), F.col("record_no")),
        _to_versioned_records(sheets, F.lit(0), F.col("row_id")),
    ]
    versions = reduce(
        DataFrame.union,
        (df.withColumn("source", F.lit(i)) for i, df in enumerate(source_dfs)),
    )

    # The top-1 window and the count both reduce rows map-side, which limits skew from games with many versions.
    precedence_window = Window.partitionBy(catalogue.ID_COLUMN).orderBy(
        "source", F.desc("major"), F.desc("minor")
    )
    deduplicated = versions.withColumn(
        "place", F.row_number().over(precedence_window)
    ).filter("place = 1")
    counts = versions.groupBy(catalogue.ID_COLUMN).agg(
        F.count_distinct("source", "major", "minor").alias("n_versions")
    )
    source_name = name_at(SOURCES, F.col("source")).alias("source_name")
    merged = deduplicated.join(counts, catalogue.ID_COLUMN).select(
        *catalogue.COLUMN_TYPES, source_name, "n_versions"
    )

    output = OutputFolder.at(spark, output_dir, "merged-catalogue")
    games, _ = run_concurrently(
        spark,
        lambda: output.store(GAMES_TABLE, merged),
        lambda: output.store("set_aside", _build_rejected_records(records, sheets)),
    )
    return games


def _to_versioned_records(df: DataFrame, major: Column, minor: Column) -> DataFrame:
    """Cast to the merged schema, drop null ids, and add the per-source version key (`major`, `minor`)."""
    numeric_casts = {
        name: finite_or_null(F.col(name).cast("double"))
        for name in catalogue.NUMERIC_COLUMNS
    }
    df = df.withColumns(
        {**numeric_casts, "major": major.cast("bigint"), "minor": minor.cast("bigint")}
    )
    return df.select(*catalogue.COLUMN_TYPES, "major", "minor").filter(
        F.isnotnull(catalogue.ID_COLUMN)
    )


def _build_rejected_records(records: DataFrame, sheets: DataFrame) -> DataFrame:
    reason = F.when(F.col("verdict") == ACCEPTED, MISSING_ID_REASON).otherwise(
        F.col("verdict")
    )
    records = records.filter(F.isnull(catalogue.ID_COLUMN)).select(
        F.lit("csv"), "file_id", "record_no", reason, "record_text"
    )
    sheet_rejects = sheets.filter(F.isnull(catalogue.ID_COLUMN))
    sheet_rejects = sheet_rejects.select(
        F.lit("sheet"), F.lit(None), "row_id", F.lit(MISSING_ID_REASON), F.lit(None)
    )
    return records.union(sheet_rejects).toDF(
        "source_name", "file_id", "position", "reason", "record_text"
    )
