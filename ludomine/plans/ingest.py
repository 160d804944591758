"""Ingestion of CSV exports and manually entered sheets into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.cells import (
    nullify_missing_markers,
    to_flag,
    to_identifier,
    to_number,
)
from ludomine.functions.names import column
from ludomine.functions.vectors import name_at
from ludomine.runtime import run_concurrently, materialise, create_small_table
from ludomine.sources import csv_records
from ludomine.sources.csv_files import read_csv
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import GAMES_TABLE, read_games, read_table


def cast_catalogue_columns(df: DataFrame) -> DataFrame:
    """Cast the catalogue's ID and numeric columns from strings; unparsable values become null."""
    numeric_casts = {name: to_number(F.col(name)) for name in catalogue.NUMERIC_COLUMNS}
    return df.withColumns(
        {
            **numeric_casts,
            catalogue.ID_COLUMN: to_identifier(F.col(catalogue.ID_COLUMN)),
        }
    )


def parse_and_validate_records(records: DataFrame, separators: str = "") -> DataFrame:
    """Parse CSV data records once and materialise each with its `verdict` and either typed values or raw text."""
    header_aliases = {name: (name,) for name in catalogue.COLUMN_TYPES} | {
        catalogue.RATING: catalogue.RATING_HEADERS
    }
    return materialise(
        cast_catalogue_columns(
            csv_records.with_cells(records, header_aliases, separators)
        )
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports with differing headers into one typed table and quarantine rejected records."""
    validated = parse_and_validate_records(
        read_table(spark, data_dir, "game_csv")
    ).withColumnRenamed("verdict", "reason")
    is_accepted = F.col("reason") == csv_records.ACCEPTED
    output = OutputFolder.at(spark, output_dir, "csv-ingest")
    games, _ = run_concurrently(
        spark,
        lambda: output.store(
            GAMES_TABLE, validated.filter(is_accepted).drop("reason", "record_text")
        ),
        lambda: output.store(
            "rejected_records",
            validated.filter(~is_accepted).drop(*catalogue.COLUMN_TYPES),
        ),
    )
    return games


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed CSV records with their file, position and rejection reason so they can be corrected."""
    return csv_records.rejected_records(read_table(spark, data_dir, "game_csv"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export; a single nonconforming value in a file changes the inferred type."""
    return csv_records.column_types(read_table(spark, data_dir, "game_csv"))


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV export for label and regression target columns, and count its valid records."""
    records = read_table(spark, data_dir, "game_csv")

    def count_columns_with_prefix(prefix: str) -> Column:
        return F.size(
            F.filter("folded_names", lambda name: name.rlike(rf"\A{prefix}[_:]"))
        )

    header_summary = csv_records.headers(records).select(
        "file_id",
        F.size("names").alias("n_columns"),
        count_columns_with_prefix("cat").alias("n_cat_columns"),
        count_columns_with_prefix("rank").alias("n_rank_columns"),
        F.get("names", csv_records.position_of(catalogue.RATING_HEADERS)).alias(
            "rating_column"
        ),
        F.get("names", csv_records.position_of(catalogue.REGRESSION_TARGETS)).alias(
            "regression_target"
        ),
    )
    status = F.when(F.isnull("rating_column"), "no_rating").when(
        F.isnull("regression_target"), "no_target"
    )
    return (
        csv_records.record_counts(records)
        .join(header_summary, "file_id", "left")
        .fillna(0, ["n_columns", "n_cat_columns", "n_rank_columns"])
        .select(
            *header_summary.columns,
            "n_accepted",
            "n_rejected",
            "n_skipped",
            status.otherwise("ok").alias("status"),
        )
    )


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV and read it back as a downstream job would."""
    games = read_games(spark, data_dir)
    output = OutputFolder.at(spark, output_dir, "csv-export")
    output.write_reports({"games": games})
    return read_csv(spark, output.path("games"), games.schema)


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered values as numbers and count the missing and unparsable values in each row."""
    sheets = read_table(spark, data_dir, "game_sheets")
    columns = catalogue.NUMERIC_COLUMNS
    n_missing = F.size(
        F.filter(F.array(*columns), lambda cell: nullify_missing_markers(cell).isNull())
    )
    parsed = sheets.select(
        "row_id",
        *(to_number(F.col(name)).alias(name) for name in columns),
        n_missing.alias("n_missing"),
    )
    n_parsed = F.size(F.array_compact(F.array(*columns)))
    return parsed.withColumn(
        "n_unparsable", len(columns) - F.col("n_missing") - n_parsed
    )


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce manually entered flags to 1 for numeric values of at least 1, and to 0 otherwise."""
    sheets = read_table(spark, data_dir, "game_sheets")
    return sheets.select(
        "row_id",
        *(
            to_flag(to_number(F.col(name))).alias(name)
            for name in catalogue.FLAG_COLUMNS
        ),
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from its name and values whether each sheet column is a feature, a target or excluded."""
    sheets = read_table(spark, data_dir, "game_sheets").drop("row_id")
    cells = sheets.select(
        F.posexplode(F.array(*map(column, sheets.columns))).alias("index", "cell")
    )
    column_stats = (
        cells.filter(nullify_missing_markers(F.col("cell")).isNotNull())
        .select("index", to_number(F.col("cell")).alias("number"))
        .groupBy("index")
        .agg(
            name_at(sheets.columns, F.col("index")).alias("column_name"),
            F.count("*").alias("n_values"),
            F.count_if(F.isnull("number")).alias("n_unparsable"),
            F.bool_and(F.col("number").isin(0, 1)).alias("all_zero_or_one"),
        )
    )
    name = F.col("column_name")
    has_text = F.col("n_unparsable") > 0
    role = (
        F.when(name.isin(catalogue.ID_COLUMN, *catalogue.TEXT_COLUMNS), "excluded")
        .when(name.startswith(catalogue.RANK_PREFIX), "rank")
        .when(name.isin(catalogue.RATING, *catalogue.REGRESSION_TARGETS), "target")
        .when(has_text & ~name.startswith(catalogue.CATEGORY_PREFIX), "text")
        .when(has_text | F.col("all_zero_or_one"), "binary")
        .otherwise("numeric")
    )
    return (
        create_small_table(
            spark, [(header,) for header in sheets.columns], "column_name string"
        )
        .join(column_stats, "column_name", "left")
        .fillna(0, ["n_values", "n_unparsable"])
        .select("column_name", "n_values", "n_unparsable", role.alias("column_role"))
        .withColumn("is_feature", F.col("column_role").isin("binary", "numeric"))
    )
