"""Load CSV files with differing headers into one typed catalogue and report each record's validation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.plans.ingest import parse_and_validate_records
from ludomine.runtime import run_concurrently
from ludomine.sources.csv_lines import read_csv_records
from ludomine.sources.csv_records import ACCEPTED, BROKEN_QUOTING, NO_HEADER
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.tables import GAMES_TABLE, list_input_files

VERDICT_NAMES = {NO_HEADER: "no_header", BROKEN_QUOTING: "bad_quoting"}
# Ignored when matching headers, so 'YearPublished' and 'Cat:Story' map to year_published and cat_story.
HEADER_SEPARATORS = "_:"


def run(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted records as a catalogue, along with the rejected records and per-file record counts.

    Returns one row per data record: its `file`, first `line_no`, `verdict` and, if it is accepted, its values.
    """
    list_input_files(spark, input_path)
    validated = parse_and_validate_records(
        read_csv_records(spark, input_path), HEADER_SEPARATORS
    )
    validated = validated.replace(VERDICT_NAMES, subset="verdict").withColumnRenamed(
        "file_id", "file"
    )
    validated = validated.withColumn("line_no", F.col("record_no") + 1)
    is_accepted = F.col("verdict") == ACCEPTED

    output = OutputFolder.at(spark, output_dir, "csv-folder")
    games = validated.filter(is_accepted).select(
        "file", "line_no", *catalogue.COLUMN_TYPES
    )
    rejected = validated.filter(~is_accepted).select(
        "file", "line_no", "verdict", "record_text"
    )
    counts = validated.groupBy("file", "verdict").agg(F.count("*").alias("n_records"))
    run_concurrently(
        spark,
        lambda: output.store(GAMES_TABLE, games),
        lambda: output.store("rejected_records", rejected),
        lambda: output.write_reports(
            {"record_counts": counts.orderBy("file", "verdict")}
        ),
    )
    return validated.select("file", "line_no", "verdict", *catalogue.COLUMN_TYPES)
