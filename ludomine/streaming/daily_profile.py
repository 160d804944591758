"""Daily statistics of the update feed, for detecting missing data and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine import catalogue
from ludomine.functions.cells import finite_or_null
from ludomine.functions.vectors import assemble, name_at
from ludomine.runtime import create_small_table
from ludomine.sources.outputs import OutputFolder
from ludomine.sources.versions import UPDATE_ID, changed_at
from ludomine.streaming.feed import run_available_now, deduplicate_updates, read_updates

TABLE = "daily_profile"
SECONDS_PER_DAY = 86_400


def daily_statistics(updates: DataFrame) -> DataFrame:
    """Compute statistics of the key variables per UTC event date, regardless of the session time zone."""
    event_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(changed_at()) / SECONDS_PER_DAY).cast("int")
    )
    values_df = updates.select(
        UPDATE_ID,
        event_date.alias("sent_day"),
        assemble(catalogue.KEY_VARIABLES).alias("values"),
    )
    long_df = deduplicate_updates(values_df).select(
        "sent_day", F.posexplode("values").alias("index", "value")
    )
    value = finite_or_null(F.col("value"))
    return long_df.groupBy(
        "sent_day",
        name_at(catalogue.KEY_VARIABLES, F.col("index")).alias("variable_name"),
    ).agg(
        F.count(value).alias("n_values"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def stream_daily_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain a table of daily statistics; late updates count towards their event date.

    Every update contributes to all variables for its date, so a micro-batch contains complete date
    partitions and can overwrite them. The write is idempotent, so replaying a batch after a crash is safe.
    """
    output = OutputFolder.at(spark, output_dir, "daily-profile")
    statistics = daily_statistics(read_updates(spark, data_dir))
    empty_df = create_small_table(spark, [], statistics.schema.simpleString())
    empty_df.write.parquet(output.claim(TABLE), mode="ignore", partitionBy="sent_day")
    writer = statistics.writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: output.replace_partitions(TABLE, batch_df, "sent_day")
        ),
        output,
        TABLE,
    )
    return (
        spark.read.schema(statistics.schema)
        .parquet(output.path(TABLE))
        .select(statistics.columns)
    )
