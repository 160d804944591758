"""Column profiling. Each profile has one row per column, regardless of the input row count."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from ludomine.functions.cells import nullify_missing_values
from ludomine.functions.names import numeric_columns
from ludomine.functions.vectors import name_at
from ludomine.operators.distributed.quantiles import SeriesSummary
from ludomine.runtime import create_small_table

DIGEST_LENGTH = 64
QUANTILE_SKETCH_ACCURACY = 4000
DISTINCT_SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame, key_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the same named aggregates for many columns in one scan, returning one row per column."""
    rows = [
        F.struct(
            F.lit(name).alias(key_col),
            *(expr.alias(stat_name) for stat_name, expr in stats.items()),
        )
        for name, stats in aggregates.items()
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def value_counts(df: DataFrame, key_cols: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per distinct key and add their percentage of all rows as `pct`."""
    n_rows = df.agg(F.count("*")).scalar()
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias(count_col))
        .withColumn("pct", 100.0 * F.col(count_col) / n_rows)
    )


def value_type(field: StructField) -> str:
    """Classify a field's data type as 'integer', 'float' or 'text'."""
    if isinstance(field.dataType, IntegralType):
        return "integer"
    return "float" if isinstance(field.dataType, FractionalType) else "text"


def describe(spark: SparkSession, summaries: Mapping[str, SeriesSummary]) -> DataFrame:
    """Return summary statistics, rounded for display.

    Includes count, missing percentage, mean, exact median, sample standard deviation, min, max and
    bias-corrected skewness.
    """
    stats_df = create_small_table(
        spark,
        [(name, *_summary_to_row(summary)) for name, summary in summaries.items()],
        "variable_name string, n_values bigint, missing_pct double, mean_value double, median_value double, "
        "std_value double, min_value double, max_value double, skew double",
    )
    decimals = {
        "missing_pct": 2,
        "mean_value": 4,
        "median_value": 4,
        "std_value": 4,
        "skew": 4,
    }
    return stats_df.withColumns(
        {name: F.round(name, digits) for name, digits in decimals.items()}
    )


def _summary_to_row(summary: SeriesSummary) -> tuple:
    n = summary.n_values
    n_rows = summary.n_values + summary.n_missing
    missing_pct = 100 * summary.n_missing / n_rows if n_rows else None
    stddev = math.sqrt(summary.variance * n / (n - 1)) if n > 1 else None
    has_skew = n > 2 and not summary.is_constant and summary.skewness is not None
    skew = summary.skewness * math.sqrt(n * (n - 1)) / (n - 2) if has_skew else None
    return (
        n,
        missing_pct,
        summary.mean,
        summary.median,
        stddev,
        summary.minimum,
        summary.maximum,
        skew,
    )


def profile_columns(df: DataFrame, ranged: Collection[str] = ()) -> DataFrame:
    """Profile each column's schema type and missing values in one scan, plus min/max for numeric columns in `ranged`."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = nullify_missing_values(field)
        kind = value_type(field)
        has_range = field.name in ranged and kind != "text"
        n_missing = F.count_if(value.isNull())
        return {
            "value_type": F.lit(kind),
            "min_value": (F.min(value) if has_range else F.lit(None)).cast("double"),
            "max_value": (F.max(value) if has_range else F.lit(None)).cast("double"),
            "n_missing": n_missing,
            "missing_pct": F.try_divide(100.0 * n_missing, F.count("*")),
        }

    return aggregate_per_column(
        df,
        "variable_name",
        {field.name: build_aggregates(field) for field in df.schema},
    )


def compute_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact distinct counts and flag constant and binary columns.

    The distinct values of all columns share one shuffle, with long strings replaced by SHA-256 digests.
    """

    def to_typed_struct(field: StructField) -> Column:
        dtypes = {"integer": "bigint", "float": "double", "text": "string"}
        value = nullify_missing_values(field)
        kind = value_type(field)
        return F.struct(
            *(
                (value if name == kind else F.lit(None)).cast(dtype).alias(name)
                for name, dtype in dtypes.items()
            )
        )

    unpivoted_df = df.select(
        F.posexplode(F.array(*map(to_typed_struct, df.schema))).alias("index", "cell")
    )
    text = F.col("cell.text")
    text = F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
    value_counts_df = unpivoted_df.groupBy(
        "index", "cell.integer", "cell.float", text.alias("text")
    ).count()

    is_zero_or_one = F.coalesce(
        F.col("integer").isin(0, 1),
        F.col("float").isin(0, 1),
        F.col("text").isin("0", "1"),
    )
    profile_df = value_counts_df.groupBy(
        name_at(df.columns, F.col("index")).alias("column_name")
    ).agg(
        F.sum(F.when(is_zero_or_one.isNotNull(), F.col("count"))).alias("n_values"),
        F.count(is_zero_or_one).alias("n_distinct"),
        F.bool_and(is_zero_or_one).alias("all_zero_or_one"),
    )
    is_numeric = F.col("column_name").isin(numeric_columns(df))
    return _include_empty_columns(profile_df, df.columns).select(
        "column_name",
        "n_values",
        "n_distinct",
        is_numeric.alias("is_numeric"),
        (F.col("n_distinct") <= 1).alias("is_constant"),
        (is_numeric & F.coalesce("all_zero_or_one", F.lit(True))).alias(
            "only_zero_one"
        ),
        F.coalesce("all_zero_or_one", F.lit(False)).alias("is_binary"),
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Profile numeric columns in one scan: exact counts and min/max, approximate quartiles and distinct counts."""
    col_names = numeric_columns(df)

    def to_hashed_struct(name: str) -> Column:
        # Hash in the original type, since adjacent 64-bit integers can become equal when cast to double.
        value = nullify_missing_values(df.schema[name])
        return F.when(
            value.isNotNull(),
            F.struct(
                value.cast("double").alias("value"), F.xxhash64(value).alias("key")
            ),
        )

    unpivoted_df = df.select(
        F.posexplode(F.array(*map(to_hashed_struct, col_names))).alias("index", "cell")
    ).filter(F.isnotnull("cell"))
    quartiles = F.percentile_approx(
        "cell.value", [0.25, 0.5, 0.75], QUANTILE_SKETCH_ACCURACY
    )
    profile_df = unpivoted_df.groupBy("index").agg(
        name_at(col_names, F.col("index")).alias("column_name"),
        F.count("*").alias("n_values"),
        F.least(
            F.hll_sketch_estimate(F.hll_sketch_agg("cell.key", DISTINCT_SKETCH_BITS)),
            F.count("*"),
        ).alias("n_distinct"),
        F.min("cell.value").alias("min_value"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q25", "q50", "q75"))
        ),
        F.max("cell.value").alias("max_value"),
    )
    return _include_empty_columns(profile_df.drop("index"), col_names)


def _include_empty_columns(
    profile_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Add a row with zero counts for each column that has no values."""
    all_columns_df = create_small_table(
        profile_df.sparkSession, [(name,) for name in col_names], "column_name string"
    )
    return all_columns_df.join(profile_df, "column_name", "left").fillna(
        0, ["n_values", "n_distinct"]
    )


def compute_histograms(
    df: DataFrame, series: Mapping[str, tuple[Column, int]], count_col: str
) -> DataFrame:
    """Compute an equal-width histogram for each (value, bin count) entry in `series`, including empty bins.

    The range of a constant series is padded by 0.5 on each side. A series with no values produces no rows.
    """
    if not series:
        schema = f"series string, bin_no int, lower_edge double, upper_edge double, {count_col} bigint"
        return create_small_table(df.sparkSession, [], schema)
    series_structs = [
        F.struct(
            F.lit(name).alias("series"),
            F.lit(n_bins).alias("bins"),
            value.cast("double").alias("value"),
        )
        for name, (value, n_bins) in series.items()
    ]
    values_df = df.select(F.inline(F.array(*series_structs))).filter(
        F.abs("value") < math.inf
    )
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = (
        values_df.groupBy("series", "bins")
        .agg(F.min("value") - padding, F.max("value") + padding)
        .collect()
    )
    ranges = create_small_table(
        df.sparkSession, ranges, "series string, bins int, low double, high double"
    )

    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    n_bins = F.col("bins")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.floor(F.try_divide((F.col("value") - low) * n_bins, range_width)), n_bins - 1
    ).cast("int")
    counts_df = (
        values_df.join(F.broadcast(ranges), ["series", "bins"])
        .groupBy("series", assigned_bin.alias("bin_no"))
        .count()
    )
    all_bins_df = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), n_bins - 1))
    )
    return all_bins_df.join(counts_df, ["series", "bin_no"], "left").select(
        "series",
        "bin_no",
        (low + bin_no * range_width / n_bins).alias("lower_edge"),
        (low + (bin_no + 1) * range_width / n_bins).alias("upper_edge"),
        F.zeroifnull("count").alias(count_col),
    )
