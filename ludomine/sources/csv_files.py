"""CSV readers and writers that preserve field values exactly."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludomine.errors import InvalidInputError
from ludomine.functions.cells import (
    nullify_missing_markers,
    nullify_missing_values,
    to_number,
)
from ludomine.functions.names import column
from ludomine.operators.profiling import aggregate_per_column
from ludomine.runtime import materialise_with_metrics
from ludomine.sources import csv_records
from ludomine.sources.csv_lines import read_csv_records

# Spark's defaults would trim whitespace and treat backslashes as escapes.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"
TRUE_WORDS = ("True", "TRUE", "true")
FALSE_WORDS = ("False", "FALSE", "false")
_ERROR_MESSAGES = {
    csv_records.BROKEN_QUOTING: "has a quote that is not closed properly",
    csv_records.NO_HEADER: "stands under no readable header",
    csv_records.TOO_MANY_FIELDS: "has more fields than the header",
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame as a directory of CSV files with headers. Missing values become empty fields."""
    output_df = df.select(
        *(nullify_missing_values(field).alias(field.name) for field in df.schema)
    )
    writer = output_df.write.mode(mode).options(
        **DIALECT, lineSep=LINE_END, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**DIALECT, lineSep=LINE_END, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary CSV files with all columns as strings, and missing-value markers such as NA as null.

    Short records are padded with nulls. Extra fields, malformed quoting or mismatched headers raise an error.
    """
    records = read_csv_records(spark, path)
    headers = (
        csv_records.headers(records)
        .groupBy("names")
        .agg(F.min("file_id"))
        .limit(2)
        .collect()
    )
    if len(headers) > 1:
        raise InvalidInputError(
            f"{headers[0][1]} and {headers[1][1]} have different headers; use load-csv first."
        )

    error = F.when(
        F.col("verdict").isin(*_ERROR_MESSAGES),
        F.struct("file_id", "record_no", "verdict", "record_text"),
    )
    validated_df = csv_records.with_verdicts(records).select(
        "verdict", "fields", error.alias("flaw")
    )
    validated_df, (n_errors,) = materialise_with_metrics(validated_df, F.count("flaw"))
    if n_errors:
        file, record_no, status, text = validated_df.agg(F.min("flaw")).first()[0]
        message = (
            f"Line {record_no + 1} of {file} {_ERROR_MESSAGES[status]}: {text[:200]}"
        )
        raise InvalidInputError(
            f"{message}\nMend it, or let load-csv set the {n_errors} unreadable records aside."
        )
    columns = [
        F.get("fields", index).alias(name)
        for index, name in enumerate(headers[0].names if headers else ())
    ]
    return validated_df.filter(F.col("verdict") == csv_records.ACCEPTED).select(
        *columns
    )


def infer_types(
    df: DataFrame, numeric_columns: Collection[str] = (), texts: Collection[str] = ()
) -> DataFrame:
    """Cast string columns to types inferred from all rows, treating markers such as NA as null.

    A column becomes bigint or double if all its values are numeric, and 1 or 0 if all are True or
    False. Columns in `numeric_columns` always become numeric, with unparseable values set to null;
    those in `texts` always remain strings.
    """
    exprs = {name: nullify_missing_markers(column(name)) for name in df.columns}
    checks = {
        name: {
            "is_boolean": F.bool_and(expr.isin(*TRUE_WORDS, *FALSE_WORDS)),
            "has_text": F.bool_or(expr.isNotNull() & to_number(expr).isNull()),
            "has_fraction": F.bool_or(
                to_number(expr).isNotNull() & expr.try_cast("bigint").isNull()
            ),
        }
        for name, expr in exprs.items()
        if name not in texts
    }
    for name, is_boolean, has_text, has_fraction in (
        aggregate_per_column(df, "name", checks).collect() if checks else ()
    ):
        if is_boolean:
            exprs[name] = exprs[name].isin(*TRUE_WORDS).cast("int")
        elif name in numeric_columns or not has_text:
            number = to_number(column(name))
            exprs[name] = (
                number
                if has_fraction
                else F.when(number.isNotNull(), column(name).try_cast("bigint"))
            )
    return df.select(*(expr.alias(name) for name, expr in exprs.items()))
