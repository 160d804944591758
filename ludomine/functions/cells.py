"""Column expressions for handling missing values and parsing numbers and flags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from ludomine.functions.names import column

# Strings that spreadsheets and exports use for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

# Stricter than a cast, which would also accept '1d', 'inf' and hexadecimal floats.
NUMBER_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(F.abs(number) < math.inf, number)


def nullify_missing_values(field: StructField) -> Column:
    """Return the field's column with NaN, infinities and empty strings replaced by null."""
    value = column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return finite_or_null(value)
    if isinstance(field.dataType, StringType):
        return F.when(value != "", value)
    return value


def nullify_missing_markers(value: Column) -> Column:
    """Replace any value in `MISSING_MARKERS` with null."""
    return F.when(~value.isin(*MISSING_MARKERS), value)


def to_number(value: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid."""
    return F.when(value.rlike(NUMBER_PATTERN), finite_or_null(value.try_cast("double")))


def to_identifier(value: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null if it is invalid or overflows."""
    return F.when(value.rlike(r"\A[0-9]++\z"), value.try_cast("bigint"))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def to_flag(number: Column) -> Column:
    """Return 1 if the number is at least 1, otherwise 0."""
    return indicator(number >= 1)


def log_count(count: Column) -> Column:
    """Compute ln(1 + count), clipping negative counts to 0 and preserving nulls."""
    return F.log1p(F.when(count < 0, 0).otherwise(count))


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below `tolerance` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
