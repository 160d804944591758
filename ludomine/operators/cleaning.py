"""Declarative cleaning: sentinel values, capping, missing-value indicators, imputation and log transforms."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomine.functions.cells import finite_or_null, indicator, log_count
from ludomine.functions.names import column
from ludomine.operators.distributed.quantiles import summarise_columns
from ludomine.operators.profiling import aggregate_per_column

MARKER_SUFFIX = "_missing"
LOG_SUFFIX = "_log1p"

FillValues = Mapping[str, float | None]


@dataclass(frozen=True)
class ColumnRule:
    """Cleaning rule for one numeric column.

    `unknown` is a sentinel value that becomes null, `recode` a (sentinel, replacement) pair and `cap` an
    upper bound. A `marked` column gets a 0/1 missing-value indicator that is 1 for the `unknown` sentinel
    or, if none is set, for null.
    """

    name: str
    unknown: float | None = None
    recode: tuple[float, float] | None = None
    cap: float | None = None
    marked: bool = False

    def raw(self) -> Column:
        """Cast the column to double, replacing NaN and infinities with null."""
        return finite_or_null(column(self.name).cast("double"))

    def is_unknown(self) -> Column:
        return F.lit(False) if self.unknown is None else self.raw() == self.unknown

    def marker(self) -> Column:
        """Return the 0/1 missing-value indicator for a `marked` column."""
        return indicator(
            self.raw().isNull() if self.unknown is None else self.is_unknown()
        )

    def repaired(self, fill_value: float | None = None) -> Column:
        """Apply this rule to the column, replacing missing or unknown values with `fill_value`."""
        value = column(self.name).cast("double")
        fill_value = F.lit(fill_value).cast("double")
        case_expr = F.when(value.isNull() | (F.abs(value) >= math.inf), fill_value)
        if self.unknown is not None:
            case_expr = case_expr.when(value == self.unknown, fill_value)
        if self.recode is not None:
            case_expr = case_expr.when(value == self.recode[0], self.recode[1])
        if self.cap is not None:
            case_expr = case_expr.when(value > self.cap, self.cap)
        return case_expr.otherwise(value)


def get_applicable_rules(
    df: DataFrame, rules: Iterable[ColumnRule]
) -> list[ColumnRule]:
    """Return the rules whose column exists in the DataFrame."""
    return [rule for rule in rules if rule.name in df.columns]


def apply_rules(
    df: DataFrame, rules: Iterable[ColumnRule], fill_values: FillValues | None = None
) -> DataFrame:
    """Replace all NaN and infinite values with null, apply the rules, and impute nulls where a fill value is given."""
    float_columns = {
        name: finite_or_null(column(name))
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    cleaned_columns = {
        rule.name: rule.repaired((fill_values or {}).get(rule.name))
        for rule in get_applicable_rules(df, rules)
    }
    return df.withColumns(float_columns | cleaned_columns)


def compute_median_fills(df: DataFrame, rules: Iterable[ColumnRule]) -> FillValues:
    """Compute the exact median of each column that has a rule, after replacing its sentinel values."""
    rules = get_applicable_rules(df, rules)
    summaries = summarise_columns(apply_rules(df, rules), [rule.name for rule in rules])
    return {name: summary.median for name, summary in summaries.items()}


def clean(
    df: DataFrame, rules: Iterable[ColumnRule], fill_values: FillValues
) -> DataFrame:
    """Append missing-value indicators, then apply the rules and impute. A single projection, so it supports streaming."""
    rules = get_applicable_rules(df, rules)
    missing_indicators = [
        rule.marker().alias(rule.name + MARKER_SUFFIX) for rule in rules if rule.marked
    ]
    return apply_rules(df.select("*", *missing_indicators), rules, fill_values)


def add_log_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Append `<name>_log1p` for each of the given heavy-tailed count columns."""
    return df.select(
        "*",
        *(log_count(column(name)).alias(name + LOG_SUFFIX) for name in column_names),
    )


def summarise_cleaning_impact(
    df: DataFrame, rules: Iterable[ColumnRule], fill_values: FillValues
) -> DataFrame:
    """For each column that has a rule, report how many values cleaning replaces and the mean before and after."""
    return aggregate_per_column(
        df,
        "variable_name",
        {
            rule.name: {
                "n_missing": F.count_if(rule.raw().isNull()),
                "n_zero": F.count_if(rule.is_unknown()),
                "n_capped": F.count_if(rule.repaired() != rule.raw()),
                "fill_value": F.lit(fill_values[rule.name]).cast("double"),
                "mean_before": F.avg(rule.raw()),
                "mean_after": F.avg(rule.repaired(fill_values[rule.name])),
            }
            for rule in get_applicable_rules(df, rules)
        },
    )


def impute_mode(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's mode, using the smallest value on ties. `n_filled` counts imputed values per row."""
    unpivoted = df.select(
        F.posexplode(F.array(*map(column, column_names))).alias("index", "value")
    ).dropna()
    modes_df = (
        unpivoted.groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(F.min_by("value", F.struct(-F.col("count"), "value")))
    )
    modes = {column_names[index]: value for index, value in modes_df.collect()}
    n_filled = sum((indicator(column(name).isNull()) for name in modes), F.lit(0))
    imputed_columns = {
        name: F.coalesce(column(name), F.lit(mode).cast(df.schema[name].dataType))
        for name, mode in modes.items()
    }
    return df.withColumns({**imputed_columns, "n_filled": n_filled})
