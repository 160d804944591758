"""Helpers for looking up columns by name and type."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots and backticks are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist as columns in the DataFrame."""
    return [name for name in names if name in df.columns]


def filter_by_prefix(names: Iterable[str], prefix: str) -> list[str]:
    """Return the `names` that start with `prefix`."""
    return [name for name in names if name.startswith(prefix)]


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ' YearPublished' to 'year_published' and 'Cat:War' to 'cat_war'."""
    return "_".join(
        re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name))
    ).lower()


def find_header(headers: Sequence[str], candidates: Iterable[str]) -> int | None:
    """Return the header index for the first candidate that matches, or None if none does.

    Headers are stripped of whitespace. For each candidate, prefer the first exact match, then the last
    case-insensitive match, then the last match that also ignores word separators.
    """
    names = [header.strip() for header in headers]
    for candidate in candidates:
        if candidate in names:
            return names.index(candidate)
        for normalise in (str.lower, lambda name: snake_case(name).replace("_", "")):
            matches = [
                index
                for index, name in enumerate(names)
                if normalise(name) == normalise(candidate)
            ]
            if matches:
                return matches[-1]
    return None
