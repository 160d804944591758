"""Vector arithmetic on `array<double>` columns.

Sums are unrolled because Spark generates code for plain arithmetic but interprets higher-order array functions.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomine.functions.names import column

# Distances below this are treated as floating-point error between equal vectors.
DISTANCE_TOLERANCE = 1e-9


def constant(values: ArrayLike) -> Column:
    """Build one literal from a vector or matrix of model parameters, sending it to the JVM in a single call."""
    array = np.asarray(values, dtype=float)
    return F.from_json(
        F.lit(json.dumps(array.tolist())),
        "array<" * array.ndim + "double" + ">" * array.ndim,
    )


def assemble(names: Iterable[str]) -> Column:
    """Assemble the named columns into a vector, preserving nulls."""
    return F.array(*(column(name).cast("double") for name in names)).cast(
        "array<double>"
    )


def name_at(names: Iterable[str], index: Column) -> Column:
    """Look up a name by its zero-based index."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")[index]


def dot(left: str, right: str, n_dims: int) -> Column:
    """Compute the dot product of two vector columns."""
    return _sum_of(
        f"get({left}, {index}) * get({right}, {index})" for index in range(n_dims)
    )


def distance(left: str, right: str, n_dims: int) -> Column:
    """Compute the Euclidean distance between two vector columns."""
    diffs = (
        f"(get({left}, {index}) - get({right}, {index}))" for index in range(n_dims)
    )
    return F.sqrt(_sum_of(f"{diff} * {diff}" for diff in diffs))


def _sum_of(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(terms) or "0D")


def weighted_mean(vector: str, weight: str, n_dims: int) -> Column:
    """Build an aggregate expression for the weighted mean of a vector column with `n_dims` dimensions."""
    means = ", ".join(
        f"sum({weight} * {vector}[{index}]) / sum({weight})" for index in range(n_dims)
    )
    return F.expr(f"cast(array({means}) as array<double>)")
