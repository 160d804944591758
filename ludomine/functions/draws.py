"""Deterministic pseudo-random values derived from a row id and a seed, independent of row order.

A task retried after an executor failure therefore produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def draw(row_id: Column, seed: int | Column = SEED) -> Column:
    """Return the MD5 hex digest of 'seed:id', a pseudo-random sort key that is reproducible across engines."""
    return F.md5(F.concat_ws(":", F.lit(seed).cast("string"), row_id.cast("string")))


def uniform(row_id: Column, seed: int | Column = SEED) -> Column:
    """Return a uniform value in the open interval (0, 1), using a fast hash of the seed and row id."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 12) + 0.5) / float(
        2**52
    )
