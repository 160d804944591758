"""Moving between Arrow batches and numpy inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowRows = pa.RecordBatch | pa.Table


def column_to_vector(rows: ArrowRows, name: str) -> np.ndarray:
    """A column of scalars."""
    return _to_numpy(rows[name])


def column_to_matrix(rows: ArrowRows, name: str = "x") -> np.ndarray:
    """A column of equally long arrays, one matrix row per table row; nulls become NaN."""
    return _to_numpy(rows[name])


def _to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not pa.types.is_nested(values.type):
        return values.to_numpy(zero_copy_only=False)
    elements = _to_numpy(values.flatten())
    return elements.reshape(len(values), len(elements) // max(len(values), 1))


def vectorised_udf(
    function: Callable[..., np.ndarray], result_type: str
) -> Callable[..., Column]:
    """A column function from one that maps numpy vectors and matrices, row for row, to another."""

    def on_arrow(*columns: pa.Array) -> pa.Array:
        return to_arrow_column(function(*map(_to_numpy, columns)))

    return F.arrow_udf(on_arrow, result_type)


def to_arrow_column(values: np.ndarray | pa.Array) -> pa.Array:
    """A vector as a column of scalars, or a matrix as a column of arrays."""
    if not isinstance(values, np.ndarray):
        return values
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch from vectors and matrices of the same length."""
    return pa.RecordBatch.from_pydict(
        {name: to_arrow_column(values) for name, values in columns.items()}
    )


def gather(
    values: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """`values[..., places]` for places that are known to be in range, which is faster than checking them."""
    return values.take(places, axis=-1, out=out, mode="wrap")


def chunk_slices(n_rows: int, size: int) -> list[slice]:
    """Consecutive row ranges, so that temporary matrices stay within the processor's cache."""
    size = max(size, 1)
    return [slice(start, min(start + size, n_rows)) for start in range(0, n_rows, size)]
