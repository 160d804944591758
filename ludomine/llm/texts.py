"""Shared helpers for text operators: word splitting, row keys, and converting Arrow text columns to NumPy bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Limit the text per kernel call, since temporary arrays take about ten times the input size.
SLICE_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, null-filled `text` and `extra_columns` to prune the scan and avoid name collisions."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_columns
    )


def row_key() -> Column:
    """Build a join key that identifies a document even when ids are null or duplicated."""
    # The cast also makes both fields nullable to match stored keys; a type mismatch in the join would add a shuffle.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid collisions with temporary ones; unpack with `select("row.*")`."""
    return F.struct("*").alias("row")


def ranges_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive, non-empty slices that each exceed `limit` by at most the size of one row."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes + 1, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if end > start
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return each value's length in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        for rows in ranges_by_size(byte_lengths(batch["text"])):
            yield batch[rows]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row i holds the bytes of `values[offsets[i] : offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, lower-cased (ASCII only), and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = byte_lengths(words) > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return words.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every (start, length) pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
