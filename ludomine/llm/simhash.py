"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code join keys.

Texts are read once and never shuffled. Fingerprints are deduplicated before the join, hot keys are split into
tiles, and each task emits only a spanning forest of its verified edges rather than all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.llm import golay
from ludomine.llm.components import find_component_roots
from ludomine.llm.storage import checkpoint, materialise_lookup
from ludomine.llm.texts import (
    flatten_bytes,
    concat_ranges,
    lower_case_words,
    row_key,
    text_or_empty,
    slice_text_batches,
    row_struct,
)
from ludomine.operators.distributed.batches import to_record_batch, column_to_vector
from ludomine.operators.distributed.components import union_edges

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
PIECE_ROWS = 4096


def find_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is the smallest id
    in the connected component (null if all ids are null). Text that is null or has no words gets fingerprint 0, which
    is matched like any other. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    members, representatives = _group_by_fingerprint(
        documents, shingle_words, max_distance
    )
    joined = members.join(materialise_lookup(representatives), "fingerprint")
    return joined.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_duplicate_groups` group, the one with the smallest id, preserving all columns.

    Null ids sort last. Ties on id are broken by content hash.
    """
    _, representatives = _group_by_fingerprint(documents, shingle_words, max_distance)
    representative_keys = representatives.filter(
        F.col("first") == F.col("leader")
    ).select(F.col("leader").alias("key"))
    dedup_window = Window.partitionBy("key").orderBy("content_hash")
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    keyed = documents.select(
        row_struct(),
        row_key().alias("key"),
        F.xxhash64(metadata_json).alias("content_hash"),
    )
    deduplicated = keyed.withColumn("repeat", F.row_number().over(dedup_window)).filter(
        "repeat = 1"
    )
    return deduplicated.join(representative_keys.hint("merge"), "key", "semi").select(
        "row.*"
    )


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash by setting the bits that are set in more than half of its XXH64 shingle hashes.

    Duplicate shingles count every time. A text shorter than `shingle_words` words is treated as a single shingle.
    """
    words, n_words = lower_case_words(texts)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    text_ends = np.cumsum(n_words)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(text_ends - n_words, n_shingles)
    shingle_ends = np.minimum(shingle_starts + shingle_words, text_ends[text_indices])

    text_bytes = data.tobytes()
    digest = xxhash.xxh64_intdigest
    bounds = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    hashes = np.fromiter(
        (digest(text_bytes[start:end], HASH_SEED) for start, end in bounds),
        "<u8",
        len(shingle_starts),
    )

    # A 256-bin histogram per hash byte and text is much cheaper than summing 64 bits per shingle.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise SettingError(
            f"Golay keys find every link only at distances from 0 to {golay.MAX_DISTANCE} bits."
        )
    bucketed = distinct_fingerprints.select("fingerprint").mapInArrow(
        _add_bucket_keys, "bucket int, fingerprint bigint"
    )
    salt_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / PIECE_ROWS).alias("pieces")
    )
    bucketed = bucketed.join(
        materialise_lookup(salt_counts.filter("pieces > 2")), "bucket", "left"
    )

    # Salt skewed buckets by fingerprint hash; each pair of salt values forms one tile.
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    other_salts = F.array_remove(F.sequence(F.lit(0), F.col("pieces") - 1), salt)
    tiles = F.transform(
        other_salts,
        lambda other: F.least(salt, other) * F.col("pieces") + F.greatest(salt, other),
    )
    tiled = bucketed.select(
        "bucket", "fingerprint", F.explode_outer(tiles).alias("tile")
    ).select(
        (F.shiftleft(F.zeroifnull("tile"), 26) + F.col("bucket")).alias("tile"),
        "fingerprint",
    )
    verify_edges = partial(_verify_candidate_edges, max_distance=max_distance)
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_edges, "a bigint, b bigint")
    )


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and a lookup table of group representatives.

    The lookup maps each fingerprint to its smallest key (`first`) and the smallest key in its group (`leader`).
    """
    if shingle_words < 1:
        raise SettingError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = compute_fingerprints(batch["text"], shingle_words)
            yield to_record_batch(
                doc_id=batch["doc_id"],
                text_hash=batch["text_hash"],
                fingerprint=fingerprints,
            )

    texts = documents.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", "text")
    members = texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )
    members = checkpoint(
        members.select(F.struct("doc_id", "text_hash").alias("key"), "fingerprint")
    )

    distinct_fingerprints = checkpoint(
        _min_key_per_group(members, "fingerprint", "key", "first")
    )
    roots = (
        find_component_roots(
            find_near_duplicate_edges(distinct_fingerprints, max_distance)
        )
        .withColumnRenamed("node", "fingerprint")
        .hint("merge")
    )
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = checkpoint(components)
    return members, components.join(
        materialise_lookup(_min_key_per_group(components, "root", "first", "leader")),
        "root",
    )


def _min_key_per_group(
    df: DataFrame, group_column: str, key: str, name: str
) -> DataFrame:
    nulls_last = F.struct(F.isnull(f"{key}.doc_id"), key)
    return df.groupBy(group_column).agg(F.min(nulls_last)[key].alias(name))


def _add_bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = column_to_vector(batch, "fingerprint")
        row_indices, keys = golay.fuzzy_keys(fingerprints)
        yield to_record_batch(bucket=keys, fingerprint=fingerprints[row_indices])


def _verify_candidate_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from rows sorted by tile. Each batch's last tile is buffered, as it may be incomplete."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        tiles = np.append(tiles, column_to_vector(batch, "tile"))
        fingerprints = np.append(fingerprints, column_to_vector(batch, "fingerprint"))
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _find_spanning_edges(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _find_spanning_edges(tiles, fingerprints, max_distance)


def _find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile and return a spanning forest of the matches, at most one edge per row."""
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(tiles))
    n_following = np.searchsorted(tiles, tiles, side="right") - rows - 1
    parents, left = rows, rows
    for offset in range(1, n_following.max(initial=0) + 1):
        left = left[n_following[left] >= offset]
        matched = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        if (parents[matched] != parents[matched + offset]).any():
            parents = union_edges(parents, matched, matched + offset)
    has_parent = parents != rows
    return to_record_batch(
        a=fingerprints[has_parent], b=fingerprints[parents[has_parent]]
    )
