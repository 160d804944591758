"""Compute the corpus-wide counts of the n-grams ending at each token.

Documents are tokenised once into compressed blocks. Each block sends its distinct n-grams and partial counts to the
reducers ("owners") of their hash ranges. An owner sums them and replies to each block with only the counts, in request
order. Even a hot key therefore reaches its owner once per block, there is no per-token shuffle, and no n-gram table is
ever collected or broadcast. N-grams are identified by 64-bit hashes.

With millions of blocks and owners, requests would shrink to single n-grams, and an owner would get one from every block.
Relays then pre-aggregate: each combines several blocks' requests for a wide hash range and queries the owners as one block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.llm.hashing import splitmix64_mix
from ludomine.llm.storage import checkpoint, store
from ludomine.llm.texts import (
    binary_column,
    byte_lengths,
    flatten_bytes,
    lower_case_words,
    slice_text_batches,
)
from ludomine.operators.distributed.batches import to_record_batch, column_to_vector
from ludomine.operators.distributed.tiles import map_groups

# Document roles: scored only (UNSEEN), counted (KEPT), or counted and also used for validation (DELETED).
UNSEEN, KEPT, DELETED = 0, 1, 2

BLOCK_BYTES = 6 << 20
OWNER_TOKENS = 1_200_000
MAX_DIRECT_OWNERS = 8192

_END_HASH = np.uint64(1)
_START_HASH = np.uint64(2)
_SENDER_COLUMNS = ("partition", "block", "role")
_BLOCK_KEY_SCHEMA = "partition int, block int, role int"
_BLOCKS_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, codes binary"
_REQUESTS_SCHEMA = f"owner bigint, {_BLOCK_KEY_SCHEMA}, keys binary, counts binary"
_REPLIES_SCHEMA = f"owner bigint, {_BLOCK_KEY_SCHEMA}, all_counts binary, kept_counts binary, n_distinct bigint"


@dataclass(frozen=True)
class CountedBlock:
    """A block of concatenated documents; `counts[n - 1][i]` is the count of the n-gram ending at token i."""

    role: int
    doc_ids: pa.Array
    lengths: np.ndarray
    counts: list[np.ndarray]
    longest_gram_ids: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


@dataclass(frozen=True)
class CountedCorpus:
    """Tokenised blocks and their count replies, with document and token totals by role."""

    blocks: DataFrame
    replies: DataFrame
    order: int
    n_documents: dict[int, int]
    n_tokens: dict[int, int]
    n_distinct_tokens: int

    def map_blocks(
        self,
        func: Callable[[CountedBlock], pa.RecordBatch],
        schema: str,
        deleted_only: bool = False,
    ) -> DataFrame:
        """Apply `func` to all blocks with all counts or, if `deleted_only`, to `DELETED` blocks with `KEPT` counts."""
        rows = self.blocks.unionByName(self.replies, allowMissingColumns=True)
        counts_col, unused_col = (
            ("kept_counts", "all_counts")
            if deleted_only
            else ("all_counts", "kept_counts")
        )
        rows = rows.filter(F.col("role") == DELETED) if deleted_only else rows
        rows = rows.drop(unused_col).withColumnRenamed(counts_col, "counts")
        order = self.order
        return map_groups(
            rows,
            ["partition"],
            lambda group: [func(_build_counted_block(group, order))],
            schema,
            part=F.col("block"),
        )


def count_ngrams(documents: DataFrame, order: int) -> CountedCorpus:
    """Count the n-grams up to `order` in (`doc_id`, `text`, `role`). Tokens are lower-cased words plus an end token."""
    blocks = checkpoint(
        documents.mapInArrow(
            partial(_tokenise_blocks, block_bytes=BLOCK_BYTES), _BLOCKS_SCHEMA
        )
    )
    n_documents = defaultdict(int)
    n_tokens = defaultdict(int)
    for role, *sizes in (
        blocks.groupBy("role")
        .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
        .collect()
    ):
        n_documents[role], n_tokens[role] = sizes

    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_owners = max(parallelism, math.ceil(sum(n_tokens.values()) / OWNER_TOKENS))
    replies = []
    # Process one n-gram length at a time so that only one large shuffle is on disk at once.
    for length in range(1, order + 1):
        length_replies = _exchange_ngram_counts(
            blocks.drop("doc_ids"), length, n_owners
        )
        replies.append(
            store(length_replies, "ngram-counts").withColumn("length", F.lit(length))
        )
    n_distinct = replies[0].agg(F.zeroifnull(F.sum("n_distinct"))).first()[0]
    return CountedCorpus(
        blocks,
        reduce(DataFrame.union, replies),
        order,
        n_documents,
        n_tokens,
        n_distinct,
    )


def _exchange_ngram_counts(blocks: DataFrame, length: int, n_owners: int) -> DataFrame:
    """Return replies with the corpus-wide counts of each block's n-grams of the given length."""
    n_ranges = n_owners if n_owners <= MAX_DIRECT_OWNERS else math.isqrt(n_owners) + 1
    requests = blocks.mapInArrow(
        partial(_build_count_requests, length=length, n_owners=n_ranges),
        _REQUESTS_SCHEMA,
    )
    if n_owners <= MAX_DIRECT_OWNERS:
        return map_groups(
            requests, ["owner"], _build_count_replies, _REPLIES_SCHEMA, n_owners
        )

    relay_keys = ["owner", "relay", "role"]
    requests = checkpoint(
        requests.withColumn(
            "relay", F.pmod(F.hash("partition", "block"), F.lit(n_ranges))
        )
    )
    relay_requests = map_groups(
        requests,
        relay_keys,
        partial(_combine_relay_requests, n_owners=n_ranges**2),
        _REQUESTS_SCHEMA,
    )
    replies = map_groups(
        relay_requests, ["owner"], _build_count_replies, _REPLIES_SCHEMA
    ).withColumnRenamed("owner", "answered_by")
    replies = replies.withColumnsRenamed({"partition": "owner", "block": "relay"})
    return map_groups(
        requests.unionByName(replies, allowMissingColumns=True),
        relay_keys,
        _fan_out_relay_replies,
        _REPLIES_SCHEMA,
    )


def _tokenise_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_id, (role, documents) in enumerate(_batch_by_role(batches, block_bytes)):
        words, n_words = lower_case_words(documents["text"])
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.append(
            _END_HASH,
            np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64),
        )
        codes = np.insert(
            encoded.indices.to_numpy().astype("<i4") + 1, np.cumsum(n_words), 0
        )
        yield pa.record_batch(
            {
                "partition": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "block": pa.array([block_id], pa.int32()),
                "role": pa.array([role], pa.int32()),
                "n_tokens": [len(codes)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(documents)], documents["doc_id"]
                ),
                "lengths": [n_words + 1],
                "words": [hashes.tobytes()],
                # Split into byte planes before compressing, since the high bytes are nearly all zero.
                "codes": [
                    zstandard.compress(
                        codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
            }
        )


def _batch_by_role(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    buffers = defaultdict(list)
    for batch in slice_text_batches(batches):
        for role in batch["role"].unique().to_pylist():
            buffers[role].append(batch.filter(pc.equal(batch["role"], role)))
            if sum(chunk.nbytes for chunk in buffers[role]) >= block_bytes:
                yield role, pa.concat_batches(buffers.pop(role))
    for role, chunks in buffers.items():
        yield role, pa.concat_batches(chunks)


def _hash_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the hashes of the n-grams ending at each token. `block` is a single row."""
    byte_planes = np.frombuffer(
        zstandard.decompress(block["codes"][0].as_buffer()), np.uint8
    ).reshape(4, -1)
    codes = np.column_stack(tuple(byte_planes)).view("<i4").ravel()
    lengths = block["lengths"][0].values.to_numpy()
    ngram_hashes = token_hashes = np.frombuffer(block["words"][0].as_py(), np.uint64)[
        codes
    ]
    yield ngram_hashes
    for _ in range(order - 1):
        context_hashes = np.roll(ngram_hashes, 1)
        context_hashes[np.cumsum(lengths) - lengths] = _START_HASH
        ngram_hashes = splitmix64_mix(context_hashes) ^ token_hashes
        yield ngram_hashes


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], length: int, n_owners: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (batch.slice(row, 1) for row in range(batch.num_rows)):
            *_, ngram_hashes = _hash_ngrams(block, length)
            sender = [block[name][0].as_py() for name in _SENDER_COLUMNS]
            yield _partition_by_owner(
                *np.unique(ngram_hashes, return_counts=True), n_owners, sender
            )


def _combine_relay_requests(
    requests: pa.Table, n_owners: int
) -> Iterator[pa.RecordBatch]:
    keys, ngram_ids = np.unique(
        _unpack_binary_column(requests, "keys", np.uint64), return_inverse=True
    )
    counts = np.bincount(ngram_ids, _unpack_binary_column(requests, "counts"))
    yield _partition_by_owner(
        keys,
        counts,
        n_owners,
        [requests[name][0].as_py() for name in ("owner", "relay", "role")],
    )


def _partition_by_owner(
    keys: np.ndarray, counts: np.ndarray, n_owners: int, sender: list[int]
) -> pa.RecordBatch:
    """Range-partition sorted n-gram hashes and their counts into one row per owner."""
    owners = ((keys >> 32) * np.uint64(n_owners) >> 32).astype(np.int64)
    offsets = np.append(np.flatnonzero(np.diff(owners, prepend=-1)), len(keys))
    sender_columns = {
        name: np.full(len(offsets) - 1, value, np.int32)
        for name, value in zip(_SENDER_COLUMNS, sender)
    }
    payload = {
        "keys": binary_column(keys, offsets),
        "counts": binary_column(counts.astype(np.int64), offsets),
    }
    return to_record_batch(owner=owners[offsets[:-1]], **sender_columns, **payload)


def _build_count_replies(requests: pa.Table) -> Iterator[pa.RecordBatch]:
    ngram_ids = (
        pa.array(_unpack_binary_column(requests, "keys"))
        .dictionary_encode()
        .indices.to_numpy()
    )
    counts = _unpack_binary_column(requests, "counts")
    roles = column_to_vector(requests, "role").repeat(_count_request_keys(requests))
    all_counts, kept_counts = (
        np.bincount(ngram_ids, counts * mask).astype(np.int64)
        for mask in (roles != UNSEEN, roles == KEPT)
    )
    yield _build_reply_batch(
        requests,
        all_counts[ngram_ids],
        kept_counts[ngram_ids[roles == DELETED]],
        np.count_nonzero(all_counts),
    )


def _fan_out_relay_replies(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    requests = rows.filter(rows["keys"].is_valid())
    replies = rows.filter(rows["keys"].is_null()).sort_by("answered_by")
    _, ngram_ids = np.unique(
        _unpack_binary_column(requests, "keys", np.uint64), return_inverse=True
    )
    validation_ids = ngram_ids if rows["role"][0].as_py() == DELETED else ngram_ids[:0]
    all_counts = _unpack_binary_column(replies, "all_counts")[ngram_ids]
    kept_counts = _unpack_binary_column(replies, "kept_counts")[validation_ids]
    yield _build_reply_batch(
        requests, all_counts, kept_counts, column_to_vector(replies, "n_distinct").sum()
    )


def _build_reply_batch(
    requests: pa.Table, all_counts: np.ndarray, kept_counts: np.ndarray, n_distinct: int
) -> pa.RecordBatch:
    """Build one reply per request. Only `DELETED` blocks get `kept_counts`, and only the first row has `n_distinct`."""
    sizes = _count_request_keys(requests)
    return to_record_batch(
        **{
            name: column_to_vector(requests, name)
            for name in ("owner", *_SENDER_COLUMNS)
        },
        all_counts=binary_column(all_counts, np.append(0, np.cumsum(sizes))),
        kept_counts=binary_column(
            kept_counts,
            np.append(
                0, np.cumsum(sizes * (column_to_vector(requests, "role") == DELETED))
            ),
        ),
        n_distinct=(np.arange(len(sizes)) == 0) * n_distinct,
    )


def _count_request_keys(requests: pa.Table) -> np.ndarray:
    return byte_lengths(requests["keys"]) // 8


def _unpack_binary_column(
    table: pa.Table, name: str, kind: type = np.int64
) -> np.ndarray:
    """Unpack all rows of a binary column into a flat array of 64-bit integers."""
    return flatten_bytes(table[name])[0].view(kind)


def _build_counted_block(rows: pa.Table, order: int) -> CountedBlock:
    """Attach counts to a block. Hash ranges ascend by owner, so replies sorted by owner match its sorted n-grams."""
    block = rows.filter(rows["length"].is_null())
    counts = []
    for length, ngram_hashes in enumerate(_hash_ngrams(block, order), 1):
        replies = (
            rows.select(["owner", "counts"])
            .filter(pc.equal(rows["length"], length))
            .sort_by("owner")
        )
        _, ngram_ids = np.unique(ngram_hashes, return_inverse=True)
        counts.append(_unpack_binary_column(replies, "counts")[ngram_ids])
    lengths = block["lengths"][0].values.to_numpy()
    return CountedBlock(
        block["role"][0].as_py(), block["doc_ids"][0].values, lengths, counts, ngram_ids
    )
