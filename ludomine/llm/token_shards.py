"""Write a corpus as pre-shuffled binary token shards.

Documents are tokenised, concatenated and split into fixed-length sequences. A keyed Feistel permutation assigns each
sequence a slot (its position in training order), and each range of slots is written to one fixed-stride file. A
trainer reads the files sequentially and can resume at any step with a single seek. The output is deterministic for
given rows and a given seed, regardless of partitioning or row order.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.errors import SettingError
from ludomine.functions.draws import SEED
from ludomine.llm.hashing import FeistelPermutation
from ludomine.llm.storage import checkpoint, resolve_filesystem
from ludomine.llm.texts import (
    binary_column,
    flatten_bytes,
    select_id_and_text,
    concat_ranges,
    ranges_by_size,
    slice_text_batches,
)
from ludomine.operators.distributed.batches import (
    to_record_batch,
    chunk_slices,
    column_to_vector,
)
from ludomine.runtime import get_shuffle_partitions, create_small_table

MANIFEST = "manifest.json"
# Pre-tokenisation pattern that GPT-2-style vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimits words that are encoded in one call. It spans a word boundary, so no word can contain it.
_SEPARATOR = "! "
_INDEX_COLUMNS = ("slot", "sequence", "shard", "byte_offset", "n_tokens", "crc32")
_INDEX_SCHEMA = ", ".join(f"{name} bigint" for name in _INDEX_COLUMNS)


@dataclass(frozen=True)
class BpeVocabulary:
    """A byte-level BPE vocabulary. `end_id` (highest rank + 1) terminates each document and pads the last sequence."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> BpeVocabulary:
        """Read a file with one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.end_id < 2**16 else "<u4"


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata needed to locate a slot's bytes and identify the sequence stored there."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.seed)


def write_shards(
    documents: DataFrame,
    folder: str,
    vocabulary: BpeVocabulary,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = SEED,
    n_waves: int = 3,
) -> DataFrame:
    """Write the shards and then the manifest to a new or empty folder accessible to all executors.

    Returns one row per sequence: `slot`, `sequence` (its index before shuffling), `shard`, `byte_offset`, `n_tokens`
    excluding padding, and the `crc32` of its bytes. Every row is written, including duplicates and null ids. A null or
    empty text produces only the end token, and empty input produces only a manifest. Shards are written in `n_waves`
    passes, which reduces shuffle disk usage by that factor.
    """
    if min(sequence_length, shard_sequences, n_waves) < 1:
        raise SettingError(
            "The sequence length, the shard size and the number of waves must be positive."
        )
    file_system, root = resolve_filesystem(folder)
    if file_system.get_file_info(FileSelector(root, allow_not_found=True)):
        raise SettingError(
            f"{folder} is not empty; choose another folder for the shards."
        )
    file_system.create_dir(root)

    token_stream, part_starts = _build_token_stream(documents, vocabulary, seed)
    layout = ShardLayout(
        int(part_starts[-1]),
        sequence_length,
        shard_sequences,
        vocabulary.dtype,
        vocabulary.end_id,
        seed,
    )
    index_dfs = [create_small_table(documents.sparkSession, [], _INDEX_SCHEMA)]
    for wave in chunk_slices(layout.n_shards, math.ceil(layout.n_shards / n_waves)):
        split_partition = partial(
            _split_into_sequence_chunks,
            part_starts=part_starts,
            layout=layout,
            wave=wave,
        )
        chunks = token_stream.mapInArrow(
            split_partition,
            "shard bigint, slot bigint, sequence bigint, start bigint, tokens binary",
        )
        by_shard = chunks.repartitionById(
            wave.stop - wave.start, (F.col("shard") - wave.start).cast("int")
        )
        write_partition = partial(
            _write_shard_files, place=(file_system, root), layout=layout
        )
        index_dfs.append(
            checkpoint(
                by_shard.sortWithinPartitions("slot", "start").mapInArrow(
                    write_partition, _INDEX_SCHEMA
                )
            )
        )

    with file_system.open_output_stream(f"{root}/{MANIFEST}") as manifest:
        manifest.write(json.dumps(asdict(layout)).encode())
    return reduce(DataFrame.union, index_dfs)


def read_layout(folder: str) -> ShardLayout:
    """Read the shard layout from the manifest of a fully written folder."""
    file_system, root = resolve_filesystem(folder)
    with file_system.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot` so that a trainer can resume."""
    (file_system, root), layout = resolve_filesystem(folder), read_layout(folder)
    slots = range(max(first_slot, 0), layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        with file_system.open_input_file(_shard_path(root, shard)) as file:
            file.seek(
                max(slots.start - shard * layout.shard_sequences, 0) * layout.stride
            )
            for _ in shard_slots:
                yield np.frombuffer(file.read(layout.stride), layout.dtype)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"


def _build_token_stream(
    documents: DataFrame, vocabulary: BpeVocabulary, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the documents' compressed tokens in hash order, one `part` per partition, and each part's token offset."""
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias(
        "draw"
    )
    hashed = select_id_and_text(documents).select(sort_key, "text")
    tokenise = partial(_tokenise_batches, vocabulary=vocabulary)
    encoded = hashed.mapInArrow(tokenise, "draw bigint, n_tokens bigint, tokens binary")
    # Hashes are uniform, so range partitioning needs no sampling pass, which would tokenise the corpus twice.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    with_partition_id = encoded.withColumn(
        "part", F.shiftright(F.shiftright("draw", 31) * n_partitions, 32).cast("int")
    )
    token_stream = checkpoint(
        with_partition_id.repartitionById(n_partitions, "part")
        .sortWithinPartitions("draw", "tokens")
        .drop("draw")
    )

    token_counts = np.zeros(n_partitions + 1, np.int64)
    for partition_id, n_tokens in (
        token_stream.groupBy("part").sum("n_tokens").collect()
    ):
        token_counts[partition_id + 1] = n_tokens
    return token_stream, np.cumsum(token_counts)


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: BpeVocabulary
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    end_id = vocabulary.end_id
    dtype = vocabulary.dtype
    ranks = vocabulary.ranks
    special_tokens = {_SEPARATOR: end_id}
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    encode = (
        _encode_by_word if vocabulary.pattern == SPLIT_PATTERN else _encode_full_texts
    )
    for batch in slice_text_batches(batches):
        tokens = [
            np.append(ids, end_id).astype(dtype)
            for ids in encode(batch["text"], encoding)
        ]
        compressed = pa.array([compressor.compress(ids.tobytes()) for ids in tokens])
        yield to_record_batch(
            draw=batch["draw"],
            n_tokens=np.array([len(ids) for ids in tokens]),
            tokens=compressed,
        )


def _encode_full_texts(
    texts: pa.Array, encoding: tiktoken.Encoding
) -> list[np.ndarray]:
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return [encoding.encode_to_numpy(text, disallowed_special=()) for text in decoded]


def _encode_by_word(texts: pa.Array, encoding: tiktoken.Encoding) -> list[np.ndarray]:
    """Encode each distinct word once, returning the same ids as `_encode_full_texts` under `SPLIT_PATTERN`.

    A word ends before a space that follows a visible ASCII character. The pattern never matches or looks ahead across
    that boundary.
    """
    data, offsets = flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    words = binary_column(data, word_starts).dictionary_encode()

    joined = _SEPARATOR.encode().join(
        [*words.dictionary.to_numpy(zero_copy_only=False), b""]
    )
    ids = encoding.encode_to_numpy(
        joined.decode(errors="replace"), allowed_special="all"
    )
    end_offsets = np.flatnonzero(ids == encoding.max_token_value)
    word_indices = words.indices.to_numpy()
    lengths = (np.diff(end_offsets, prepend=-1) - 1)[word_indices]
    tokens = ids[concat_ranges(end_offsets[word_indices] - lengths, lengths)]
    return np.split(
        tokens,
        np.append(0, lengths.cumsum())[np.searchsorted(word_starts, offsets[1:-1])],
    )


def _split_into_sequence_chunks(
    batches: Iterable[pa.RecordBatch],
    part_starts: np.ndarray,
    layout: ShardLayout,
    wave: slice,
) -> Iterator[pa.RecordBatch]:
    """Split a partition at sequence boundaries. A sequence that spans batches or partitions yields several chunks."""
    decompressor = zstandard.ZstdDecompressor()
    local_offset = 0
    for batch in batches:
        for row_slice in ranges_by_size(column_to_vector(batch, "n_tokens")):
            compressed = batch["tokens"][row_slice].to_pylist()
            tokens = np.frombuffer(
                b"".join(map(decompressor.decompress, compressed)), layout.dtype
            )
            global_offset = part_starts[batch["part"][0].as_py()] + local_offset
            local_offset += len(tokens)

            sequence_ends = np.arange(
                -global_offset % layout.sequence_length,
                len(tokens),
                layout.sequence_length,
            )
            boundaries = np.unique(np.append(sequence_ends, [0, len(tokens)]))
            sequences, starts = np.divmod(
                global_offset + boundaries[:-1], layout.sequence_length
            )
            slots = layout.permutation.forward(sequences)
            shards = slots // layout.shard_sequences
            chunk_tokens = binary_column(tokens, boundaries)
            chunks = to_record_batch(
                shard=shards,
                slot=slots,
                sequence=sequences,
                start=starts,
                tokens=chunk_tokens,
            )
            yield chunks.filter((shards >= wave.start) & (shards < wave.stop))


def _write_shard_files(
    batches: Iterable[pa.RecordBatch], place: tuple, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temporary file and rename it once complete. Task retries write identical bytes."""
    file_system, root = place
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard, shard_chunks in groupby(chunks, itemgetter("shard")):
        temp_path = f"{root}/.shard-{shard}-attempt-{TaskContext.get().taskAttemptId()}"
        index_rows = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for (slot, sequence), sequence_chunks in groupby(
                shard_chunks, itemgetter("slot", "sequence")
            ):
                content = b"".join(chunk["tokens"] for chunk in sequence_chunks)
                padded, n_tokens = (
                    content + padding[len(content) :],
                    len(content) // np.dtype(layout.dtype).itemsize,
                )
                index_rows.append(
                    (slot, sequence, shard, file.tell(), n_tokens, zlib.crc32(padded))
                )
                file.write(padded)
        file_system.move(temp_path, _shard_path(root, shard))
        yield to_record_batch(**dict(zip(_INDEX_COLUMNS, np.array(index_rows).T)))
