"""SentencePiece encoding and decoding as column functions that require no shuffle."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ludomine.errors import SettingError
from ludomine.llm.lockstep import NO_PIECE, VectorisedSegmenter
from ludomine.llm.texts import (
    binary_column,
    byte_lengths,
    flatten_bytes,
    ranges_by_size,
)
from ludomine.llm.viterbi import MemoDict, Segmenter

SPACE_MARK = "\u2581"
# A task resets its segmenter after streaming this many characters, which bounds its cache of piece pairs.
REMEMBERED_CHARACTERS = 6_000_000
# Sentinel id for a character that is encoded with byte fallback.
_BYTE_FALLBACK = -2


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with `SPACE_MARK` replaced by a space; `surfaces` holds the bytes that each id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    by_merges: bool
    prefix: str


def load_vocabulary(path: str) -> Vocabulary:
    """Load a unigram or BPE model. Models that normalise text are rejected because they cannot round-trip it."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise SettingError(f"{path} is neither a unigram nor a BPE model.")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise SettingError(
            f"{path} normalises text before encoding it, which is not supported."
        )
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise SettingError(
            f"{path} has user-defined or unused pieces, which are not supported."
        )

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, piece in enumerate(model.pieces):
        text = piece.piece.replace(SPACE_MARK, " ")
        if piece.type == piece_types.NORMAL:
            ids[text], scores[text] = piece_id, piece.score
            surfaces.append(text.encode())
        elif piece.type == piece_types.BYTE:
            byte_ids[byte := int(text[1:-1], 16)] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
    is_bpe = trainer.model_type == TrainerSpec.BPE
    prefix = " " if normalizer.add_dummy_prefix else ""
    return Vocabulary(ids, scores, byte_ids, trainer.unk_id, surfaces, is_bpe, prefix)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as a struct of token `ids` and a `lossless` flag, which is true if they decode back to the input.

    Empty text gives no ids, and null text gives null ids. Ids match SentencePiece's, except that a literal U+2581
    uses byte fallback, whereas SentencePiece would turn it into a space. If the model has no byte pieces, each
    out-of-vocabulary character maps to the unknown id. Score ties go to the path with the longer last piece.
    """
    tables = _VocabularyTables(vocabulary)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary, tables)
        decoder = _Decoder(vocabulary)
        for batch in batches:
            for row_slice in ranges_by_size(byte_lengths(batch)):
                ids = encoder.encode(batch[row_slice])
                lossless = pc.equal(decoder.decode(ids), batch[row_slice]).fill_null(
                    True
                )
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return F.arrow_udf(encode_batches, "struct<ids: array<int>, lossless: boolean>")(
        text.cast("string")
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array returns null.

    Control ids are skipped, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes
    become the replacement character.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for batch in batches:
            for row_slice in ranges_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            ):
                yield decoder.decode(batch[row_slice])

    return F.arrow_udf(decode_batches, "string")(ids.cast("array<bigint>"))


class _VocabularyTables:
    """Vocabulary lookup arrays, built once for all tasks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        segmenter = Segmenter(vocabulary.scores, vocabulary.by_merges)
        self.window = 2 * segmenter.max_length
        self.lockstep = VectorisedSegmenter(segmenter)
        fallback_id = _BYTE_FALLBACK if vocabulary.byte_ids else vocabulary.unknown_id
        self.ids = np.array(
            [
                *(
                    vocabulary.ids.get(piece, fallback_id)
                    for piece in self.lockstep.pieces
                ),
                NO_PIECE,
            ],
            "<i4",
        )
        self.byte_ids = np.array(
            [
                vocabulary.byte_ids.get(byte, vocabulary.unknown_id)
                for byte in range(256)
            ],
            "<i4",
        )
        # A byte pair is a safe split point if it cannot occur inside a piece or a UTF-8 character.
        self.may_cut = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for pair in {
            pair for piece in vocabulary.ids for pair in pairwise(piece.encode())
        }:
            self.may_cut[pair] = False


class _Encoder:
    """Splits text at boundaries no piece can cross. Paths converge there, so each distinct span is encoded separately.

    Spans that fit in the window use the vectorised segmenter, and longer ones use the streaming segmenter.
    """

    def __init__(self, vocabulary: Vocabulary, tables: _VocabularyTables) -> None:
        self.vocabulary, self._tables, self._of_piece = (
            vocabulary,
            tables,
            MemoDict(self._piece_ids),
        )
        self._segmenter, self._n_streamed = None, 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        prefix = self.vocabulary.prefix
        raw = texts.cast(pa.large_binary()).to_pylist()
        prefixed = pa.array(
            (prefix + text.decode(errors="replace") if text else "" for text in raw),
            pa.large_string(),
        )
        data, offsets = flatten_bytes(prefixed)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[offsets] = (
            self._tables.may_cut[data[:-1], data[1:]],
            True,
        )
        boundaries = np.flatnonzero(is_boundary)

        spans = binary_column(data, boundaries).dictionary_encode()
        distinct_spans = spans.dictionary.cast(pa.string())
        is_long = pc.utf8_length(distinct_spans).to_numpy() > self._tables.window
        encoded = [
            self._side_by_side(distinct_spans.filter(~is_long)),
            self._streamed(distinct_spans.filter(is_long)),
        ]
        positions = (
            np.where(is_long, len(encoded[0]) + is_long.cumsum(), (~is_long).cumsum())
            - 1
        )
        ids = pa.concat_arrays(encoded).take(positions[spans.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)),
            ids.values,
            mask=texts.is_null(),
        )

    def _side_by_side(self, spans: pa.Array) -> pa.ListArray:
        (data, offsets), tables = flatten_bytes(spans), self._tables
        is_char_start = _is_utf8_start_byte(data)
        char_offsets = np.append(0, is_char_start.cumsum())
        ids = tables.ids[
            tables.lockstep.segment(data.tobytes().decode(), char_offsets[offsets])
        ][char_offsets[1:] - 1]
        ids = np.where(
            ids == _BYTE_FALLBACK,
            tables.byte_ids[data],
            np.where(is_char_start, ids, NO_PIECE),
        )
        token_starts = np.flatnonzero(ids != NO_PIECE)
        return pa.ListArray.from_arrays(
            pa.array(token_starts.searchsorted(offsets), pa.int32()), ids[token_starts]
        )

    def _streamed(self, spans: pa.Array) -> pa.ListArray:
        packed = list(map(self._stretch_ids, spans.to_pylist()))
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), "<i4")
        )

    def _stretch_ids(self, span: str) -> bytes:
        if not self._segmenter or self._n_streamed > REMEMBERED_CHARACTERS:
            self._segmenter, self._n_streamed = (
                Segmenter(self.vocabulary.scores, self.vocabulary.by_merges),
                0,
            )
        self._n_streamed += len(span)
        ids_by_piece = self._of_piece
        return b"".join(
            [
                ids_by_piece[piece]
                for pieces in self._segmenter.commits(span)
                for piece in pieces
            ]
        )

    def _piece_ids(self, piece: str) -> bytes:
        vocabulary = self.vocabulary
        if piece in vocabulary.ids or not vocabulary.byte_ids:
            return struct.pack("<i", vocabulary.ids.get(piece, vocabulary.unknown_id))
        return b"".join(
            struct.pack("<i", vocabulary.byte_ids[byte]) for byte in piece.encode()
        )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.vocabulary.unknown_id
        )
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        row_offsets = offsets[
            np.append(
                0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
            )
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(row_offsets)
        )
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.removeprefix(self.vocabulary.prefix) for text in texts],
            pa.string(),
            mask=is_null,
        )
