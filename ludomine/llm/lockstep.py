"""The Viterbi search of `viterbi.Segmenter`, vectorised across many windows.

Most text spans, such as words, fit within one window, and all their paths converge at the end of the span. They are
searched as a batch, one character at a time, so each step takes only a few array operations across all spans.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf

import numpy as np
import pandas as pd

from ludomine.llm.viterbi import Segmenter

NO_PIECE = -1
# Piece 0 represents any out-of-vocabulary character. It uses a lone surrogate, which never occurs in valid text.
_UNKNOWN_CHAR = "\ud800"
_CODE_POINT_BITS = 21


class VectorisedSegmenter:
    """Finds the same paths as the given `Segmenter`. A piece's id is its index in `pieces`."""

    def __init__(self, segmenter: Segmenter) -> None:
        scores = segmenter.scores
        self.pieces = list(dict.fromkeys([_UNKNOWN_CHAR, *scores, *"".join(scores)]))
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self._lengths = np.array(list(map(len, self.pieces)))
        self._shorter = np.array(
            [_longest_suffix(piece, piece_ids) for piece in self.pieces]
        )
        self._merges = (
            _MergeHistories(segmenter, piece_ids) if segmenter.by_merges else None
        )
        if self._merges:
            self._scores = np.where(self._merges.is_whole, 0.0, -inf)
        else:
            self._scores = np.array(
                [scores.get(piece, segmenter.unknown_score) for piece in self.pieces]
            )

        # Trie keyed by (parent node, character). Pieces come first, so their node ids equal their piece ids.
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                dict.fromkeys([*self.pieces, *segmenter.prefixes])
            )
        }
        self._trie = pd.Index(
            [
                nodes.get(prefix[:-1], -1) << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in nodes
            ]
        )

    def segment(self, text: str, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each character, or `NO_PIECE`. `offsets` delimits the spans."""
        backpointers = self._backpointers(text, offsets)
        segmentation = np.full(len(text), NO_PIECE, np.int32)
        span_ids = np.arange(len(offsets) - 1)
        positions = offsets[1:]
        while (is_active := positions > offsets[span_ids]).any():
            span_ids = span_ids[is_active]
            positions = positions[is_active]
            piece_ids = backpointers[positions + span_ids]
            positions = positions - self._lengths[piece_ids]
            segmentation[positions] = piece_ids
        return segmentation

    def _backpointers(self, text: str, offsets: np.ndarray) -> np.ndarray:
        """Return the best path's last piece at each boundary. Span n is offset by n so that spans share no entries."""
        longest_ids = self._longest_endings(text, offsets)
        sizes = np.diff(offsets)
        span_ids = np.arange(len(offsets) - 1)
        best_scores = np.full(len(text) + len(sizes), -inf)
        backpointers = np.zeros(len(text) + len(sizes), np.int32)
        best_scores[offsets[:-1] + span_ids] = 0.0
        for step in range(sizes.max(initial=0)):
            span_ids = span_ids[sizes[span_ids] > step]
            positions = offsets[span_ids] + step
            ends = positions + span_ids + 1
            piece_ids = longest_ids[positions]
            while len(ends):
                starts = ends - self._lengths[piece_ids]
                path_scores = best_scores[starts] + self._scores[piece_ids]
                is_better = path_scores > best_scores[ends]
                suffix_ids = self._shorter[piece_ids]
                if self._merges:
                    is_better &= self._merges.stay_apart(
                        backpointers[starts], piece_ids
                    )
                    suffix_ids[is_better] = NO_PIECE
                improved = np.flatnonzero(is_better)
                pending = np.flatnonzero(suffix_ids != NO_PIECE)
                best_scores[ends[improved]], backpointers[ends[improved]] = (
                    path_scores[improved],
                    piece_ids[improved],
                )
                ends = ends[pending]
                piece_ids = suffix_ids[pending]
        return backpointers

    def _longest_endings(self, text: str, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each character, without crossing a span boundary."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_interior = np.ones(len(text) + 1, bool)
        is_interior[offsets] = False
        longest_ids = np.zeros(len(text), np.intp)
        positions = np.arange(len(text))
        nodes = np.full(len(text), -1)
        while len(positions):
            nodes = self._trie.get_indexer(
                nodes << _CODE_POINT_BITS | code_points[positions]
            )
            matches = np.flatnonzero((nodes >= 0) & (nodes < len(self._lengths)))
            longest_ids[positions[matches]] = nodes[matches]
            active = np.flatnonzero((nodes >= 0) & is_interior[positions + 1])
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest_ids


class _MergeHistories:
    """The merge histories of all pieces in a BPE model, stored as flat arrays."""

    def __init__(self, segmenter: Segmenter, numbers: Mapping[str, int]) -> None:
        histories = list(map(segmenter.history, numbers))
        ranks, first_parts, last_parts = zip(
            *(stage for history in histories for stage in history)
        )
        self.is_whole = np.array(
            [history[-1][1] == piece for piece, history in zip(numbers, histories)]
        )
        self._origins = np.cumsum([0, *map(len, histories)])
        self._ranks = np.array(ranks)
        self._firsts, self._lasts = (
            np.array([numbers[part] for part in parts], np.int32)
            for parts in (first_parts, last_parts)
        )
        pair_ranks = {
            numbers[piece[:split]] << 32 | numbers[piece[split:]]: score
            for piece, score in segmenter.scores.items()
            for split in range(1, len(piece))
            if piece[:split] in numbers and piece[split:] in numbers
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), -inf])

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each pair finish merging before a cross-boundary merge takes priority."""
        pair_ids, pairs = pd.factorize(_pack_pairs(left_ids, right_ids))
        is_separate = np.ones(len(pairs), bool)
        pending = np.flatnonzero(pairs >> 32)
        left = self._origins[pairs[pending] >> 32]
        right = self._origins[pairs[pending] & 2**32 - 1]
        while len(pending):
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            cross_rank = self._pair_ranks[
                self._pairs.get_indexer(
                    _pack_pairs(self._lasts[left], self._firsts[right])
                )
            ]
            is_merged = (left_rank < cross_rank) & (cross_rank >= right_rank)
            advance_right = left_rank < right_rank
            is_separate[pending[is_merged]] = False
            active = np.flatnonzero(~is_merged & (advance_right | (left_rank > -inf)))
            pending = pending[active]
            left = (left + ~advance_right)[active]
            right = (right + advance_right)[active]
        return is_separate[pair_ids]


def _pack_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _longest_suffix(piece: str, numbers: Mapping[str, int]) -> int:
    return next(
        (
            numbers[piece[start:]]
            for start in range(1, len(piece))
            if piece[start:] in numbers
        ),
        NO_PIECE,
    )
