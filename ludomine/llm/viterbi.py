"""Streaming Viterbi segmentation into the pieces of a SentencePiece vocabulary.

The lattice holds only a sliding window of the text. A path stays active while an incomplete piece could start where it
ends, which is never further back than the maximum piece length. When all active paths converge on one boundary, the
pieces before it are final, so they are emitted and the window advances.

A unigram model scores a path by the sum of its pieces' scores. A BPE model's scores are merge ranks, whose sum is
meaningless, but its encoding is the only path on which every pair of adjacent pieces, merged in isolation, encodes to
the same two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Restricted to such transitions,
the same search therefore produces a BPE model's exact ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from math import inf

# SentencePiece subtracts this from the lowest score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0


class MemoDict(dict):
    """A dictionary that computes and caches missing values. Cache hits need no Python function call."""

    __slots__ = ("compute",)

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Hashable):
        value = self[key] = self.compute(key)
        return value


class Segmenter:
    """Segments text into pieces. A character that no piece covers is emitted as its own piece."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self.scores, self.by_merges = scores, by_merges
        self.max_length = max(map(len, scores), default=1)
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        self._contexts, self._steps, self._histories = (
            MemoDict(self._context),
            MemoDict(self._step),
            MemoDict(self.history),
        )

    def commits(self, characters: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of the best path in batches as soon as they are final."""
        # Per boundary in the window: the score of the best path to it, and that path's last piece as its backpointer.
        path_scores, backpointers = [0.0], [""]
        transitions = self._contexts[""][0]
        check_threshold = self.max_length
        has_unique_path = self.by_merges
        for character in characters:
            transitions, steps, suffix_length = transitions[character]
            best_score, best_piece = -inf, None
            for piece, start_offset, score, can_follow in steps:
                path_score = path_scores[start_offset] + score
                if path_score > best_score and can_follow[backpointers[start_offset]]:
                    best_score, best_piece = path_score, piece
                    if has_unique_path:
                        break
            path_scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) > check_threshold:
                if boundary := _find_convergence_point(backpointers, suffix_length):
                    yield _backtrack_path(backpointers, boundary)
                    del path_scores[:boundary], backpointers[:boundary]
                # Doubling keeps the cost of the checks linear in the text length even if paths are slow to converge.
                check_threshold = max(self.max_length, 2 * len(backpointers))
        yield _backtrack_path(backpointers, len(backpointers) - 1)

    def _context(self, suffix: str) -> tuple[MemoDict, tuple, int]:
        """Build the state for the longest suffix that can start a piece: transitions, pieces ending here, and length."""
        suffixes = (suffix[start:] for start in range(len(suffix)))
        steps = tuple(
            self._steps[piece]
            for piece in suffixes
            if piece in self.scores or len(piece) == 1
        )
        return MemoDict(partial(self._context_after, suffix)), steps, len(suffix)

    def _context_after(
        self, suffix: str, character: str
    ) -> tuple[MemoDict, tuple, int]:
        suffix += character
        while len(suffix) > 1 and suffix not in self.prefixes:
            suffix = suffix[1:]
        return self._contexts[suffix]

    def _step(self, piece: str) -> tuple[str, int, float, Mapping[str, bool]]:
        if self.by_merges:
            return (
                piece,
                -len(piece),
                0.0,
                MemoDict(partial(self._stay_apart, right=piece)),
            )
        return (
            piece,
            -len(piece),
            self.scores.get(piece, self.unknown_score),
            defaultdict(lambda: True),
        )

    def history(self, piece: str) -> tuple[tuple[float, str, str], ...]:
        """Return the next merge's score and the first and last symbol at each stage of merging a piece's characters."""
        symbols, stages = list(piece), []
        while True:
            pair_scores = [self.scores.get(a + b, -inf) for a, b in pairwise(symbols)]
            stages.append(
                (best_score := max(pair_scores, default=-inf), symbols[0], symbols[-1])
            )
            if best_score == -inf:
                return tuple(stages)
            merge_index = pair_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as the same two pieces, merging the best, then leftmost, pair first.

        Each side merges independently until the two symbols at the boundary form the highest-scoring pair.
        """
        if not left:
            return self._histories[right][-1][1] == right
        left_stages = iter(self._histories[left])
        right_stages = iter(self._histories[right])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_stages
        ), next(right_stages)
        while (
            not left_score
            < self.scores.get(left_symbol + right_symbol, -inf)
            >= right_score
        ):
            if left_score < right_score:
                right_score, right_symbol, _ = next(right_stages)
            elif left_score > -inf:
                left_score, _, left_symbol = next(left_stages)
            else:
                return left_symbol == left and right_symbol == right
        return False


def _find_convergence_point(backpointers: list[str], suffix_length: int) -> int:
    """Return the latest boundary shared by the paths to the last `suffix_length + 1` boundaries."""
    frontier = set(
        range(max(len(backpointers) - 1 - suffix_length, 0), len(backpointers))
    )
    while len(frontier) > 1:
        boundary = max(frontier)
        frontier.remove(boundary)
        frontier.add(boundary - len(backpointers[boundary]))
    return frontier.pop()


def _backtrack_path(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(piece := backpointers[boundary])
        boundary -= len(piece)
    pieces.reverse()
    return pieces
