"""Compile regular expressions into minimal deterministic finite automata (DFAs) over bytes.

Patterns are combined into one position automaton (Glushkov NFA), converted to a DFA by subset construction, and
minimised with Moore's partition refinement. Sets of positions are stored as bitsets in Python integers.

Patterns may use ASCII literals, escapes, classes, `.`, groups, `(?i:...)`, `|` and the greedy quantifiers. Anchors,
lookarounds, lazy quantifiers and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

from ludomine.errors import SettingError

MAX_STATES = 200_000
MAX_PATTERNS = 63
LANE_BYTES = 256

_TOKEN = re.compile(
    r"\(\?i?:|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\{\d+(?:,\d*)?\}|.", re.DOTALL
)
_UNSUPPORTED_SYNTAX = re.compile(r"[?*+^${]|\{.+|\\[AZzbB0-9]")
_QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit i of `accepts[state]` is set if the state accepts pattern i."""

    transitions: np.ndarray
    byte_classes: np.ndarray
    accepts: np.ndarray

    def match_ends(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets of all matches and the `accepts` bitmask at each, in one pass over the bytes.

        The data is split into lanes for a vectorised scan, each speculatively beginning in the start state.
        Mispredicted lanes are rescanned until they converge with the speculative path, usually a byte or two in prose.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        visited = np.empty(lanes.shape, np.int32)
        rows = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            rows = self._next_row.take(rows + column, out=visited[step], mode="clip")
        visited = visited.T.ravel()[: len(data)]

        path = memoryview(visited)
        text = memoryview(data)
        next_row = memoryview(self._next_row)
        for offset in range(LANE_BYTES, len(data), LANE_BYTES):
            while offset < len(text) and path[offset] != (
                row := next_row[path[offset - 1] + text[offset]]
            ):
                path[offset] = row
                offset += 1

        hits = np.flatnonzero((self.accepts != 0)[visited >> 8])
        return hits + 1, self.accepts[visited[hits] >> 8]

    def states(self, data: memoryview) -> Iterator[int]:
        """Yield the state after each byte. Intended for short spans around a match."""
        row, next_row = 0, memoryview(self._next_row)
        for byte in data:
            row = next_row[row + byte]
            yield row >> 8

    def longest_match(self, data: memoryview) -> int:
        """Return the length of the longest prefix that an anchored automaton accepts, or 0 if there is none."""
        longest = 0
        accepts = memoryview(self.accepts)
        is_dead = memoryview(self._is_dead)
        for length, state in enumerate(self.states(data), 1):
            if accepts[state]:
                longest = length
            elif is_dead[state]:
                break
        return longest

    @cached_property
    def _next_row(self) -> np.ndarray:
        """Flattened transition table with 256 entries per state, each holding the next state's row offset."""
        return (self.transitions[:, self.byte_classes] << 8).astype(np.int32).ravel()

    @cached_property
    def _is_dead(self) -> np.ndarray:
        return (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        ) & (self.accepts == 0)


def compile_patterns(
    patterns: Sequence[str], anchored: bool = False, backwards: bool = False
) -> Automaton:
    """Compile patterns into one DFA. Matches start anywhere unless `anchored`; `backwards` matches reversed input."""
    if len(patterns) > MAX_PATTERNS:
        raise SettingError(f"One automaton takes {MAX_PATTERNS} patterns at most.")
    nfa = _PositionAutomatonBuilder(backwards)
    fragments = [nfa.add(pattern) for pattern in patterns]
    first = reduce(or_, (fragment.first for fragment in fragments), 0)
    class_ids = {
        mask: class_id for class_id, mask in enumerate(dict.fromkeys(nfa.reading))
    }

    # A DFA state is a pair of bitsets: the positions that may come next, and the patterns that have just matched.
    state_ids = {(first, 0): 0}
    transitions = []
    target_ids = {}
    queue = deque(state_ids)
    while queue:
        expected, _ = queue.popleft()
        for reached in {expected & mask for mask in class_ids}.difference(target_ids):
            following = reduce(
                or_,
                (nfa.follow[position] for position in _members(reached)),
                0 if anchored else first,
            )
            state = following, sum(
                1 << index
                for index, fragment in enumerate(fragments)
                if reached & fragment.last
            )
            if state not in state_ids:
                state_ids[state] = len(state_ids)
                queue.append(state)
            target_ids[reached] = state_ids[state]
        transitions.append([target_ids[expected & mask] for mask in class_ids])
        if len(state_ids) > MAX_STATES:
            raise SettingError(
                f"These patterns need over {MAX_STATES} states; replace counted repeats by '+'."
            )

    transitions, accepts = _minimise_dfa(
        np.array(transitions), np.array([matched for _, matched in state_ids], np.int64)
    )
    return Automaton(
        transitions, np.array([class_ids[mask] for mask in nfa.reading]), accepts
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA by splitting blocks of states until all states in a block transition to the same blocks."""
    blocks, n_blocks = accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        block_ids = {}
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == n_blocks:
            _, representatives = np.unique(blocks, return_index=True)
            return blocks[transitions[representatives]], accepts[representatives]
        n_blocks = len(block_ids)


def _members(bit_set: int) -> Iterator[int]:
    while bit_set:
        yield (highest := bit_set.bit_length() - 1)
        bit_set ^= 1 << highest


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and the bitsets of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PositionAutomatonBuilder:
    """Builder for a Glushkov NFA, with one position per literal or character class in a pattern."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.follow: list[int] = []
        self.reading = [0] * 256

    def add(self, pattern: str) -> _Fragment:
        try:
            re.compile(pattern.encode("ascii"))
        except (re.error, UnicodeEncodeError) as error:
            raise SettingError(
                f"'{pattern}' is not an ASCII regular expression: {error}"
            ) from error
        fragment = self._alternatives(deque([*_TOKEN.findall(pattern), ")"]), re.NOFLAG)
        if fragment.optional:
            raise SettingError(f"The pattern '{pattern}' matches the empty text.")
        return fragment

    def _alternatives(self, tokens: deque[str], flags: re.RegexFlag) -> _Fragment:
        branches = [_Fragment()]
        while (token := tokens.popleft()) != ")":
            if token == "|":
                branches.append(_Fragment())
            else:
                branches[-1] = self._then(
                    branches[-1], self._repeated(token, tokens, flags)
                )
        return _Fragment(*(reduce(or_, field) for field in zip(*branches)))

    def _repeated(
        self, token: str, tokens: deque[str], flags: re.RegexFlag
    ) -> _Fragment:
        saved_tokens = tokens.copy()
        copies = [self._atom(token, tokens, flags)]
        min_count, max_count = _parse_quantifier(tokens)
        copies += [
            self._atom(token, saved_tokens.copy(), flags)
            for _ in range((max_count or min_count) - 1)
        ]
        if max_count is None:
            self._then(copies[-1], copies[-1])
        parts = (
            copy if i < min_count else copy._replace(optional=True)
            for i, copy in enumerate(copies[:max_count])
        )
        return reduce(self._then, parts, _Fragment())

    def _atom(self, token: str, tokens: deque[str], flags: re.RegexFlag) -> _Fragment:
        if token.startswith("("):
            return self._alternatives(
                tokens, re.IGNORECASE if token == "(?i:" else flags
            )
        if _UNSUPPORTED_SYNTAX.fullmatch(token):
            raise SettingError(
                f"A finite automaton cannot use '{token}' where it stands in a pattern."
            )
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for (byte,) in re.findall(token.encode(), bytes(range(256)), flags):
            self.reading[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self.backwards:
            left, right = right, left
        for position in _members(left.last):
            self.follow[position] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
        )


def _parse_quantifier(tokens: deque[str]) -> tuple[int, int | None]:
    if tokens[0] in _QUANTIFIERS:
        return _QUANTIFIERS[tokens.popleft()]
    if re.match(r"\{\d", tokens[0]):
        bounds = tokens.popleft()[1:-1].split(",")
        return int(bounds[0]), int(bounds[-1]) if bounds[-1] else None
    return 1, 1
