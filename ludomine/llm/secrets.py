"""Credential detection and redaction, with all rules compiled into one deterministic finite automaton (DFA).

A single pass over the bytes finds the end offsets of all matches, at a cost independent of the number of rules.
Small per-rule automata then run only around those offsets: backwards to find the starts and forwards to find the
longest match. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.llm.automata import compile_patterns
from ludomine.llm.texts import byte_lengths, flatten_bytes, ranges_by_size

PLACEHOLDER = "[REDACTED]"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the prefix `lead` followed by `secret`, with non-overlapping leftmost-longest semantics.

    A match whose secret is shorter than `min_length` characters is discarded, but still consumes the matched text.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Generic assignments and keys first, then the published formats of well-known credentials.
RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule("url_password", r"[^\s:/@]+@", min_length=5, lead=r"://[\w.-]+:"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)*(\r?\n-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (`kind`, `start`, `end`) for full matches, for each input row.

    Offsets are in code points, ends are exclusive, and spans are sorted by start offset, then by rule order.
    Spans of different kinds may overlap. Null or empty text has no spans. Null ids and duplicate rows get no special
    handling, other columns are ignored, and empty input returns no rows.
    """
    scanner = _get_scanner(tuple(rules))

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, text, matches in scanner.scan(texts):
            char_offsets = _code_point_offsets(text)
            spans_by_row[row] = [
                (
                    rules[match.rule].kind,
                    char_offsets[match.start],
                    char_offsets[match.end],
                )
                for match in matches
            ]
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))

    find_spans_udf = F.arrow_udf(
        find_spans, "array<struct<kind: string, start: int, end: int>>"
    )
    return documents.select(
        "doc_id", find_spans_udf(F.col("text").cast("string")).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows and columns.

    Overlapping secrets share one placeholder. A rule's `lead`, such as `password = `, is kept. Null text stays null.
    """
    scanner = _get_scanner(tuple(rules))

    def redact_batch(texts: pa.Array) -> pa.Array:
        indices = np.arange(len(texts))
        redacted_texts = []
        for row, text, matches in scanner.scan(texts):
            indices[row] = len(texts) + len(redacted_texts)
            redacted_texts.append(
                placeholder.encode()
                .join(_iter_non_secret_segments(text, matches))
                .decode(errors="replace")
            )
        return pa.concat_arrays([texts, pa.array(redacted_texts, texts.type)]).take(
            indices
        )

    return documents.withColumn(
        "text", F.arrow_udf(redact_batch, "string")(F.col("text").cast("string"))
    )


class _Match(NamedTuple):
    """A match as byte offsets within one text. Matches sort by start offset, then by rule index."""

    start: int
    rule: int
    secret_start: int
    end: int


class _RuleMatcher:
    """Resolves a rule's match end offsets into its leftmost-longest matches."""

    def __init__(self, rule_index: int, rule: SecretRule) -> None:
        self.number = rule_index
        self.min_length = rule.min_length
        self.pattern = f"({rule.lead})({rule.secret})"
        self.backwards = compile_patterns([self.pattern], backwards=True)
        self.forwards = compile_patterns([self.pattern], anchored=True)
        self.lead = compile_patterns([rule.lead], anchored=True) if rule.lead else None

    def matches(self, text: memoryview, ends: list[int]) -> Iterator[_Match]:
        end = 0
        for start in reversed(self._starts(text, ends)):
            if start >= end:
                end = start + self.forwards.longest_match(text[start:])
                secret_start = start + (
                    self.lead.longest_match(text[start:end]) if self.lead else 0
                )
                if (
                    len(str(text[secret_start:end], "utf-8", "replace"))
                    >= self.min_length
                ):
                    yield _Match(start, self.number, secret_start, end)

    def _starts(self, text: memoryview, ends: list[int]) -> list[int]:
        """Return match start offsets in descending order. The reverse scan skips text with no match in progress."""
        starts, position = [], len(text)
        for end in reversed(ends):
            if end > position:
                continue
            for position, state in zip(
                range(end - 1, -1, -1), self.backwards.states(text[:end][::-1])
            ):
                if self.backwards.accepts[state]:
                    starts.append(position)
                elif state == 0:
                    break
        return starts


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.matchers = [
            _RuleMatcher(rule_index, rule) for rule_index, rule in enumerate(rules)
        ]
        self.combined = compile_patterns([matcher.pattern for matcher in self.matchers])

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, memoryview, list[_Match]]]:
        """Yield the row index, bytes and sorted matches for each text with at least one match.

        Texts are concatenated for scanning. A match that spans two texts is dropped, as it has no start in its row.
        """
        for rows in ranges_by_size(byte_lengths(texts)):
            data, offsets = flatten_bytes(texts[rows].fill_null(""))
            ends, rule_masks = self.combined.match_ends(data)
            bounds = np.searchsorted(ends, offsets, side="right")
            for row in np.flatnonzero(np.diff(bounds)):
                text = memoryview(data[offsets[row] : offsets[row + 1]])
                match_slice = slice(bounds[row], bounds[row + 1])
                if matches := self._resolve(
                    text, ends[match_slice] - offsets[row], rule_masks[match_slice]
                ):
                    yield rows.start + row, text, matches

    def _resolve(
        self, text: memoryview, ends: np.ndarray, rule_masks: np.ndarray
    ) -> list[_Match]:
        return sorted(
            match
            for matcher in self.matchers
            for match in matcher.matches(
                text, ends[rule_masks >> matcher.number & 1 == 1].tolist()
            )
        )


_get_scanner = cache(_Scanner)


def _code_point_offsets(text: memoryview) -> np.ndarray:
    """Map each UTF-8 byte offset to its code point offset."""
    is_leading_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    return np.append(0, np.cumsum(is_leading_byte))


def _iter_non_secret_segments(
    text: memoryview, matches: list[_Match]
) -> Iterator[memoryview]:
    redacted_end = -1
    for start, end in sorted((match.secret_start, match.end) for match in matches):
        if start > redacted_end:
            yield text[max(redacted_end, 0) : start]
        redacted_end = max(redacted_end, end)
    yield text[redacted_end:]
