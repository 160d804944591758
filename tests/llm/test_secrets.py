"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from ludomine.errors import SettingError
from ludomine.llm import automata, queries, secrets
from ludomine.llm.automata import compile_patterns
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_table, documents, prose
from tests.support.tables import write_table

GENERIC_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def find_generic_spans(text):
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(GENERIC_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_automaton_finds_all_match_end_offsets_in_one_pass(monkeypatch):
    monkeypatch.setattr(automata, "LANE_BYTES", 8)
    patterns = [
        "ab+c?",
        "(a|bc)*c{2}",
        "(?i:ab)[^a]{1,3}a",
        r"c(ab){2,}|\x41.",
        "(|a)b{0}c",
    ]
    automaton = compile_patterns(patterns)
    for text in (
        "".join(random.Random(0).choices("abcA\n", [4, 4, 4, 1, 1], k=300)),
        "a" + "b" * 50,
        "c" + "ab" * 20,
    ):
        ends, match_masks = automaton.match_ends(np.frombuffer(text.encode(), np.uint8))
        for pattern_index, pattern in enumerate(map(re.compile, patterns)):
            spans = itertools.combinations(range(len(text) + 1), 2)
            expected = {
                end for start, end in spans if pattern.fullmatch(text, start, end)
            }
            assert set(ends[match_masks >> pattern_index & 1 == 1]) == expected, pattern


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).accepts) == 4
    assert len(compile_patterns(["a|aa|aaa+"], anchored=True).accepts) == 3


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "a+?", "(?=a)b", r"(a)\1", "a*", "(a", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(SettingError):
        compile_patterns([pattern])


def test_generic_findings_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "Z9" * 6,
    ]
    parts += ["0123abcd", "f", "é", "😀", "\n", "secret="]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghijklmnop",
        "0123abcd",
        "0123abcd",
        "token=" + "f" * 100_000,
    ]
    texts += [prose(0, 400_000) + "é passwd:'0123456789abcdef'"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(2000)]
    write_table(tmp_path, "documents", make_documents_table(enumerate(texts)))

    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        spans = find_generic_spans(text)
        assert row.spans == ",".join(spans), text
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans)
            for kind, *_ in GENERIC_PATTERNS
        ]
    assert all(sum(row[column] for row in actual) > 20 for column in (1, 2, 3))


def test_detects_and_redacts_known_secret_formats(spark):
    fake_secrets = {
        "github": "ghp_" + "Xy9" * 12,
        "slack": "xoxb-" + "Made-Up-" * 3,
        "stripe": "sk_live_" + "MadeUp" * 4,
        "jwt": "eyJ" + "MadeUp" * 3 + ".eyJ" + "MadeUp" * 3 + ".MadeUp",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    }
    df = documents(
        spark,
        [
            (doc_id, f"é {secret} end")
            for doc_id, secret in enumerate(fake_secrets.values())
        ],
    )
    actual = [
        [tuple(span) for span in row.spans]
        for row in sorted(secrets.find_secrets(df).collect())
    ]
    assert actual == [
        [(kind, 2, 2 + len(secret))] for kind, secret in fake_secrets.items()
    ]
    assert {row.text for row in secrets.redact_secrets(df).collect()} == {
        "é [REDACTED] end"
    }


def test_redaction_preserves_non_secret_text(spark):
    cases = {
        'token = "0123456789abcdef0123" stays': 'token = "[REDACTED]" stays',
        "AKIAMADEUPMADEUP12 and AKIAMADEUPMADEUP12": "[REDACTED] and [REDACTED]",
        "see db://app:madeup@host/x": "see db://app:[REDACTED]host/x",
        **{text: text for text in [*EDGE_CASE_TEXTS, "token=short", prose(0)]},
    }
    df = documents(spark, [*enumerate(cases), (None, "One"), (None, "One")])
    redacted_df = secrets.redact_secrets(df)
    assert redacted_df.columns == df.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        "One",
        "One",
        *cases.values(),
    ]
    assert not any(row.spans for row in secrets.find_secrets(redacted_df).collect())
    assert secrets.find_secrets(df.limit(0)).collect() == []
