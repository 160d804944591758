"""Tests for resolving WARC revisit records. All captures are synthetic."""

import gzip
import random

import pytest

from ludomine.llm.revisits import resolve_revisits
from ludomine.llm.warc import parse_records, read_records

PROFILE = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    name,
    warc_type,
    url,
    second,
    status,
    headers,
    payload=b"",
    profile="server-not-modified",
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    fields = {
        "WARC-Type": warc_type,
        "warc-record-id": name,
        "WARC-Target-URI": url,
        "WARC-Date": (
            None
            if second is None
            else f"2024-01-01T00:{second // 60:02d}:{second % 60:02d}Z"
        ),
        "WARC-Profile": PROFILE + profile if warc_type == "revisit" else None,
        "Content-Length": len(block),
    }
    header_lines = [
        "WARC/1.1",
        *(f"{key}: {value}" for key, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def response(name, url, second, *headers, status=200, payload=None):
    return record(
        name,
        "response",
        url,
        second,
        status,
        headers,
        name.encode() if payload is None else payload,
    )


def revisit(name, url, second, *headers):
    return record(name, "revisit", url, second, 304, headers)


def parse_and_resolve(spark, records):
    df = spark.createDataFrame(
        [(raw, 0, "") for raw in records], "record binary, row int, head string"
    )
    return resolve_revisits(parse_records(df)).collect()


def test_as_of_join_handles_skewed_url_across_range_partitions(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    captures = [
        (
            rng.randrange(200),
            f"{i:04d}",
            f"http://a.example/{max(rng.randrange(-15, 15), 0)}",
            i % 40 == 0,
        )
        for i in range(1200)
    ]
    records = [
        (response if is_response else revisit)(name, url, second)
        for second, name, url, is_response in captures
    ]

    def find_original(second, url):
        return max(
            (
                other[:2]
                for other in captures
                if other[2:] == (url, True) and other[0] < second
            ),
            default=[None],
        )

    expected = {
        name: find_original(second, url)[-1]
        for second, name, url, is_response in captures
        if not is_response
    }
    actual = parse_and_resolve(session, records)
    assert (
        len(actual) == len(expected)
        and {row.record_id: row.original_id for row in actual} == expected
    )
    assert all(
        row.payload == (row.original_id and row.original_id.encode()) for row in actual
    )


def test_cache_validators_determine_outcome(spark):
    cases = [
        (['ETag: W/"1"'], ['etag: "1"'], "resolved"),
        (
            ['ETag: "1"', "Last-Modified: Monday"],
            ['ETag: "2"', "Last-Modified: Monday"],
            "validator_mismatch",
        ),
        (['ETag: "1"', "Last-Modified: Monday"], ["Last-Modified: Monday"], "resolved"),
        (["Last-Modified: Monday"], ["Last-Modified: Friday"], "validator_mismatch"),
        ([], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"'], [], "resolved"),
    ]
    records = []
    for i, (stored_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://a.example/{i}"
        records += [
            response("older", url, 0, *revisit_headers),
            response("latest", url, 1, *stored_headers),
        ]
        records.append(revisit(str(i), url, 2, *revisit_headers))
    actual = [
        (row.outcome, row.payload) for row in sorted(parse_and_resolve(spark, records))
    ]
    assert actual == [
        (outcome, b"latest" if outcome == "resolved" else None) for *_, outcome in cases
    ]


def test_updates_only_permitted_headers_and_preserves_payload(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\n"
    stored_headers = [
        "Content-Type: image/png",
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Note: é\r\n folded",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "set-cookie: c",
        "Expires: 12:00",
    ]
    records = [
        response(
            "full",
            "<HTTP://A.Example:80/p?b=1&a=2>",
            1,
            *stored_headers,
            payload=payload,
        ),
        revisit("again", "http://a.example/p?a=2&b=1#top", 2, *revisit_headers),
    ]
    (row,) = parse_and_resolve(spark, records)
    assert row.payload == payload
    assert list(map(tuple, row.headers)) == [
        ("content-type", "image/png"),
        ("content-length", "9"),
        ("x-note", "é folded"),
        ("set-cookie", "c"),
        ("expires", "12:00"),
    ]


def test_handles_malformed_and_edge_case_records(spark):
    url = "http://a.example/"
    others = [
        None,
        b"",
        b"\xff garbage",
        response("error", url, 2, status=500),
        response("undated", url, None),
    ]
    others += [response("full", url, 1)] * 2 + [
        record("same", "revisit", url, 3, 200, [], profile="identical-payload")
    ]
    unresolved = [
        revisit("at once", url, 1),
        revisit("undated", url, None),
        revisit("nowhere", None, 3),
    ]
    resolved = [revisit("twice", url, 3)] * 2 + [
        revisit(None, url, 3),
        record("bare", "revisit", url, 3, None, []),
    ]
    actual = parse_and_resolve(spark, [*others, *unresolved, *resolved])
    assert sorted(
        (row.outcome, row.record_id or "", row.original_id) for row in actual
    ) == [
        *(
            ("no_earlier_response", name, None)
            for name in ("at once", "nowhere", "undated")
        ),
        *(("resolved", name, "full") for name in ("", "bare", "twice", "twice")),
    ]
    assert parse_and_resolve(spark, []) == []


def test_files_are_split_by_content_length(spark, tmp_path):
    records = [
        response(str(i), "http://a.example/", 1, payload=b"\r\n\r\nWARC/1.1\r\n")
        for i in range(6)
    ]
    (tmp_path / "plain file.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    assert (
        sorted(
            row.record + b"\r\n\r\n"
            for row in read_records(spark, str(tmp_path)).collect()
        )
        == records
    )
    (tmp_path / "cut.warc").write_bytes(records[0][:-10])
    with pytest.raises(Exception, match="cut.warc has a record that is cut short"):
        read_records(spark, str(tmp_path)).collect()
