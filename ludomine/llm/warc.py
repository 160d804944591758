"""Read WARC files (ISO 28500) and parse their records."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomine.errors import InvalidInputError
from ludomine.llm.storage import resolve_filesystem
from ludomine.llm.texts import SLICE_BYTES

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_MAX_SUBSTRING_LENGTH = 2**31 - 1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one binary `record` per row. Each file is streamed by a single task.

    A truncated or non-WARC file fails the job with an error naming the file, so that no record is silently dropped.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(_read_record_batches, "record binary")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each `record` into `record_id`, `warc_type`, `profile`, `url`, `fetched_at` and its HTTP message.

    The message consists of `status`, `headers` as an array of (`name`, `value`) with names lower-cased and folded lines
    joined, and the binary `payload`. Missing or malformed fields are null.
    """
    record = F.col("record").cast("binary")
    parsed = records.select(
        record.alias("record"), _extract_header_block(record).alias("head")
    )
    parsed = parsed.select(
        _parse_header_fields(F.col("head")).alias("warc"),
        _extract_body(F.col("head"), F.col("record")).alias("rest"),
    )

    def get_warc_header(name: str) -> Column:
        return header(F.col("warc"), name)

    content_length = F.coalesce(
        get_warc_header("content-length").try_cast("int"), F.lit(_MAX_SUBSTRING_LENGTH)
    )
    parsed = parsed.select(
        "warc", F.substring("rest", F.lit(1), content_length).alias("block")
    )
    parsed = parsed.withColumn(
        "head",
        F.when(
            F.startswith("block", F.lit(b"HTTP/")),
            _extract_header_block(F.col("block")),
        ),
    )
    return parsed.select(
        get_warc_header("warc-record-id").alias("record_id"),
        F.lower(get_warc_header("warc-type")).alias("warc_type"),
        get_warc_header("warc-profile").alias("profile"),
        F.btrim(get_warc_header("warc-target-uri"), F.lit("<>")).alias("url"),
        get_warc_header("warc-date").try_cast("timestamp").alias("fetched_at"),
        F.regexp_extract("head", r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_header_fields(F.col("head")).alias("headers"),
        F.coalesce(_extract_body(F.col("head"), F.col("block")), "block").alias(
            "payload"
        ),
    )


def header(headers: Column, name: str) -> Column:
    """Return the first value of the header with the given lower-case name, or null if it is absent."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def _extract_header_block(message: Column) -> Column:
    """Extract the text before the first blank line. Spark searches strings bytewise, so non-UTF-8 payloads are safe."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_body(header_block: Column, message: Column) -> Column:
    return F.substring(
        message,
        F.octet_length(header_block) + len(_BLANK_LINE) + 1,
        F.lit(_MAX_SUBSTRING_LENGTH),
    )


def _parse_header_fields(header_block: Column) -> Column:
    def parse_field(line: Column) -> Column:
        value = F.substring(line, F.instr(line, ":") + 1, F.lit(_MAX_SUBSTRING_LENGTH))
        name = F.lower(F.trim(F.substring_index(line, ":", 1)))
        return F.struct(name.alias("name"), F.btrim(value, F.lit(" \t")).alias("value"))

    lines = F.split(F.regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def _read_record_batches(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in (
        record
        for batch in files
        for path in batch["path"].to_pylist()
        for record in _iter_records(path)
    ):
        buffer.append(record)
        n_bytes += len(record)
        if n_bytes >= SLICE_BYTES:
            yield pa.record_batch({"record": buffer})
            buffer, n_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _iter_records(path: str) -> Iterator[bytes]:
    file_system, file_path = resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_stream(file_path)) as stream:
        for header_block in filter(bytes.strip, stream):
            if not header_block.startswith(b"WARC/"):
                raise InvalidInputError(
                    f"{path} has {header_block[:40]!r} where a WARC record should begin."
                )
            while not header_block.endswith(_BLANK_LINE.encode()) and (
                line := stream.readline()
            ):
                header_block += line
            length_match = _CONTENT_LENGTH.search(header_block)
            if not length_match or len(
                content_block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise InvalidInputError(
                    f"{path} has a record that is cut short or has no Content-Length."
                )
            yield header_block + content_block
