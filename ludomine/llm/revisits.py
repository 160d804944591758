"""Resolve a crawl's "not modified" revisit records to their original responses.

When a server answers a conditional request with 304, the crawler stores only the headers. The payload comes from the
latest prior full response for the same URL, provided the validators match, and its headers are updated as described
in RFC 9111 (sections 3.2 and 4.3.4).

The as-of join range-partitions a narrow timeline of all captures. A URL with millions of captures spans many
partitions, and each partition needs only the last response from the preceding ones. Payloads are joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomine.llm.storage import checkpoint, store
from ludomine.llm.urls import canonical_url
from ludomine.llm.warc import header

RESOLVED = "resolved"
NO_ORIGINAL = "no_earlier_response"
MISMATCH = "validator_mismatch"

# Headers that a 304 cannot update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of `warc.parse_records`, including duplicates.

    Each row has `record_id`, `url`, `fetched_at`, `outcome`, `original_id` and `original_at`, plus the merged
    `headers` and the original `payload` if the outcome is 'resolved'. The original is the latest 200 response strictly
    before the revisit, with ties broken by the largest record id, then content hash. If there is none, or the revisit
    has no valid URL or timestamp, the outcome is 'no_earlier_response'. If the validators differ, it is
    'validator_mismatch', with no fallback to an older response. Other columns and record types are ignored, so input
    without such revisits returns no rows.
    """
    captures = records.select(
        "record_id",
        "warc_type",
        "profile",
        "url",
        "fetched_at",
        "status",
        "headers",
        "payload",
    )
    # Materialise so that records are parsed once, row ids are stable, and the timeline scan skips payloads.
    id_columns = {
        "row": F.monotonically_increasing_id(),
        "content_hash": F.xxhash64("headers", "payload"),
    }
    captures = store(
        captures.withColumns({**id_columns, "page": canonical_url(F.col("url"))}),
        "captures",
    )
    responses = captures.filter(
        (F.col("warc_type") == "response") & (F.col("status") == 200)
    )
    is_not_modified = F.col("profile").contains("/server-not-modified") | (
        F.col("status") == 304
    )
    revisits = captures.filter((F.col("warc_type") == "revisit") & is_not_modified)

    original = F.struct("record_id", "fetched_at", "headers", "payload").alias(
        "original"
    )
    joined = revisits.join(
        _join_latest_prior_response(revisits, responses), "row", "left"
    )
    # Give each unmatched revisit a unique join key to avoid skew on null keys.
    joined = joined.withColumn(
        "original_row", F.coalesce("original_row", -1 - F.col("row"))
    )
    joined = joined.join(
        responses.select(F.col("row").alias("original_row"), original),
        "original_row",
        "left",
    )

    stored_headers, revisit_headers = (
        F.coalesce(headers, F.array())
        for headers in (F.col("original.headers"), F.col("headers"))
    )
    outcome = (
        F.when(F.isnull("original"), NO_ORIGINAL)
        .when(_validators_match(stored_headers, revisit_headers), RESOLVED)
        .otherwise(MISMATCH)
    )
    is_resolved = F.col("outcome") == RESOLVED
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "fetched_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.fetched_at").alias("original_at"),
        F.when(is_resolved, _merge_headers(stored_headers, revisit_headers)).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def _join_latest_prior_response(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Map each revisit's `row` to the `original_row` of its page's latest prior response with an as-of join."""
    # Revisits sort first on timestamp ties, so only strictly earlier responses match.
    sort_columns = [
        "page",
        "fetched_at",
        "is_response",
        "record_id",
        "content_hash",
        "row",
    ]
    captures = revisits.withColumn("is_response", F.lit(False)).union(
        responses.withColumn("is_response", F.lit(True))
    )
    timeline = captures.select(*sort_columns).dropna(subset=["page", "fetched_at"])
    timeline = checkpoint(
        timeline.repartitionByRange(*sort_columns).withColumn(
            "range", F.spark_partition_id()
        )
    )

    response = F.when(F.col("is_response"), F.struct(*sort_columns))
    last_per_partition = timeline.groupBy("range").agg(F.max(response).alias("last"))
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Safe to broadcast: one row per partition, regardless of crawl size.
    carryover = F.broadcast(
        last_per_partition.select(
            "range", F.max("last").over(preceding_partitions).alias("carried")
        )
    )

    running_window = (
        Window.partitionBy("range", "page")
        .orderBy(*sort_columns[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_match = F.last(
        F.when(F.col("is_response"), F.col("row")), ignorenulls=True
    ).over(running_window)
    carryover_match = F.when(
        F.col("carried.page") == F.col("page"), F.col("carried.row")
    )
    matched = timeline.join(carryover, "range").withColumn(
        "original_row", F.coalesce(local_match, carryover_match)
    )
    return matched.filter(~F.col("is_response")).select("row", "original_row")


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Use weak ETag comparison if both sides have an ETag, else Last-Modified. A 304 with neither always matches."""
    stored_etag, revisit_etag = (
        F.regexp_replace(header(headers, "etag"), r"\AW/", "")
        for headers in (stored_headers, revisit_headers)
    )
    stored_date, revisit_date = (
        header(headers, "last-modified")
        for headers in (stored_headers, revisit_headers)
    )
    return F.coalesce(
        stored_etag == revisit_etag,
        stored_date == revisit_date,
        F.isnull(revisit_etag) & F.isnull(revisit_date),
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Drop the stored headers that the 304 replaces and append its updatable headers."""
    connection = F.array_join(
        F.filter(revisit_headers, lambda field: field["name"] == "connection")["value"],
        ",",
    )
    hop_by_hop_names = F.split(F.lower(connection), r"\s*,\s*")

    def is_updatable(field: Column) -> Column:
        return ~field["name"].isin(*PROTECTED_HEADERS) & ~F.array_contains(
            hop_by_hop_names, field["name"]
        )

    retained_headers = F.filter(
        stored_headers,
        lambda field: ~(
            F.array_contains(revisit_headers["name"], field["name"])
            & is_updatable(field)
        ),
    )
    return F.concat(retained_headers, F.filter(revisit_headers, is_updatable))
