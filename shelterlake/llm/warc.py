"""WARC deduplication: store each payload once and write duplicates as revisit records.

A capture is a row of ``page_id``, ``url``, ``date``, ``http_head``, ``payload`` and
``payload_digest``. Captures read from revisit records have a digest but a null payload.
Only headers are shuffled by digest, to avoid skew from payloads with millions of captures.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterlake.llm.rows import (
    ROW_KEY,
    salted_join_groups,
    filter_by_keep_flag,
    null_to_empty,
    row_key,
    settle,
    materialize_with_ids,
)
from shelterlake.llm.warc_files import read_records, write_records

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_CAPTURE_COLUMNS = ["page_id", "url", "date", "http_head", "payload", "payload_digest"]
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_HEADER_BYTES = 512


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC digest format."""
    groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda g: F.lpad(F.conv(g, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def pages_to_captures(pages: DataFrame, date: datetime) -> DataFrame:
    """Convert ``(page_id, url, html)`` rows to captures. Null html becomes an empty payload."""
    payload = null_to_empty("html").cast("binary")
    http_head = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.length(payload).cast("string"), F.lit("\r\n\r\n")
    )
    cols = (
        "page_id",
        "url",
        F.lit(date),
        http_head.cast("binary"),
        payload,
        sha1_base32(payload),
    )
    return pages.select(*cols).toDF(*_CAPTURE_COLUMNS)


def write_archives(
    captures: DataFrame,
    folder: str,
    *,
    min_bytes: int = 0,
    archive_bytes: int = 1 << 25,
) -> None:
    """Write one record per capture, with new WARC headers, to a folder that must not exist yet.

    Payloads of at least ``min_bytes`` are deduplicated by digest: the first capture by id (nulls
    last) and then date is written as a response, and the rest as revisits. Smaller payloads are
    always written as responses. The same rules apply to duplicate rows. A capture without a
    payload remains a revisit, even if it has no matching response.

    A null URL defaults to ``about:blank`` and a null date to the current time. Each file holds
    about ``archive_bytes`` before compression.
    """
    captures = captures.select(*_CAPTURE_COLUMNS).withColumns(
        {
            "url": F.coalesce("url", F.lit(UNKNOWN_URL)),
            "date": F.coalesce("date", F.lit(datetime.now().astimezone())),
            "payload_bytes": F.length("payload"),
        }
    )
    key_cols = row_key("page_id", "url", "date", "http_head", "payload")
    headers = materialize_with_ids(captures.select("*", *key_cols).drop("payload"))
    is_small = F.coalesce(F.col("payload_bytes") < min_bytes, F.lit(False))
    flagged_df = _with_original_header(headers.filter(~is_small))
    flagged_df = settle(
        flagged_df.withColumn("kept", F.expr("serial <=> original.serial"))
    )

    def build_record_id(*parts: Column | str) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(folder), *parts))
        return F.regexp_replace(digest, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")

    originals = filter_by_keep_flag(
        captures.filter(F.col("payload_bytes") >= min_bytes), key_cols, flagged_df
    )
    records = originals.select("*", *key_cols).select(
        _build_warc_record(RESPONSE, build_record_id(*ROW_KEY))
    )
    if min_bytes > 0:
        records = records.union(
            captures.filter(is_small).select(_build_warc_record(RESPONSE, F.uuid()))
        )
    original_id = build_record_id(*(f"original.{name}" for name in ROW_KEY))
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": F.when(F.isnotnull("original"), _format_urn(original_id)),
        "WARC-Refers-To-Target-URI": _escape_newlines("original.url"),
        "WARC-Refers-To-Date": _format_warc_date("original.date"),
    }
    revisits = flagged_df.filter("NOT kept").withColumn("payload", F.lit(b""))
    records = records.union(
        revisits.select(
            _build_warc_record(REVISIT, build_record_id("serial"), revisit_fields)
        )
    )

    (mean_bytes,) = headers.agg(F.coalesce(F.avg("payload_bytes"), F.lit(0))).first()
    write_records(
        records, folder, 1 + int(archive_bytes // (mean_bytes + _HEADER_BYTES))
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's response and revisit records as captures with a ``record_type`` column.

    A response's digest is computed from its payload, and a revisit's is taken from its header.
    """
    headers = F.col("headers")
    record_type = headers["warc-type"]
    header_digest = F.upper(
        F.regexp_replace(headers["warc-payload-digest"], "(?i)^sha1:", "")
    )
    cols = (
        headers["page-id"].try_cast("long"),
        headers["warc-target-uri"],
        headers["warc-date"].try_cast("timestamp"),
        "http_head",
        F.when(record_type == RESPONSE, F.col("payload")),
        F.when(record_type == RESPONSE, sha1_base32("payload")).otherwise(
            header_digest
        ),
        record_type,
    )
    records = read_records(spark, folder).filter(record_type.isin(RESPONSE, REVISIT))
    return records.select(*cols).toDF(*_CAPTURE_COLUMNS, "record_type")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return ``read_archives`` headers, joining each revisit to the first response by digest.

    Adds the full ``payload_bytes`` and that response's ``refers_to`` (its id), ``refers_to_url``
    and ``refers_to_date``. The ``refers_to*`` columns are null for responses, and all four are
    null for unresolved revisits.
    """
    with_size_df = captures.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    header_cols = ["page_id", "url", "date", "payload_digest", "record_type"]
    headers = materialize_with_ids(with_size_df.select(*header_cols, "payload_bytes"))
    original = F.when(F.col("record_type") == REVISIT, F.col("original"))
    return _with_original_header(headers).select(
        *header_cols,
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        original["page_id"].alias("refers_to"),
        original["url"].alias("refers_to_url"),
        original["date"].alias("refers_to_date"),
    )


def restore_payloads(captures: DataFrame) -> DataFrame:
    """Reverse deduplication by filling null payloads from captures with the same digest.

    All rows are preserved, including duplicates. A payload stays null if its digest is null or
    unmatched. Other columns are ignored. Joins are salted to spread hot digests across tasks.
    """
    captures = materialize_with_ids(captures.select(*_CAPTURE_COLUMNS))
    responses = captures.filter("payload IS NOT NULL")
    revisits = captures.filter("payload IS NULL")
    agg_exprs = F.count("*").alias("n"), F.count("payload").alias("held")
    revisit_digests = settle(
        captures.groupBy("payload_digest").agg(*agg_exprs).filter("held < n")
    )
    matched_df = salted_join_groups(
        responses, revisit_digests, "payload_digest", "inner"
    )
    payloads = settle(
        matched_df.groupBy("payload_digest", "n").agg(F.min("payload").alias("payload"))
    )
    restored_df = salted_join_groups(
        revisits.drop("payload"), payloads, "payload_digest", "left"
    )
    return responses.select(*_CAPTURE_COLUMNS).union(
        restored_df.select(*_CAPTURE_COLUMNS)
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, **options
) -> None:
    """Deduplicate the responses and revisits in ``source`` into ``target`` via ``write_archives``."""
    write_archives(read_archives(spark, source), target, **options)


def _with_original_header(headers: DataFrame) -> DataFrame:
    """Add ``original``, the header of the first capture with a payload and the same digest."""
    extra_cols = [name for name in headers.columns if name not in _CAPTURE_COLUMNS]
    candidate = F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", "date", "url", *extra_cols
    )
    original = F.min(F.when(F.isnotnull("payload_bytes"), candidate)).alias("original")
    originals = settle(
        headers.groupBy("payload_digest").agg(original, F.count("*").alias("n"))
    )
    return salted_join_groups(headers, originals, "payload_digest", "left").drop("n")


def _build_warc_record(
    record_type: str, record_id: Column, extra_fields: dict[str, Column] | None = None
) -> Column:
    """Serialize a complete WARC record, omitting header fields with null values."""
    block = F.concat(F.coalesce("http_head", F.lit(b"")), "payload")
    media_type = F.when(F.length("http_head") > 0, "application/http;msgtype=response")
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": _format_warc_date("date"),
        "WARC-Target-URI": _escape_newlines("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), sha1_base32(block)),
        **(extra_fields or {}),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": media_type.otherwise("application/octet-stream"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record")


def _format_urn(uuid: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _escape_newlines(url_col: str) -> Column:
    return F.replace(
        F.replace(url_col, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _format_warc_date(timestamp_col: str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, regardless of the session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc = F.timestamp_add("SECOND", F.unix_seconds(timestamp_col), epoch).cast("string")
    return F.concat(F.replace(utc, F.lit(" "), F.lit("T")), F.lit("Z"))
