"""All pages and archives in this module, including corrupt ones, are synthetic test data."""

import gzip
import random
import re
import zlib
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException

from shelterlake.llm import queries, queries_sql, warc
from shelterlake.llm.warc_files import read_records
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import to_multiset, settings

DATE = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
NESTED_WARC_PAYLOAD = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", NESTED_WARC_PAYLOAD),
    (2, "http://a.example/2", NESTED_WARC_PAYLOAD),
    (2, "http://a.example/2", NESTED_WARC_PAYLOAD),
    (None, None, NESTED_WARC_PAYLOAD),
    (3, "http://a.example/\r\nWARC-Type: revisit", None),
    (4, "", ""),
    (6, "http://a.example/large", "x" * (1 << 24)),
]


def digest(content: str | bytes) -> str:
    return b32encode(
        sha1(content.encode() if isinstance(content, str) else content).digest()
    ).decode()


def archive(spark, rows, archive_dir, **options) -> str:
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df, DATE), str(archive_dir), **options
    )
    return str(archive_dir)


def read_resolved_records(spark, archive_dir: str):
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return resolved_df.select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = archive(spark, PAGES, tmp_path / "out")
    nested = (len(NESTED_WARC_PAYLOAD.encode()), digest(NESTED_WARC_PAYLOAD))
    empty = (0, digest(""))
    assert to_multiset(read_resolved_records(spark, archive_dir)) == to_multiset(
        [
            (2, "response", None, *nested),
            (3, "response", None, *empty),
            (4, "revisit", 3, *empty),
        ]
        + [(page_id, "revisit", 2, *nested) for page_id in (2, 5, None)]
        + [(6, "response", None, 1 << 24, digest(PAGES[-1][2]))]
    )


def test_restores_revisit_payloads(spark, tmp_path):
    captures_df = warc.read_archives(
        spark, archive(spark, PAGES[:-1], tmp_path / "out")
    )
    missing_response_df = captures_df.filter("NOT page_id <=> 3").selectExpr(
        "*", "0 AS n"
    )
    restored_df = warc.restore_payloads(missing_response_df)
    assert to_multiset(
        restored_df.selectExpr("page_id", "string(payload)")
    ) == to_multiset(
        [(page_id, NESTED_WARC_PAYLOAD) for page_id in (5, 2, 2, None)] + [(4, None)]
    )


def test_streams_compressed_files_with_arbitrary_payload_bytes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        b"WARC/",
        b"WARC",
        b"WA",
        b"\r\n\r\nWARC/1.1\r\n",
        b"\xff\x00",
        b"\x1f\x8b\x08",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=n % 90)) + rng.randbytes(n % 200)
        for n in range(3000)
    ]
    header_template = b"WARC/1.1\r\nNumber: %d\r\nContent-Length: %d\r\n\r\n"
    records = [
        header_template % (n, len(payload)) + payload + b"\r\n\r\n"
        for n, payload in enumerate(payloads)
    ]
    (tmp_path / "by record.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "at_once.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        result_rows = read_records(spark, str(tmp_path)).collect()
    actual = sorted(
        (int(row.headers["number"]), bytes(row.payload)) for row in result_rows
    )
    assert actual == sorted([*enumerate(payloads)] * 3)


def test_written_files_conform_to_warc_spec(spark, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        archive(spark, PAGES[:-1], tmp_path / "out", archive_bytes=1000)
    records = {}
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            assert int(fields["Content-Length"]) == len(block) - 4
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
            assert fields["WARC-Date"] == "2025-03-09T02:30:00Z"
            records[fields["WARC-Record-ID"]], remaining = (
                fields,
                decompressor.unused_data,
            )
    assert len(records) == len(PAGES) - 1
    for revisit in (
        fields for fields in records.values() if fields["WARC-Type"] == "revisit"
    ):
        original = records[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_deduplicates_existing_archives_with_new_record_ids(spark, tmp_path):
    source_dir = archive(spark, PAGES[:-1], tmp_path / "in", min_bytes=1)
    target_dir = str(tmp_path / "out")
    assert (
        read_resolved_records(spark, source_dir)
        .filter("record_type = 'response'")
        .count()
        == 3
    )
    warc.deduplicate_archives(spark, source_dir, target_dir)
    expected_dir = archive(spark, PAGES[:-1], tmp_path / "direct")
    assert to_multiset(read_resolved_records(spark, target_dir)) == to_multiset(
        read_resolved_records(spark, expected_dir)
    )
    combined_df = read_records(spark, source_dir).union(read_records(spark, target_dir))
    assert len({row.headers["warc-record-id"] for row in combined_df.collect()}) == 12


def test_handles_third_party_records_and_orphaned_revisit(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\n"
        b"X-Note: one\r\n two\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    warc.deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert to_multiset(
        read_resolved_records(spark, str(tmp_path / "out"))
    ) == to_multiset([(None, "revisit", None, None, "ABC")])


def test_corrupt_warc_error_includes_file_name(spark, tmp_path):
    truncated_record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated_record))
    with pytest.raises(PythonException, match="cut.warc.gz is not a sound WARC file"):
        read_records(spark, str(tmp_path)).collect()


def test_truncated_gzip_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:10]
    )
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
            read_records(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert read_resolved_records(spark, archive(spark, [], tmp_path / "out")).isEmpty()
    assert warc.restore_payloads(
        warc.read_archives(spark, str(tmp_path / "out"))
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        archive(spark, [], tmp_path / "out")


def test_sample_matches_sql(spark, sample_root):
    columns, expected = run_sql(
        queries_sql.ARCHIVED_PAGE_RECORDS, sample_root / "sf0.01", "pages"
    )
    result_df = queries.archive_pages(spark, str(sample_root / "sf0.01"))
    assert to_multiset(result_df.select(*columns)) == to_multiset(expected)
