"""Data skew tests: one group holds a third of all rows, with broadcast joins and AQE disabled."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shelterlake.llm import warc
from shelterlake.llm.exact_dedup import find_exact_duplicate_groups
from shelterlake.llm.repeated_spans import remove_repeated_spans
from shelterlake.llm.simhash import find_near_duplicate_groups
from tests.support import to_multiset

IDS = range(3600)


@pytest.fixture(scope="module")
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def copies(unaided):
    text_expr = "sha2(string(IF(id % 3 = 0, 0, id)), 256) AS text"
    return unaided.range(len(IDS), numPartitions=3).selectExpr(
        "id AS doc_id", text_expr
    )


def test_exact_dedup_handles_skew(copies):
    groups_df = find_exact_duplicate_groups(copies).select(
        "doc_id", "keep_id", "group_size"
    )
    assert to_multiset(groups_df) == to_multiset(
        [(n, n, 1) if n % 3 else (n, 3597, 1200) for n in IDS]
    )


def test_near_dedup_handles_skew(copies):
    groups_df = find_near_duplicate_groups(copies, 4, 4).select(
        "doc_id", "component_id"
    )
    assert to_multiset(groups_df) == to_multiset([(n, n if n % 3 else 0) for n in IDS])


def test_repeated_span_removal_handles_skew(copies):
    result_df = remove_repeated_spans(copies, 64).select("doc_id", F.length("kept"))
    assert to_multiset(result_df) == to_multiset([(n, 64 if n % 3 else 0) for n in IDS])


def test_revisit_resolution_handles_skew(unaided, copies, tmp_path):
    pages_df = copies.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        warc.pages_to_captures(pages_df, datetime.now(timezone.utc)), archive_dir
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(unaided, archive_dir))
    expected = [(n, None if n % 3 or not n else 0) for n in IDS]
    assert to_multiset(resolved_df.select("page_id", "refers_to")) == to_multiset(
        expected
    )
