from hashlib import sha256

import pytest

from shelterlake.llm import queries, queries_sql
from shelterlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.corpus import LOWER_ASCII, EDGE_CASE_DOCUMENTS, documents, run_sql
from tests.support import to_multiset


def reference_exact_dedup(rows) -> list[tuple]:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER_ASCII), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(
    "options", [{}, {"chunk_sentences": 2, "id_bits": 1}, {"id_bits": 2}]
)
def test_edge_cases_match_reference_despite_chunk_hash_collisions(spark, options):
    similar_texts = [
        "a b",
        "b a",
        "a  b",
        "a b ",
        " a b",
        "A B",
        "ab",
        "a",
        "b",
        "c",
        "a b a b",
        " ",
        "  ",
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(similar_texts, 100))
    rows += [(doc_id, text and text.replace(" ", ".")) for doc_id, text in rows]
    groups_df = find_exact_duplicate_groups(documents(spark, rows), **options)
    assert to_multiset(groups_df.drop("id_hash", "content_hash")) == to_multiset(
        reference_exact_dedup(rows)
    )


def test_sample_matches_sql(spark, sample_root):
    columns, expected = run_sql(
        queries_sql.EXACT_DUPLICATES, sample_root / "sf0.01", "documents"
    )
    result_df = queries.find_exact_duplicates(spark, str(sample_root / "sf0.01"))
    assert (result_df.columns, to_multiset(result_df)) == (
        columns,
        to_multiset(expected),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) <= to_multiset(docs_df)
    expected_ids = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in reference_exact_dedup(EDGE_CASE_DOCUMENTS)
        if is_kept
    ]
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(expected_ids)


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
