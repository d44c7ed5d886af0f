import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelterlake.llm import queries
from shelterlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from shelterlake.llm.trie_join import find_near_duplicate_edges
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import LOWER_ASCII, EDGE_CASE_DOCUMENTS, documents
from tests.support import to_multiset, read_table


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def partition(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def group_by_pairwise_distance(fingerprints, distance: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    )
    return partition(fingerprints, edges)


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = group_by_pairwise_distance([fp for _, fp in doc_fingerprints], 4)
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in docs_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def links(spark, fingerprints, distance: int, **options) -> list[tuple]:
    rows = [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints]
    signed_df = create_local_dataframe(spark, rows, "fingerprint long")
    return [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(signed_df, distance, **options).collect()
    ]


@pytest.mark.parametrize(
    "distance, max_rows", [(0, 99), (1, 99), (4, 999), (4, 24), (9, 999)]
)
def test_connected_components_match_brute_force_comparison(spark, distance, max_rows):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(150):
        fp = rng.getrandbits(rng.choice((48, 64)))
        for _ in range(6):
            bits_to_flip = rng.sample(range(64), distance + rng.randrange(2))
            fingerprints.add(fp := fp ^ sum(1 << bit for bit in bits_to_flip))
    edges = links(spark, fingerprints, distance, max_pair_rows=max_rows)
    assert partition(fingerprints, edges) == group_by_pairwise_distance(
        fingerprints, distance
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = [1 << a | 1 << b for a, b in combinations(range(64), 2)]
    edges = links(spark, fingerprints, 4)
    assert len(edges) <= 5 * len(fingerprints)
    assert len(set(partition(fingerprints, edges).values())) == 1


def test_edge_cases_match_reference(spark):
    result_rows = find_near_duplicate_groups(
        documents(spark, EDGE_CASE_DOCUMENTS), 4, 4
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(reference_groups(EDGE_CASE_DOCUMENTS))


def test_sample_matches_reference(spark, sample_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(sample_root / "sf0.01", "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_groups(rows)
    ]
    assert to_multiset(
        queries.find_near_duplicates(spark, str(sample_root / "sf0.01"))
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = drop_near_duplicates(docs_df, 4, 4)
    assert deduped_df.columns == docs_df.columns and to_multiset(
        deduped_df
    ) <= to_multiset(docs_df)
    expected_ids = [1, 4, 7, 7, None, -11, 12, 13, 14, 15, 2**62]
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(zip(expected_ids))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, []), 4, 4).isEmpty()
