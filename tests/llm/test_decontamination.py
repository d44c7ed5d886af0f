"""All benchmark items in this module are synthetic test data."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelterlake.llm import bm25, queries
from shelterlake.llm.arrays import mix64, counts_to_offsets, counts_to_parent_indices
from shelterlake.llm.decontamination import (
    ContaminationCriteria,
    drop_contaminated,
    find_leaks,
)
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_table

QUESTION = generate_text(101, 40)
ANSWER = generate_text(102, 12)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, generate_text(103, 400), "yes"),
    (3, None, None),
    (4, "?!", ""),
    (None, None, generate_text(104, 15)),
]


def items(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "item_id long, question string, answer string"
        )
    )


def find_leaked_item_ids(spark, texts, item_rows):
    leaks_df = find_leaks(documents(spark, enumerate(texts)), items(spark, item_rows))
    return [
        [leak.item_id for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("bounds_at_once", [50, 1 << 17])
@pytest.mark.parametrize("common_share", [0, 0.6, 0.95])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 1.0])
def test_bm25_search_matches_brute_force_scoring(
    monkeypatch, threshold, common_share, bounds_at_once
):
    monkeypatch.setattr(bm25, "_BOUNDS_AT_ONCE", bounds_at_once)
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 25)) % 300 for _ in range(150)]
    query_words = [np.unique(rng.zipf(1.2, n) % 400) for n in range(0, 200, 5)] + [
        np.unique(entries[7])
    ]

    doc_freq = Counter(word for entry in entries for word in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            word: math.log(1 + (150 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * (count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(entry) / mean_length)))
            for word, count in Counter(entry).items()
        }
        for query_id, words in enumerate(query_words):
            score = sum(weights.get(word, 0) for word in words) / sum(weights.values())
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    entry_ids = counts_to_parent_indices([len(entry) for entry in entries])
    hashes = mix64(np.concatenate(entries).view(np.uint64))
    index = bm25.build_index(entry_ids, hashes, threshold * common_share)
    terms = [
        bm25.lookup_term_ids(index, mix64(words.view(np.uint64)))
        for words in query_words
    ]
    terms = [term_ids[term_ids >= 0] for term_ids in terms]
    hits = bm25.search(
        index, np.concatenate(terms), counts_to_offsets([*map(len, terms)]), threshold
    )
    assert expected and {
        (q, entry): score for q, entry, score in hits
    } == pytest.approx(expected)


def test_common_term_has_no_posting_list_but_contributes_to_score():
    hashes = mix64(np.array([[0, n] for n in range(1, 1001)], np.uint64).ravel())
    index = bm25.build_index(counts_to_parent_indices([2] * 1000), hashes, reserve=0.3)
    common, rare = terms = bm25.lookup_term_ids(index, hashes[:2])
    assert np.diff(index.term_blocks)[[common, rare]].tolist() == [0, 1]
    assert list(bm25.search(index, terms, counts_to_offsets([1, 1]), 1.0)) == []
    assert list(bm25.search(index, terms, counts_to_offsets([2]), 1.0)) == [
        (0, 0, pytest.approx(1))
    ]
    with pytest.raises(ValueError, match="above 0.3"):
        list(bm25.search(index, terms, counts_to_offsets([2]), 0.3))


@pytest.mark.parametrize(
    "criteria", [ContaminationCriteria(), ContaminationCriteria(min_score=1e-6)]
)
def test_overlaps_match_brute_force_comparison(spark, criteria):
    rng = np.random.default_rng(1)

    def generate_tokens(max_length: int) -> list[str]:
        return rng.choice(list("abcd"), rng.integers(max_length + 1)).tolist()

    def count_overlapping_tokens(part: list[str], text: list[str]) -> int:
        ngram_size = min(len(part), 4)
        starts = (
            n
            for n in range(len(part) - ngram_size + 1)
            if "".join(part[n:][:ngram_size]) in "".join(text)
        )
        return len({start + n for start in starts for n in range(ngram_size)})

    texts = [generate_tokens(120) for _ in range(60)]
    qa_pairs = [(generate_tokens(20), generate_tokens(5)) for _ in range(50)]
    expected = []
    for (doc_id, text), (item_id, parts) in product(
        enumerate(texts), enumerate(qa_pairs)
    ):
        counts = [(count_overlapping_tokens(part, text), len(part)) for part in parts]
        both_overlap = any(parts) and all(n / size >= 0.5 for n, size in counts if size)
        item_text = "".join(parts[0] + parts[1])
        is_quoted = any(
            item_text[n : n + 13] in "".join(text) for n in range(len(item_text) - 12)
        )
        if (
            both_overlap
            or is_quoted
            or any(n >= 10 and n / size >= 0.7 for n, size in counts)
        ):
            expected.append(
                (doc_id, item_id, *(n / size if size else None for n, size in counts))
            )

    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = items(
        spark, [(n, *map(" ".join, parts)) for n, parts in enumerate(qa_pairs)]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, criteria).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert len(expected) > 100 and to_multiset(leaks_df.drop("score")) == to_multiset(
        expected
    )


def test_detects_short_item_from_question_or_answer_alone(spark):
    rows = [
        (n, generate_text(200 + n, n - n // 2), generate_text(300 + n, n // 2))
        for n in range(20, 33)
    ]
    texts = [
        f"{generate_text(n, n)} {part} {generate_text(n + 1, 50)}"
        for n, *parts in rows
        for part in parts
    ]
    assert find_leaked_item_ids(spark, texts, rows) == [
        [n] for n, *parts in rows for _ in parts
    ]


def test_detects_item_from_widely_separated_ngrams(spark):
    parts = generate_text(401, 32), generate_text(402, 32)
    ngrams = [
        " ".join(part.split()[n : n + 4]) for part in parts for n in range(0, 32, 8)
    ]
    texts = [
        f" {generate_text(403, 100)} ".join(subset) for subset in (ngrams, ngrams[1:])
    ]
    assert find_leaked_item_ids(spark, texts, [(1, *parts)]) == [[1], []]


def test_detects_items_from_their_most_common_terms(spark):
    shared_prefix = generate_text(500, 10)
    rows = [(n, f"{shared_prefix} a{n} b{n} c{n} d{n}", "yes") for n in range(100)]
    assert find_leaked_item_ids(spark, [shared_prefix, "yes"], rows) == [
        list(range(100)),
        [],
    ]


@pytest.mark.parametrize("sizes", [(200, 200), (30, 29), (60, 9), (9, 60)])
def test_flags_13_word_excerpts_but_not_12_word_excerpts(spark, sizes):
    parts = generate_text(601, sizes[0]), generate_text(602, sizes[1])
    words = " ".join(parts).split()
    excerpts = [
        words[n : n + size] for size in (12, 13) for n in range(len(words) - size + 1)
    ]
    texts = [" ".join(["before", *excerpt, "after"]) for excerpt in excerpts]
    expected = [[1] if len(excerpt) == 13 else [] for excerpt in excerpts]
    assert find_leaked_item_ids(spark, texts, [(1, *parts)]) == expected


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 1600])
def test_detects_leaks_regardless_of_position_formatting_or_minor_edits(
    spark, max_index_bytes
):
    item = f"{QUESTION} {ANSWER}"
    edited = " ".join(
        "changed" if n % 15 == 7 else word for n, word in enumerate(item.split())
    )
    cases = [
        (f"{generate_text(n, n)} {item} {generate_text(n + 1, n % 7)}", [1])
        for n in range(70)
    ]
    cases += [
        (item.upper().replace(" ", ",\n“"), [1]),
        (edited, [1]),
        (QUESTION, [1]),
        (f"{generate_text(1, 50_000)} {item} {BENCHMARK_ITEMS[2][1]}", [1, 2]),
        (generate_text(104, 15), [None]),
        (" ".join(sorted(item.split())), []),
        (" ".join(QUESTION.split()[:8]) + " yes", []),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    leaks_df = find_leaks(
        docs_df, items(spark, BENCHMARK_ITEMS), max_index_bytes=max_index_bytes
    )
    leaks = [row.leaks for row in leaks_df.orderBy("doc_id").collect()]
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        ids for _, ids in cases
    ]
    assert leaks[0][0][1:] == pytest.approx((1, 1, 1))
    assert leaks[72][0][2:] == (1, 0) and leaks[74][0][2:] == (None, 1)


@pytest.mark.parametrize("rows", [BENCHMARK_ITEMS, BENCHMARK_ITEMS[3:5], []])
def test_keeps_uncontaminated_edge_case_documents(spark, rows):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, items(spark, rows))
    assert (clean_df.columns, to_multiset(clean_df)) == (
        docs_df.columns,
        to_multiset(docs_df),
    )


def test_flags_exactly_the_sample_documents_quoting_a_benchmark_item(
    spark, sample_root
):
    sample_dir = sample_root / "sf0.01"
    item_texts = [row["text"] for row in read_table(sample_dir, "benchmark")]
    doc_rows = read_table(sample_dir, "documents")
    expected_ids = {
        row["doc_id"]
        for row in doc_rows
        if any(item_text in row["text"] for item_text in item_texts)
    }
    result_rows = queries.find_benchmark_leaks(spark, str(sample_dir)).collect()
    flagged_ids = {row.doc_id for row in result_rows if row.contaminated}
    assert (
        len(result_rows) == len(doc_rows)
        and expected_ids
        and flagged_ids == expected_ids
    )


def test_empty_input(spark):
    assert drop_contaminated(
        documents(spark, []), items(spark, BENCHMARK_ITEMS)
    ).isEmpty()
