import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelterlake.llm.minimizers import segments
from shelterlake.llm.repeated_spans import remove_repeated_spans
from shelterlake.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import read_table


def reference_repeated_spans(rows, length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    expected = Counter()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(b for b, masked in zip(text, removal_mask) if not masked),
        ] += 1
    return expected


def removed(spark, rows, length: int, **options) -> Counter:
    result = remove_repeated_spans(documents(spark, rows), length, **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 9, b"\0", b"\xff", b"\x80b"]), max_size=40
    ),
    st.integers(8, 45),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(parts, length, bucket_count):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - length + 1, 0))
    keys = [(i % bucket_count, text[i : i + length]) for i in starts]
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % bucket_count, length
    )
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize("length", [8, 31, 200])
def test_edge_cases_match_reference(spark, length):
    assert removed(spark, EDGE_CASE_DOCUMENTS, length) == reference_repeated_spans(
        EDGE_CASE_DOCUMENTS, length
    )


def test_sample_matches_reference(spark, sample_root):
    sample = read_table(sample_root / "sf0.001", "documents")
    rows = [(row["doc_id"], row["text"]) for row in sample]
    assert removed(spark, rows, 200) == reference_repeated_spans(rows, 200)


def test_repeated_span_must_reach_min_length_within_one_document(spark):
    text = generate_text(1, 200)
    too_short, exact = text[:199], text[300:500]
    rows = [
        (1, f"<{too_short}>"),
        (2, f"[{too_short}]"),
        (3, f"<{exact}>"),
        (4, f"[{exact}]"),
    ]
    rows += [(5, exact[:100]), (6, exact[100:]), (7, "z" * 200), (8, "y" * 201)]
    deduped_texts = {doc_id: text for doc_id, _, _, text in removed(spark, rows, 200)}
    assert deduped_texts == {i: text.encode() for i, text in rows} | {
        3: b"<>",
        4: b"[]",
        8: b"",
    }


@pytest.mark.parametrize("max_bucket", [1, 10])
def test_splitting_skewed_buckets_preserves_results(spark, max_bucket):
    rng = random.Random(0)
    passage = generate_text(0, 60)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(150)))

    rows = [
        (i, generate_noise() + passage[: rng.choice((90, 195, 250))] + generate_noise())
        for i in range(150)
    ]
    assert removed(spark, rows, 200, max_bucket=max_bucket) == reference_repeated_spans(
        rows, 200
    )


def test_periodic_text_produces_few_segments():
    data = np.frombuffer(b"ab " * 100_000, np.uint8)
    blocks = list(segments(data, np.array([0, len(data)]), 200))
    assert sum(len(block["first"]) for block in blocks) < 50
    assert (
        sum((block["windows"] * block["copies"]).sum() for block in blocks)
        == len(data) - 199
    )


def test_empty_input(spark):
    assert not removed(spark, [], 200)
