import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelterlake.llm import queries
from shelterlake.llm.packing import (
    assemble_sequences,
    pack_minimum_slack_bins,
    pack_pieces,
)
from shelterlake.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import to_multiset, read_table

EDGE_CASE_CHARS = [*"  \n\t\u00a0\u2003\u0085\x1ca1.é中😀'"]
EDGE_CASE_CHARS += ["'s", "ll", "<|endoftext|>", "word", "\r\n"]


def reference_chunks(rows, tokenizer_name: str, capacity: int):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_get_sequence_lengths(packed_rows) -> list[int]:
    """Assert that no sequence has gaps or overlaps, and return the length of each."""
    sequences = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences.setdefault(row.sequence_id, []).append(row)
    for rows in sequences.values():
        assert [row.offset for row in rows] == [
            0,
            *accumulate(row.length for row in rows),
        ][:-1]
    return [sum(row.length for row in rows) for rows in sequences.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = np.random.default_rng(0)
    rows = EDGE_CASE_DOCUMENTS + [
        (n, "".join(rng.choice(EDGE_CASE_CHARS, n % 40))) for n in range(3000)
    ]
    pieces_df = tokenize_pieces(
        documents(spark, rows), resolve_tokenizer_path(name), 16, 0
    )
    assert to_multiset(pieces_df) == to_multiset(reference_chunks(rows, name, 16))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_minimizes_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, bin_count in pack_minimum_slack_bins(remaining, 30):
        for _ in range(bin_count):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = (
                longest + sum(c) for n in range(11) for c in combinations(others, n)
            )
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            assert pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_sample_packing_is_near_optimal(spark, sample_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(sample_root / "sf0.01", "documents")
    ]
    packed_rows = queries.pack_documents(spark, str(sample_root / "sf0.01")).collect()
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in reference_chunks(rows, queries.TOKENIZER, 2048)
    ]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    lengths = validate_and_get_sequence_lengths(packed_rows)
    assert max(lengths) <= 2048
    assert len(lengths) <= sum(lengths) / 2048 * 1.002 + 1


def test_packing_handles_duplicate_null_and_non_positive_lengths(spark):
    lengths = [3] * 40 + [4] * 20 + [10] * 30 + [None, 0, -2]
    pieces_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(n, 9) for n in lengths], "length int, offset int"
        )
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        pieces_df.drop("offset")
    )
    assert (
        validate_and_get_sequence_lengths(packed_df.filter("length > 0").collect())
        == [10] * 50
    )
    assert packed_df.filter("sequence_id IS NULL AND offset IS NULL").count() == 3


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:7])
    packed_df = pack_pieces(
        tokenize_pieces(docs_df, resolve_tokenizer_path(queries.TOKENIZER), 64, 0), 64
    )
    sequences = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.tokens
        )


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces are longer than 10"):
        pack_pieces(create_local_dataframe(spark, [(11,), (10,)], "length long"), 10)


def test_empty_input(spark):
    assert pack_pieces(queries.tokenize_documents(documents(spark, [])), 2048).isEmpty()
