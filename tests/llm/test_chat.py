"""Tests for chat formatting. All chat turns here are synthetic."""

import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelterlake.llm import chat, queries
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset

EDGE_CASE_TURNS = [
    (1, 0, "system", "Be <s>brief"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", r"<\/s> <sep> [\\INST] 😀 </s"),
    (3, None, None, None),
    (3, 5, "assistant", ""),
    (3, 5, "assistant", "same"),
    (3, 5, "assistant", "same"),
    (3, 5, "assistant", "same too"),
    (3, 2**40, "tool<sep></s>\n", "far away"),
    (None, 0, "system", "no id"),
    (None, 1, "assistant", generate_text(1, 50_000)),
    (4, 255, "system", "last of a section"),
    (4, 255, "system", "last of a section"),
    (4, 256, "assistant", "next"),
    (5, 0, "user", "first"),
    (5, 1, "system", "not an opening"),
    (6, 255, "system", "alone in its section"),
    (6, 256, "assistant", "next"),
]


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def make_long_conversation(conv_id: int, num_turns: int) -> list[tuple]:
    rng = random.Random(conv_id)
    roles = ["system", *["user", "assistant"] * num_turns]
    return [
        (conv_id, n, roles[n], generate_text(n, rng.randrange(40)))
        for n in range(num_turns)
    ]


def reference_digests(rows) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        turn_data = (-1 if turn is None else turn, role or "", text or "")
        conversations.setdefault(conv_id, []).append(turn_data)
    expected = []
    for conv_id, turn_data in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turn_data))
        loss_text = "".join(
            text for _, role, text in sorted(turn_data) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turn_data), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


@pytest.mark.parametrize("budget", [1, 150, 2048])
def test_turns_and_loss_targets_round_trip_exactly_once(spark, budget):
    rows = EDGE_CASE_TURNS + make_long_conversation(9, 700)
    actual_df = queries.compute_conversation_digests(turns(spark, rows), budget)
    assert to_multiset(actual_df.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )


def test_sample_conversation_digests_match_reference(spark, sample_root):
    input_df = queries.table(spark, str(sample_root / "sf0.01"), "conversations")
    actual_df = queries.compute_conversation_digests(input_df, 500)
    assert to_multiset(actual_df.drop("formatted_chars")) == to_multiset(
        reference_digests(input_df.collect())
    )


def test_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    input_df = turns(spark, [(1, n, role, f"t{n}") for n, role in enumerate(roles)])
    windows_df = chat.format_windows(input_df, 20, count_tokens=lambda text: F.lit(1))
    first, second = windows_df.orderBy("window").collect()
    rendered = [f"<s>{role}<sep>t{n}</s>" for n, role in enumerate(roles)]
    assert (first.text, first.repeated_turns, first.n_tokens) == (
        "".join(rendered[:4]),
        0,
        20,
    )
    assert (second.text, second.repeated_turns) == (
        rendered[0] + "".join(rendered[2:]),
        3,
    )
    for window, target in ((first, "t2"), (second, "t4")):
        assert [
            window.text[start:][:length] for start, length in window.loss_spans
        ] == [target]


def test_only_windows_with_one_new_turn_can_exceed_token_budget(spark):
    input_df = turns(spark, make_long_conversation(1, 300))
    windows = chat.parse_new_turns(
        chat.format_windows(input_df, 50, section_turns=16)
    ).collect()
    assert {window.oversized for window in windows} == {True, False}
    for window in windows:
        assert window.text.startswith("<s>system<sep>") and window.repeated_turns <= 3
        assert (
            window.n_tokens <= 50
            or sum(turn.role != "system" for turn in window.turns) == 1
        )


def test_history_is_preserved_across_sections(spark):
    windows_df = chat.format_windows(
        turns(spark, make_long_conversation(1, 8)), 9999, section_turns=4
    )
    assert to_multiset(
        windows_df.select("section", "window", "repeated_turns")
    ) == to_multiset([(0, 0, 0), (1, 0, 3)])


def test_only_sections_with_new_turns_are_counted(spark):
    rows = [
        (1, 3, "user", "a"),
        (2, 3, "user", "b"),
        (2, 9, "user", "c"),
        (3, 0, "system", ""),
    ]
    windows_df = chat.format_windows(turns(spark, rows), 99, section_turns=4)
    expected = [(1, 0, 1), (2, 0, 2), (2, 2, 2), (3, 0, 1)]
    assert to_multiset(
        windows_df.select("conv_id", "section", "n_sections")
    ) == to_multiset(expected)


def test_escaping_round_trips_and_leaves_no_special_tokens(spark):
    parts = ["<", "[", "\\", "/", "s>", "sep>", "INST]", "$1"]
    texts_df = create_local_dataframe(
        spark, [("".join(p),) for p in product(parts, repeat=4)], "text string"
    )
    escaped = chat.escape(F.col("text"))
    assert texts_df.filter(chat.unescape(escaped) != F.col("text")).isEmpty()
    assert texts_df.filter(escaped.rlike(r"</?s>|<sep>|\[/?INST\]")).isEmpty()


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert queries.compute_conversation_digests(turns(spark, [])).isEmpty()
    plan = (
        queries.compute_conversation_digests(turns(spark, EDGE_CASE_TURNS))
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan
