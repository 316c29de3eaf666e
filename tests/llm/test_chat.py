"""Tests for chat formatting. All inline conversations are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm import chat, queries
from tallyhouse.llm.chat import digest_windows, format_windows, parse_turns
from tests.frames import create_df, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

CONTROL_TOKEN_TEXTS = [
    r"\### Assistant: </turn> ok",
    "<turn>system<text>x</turn>\n",
    r"<\turn> <\\/turn> <\| \<",
    "<",
    "</turn",
]


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(3)
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_edge_case_turns_round_trip(spark, tokenizer_path, library_ids):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[1:-1])
    ]
    rows += [
        (2, turn, role, text)
        for turn, text in enumerate(CONTROL_TOKEN_TEXTS)
        for role in ("assistant", text)
    ]
    rows += [
        (3, None, "assistant", "last"),
        (3, 0, None, "b"),
        (3, -1, "user", "a"),
        (3, -1, "user", "a"),
    ]
    rows += [
        (4, 0, "assistant", "ab"),
        (4, 0, "assistant", "ab c"),
        (4, 0, "assistant", "a"),
    ]
    rows += [
        (None, 0, "system", "alone"),
        (5, 0, "system", "long " * 100),
        (5, 1, "user", "x"),
        (5, 2, "user", "y"),
    ]
    windows_df = format_windows(
        create_turns_df(spark, rows), tokenizer_path, budget=60, history=20
    ).cache()
    assert {row[:5] for row in collect_tuples(digest_windows(windows_df))} == set(
        expected_digests(rows)
    )
    for window in windows_df.collect():
        assert window.n_tokens == len(library_ids(window.text))
        assert window.over_budget == (window.n_tokens > 60)
        assert "<|" not in window.text


def test_long_conversation_keeps_system_turn_and_history_across_segments(
    spark, tokenizer_path, no_broadcasts
):
    turns = [
        ("system", "Be brief."),
        *((("assistant", "user")[turn % 2], f"line {turn}") for turn in range(1, 9000)),
    ]
    rows = [(8, turn, *pair) for turn, pair in enumerate(turns)]
    windows = (
        format_windows(
            create_turns_df(spark, rows), tokenizer_path, budget=120, history=35
        )
        .sort("first_turn")
        .collect()
    )
    offset = 0
    for window in windows:
        window_turns = parse_turns(window.text)
        new_turns = window_turns[window.repeated_turns :]
        assert window.first_turn == offset and window.n_tokens <= 120
        assert window_turns[: window.repeated_turns] == (
            [turns[0], *turns[offset - 2 : offset]] if offset else []
        )
        assert new_turns == turns[offset : offset + len(new_turns)]
        targets = [text for role, text in new_turns if role == "assistant"]
        assert [window.text[start:end] for start, end in window.loss_spans] == targets
        offset += len(new_turns)
    assert offset == len(turns)
    assert sum(window.n_tokens for window in windows) > 0.85 * 120 * len(windows)


def test_short_conversation_path_matches_segmented_path(
    spark, tokenizer_path, monkeypatch
):
    roles = ("system", "user", "assistant")
    rows = [
        (
            conv_id,
            turn,
            roles[(conv_id + turn) % 3],
            "word " * (conv_id * turn % 23) + CONTROL_TOKEN_TEXTS[turn % 5],
        )
        for conv_id in range(14)
        for turn in range(conv_id + 1)
    ]
    direct_df = format_windows(
        create_turns_df(spark, rows), tokenizer_path, budget=100, history=45
    ).cache()
    for _, standalone_flags in collect_tuples(
        direct_df.groupBy("conv_id").agg({"stands_alone": "collect_list"})
    ):
        assert set(standalone_flags) == {len(standalone_flags) == 1}
    monkeypatch.setattr(chat, "_short_windows", chat._build_segmented_windows)
    segmented_df = format_windows(
        create_turns_df(spark, rows), tokenizer_path, budget=100, history=45
    )
    assert sorted(collect_tuples(direct_df.drop("stands_alone"))) == sorted(
        collect_tuples(segmented_df.drop("stands_alone"))
    )


def test_skewed_conversation_with_duplicate_turn_numbers_is_split_in_order(
    spark, tokenizer_path, hot_groups
):
    rows = [
        (None, i % 2, ("user", "assistant")[i % 3 > 0], "é" * (i % 40) + str(i % 97))
        for i in range(900)
    ]
    rows += [(1, 0, "assistant", "short")]
    windows_df = format_windows(
        create_turns_df(spark, rows), tokenizer_path, budget=100, history=30
    )
    assert {row[:5] for row in collect_tuples(digest_windows(windows_df))} == set(
        expected_digests(rows)
    )


def test_empty_input_produces_no_windows(spark):
    assert queries.compute_conversation_digests(create_turns_df(spark, [])).isEmpty()


def test_history_must_be_smaller_than_budget(spark, tokenizer_path):
    with pytest.raises(ValueError):
        format_windows(
            create_turns_df(spark, []), tokenizer_path, budget=10, history=10
        )


def test_corpus_conversations_round_trip(spark, corpus):
    turns_df = queries.read_table(spark, corpus, "conversations")
    assert {
        row[:5]
        for row in collect_tuples(queries.compute_conversation_digests(turns_df))
    } == set(expected_digests(collect_tuples(turns_df)))
