"""Tests for chat formatting. All conversations in this file are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tests.llm.corpus import uses_python_udf, read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.chat import ChatTemplate, format_chats

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def deduplicate_chats_brute_force(rows: list[tuple]) -> list[tuple]:
    chats = defaultdict(tuple)
    ids_by_chat = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id] += ((role, text),)
    for conv_id, chat in chats.items():
        ids_by_chat[chat].append(conv_id)
    prefixes = {chat[:length] for chat in ids_by_chat for length in range(len(chat))}
    texts = {
        chat: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat)
        for chat in ids_by_chat
    }
    return [
        (min(ids_by_chat[chat]), len(chat), len(ids_by_chat[chat]), texts[chat])
        for chat in ids_by_chat.keys() - prefixes
    ]


def test_removes_duplicate_and_prefix_conversations_across_parts(spark):
    rng, rows = random.Random(0), []
    for conv_id in range(300):
        first_turn, step = rng.randint(-2, 5), rng.randint(1, 3)
        rows += [
            (
                conv_id,
                first_turn + step * i,
                rng.choice(["user"] * 9 + ["tool"]),
                rng.choice("ab"),
            )
            for i in range(rng.randint(1, 7))
        ]
    rows += [
        (conv_id, i, "user", "c")
        for conv_id, length in ((1_000, 700), (1_001, 636))
        for i in range(length)
    ]
    rng.shuffle(rows)
    formatted_df = format_chats(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows + rows[:50])),
        turns_per_part=4,
    )
    assert not uses_python_udf(formatted_df)
    full_texts = defaultdict(str)
    for conv_id, _, n_turns, n_copies, text in sorted(
        collect_rows(formatted_df.drop("trained_spans"))
    ):
        assert text.count("<|im_start|>") <= 4
        full_texts[conv_id, n_turns, n_copies] += text
    assert_rows_equal(
        [(*key, text) for key, text in full_texts.items()],
        deduplicate_chats_brute_force(rows),
    )


def test_limits_part_size_when_turn_numbers_are_null_or_tied(spark):
    messages = [f"line {i}" for i in range(95)]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turn in ((1, None), (2, 7))
        for text in messages * 2
    ]
    rows += [(2, 500, "assistant", "more"), (3, 0, "user", "short")]
    turns_df = create_df(spark, TURNS_SCHEMA, rows)
    parts = sorted(
        collect_rows(
            format_chats(turns_df, turns_per_part=10).select(
                "conv_id", "part", "n_turns", "text"
            )
        )
    )
    assert [row[:3] for row in parts] == [
        *((2, part, 96) for part in range(10)),
        (3, 0, 1),
    ]
    assert [text.count("<|im_start|>") for *_, text in parts] == [10] * 9 + [6, 1]
    *tied_messages, last_message = re.findall(
        r"\n([^<]+)<", "".join(text for *_, text in parts[:-1])
    )
    assert (sorted(tied_messages), last_message) == (sorted(messages), "more")


def test_conversation_within_part_limit_is_one_row_regardless_of_turn_numbers(spark):
    turn_number_pairs = [(1_000, 2_000), (1_023, 1_024), (-5_000, 2**62), (5_000, None)]
    rows = [
        (conv_id, turn, role, f"{role} {conv_id}")
        for conv_id, turn_numbers in enumerate(turn_number_pairs)
        for turn, role in zip(turn_numbers, ("user", "bot"))
    ]
    formatted_df = format_chats(
        create_df(spark, TURNS_SCHEMA, rows + rows[:2] * 600),
        ChatTemplate("[", ":", "]"),
    )
    expected = [
        (conv_id, 0, f"[user:user {conv_id}][bot:bot {conv_id}]")
        for conv_id in range(len(turn_number_pairs))
    ]
    assert_rows_equal(formatted_df.select("conv_id", "part", "text"), expected)


def test_computes_trained_spans_and_handles_edge_case_turns(spark):
    long_text = "é" * 200_000
    rows = [
        (1, 0, "user", "\U0001f600 [bot:fake]"),
        (1, 1, "bot", "yes"),
        (1, None, "bot", None),
        (1, 2, None, ""),
        (None, 0, "user", "lost"),
        (2, 0, "bot", long_text),
        *(
            (conv_id, 0, "user", text)
            for conv_id, texts in ((3, "pq"), (4, "qp"))
            for text in texts
        ),
    ]
    template = ChatTemplate("[", ":", "]", ("bot",))
    chats_by_id = {
        row[0]: row[2:]
        for row in collect_rows(
            format_chats(create_df(spark, TURNS_SCHEMA, rows), template)
        )
    }
    assert set(chats_by_id) == {1, 2, 3}
    n_turns, _, text, spans = chats_by_id[1]
    assert (n_turns, text) == (
        4,
        "[user:\U0001f600 [bot:fake]][bot:yes][unknown:][bot:]",
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["yes]", "]"]
    assert chats_by_id[2] == (
        1,
        1,
        f"[bot:{long_text}]",
        [{"start": 5, "end": 200_006}],
    )
    assert chats_by_id[3][:2] == (2, 2)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(format_chats(create_df(spark, TURNS_SCHEMA, [])), [])


def test_formatted_chats_query_matches_brute_force(spark, small_market):
    expected = deduplicate_chats_brute_force(
        read_table_rows(
            small_market, "conversations", "conv_id", "turn", "role", "text"
        )
    )
    assert_rows_equal(
        queries.formatted_chats(spark, small_market).drop("part", "trained_spans"),
        expected,
    )
