"""Tests for chat log deduplication and rendering. All conversations are synthetic."""

from __future__ import annotations

import random

from tests.helpers import get_data_dir, rows
from tillhouse.llm.chat import ChatTemplate, format_chats
from tillhouse.llm.queries import formatted_chats
from tillhouse.session import create_literal_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def test_removes_duplicate_and_prefix_conversations(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    logs = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(300)]
    turns = [
        (conv_id, conv_id + 3 * position, *turn)
        for conv_id, log in enumerate(logs)
        for position, turn in enumerate(log)
    ]
    rng.shuffle(turns)
    prefixes = {log[:length] for log in logs for length in range(len(log))}
    chats_df = format_chats(
        create_literal_df(spark, turns, TURNS_SCHEMA), SIMPLE_TEMPLATE
    )
    assert rows(chats_df, "conv_id", "n_copies", "text") == sorted(
        (
            logs.index(log),
            logs.count(log),
            "".join(f"[{role}]{text};" for role, text in log),
        )
        for log in set(logs) - prefixes
    )


def test_edge_case_rows_and_trained_spans(spark):
    long_text = "😀 " * 200_000
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, "assistant", long_text),
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 1, None, None),
        (2, 7, "user", "hi"),
        (3, 0, "use", "rhi"),
        (None, 0, "user", "lost"),
    ]
    turns_df = create_literal_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS length"
    )
    first, second = format_chats(turns_df, SIMPLE_TEMPLATE).orderBy("conv_id").collect()
    assert first.text == f"[user]hi;[assistant]{long_text};[unknown];[assistant]last;"
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        long_text,
        "last",
    ]
    assert (first.n_turns, second.conv_id, second.trained_spans) == (4, 3, [])


def test_splits_long_conversation_without_losing_turns(spark):
    turns = 2 * [(1, 1000 * turn, "user", str(turn)) for turn in range(25)]
    turns += [(2, turn, "user", str(turn)) for turn in range(24)]
    parts = rows(
        format_chats(
            create_literal_df(spark, turns, TURNS_SCHEMA), SIMPLE_TEMPLATE, 10
        ),
        "part",
        "text",
    )
    assert [part for part, _ in parts] == [0, 1, 2]
    assert "".join(text for _, text in parts) == "".join(
        f"[user]{turn};" for turn in range(25)
    )


def test_deduplicates_across_short_and_long_conversations(spark):
    def make_conversation(conv_id, n_turns, last_text="same"):
        texts = ["same"] * (n_turns - 1) + [last_text]
        return [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]

    prefix_conv = make_conversation(1, 4)
    long_conv = make_conversation(2, 12)
    short_conv = make_conversation(3, 3, "other")
    duplicated_conv = 5 * make_conversation(4, 3, "other")
    turns_df = create_literal_df(
        spark, prefix_conv + long_conv + short_conv + duplicated_conv, TURNS_SCHEMA
    )
    actual = rows(
        format_chats(turns_df, SIMPLE_TEMPLATE, 10),
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
    )
    assert actual == [(2, 0, 10, 1), (2, 1, 2, 1), (3, 0, 3, 2)]


def test_handles_empty_input(spark):
    assert format_chats(create_literal_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_renders_sample_data_without_python_udfs(spark):
    chats_df = formatted_chats(spark, get_data_dir("sf0.001"))
    plan = chats_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
    for text, n_turns in rows(chats_df, "text", "n_turns"):
        assert text.count("<|im_start|>") == n_turns
