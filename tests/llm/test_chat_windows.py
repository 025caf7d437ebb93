"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import length

from parcelwise.llm.chat_template import (
    CONTROL_STRINGS,
    escape_control_strings,
    unescape_control_strings,
)
from parcelwise.llm.chat_windows import ChatFormat, parse_windows
from parcelwise.llm.jobs import chat_round_trip
from parcelwise.sources.literals import create_small_df
from tests.helpers import make_df, physical_plan, rows

FRAGMENTS = [
    *CONTROL_STRINGS,
    "[",
    "<",
    "\\",
    "INST]",
    "/s>",
    "[\\INST]",
    "$1",
    "\n",
    " ",
    "é",
    "😀",
    "word",
]


def make_conversations(spark, turns):
    return create_small_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )


def random_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    df = make_df(
        spark, text=["a[0] < b", *(random_adversarial_text(rng) for _ in range(2000))]
    )
    actual = rows(
        df.select(
            "text",
            escape_control_strings(df.text),
            unescape_control_strings(escape_control_strings(df.text)),
        )
    )
    assert actual[0] == ("a[0] < b",) * 3
    assert all(
        unescaped == text and not any(control in escaped for control in CONTROL_STRINGS)
        for text, escaped, unescaped in actual
    )


def test_windows_retain_system_turn_and_mask_repeated_answers(spark):
    messages = [
        ("system", "S"),
        ("user", "u1"),
        ("assistant", "a1"),
        ("user", "u2"),
        ("assistant", "a2"),
    ]
    messages.append(("user", "x" * 30))
    chat_format = ChatFormat(
        max_tokens=16, history_turns=2, history_tokens=8, count_tokens=length
    )
    windows = parse_windows(
        chat_format.windows(
            make_conversations(
                spark, [(1, turn, *message) for turn, message in enumerate(messages)]
            )
        )
    )
    assert rows(
        windows.select(
            "window", "text", "n_tokens", "n_repeated", "loss_text", "over_budget"
        ),
        "window",
    ) == [
        (
            0,
            "<s>[SYSTEM]S[/SYSTEM][INST]u1[/INST][ASSISTANT]a1</s>[INST]u2[/INST]",
            16,
            0,
            "a1",
            False,
        ),
        (
            1,
            "<s>[SYSTEM]S[/SYSTEM][ASSISTANT]a1</s>[INST]u2[/INST][ASSISTANT]a2</s>",
            16,
            3,
            "a2",
            False,
        ),
        (2, f"<s>[SYSTEM]S[/SYSTEM][INST]{'x' * 30}[/INST]", 36, 1, "", True),
    ]


def test_learn_end_mark_includes_eos_token_in_loss_text(spark):
    windows = ChatFormat(learn_end_mark=True).windows(
        make_conversations(spark, [(1, 0, "assistant", "yes")])
    )
    assert parse_windows(windows).first().loss_text == "yes</s>"


@pytest.mark.parametrize("section_turns", [1024, 5])
def test_windows_introduce_each_turn_once_and_respect_token_budget(
    spark, section_turns
):
    rng, conversations = random.Random(2), {}
    for conv_id in range(30):
        roles = rng.choices(
            ["user", "assistant", "system", "tool[TEXT]"],
            (6, 6, 1, 1),
            k=rng.randrange(1, 40),
        )
        conversations[conv_id] = [("system", "Be brief")] * (conv_id % 2) + [
            (role, random_adversarial_text(rng)) for role in roles
        ]
    turns = [
        (conv_id, turn - 3, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    chat_format = ChatFormat(
        max_tokens=90, history_tokens=30, section_turns=section_turns
    )
    windows = (
        parse_windows(chat_format.windows(make_conversations(spark, turns)))
        .orderBy("conv_id", "section", "window")
        .collect()
    )
    assert all(
        window.n_tokens <= 90 or len(window.new_turns) == 1 for window in windows
    )
    assert max(window.n_repeated for window in windows) == 3
    assert all(
        window.text.startswith("<s>[SYSTEM]Be brief[/SYSTEM]")
        for window in windows
        if window.conv_id % 2
    )
    windows_by_conv = {
        conv_id: list(group)
        for conv_id, group in groupby(windows, lambda window: window.conv_id)
    }
    for conv_id, messages in conversations.items():
        assert [
            tuple(turn)
            for window in windows_by_conv[conv_id]
            for turn in window.new_turns
        ] == messages
        answers = "".join(text for role, text in messages if role == "assistant")
        assert (
            "".join(window.loss_text for window in windows_by_conv[conv_id]) == answers
        )


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "long </s>" * 100_000
    turns = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", "a"),
        (None, 1, "assistant", "a"),
        (None, 0, None, None),
        (2, 0, "assistant", long_text),
    ]
    df = make_conversations(spark, turns).selectExpr(
        "*", "1 AS section", "2 AS tokens", "3 AS n_turns"
    )
    assert rows(
        chat_round_trip(df).drop("formatted_chars", "n_windows"), "conv_id"
    ) == [
        (
            None,
            5,
            sha256("\n\nassistant\na\nassistant\na\nuser\nb\nassistant\nlast\n"),
            6,
            sha256("aalast"),
        ),
        (2, 1, sha256(f"assistant\n{long_text}\n"), len(long_text), sha256(long_text)),
    ]
    assert chat_round_trip(df.limit(0)).isEmpty()


def test_splits_conversation_into_sections_when_all_turn_numbers_tie(spark):
    turns = [(None, 0, "assistant", f"{i % 90:02}") for i in range(100)]
    windows = (
        parse_windows(
            ChatFormat(section_turns=10).windows(make_conversations(spark, turns))
        )
        .orderBy("section")
        .collect()
    )
    assert [len(window.new_turns) for window in windows] == [10] * 10
    assert "".join(window.loss_text for window in windows) == "".join(
        sorted(turn[3] for turn in turns)
    )


def test_formatting_uses_no_python_udfs(spark, tiny_dir):
    result = chat_round_trip(spark.read.parquet(f"{tiny_dir}/conversations.parquet"))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
