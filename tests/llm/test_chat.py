"""Round-trip tests for chat window formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, regexp_count

from tests.naive import group_rows
from tests.support import as_dicts, make_df
from tickyard.llm.chat import (
    TOKENS_PER_TURN,
    escape,
    format_chats,
    parse_new_turns,
    extract_target_texts,
    unescape,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn ",
    "</turn>\n",
    "<",
    ">",
    "&",
    "amp;",
    "lt;",
    "gt;",
    "turn",
    "/",
    "\\",
    "😀",
    "\n",
    "assistant",
]


def word_count(text):
    return regexp_count(text, lit("w"))


def parse_windows(windows_df) -> list[dict]:
    parsed_df = windows_df.withColumns(
        {
            "new": parse_new_turns(),
            "targets": extract_target_texts(),
            "skipped": col("n_repeated"),
        }
    )
    return as_dicts(
        parsed_df.withColumn("n_repeated", lit(0))
        .withColumn("all", parse_new_turns())
        .orderBy("first_token")
    )


def test_escaping_round_trips_and_leaves_no_turn_markers(spark):
    rng = random.Random(0)
    texts_df = make_df(
        spark,
        [("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=8)),) for _ in range(3000)],
        "text string",
    )
    escaped = escape(col("text"))
    assert texts_df.filter(
        (unescape(escaped) != col("text")) | escaped.rlike("</?turn")
    ).isEmpty()


def test_windows_match_hand_computed_example(spark):
    messages = [
        ("system", "w"),
        ("user", "ww"),
        ("assistant", "w1w"),
        ("user", "w2w"),
        ("assistant", "w3w"),
    ]
    turns_df = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    first, second = parse_windows(
        format_chats(turns_df, budget=19, history=5, count_tokens=word_count)
    )
    assert (
        first["text"]
        == "<turn system>w</turn>\n<turn user>ww</turn>\n<turn assistant>w1w</turn>\n"
    )
    assert [turn["text"] for turn in second["all"]] == ["w", "w1w", "w2w", "w3w"]
    assert (
        first["targets"],
        second["targets"],
        second["skipped"],
        second["n_tokens"],
    ) == (["w1w"], ["w3w"], 2, 19)


@pytest.mark.parametrize("budget, history", [(60, 20), (25, 0), (5, 100)])
def test_windows_respect_token_budget_and_preserve_all_turns(spark, budget, history):
    rng, chats = random.Random(budget), {}
    for conv_id, n_turns in enumerate([700, *range(1, 25)]):
        roles = ["system"] * (conv_id % 2 == 0) + rng.choices(
            ["user", "assistant", "a>b"], k=n_turns
        )
        texts = (
            "w" * rng.choice([0, 2, 5, 9, 14, 70 * (n > 0)])
            + rng.choice(EDGE_CASE_FRAGMENTS)
            for n in range(len(roles))
        )
        chats[conv_id] = [
            {"role": role, "text": text} for role, text in zip(roles, texts)
        ]
    rows = [
        {"conv_id": c, "turn": 3 * n - 9} | turn
        for c, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    def count_tokens(turns):
        return sum(turn["text"].count("w") + TOKENS_PER_TURN for turn in turns)

    actual = group_rows(
        parse_windows(
            format_chats(
                make_df(spark, rows, TURNS_SCHEMA), budget, history, word_count
            )
        ),
        "conv_id",
    )
    for conv_id, turns in chats.items():
        windows, system_turns, offset = actual[(conv_id,)], turns[: conv_id % 2 == 0], 0
        assert [turn for window in windows for turn in window["new"]] == turns
        assert [t for w in windows for t in w["targets"]] == [
            t["text"] for t in turns if t["role"] == "assistant"
        ]
        assert len(windows) == 1 or count_tokens(turns) > budget
        for window in windows:
            overlap = window["all"][len(system_turns) : window["skipped"]]
            assert (
                window["all"][: len(system_turns)] == system_turns
                and overlap == turns[offset - len(overlap) : offset]
            )
            assert count_tokens(overlap) <= history and window[
                "n_tokens"
            ] == count_tokens(window["all"])
            assert window["over_budget"] == (window["n_tokens"] > budget)
            assert (
                not window["over_budget"] or len(window["all"]) == len(system_turns) + 1
            )
            offset += len(window["new"])


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", "a"),
        (None, 0, None, None),
    ]
    rows += [
        (None, 1, "assistant", "a"),
        (2, 0, "system", "alone"),
        (3, 0, "assistant", "long " * 100_000),
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["chat", "start", "n_tokens"], lit("mine"))
    )
    actual = {
        window["conv_id"]: window for window in parse_windows(format_chats(turns_df))
    }
    assert [turn["text"] for turn in actual[None]["new"]] == ["", "a", "a", "b", "last"]
    assert (actual[2]["new"], actual[2]["loss_spans"]) == (
        [{"role": "system", "text": "alone"}],
        [],
    )
    assert actual[3]["over_budget"] and actual[3]["targets"] == ["long " * 100_000]
    assert format_chats(turns_df.limit(0)).isEmpty()
