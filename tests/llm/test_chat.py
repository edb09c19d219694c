import random

import pytest

from chandlery.llm.chat import (
    ChatTemplate,
    format_conversations,
    find_maximal_conversations,
)
from chandlery.storage.table import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

# All chat turns in this module are synthetic.
PLAIN_TEMPLATE = ChatTemplate("", ": ", ";")


def make_turns(spark, rows):
    turns_df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df)


def test_deduplicates_snapshots_and_preserves_branches(spark):
    greeting = ("user", "Hi")
    reply = ("assistant", "Hello")
    alt_reply = ("assistant", "Hey")
    chats_by_id = {
        1: [greeting],
        2: [greeting, reply],
        3: [greeting, alt_reply],
        4: [greeting, reply],
        5: [reply],
    }
    rows = [
        (conv_id, conv_id * n, *turn)
        for conv_id, chat in chats_by_id.items()
        for n, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(make_turns(spark, rows), PLAIN_TEMPLATE).drop(
        "messages"
    )
    expected = [
        (2, 2, 2, 0, "user: Hi;assistant: Hello;"),
        (3, 2, 1, 0, "user: Hi;assistant: Hey;"),
        (5, 1, 1, 0, "assistant: Hello;"),
    ]
    assert_rows_equal(formatted_df, expected)


@pytest.mark.parametrize("part_turns", [2, 100])
def test_maximal_conversations_match_brute_force(spark, part_turns):
    rng = random.Random(1)
    messages = [("a", "b:c"), ("a:b", "c"), ("a", "")]
    chats_by_id = {n: rng.choices(messages, k=rng.randint(1, 6)) for n in range(300)}
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in chats_by_id.items()
        for n, turn in enumerate(chat)
    ]
    chats = list(chats_by_id.values())
    expected = {
        (chats.index(chat), len(chat), chats.count(chat))
        for chat in chats
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    }
    assert_rows_equal(
        find_maximal_conversations(make_turns(spark, rows), part_turns), expected
    )


@pytest.mark.parametrize("numbered", [True, False])
def test_splits_long_conversation_into_bounded_parts(spark, settings, numbered):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, n**3 if numbered else None, "user", f"line {n}") for n in range(250)]
    turns_df = make_turns(
        spark,
        [*rows, *rows[:90], *[(2, 0, "user", "again")] * 150, (3, 0, "user", "Hi")],
    )
    unsplit_row = (
        format_conversations(turns_df, PLAIN_TEMPLATE).filter("conv_id = 1").first()
    )
    parts = (
        format_conversations(turns_df, PLAIN_TEMPLATE, part_turns=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    sizes = [(row.conv_id, row.n_turns, row.part, len(row.messages)) for row in parts]
    assert sizes[:3] == [(1, 250, 0, 100), (1, 250, 1, 100), (1, 250, 2, 50)]
    assert sizes[3:] == [(2, 1, 0, 1), (3, 1, 0, 1)]
    assert "".join(row.text for row in parts[:3]) == unsplit_row.text


def test_default_template_is_chatml(spark):
    row = format_conversations(make_turns(spark, [(1, 0, "user", "Hi")])).first()
    assert row.text == "<|im_start|>user\nHi<|im_end|>\n"
    assert [message.asDict() for message in row.messages] == [
        {"role": "user", "text": "Hi"}
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "end"),
        (1, 5, None, None),
        (1, -1, "user", LONG_TEXT),
        (None, 0, "a", ""),
    ]
    formatted_df = format_conversations(
        make_turns(spark, rows * 2), PLAIN_TEMPLATE
    ).drop("messages")
    assert_rows_equal(
        formatted_df, [(1, 3, 1, 0, f"user: {LONG_TEXT};unknown: ;user: end;")]
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    assert_rows_equal(find_maximal_conversations(make_turns(spark, rows)), [(1, 2, 2)])


def test_empty_input(spark):
    assert_rows_equal(format_conversations(make_turns(spark, [])), [])
