"""Test chat rendering, and role repair against exhaustive search. All chat turns are synthetic."""

import re
from functools import cache
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from reelbasket.llm.chat import ChatTemplate, format_chats
from reelbasket.llm.turn_repair import TurnRules
from reelbasket.llm.workers import map_batches
from tests.comparison import collect_sorted_rows
from tests.tables import frame

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<{role}>", "</>", "+", reserved=("</>",))
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}


@cache
def cheapest_alignment(given, legal, current=None):
    """Return the minimum edit cost from the ``given`` role sequence to the ``legal`` one."""
    if not given:
        return 2 * len(legal)

    def relabel_cost(role):
        return 0 if given[0] == role else 0.5 if given[0] == "?" else 4

    costs = [float("inf")]
    if current:
        costs.append(
            1 + relabel_cost(current) + cheapest_alignment(given[1:], legal, current)
        )
    if legal:
        costs.append(2 + cheapest_alignment(given, legal[1:], legal[0]))
        costs.append(
            relabel_cost(legal[0]) + cheapest_alignment(given[1:], legal[1:], legal[0])
        )
    return min(costs)


def min_alignment_cost(given):
    valid_sequences = (
        prefix + "ua" * n for prefix in ("", "s") for n in range(1, len(given) + 1)
    )
    return min(cheapest_alignment(given, roles) for roles in valid_sequences)


def make_turns_df(spark, rows):
    clashing_columns = dict.fromkeys(
        ["part", "order", "conversation", "count", "cost", "row"], F.lit("x")
    )
    return frame(spark, rows, SCHEMA).withColumns(clashing_columns).repartition(3)


@pytest.mark.parametrize("block_turns", [1024, 2])
def test_repairs_are_valid_complete_and_minimum_cost(shuffling_spark, block_turns):
    rng = Random(9)
    chats = [
        "".join(roles) for n in range(1, 5) for roles in product(ROLE_NAMES, repeat=n)
    ]
    chats += ["".join(rng.choices("uauas?", k=30)) for _ in range(10)]
    rows = [
        (n, i, ROLE_NAMES[r], f"t{i}")
        for n, roles in enumerate(chats)
        for i, r in enumerate(roles)
    ]
    turns = make_turns_df(shuffling_spark, rows)
    rendered = format_chats(turns, template=PLAIN_TEMPLATE, block_turns=block_turns)
    parts_by_chat = [[] for _ in chats]
    for part in rendered.orderBy("part").collect():
        parts_by_chat[part.conv_id].append(part)
    for chat, parts in zip(chats, parts_by_chat):
        text = "".join(part.text for part in parts)
        assert re.fullmatch(
            "(<system>[^<]*</>)?(<user>[^<]*</><assistant>[^<]*</>)+", text
        )
        span_texts = [
            part.text[span.start : span.end] for part in parts for span in part.spans
        ]
        assert span_texts == [f"t{i}" for i in range(len(chat))]
        assert sum(part.cost for part in parts) == min_alignment_cost(chat)
        assert text.count("</>") == sum(
            p.n_turns - p.n_merged + p.n_inserted for p in parts
        )
        assert max(part.n_turns for part in parts) <= block_turns
        assert {part.n_parts for part in parts} == {len(parts)}
        expected_mid_turn = [*(part.text.startswith("+") for part in parts[1:]), False]
        assert [part.ends_mid_turn for part in parts] == expected_mid_turn
        assert [not part.text.endswith("</>") for part in parts] == expected_mid_turn


def test_tool_turns_are_not_relabelled_as_user(spark):
    roles = ["user", "assistant", "function", "user", "assistant", "tool"]
    turns = make_turns_df(spark, [(1, i, role, str(i)) for i, role in enumerate(roles)])
    assert format_chats(turns, template=PLAIN_TEMPLATE).first().text == (
        "<user>0</><assistant>1</><tool>2</><assistant></>"
        "<user>3</><assistant>4</><tool>5</><assistant></>"
    )
    assert TurnRules(merge_cost=9).repair(roles[:2] + roles[1:2])[2].inserted == (
        "user",
    )


def test_renders_edge_case_turns(spark):
    long_text = "é" * 300_000
    rows = [
        *[(1, 0, " Human", "Hi")] * 2,
        (1, 1, None, None),
        (2, None, "assistant", "Last"),
        (2, 7, "user", "No </> here"),
        (3, 0, "user", "Tied"),
        (3, 0, "system", ""),
        (None, None, "assistant", long_text),
    ]
    rendered = format_chats(make_turns_df(spark, rows), template=PLAIN_TEMPLATE)
    assert collect_sorted_rows(rendered.select("conv_id", "text", "cost")) == [
        (None, f"<user></><assistant>{long_text}</>", 2.0),
        (1, "<user>Hi+Hi</><assistant></>", 1.5),
        (2, "<user>No < /> here</><assistant>Last</>", 0.0),
        (3, "<system></><user>Tied</><assistant></>", 2.0),
    ]
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_undecodable_bytes_are_replaced(spark):
    invalid_utf8_columns = {
        name: F.unhex(name).cast("string") for name in ("role", "text")
    }
    turns = make_turns_df(spark, [(1, 0, "ff", "41ff42")]).withColumns(
        invalid_utf8_columns
    )
    assert (
        format_chats(turns, template=PLAIN_TEMPLATE).first().text
        == "<user>A\ufffdB</><assistant></>"
    )


def test_array_sizes_are_bounded_by_block_size(spark, monkeypatch):
    max_array_sizes = []

    def spy_map_batches(df, convert, schema):
        array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
        max_array_sizes.extend(
            df.select([F.max(F.size(name)) for name in array_columns]).first()
        )
        return map_batches(df, convert, schema)

    monkeypatch.setattr("reelbasket.llm.chat.map_batches", spy_map_batches)
    chat = "".join(Random(4).choices("uauas?", k=41))
    turns = make_turns_df(
        spark, [(1, i, ROLE_NAMES[role], "") for i, role in enumerate(chat)]
    )
    parts = format_chats(turns, block_turns=5).collect()
    assert sum(part.cost for part in parts) == min_alignment_cost(chat)
    assert max(max_array_sizes) == 5


def test_repair_uses_custom_costs_and_transitions():
    assert [
        step.role for step in TurnRules(relabel_cost=1).repair(["user", "user"])
    ] == [
        "user",
        "assistant",
    ]
    tool_transitions = {
        "": ["user"],
        "user": ["assistant"],
        "assistant": ["tool"],
        "tool": ["assistant"],
    }
    assert TurnRules(tool_transitions).repair(["user", "tool", "assistant"])[
        1
    ].inserted == ("assistant",)
