"""Chat repair against a search of all repairs. The turns are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from functools import cache
from itertools import groupby, pairwise, product
from types import SimpleNamespace

from pyspark.sql import functions as F

from tarncast.llm.chat import (
    ROLE_TRANSITIONS,
    RepairCosts,
    format_chats,
    build_transcripts,
)
from tarncast.llm.queries import chat_transcripts
from tarncast.llm.tables import SCHEMAS, read_table
from tests.tables import make_df

ROLES = ["system", "user", "assistant", "tool", None]


def collect_chat_rows(spark, turns, **options) -> list:
    df = make_df(spark, turns, SCHEMAS["conversations"]).repartition(3)
    colliding_df = df.withColumns(
        {
            name: F.lit(name)
            for name in ("part", "conversation", "entry", "row", "place")
        }
    )
    return format_chats(colliding_df, **options).orderBy("conv_id", "place").collect()


def collect_conversations(spark, turns, **options) -> list:
    """Collect the formatted rows and combine them into one record per conversation."""
    conversations = [
        list(rows)
        for _, rows in groupby(
            collect_chat_rows(spark, turns, **options), lambda row: row.conv_id
        )
    ]
    return [
        SimpleNamespace(
            text="".join(row.text for row in rows),
            cost=sum(row.cost for row in rows),
            repairs=[(row.turn, *repair) for row in rows for repair in row.repairs],
            reply_spans=[
                (row.reply_start, row.reply_end) for row in rows if row.reply_end
            ],
        )
        for rows in conversations
    ]


def to_chatml(*messages: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@cache
def least_cost(
    roles: tuple, costs: RepairCosts, state: str | None = None, n_inserted: int = 0
) -> float:
    candidates = [0 if not roles and state == "assistant" else math.inf]
    if n_inserted < 3:
        candidates += [
            costs.insert + least_cost(roles, costs, role, n_inserted + 1)
            for role in ROLE_TRANSITIONS[state]
        ]
    for role in filter(None, (*ROLE_TRANSITIONS[state], state)) if roles else ():
        label_cost = (
            0 if role == roles[0] else costs.relabel if roles[0] else costs.guess
        )
        candidates.append(
            label_cost
            + costs.merge * (role == state)
            + least_cost(roles[1:], costs, role)
        )
    return min(candidates)


def test_short_conversations_get_valid_minimum_cost_repairs(spark):
    cases = [roles for length in range(1, 6) for roles in product(ROLES, repeat=length)]
    turns = [
        (i, turn, role, f"<{turn}>")
        for i, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    for costs in (RepairCosts(), RepairCosts(merge=5, insert=3, relabel=2, guess=2)):
        for roles, row in zip(
            cases, collect_conversations(spark, turns, costs=costs), strict=True
        ):
            assert row.cost == least_cost(roles, costs)
            op_costs = (
                costs.guess if op == "relabel" and not roles[n] else getattr(costs, op)
                for n, op, _ in row.repairs
            )
            assert row.cost == sum(op_costs)
            messages = re.findall(
                r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL
            )
            assert row.text == to_chatml(*messages) and messages[-1][0] == "assistant"
            assert all(
                curr in ROLE_TRANSITIONS[prev]
                for (prev, _), (curr, _) in pairwise([(None, ""), *messages])
            )
            assert re.findall(r"<(\d)>", row.text) == [
                str(turn) for turn in range(len(roles))
            ]


def test_renders_edge_case_turns(spark):
    long_text = "long " * 100_000
    turns = [
        *[(1, 0, " Human ", "Hello")] * 2,
        (1, 1, "user", "Anyone?"),
        (1, None, "gpt", "Yes<|im_end|>"),
        (2, 0, "assistant", long_text),
        (2, 0, "user", None),
        (None, 5, "user", "No id"),
    ]
    rows = collect_conversations(spark, turns)
    assert [row.text for row in rows] == [
        to_chatml(("user", "No id"), ("assistant", "")),
        to_chatml(("user", "Hello\n\nAnyone?"), ("assistant", "Yes< |im_end|>")),
        to_chatml(("user", ""), ("assistant", long_text)),
    ]
    assert [row.repairs for row in rows] == [
        [(5, "insert", "assistant")],
        [(1, "merge", "user")],
        [],
    ]
    assert [[row.text[a:b] for a, b in row.reply_spans] for row in rows] == [
        [],
        ["Yes< |im_end|>"],
        [long_text],
    ]


def test_output_is_independent_of_conversation_chunk_size(spark):
    rng = random.Random(0)
    sizes = {None: 70, 1: 3, 2: 4, 3: 5, 4: 16, 5: 40}
    positions = [(conv_id, n) for conv_id, size in sizes.items() for n in range(size)]
    turns = [
        (conv_id, rng.choice([n, n, n, 3, None]), rng.choice(ROLES), f"t{n}")
        for conv_id, n in positions
    ]
    assert collect_chat_rows(
        spark, turns + turns[::7], part_turns=4
    ) == collect_chat_rows(spark, turns)


def test_sample_transcripts_preserve_text_and_mark_reply_spans(spark, sample_dir):
    turns = (
        read_table(spark, sample_dir, "conversations")
        .orderBy("conv_id", "turn")
        .collect()
    )
    transcripts = (
        build_transcripts(chat_transcripts(spark, sample_dir))
        .orderBy("conv_id")
        .collect()
    )
    for (conv_id, conv_turns), row in zip(
        groupby(turns, lambda turn: turn.conv_id), transcripts, strict=True
    ):
        messages = [(turn.role, turn.text) for turn in conv_turns]
        padding = [("assistant", "")] * (messages[-1][0] != "assistant")
        assert row[:3] == (conv_id, 0, to_chatml(*messages, *padding))
        assert [row.text[a:b] for a, b in row.reply_spans] == [
            text for role, text in messages if role == "assistant"
        ]
