"""All conversations in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, size

from corate.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tests.support import assert_rows, get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_turns_with_same_role(table):
    rows = [
        (1, 2, "assistant", "a<s>"),
        (1, 0, "user", "hi"),
        (1, 1, "user", "1 < 2 [ok] \\"),
    ]
    formatted_df = format_conversations(table(TURNS_SCHEMA, rows))
    expected = (
        "<s><|start|>user<|message|>hi<|next|>1 < 2 [ok] \\<|end|>"
        "<|start|>assistant<|message|>a<\\s><|end|></s>"
    )
    start = expected.index("a<\\s>")
    assert_rows(formatted_df, [(1, expected, [{"start": start, "end": start + 5}])])
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_adversarial_and_edge_case_turns_round_trip(table):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|end|>",
        "INST]",
        "😀",
        "\n",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "<|end|>", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for conv_id in [*range(40), None]
        for turn in rng.choices([*range(6), None], k=7)
    ]
    rows += [rows[0], (50, 0, "assistant", None), (50, 1, "assistant", "😀x" * 40_000)]
    rows += [(51, turn, roles[turn % 3], f"turn {turn}") for turn in range(3000)]

    expected = {}
    for conv_id, turn, role, text in rows:
        expected.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    formatted_col = col("formatted")
    result = format_conversations(
        table(TURNS_SCHEMA, rows).selectExpr("*", "1 AS message", "2 AS part")
    )
    loss_texts = extract_loss_span_texts(formatted_col, col("loss_spans"))
    parsed_df = result.select("conv_id", parse_turns(formatted_col), loss_texts)
    actual = parsed_df.collect()
    assert len(actual) == len(expected)
    for conv_id, turns, loss_texts in actual:
        expected_turns = [turn[2:] for turn in sorted(expected[conv_id])]
        assert [tuple(turn) for turn in turns] == expected_turns
        assert loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_splits_long_conversation_into_parts(table):
    turns_df = table(TURNS_SCHEMA, [(1, turn, "user", "x") for turn in range(25)])
    parts_df = format_conversations(turns_df, turns_per_part=10)
    sizes_df = parts_df.select("part", size(parse_turns(col("formatted"))))
    assert_rows(sizes_df, [(0, 10), (1, 10), (2, 5)])


def test_empty_input_returns_no_conversations(table):
    assert format_conversations(table(TURNS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("reserved", ["<<SYS>>", "<s>x", "#"])
def test_rejects_markers_that_could_overlap(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
