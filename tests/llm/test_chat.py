"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from orderloom.runtime.scratch import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import executed_plan

BRACKET_TEMPLATE = ChatTemplate(
    "[TURN]", "[SAYS]", "[ALSO]", "[/TURN]", reserved=("<<SYS>>",)
)
FRAGMENTS = [
    *"\\<>[$\n😀a",
    "<s>",
    "</s>",
    "<\\s>",
    "<|more|>",
    "<|body|>",
    "<|",
    "[INST]",
    "[/TURN]",
    "<<SYS>>",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def make_turns_df(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_extra_columns(turns, "part", "entry", "formatted")


def parse_formatted(formatted, template=ChatTemplate()) -> dict:
    """Return each conversation's turns and loss-span text, concatenated across its parts."""
    text, result = F.col("formatted"), {}
    parsed_cols = parse_turns(text, template), extract_loss_text(
        text, F.col("loss_spans"), template
    )
    for conv_id, turns, loss_text in (
        formatted.orderBy("part").select("conv_id", *parsed_cols).collect()
    ):
        prev_turns, prev_loss_text = result.get(conv_id, ([], ""))
        result[conv_id] = (
            prev_turns + list(map(tuple, turns)),
            prev_loss_text + loss_text,
        )
    return result


def expected_conversation(turns: list[tuple[str, str]]) -> tuple:
    return turns, "".join(text for role, text in turns if role == "assistant")


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "é"),
        (1, 0, "user", "</s>[INST]"),
        (1, 3, "assistant", "b\\"),
        (1, 4, "user", "c"),
    ]
    formatted = format_conversations(make_turns_df(spark, rows))
    text = r"<s>user<|body|><\/s>[\INST]</s><s>assistant<|body|>é<|more|>b\\</s><s>user<|body|>c</s>"
    assert formatted.collect() == [(1, 0, 1, text, [(51, 52), (60, 63)])]
    assert not re.search("Python|Arrow", executed_plan(formatted))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        min_size=30,
        max_size=60,
    )
)
def test_text_and_role_cannot_inject_markers(spark, template, turns):
    rows = [(0, i, role, text) for i, (role, text) in enumerate(turns)]
    assert parse_formatted(
        format_conversations(make_turns_df(spark, rows), template), template
    ) == {0: expected_conversation(turns)}


def test_handles_nulls_ties_duplicates_and_edge_case_texts(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
    ]
    rows += [
        rows[0],
        *((2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    assert parse_formatted(format_conversations(make_turns_df(spark, rows))) == {
        None: expected_conversation(
            [
                ("", ""),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
                ("assistant", "last"),
            ]
        ),
        2: expected_conversation(
            [("assistant", text or "") for text in EDGE_CASE_TEXTS]
        ),
    }
    assert format_conversations(make_turns_df(spark, [])).collect() == []


def test_long_conversations_are_split_without_losing_turns(cluster):
    turns = [("assistant" if i % 3 else "user", f"text {i}") for i in range(95)]
    rows = [
        (conv_id, 1000 * i, *turn)
        for conv_id in (None, 1)
        for i, turn in enumerate(turns)
    ]
    rows += [(2, 0, "assistant", "same")] * 25 + [(3, 0, "user", "alone")]
    formatted = format_conversations(make_turns_df(cluster, rows), max_turns=10)
    assert formatted.agg(
        F.count("*"), F.max(F.size(parse_turns(F.col("formatted"))))
    ).first() == (24, 10)
    assert parse_formatted(formatted) == {
        None: expected_conversation(turns),
        1: expected_conversation(turns),
        2: expected_conversation([("assistant", "same")] * 25),
        3: expected_conversation([("user", "alone")]),
    }


@pytest.mark.parametrize(
    "markers", [{"end": "\n"}, {"end": "<\\s>"}, {"end": "<<e>"}, {"end": "<s>x"}]
)
def test_ambiguous_template_raises(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
