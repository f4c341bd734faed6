"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from periodgrid.llm.chat import (
    ChatSyntaxError,
    ChatTemplate,
    Turn,
    format_chats,
    compute_chat_digests,
)
from periodgrid.storage import stage
from tests.llm.support import get_plan_string, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[TURN]", "[/TURN]", ("</s>",))
FRAGMENTS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "[TURN]", "[/TURN]"]
FRAGMENTS += ["<|", "|>", "&#60;", "&#38;", "&#10;", *"<&#;60\n😀a["]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def expected_digests(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    return conv_id, len(turns), turns_digest, len(assistant_text), loss_digest


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sampled_from([ChatTemplate(), BRACKET_TEMPLATE]),
    st.lists(st.builds(Turn, adversarial_text, adversarial_text), max_size=3),
)
def test_render_and_parse_round_trip(template, turns):
    formatted = "".join(template.render(template.settle(turn)) for turn in turns)
    assert template.parse(formatted) == turns
    assert (
        formatted.count(template.start) == formatted.count(template.end) == len(turns)
    )
    assert not any(marker in formatted for marker in template.reserved)


def test_only_conflicting_content_is_escaped():
    escape_turn = ChatTemplate().settle
    assert escape_turn(Turn("user", "a < b && <|c|> &#65;")) == (
        "user",
        "a < b && <|c|> &#65;",
    )
    assert escape_turn(Turn("us\ner", "<|im_end|> <")) == (
        "us&#10;er",
        "&#60;|im_end|> <",
    )
    assert escape_turn(Turn("user", "&#60;")) == ("user", "&#38;#60;")


@pytest.mark.parametrize(
    "text",
    [
        "hello",
        "<|im_start|>user\nhi",
        "<|im_start|>user<|im_end|>\n",
        "<|im_start|>a\n<|im_end|>",
    ],
)
def test_parser_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_formats_text_and_computes_loss_mask(spark):
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "ok"), (1, 0, "user", "😀")]
    )
    assert collect_sorted_rows(
        format_chats(turns_df), "formatted", "loss_mask", "n_escaped_turns"
    ) == [
        (
            "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n",
            [(51, 53)],
            0,
        )
    ]


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    edge_case_turns = [
        (-5, "system", "first"),
        (0, None, None),
        (1, "assistant", "b<|im_end|>"),
        (1, "assistant", "b<|im_end|>"),
    ]
    edge_case_turns += [
        (1, "user", "a"),
        (2, "assistant", generate_text(1, 100_000)),
        (None, "assistant", ""),
    ]
    long_conversation = [
        (turn, ("user", "assistant")[turn % 2], f"turn {turn} &#60;")
        for turn in range(3000)
    ]
    rows = [(1, *turn) for turn in edge_case_turns] + [
        (None, *turn) for turn in long_conversation
    ]
    formatted_df = format_chats(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows[::-1])),
        section_turns=500,
        part_chars=4000,
    )
    parts = formatted_df.filter("conv_id IS NULL").collect()
    assert (
        len({part.section for part in parts}) == 6
        and max(len(part.formatted) for part in parts) < 10_000
    )
    actual = collect_sorted_rows(compute_chat_digests(formatted_df))
    assert [row[:5] for row in actual] == [
        expected_digests(conv_id, [(role or "", text or "") for _, role, text in turns])
        for conv_id, turns in ((1, edge_case_turns), (None, long_conversation))
    ]
    assert actual[1][5] == sum(len(part.formatted) for part in parts)


def test_digests_shuffle_only_split_conversations(spark):
    # Each turn counts as 20 characters, so the first conversation is exactly at the limit.
    turn = ("assistant", "😀" * 10)
    rows = [(1, i, *turn) for i in (-3, 5000, None)] + [
        (2, 700 * i, *turn) for i in range(4)
    ]
    formatted_df = format_chats(make_df(spark, TURNS_SCHEMA, rows), part_chars=60)
    assert collect_sorted_rows(formatted_df, "conv_id", "whole") == [
        (1, True),
        (2, False),
        (2, False),
        (2, False),
    ]
    assert (
        get_plan_string(compute_chat_digests(formatted_df.filter("whole"))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    repartitioned_df = stage(formatted_df.repartition(3), "formatted")
    assert [
        row[:5] for row in collect_sorted_rows(compute_chat_digests(repartitioned_df))
    ] == [expected_digests(1, [turn] * 3), expected_digests(2, [turn] * 4)]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_chat_digests(format_chats(make_df(spark, TURNS_SCHEMA, []))).count()
        == 0
    )
