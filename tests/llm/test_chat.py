"""All conversations in this file are synthetic test data."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import as_multiset, evaluate_expression, get_executed_plan, make_df
from tripline.llm.chat import (
    CHARS_PER_EVENT,
    EVENT_KINDS,
    audit_formatted,
    fold_events,
    format_conversations,
    turns_as_events,
)
from tripline.llm.chat_template import ChatTemplate

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_audit(rows):
    """Yield the expected counts and digests per conversation for sorted ``TURNS_SCHEMA`` rows."""
    for conv_id, group in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def replay_events(history):
    text, is_deleted = "", False
    for kind, event_text in history:
        text = text + event_text if kind == "delta" else event_text
        is_deleted = is_deleted if kind == "delta" else kind == "delete"
    return None if is_deleted else text


def test_fold_events_matches_replay_regardless_of_arrival_order(spark):
    rng, events, expected = random.Random(5), [], []
    for message_id in range(200):
        history = [
            (rng.choice([*EVENT_KINDS, "delta"]), f"<{n}>")
            for n in range(rng.randint(1, 9))
        ]
        message_key = message_id % 7, message_id // 7, message_id
        for seq, (kind, text) in enumerate(history):
            events += [
                (*message_key, seq, kind, None if seq else "user", text)
            ] * rng.randint(1, 2)
        if (final_text := replay_events(history)) is not None:
            expected.append((*message_key, 0, "user", final_text))
    rng.shuffle(events)
    assert as_multiset(
        fold_events(make_df(spark, EVENTS_SCHEMA, events))
    ) == as_multiset(expected)


def test_format_conversations_handles_edge_case_events(spark):
    events = [
        (None, None, None, None, "delta", None, "last"),
        (None, None, None, 1, "delta", None, "then "),
        (None, None, None, 1, "edit", None, "first "),
        (None, None, None, 2, "delta", None, None),
        (None, None, None, 3, "reaction", "user", "unknown"),
        (None, None, None, 4, None, "user", "no kind"),
        (1, 0, 0, 0, "delete", "user", None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, events))
    )
    assert formatted_df.collect() == [(None, 0, "<s>\nfirst then last</s>", [])]


def test_formatting_delimits_turns_and_sets_loss_spans_with_one_shuffle(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "😀</s>[INST]"),
        (1, 1, 1, 1, "message", "assistant", r"a\b"),
    ]
    formatted_df = format_conversations(make_df(spark, EVENTS_SCHEMA, events))
    (row,) = formatted_df.collect()
    assert row.formatted == "<s>user\n😀<\\/s>[\\INST]</s><s>assistant\na\\b</s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"a\b"]
    assert get_executed_plan(formatted_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>", ())]
)
def test_escape_neutralizes_control_strings_and_round_trips(spark, template):
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        "<",
        "[",
        "\\",
        "$1",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    escaped = evaluate_expression(
        spark, template.escape(F.col("value")), "string", texts
    )
    assert not any(control in text for text in escaped for control in template.controls)
    assert (
        evaluate_expression(spark, template.unescape(F.col("value")), "string", escaped)
        == texts
    )


@pytest.mark.parametrize(
    "marks", [("<<a>", "</a>"), ("<a", "<a>"), ("user:", "</s>"), ("<", "[]")]
)
def test_rejects_delimiters_that_cannot_be_escaped(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_edge_case_turns_round_trip(spark):
    rows = [
        (None, 0, "user", "no conversation"),
        (1, 0, None, None),
        (1, 1, "assistant", ""),
        (1, 2, "assistant", "twice </s>"),
        (1, 2, "assistant", "twice </s>"),
        (1, 2, "user", "tied"),
        (1, 2, "user", "tied as well"),
        (1, None, "a role\n</s> with marks", "\nlast\n"),
        (2, 0, "assistant", generate_prose(1, 50_000)),
    ]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, reversed(rows)))
    audit_df = audit_formatted(format_conversations(turns_as_events(turns_df)))
    assert as_multiset(audit_df.drop("formatted_chars")) == as_multiset(
        expected_audit(rows)
    )
    assert (
        audit_formatted(
            format_conversations(turns_as_events(turns_df.limit(0)))
        ).collect()
        == []
    )


def test_oversized_conversation_is_split_into_parts_preserving_content(spark):
    rows = [(0, n // 100, "assistant", f"answer {n // 100}") for n in range(300)]
    rows += [(n, 0, "user", "hello") for n in range(1, 50)]
    events_df = turns_as_events(make_df(spark, TURNS_SCHEMA, rows))
    chars_per_answer = 8 + CHARS_PER_EVENT
    formatted_df = format_conversations(events_df, part_chars=20 * chars_per_answer)
    parts = formatted_df.collect()
    assert sorted(row.part for row in parts if row.conv_id == 0) == list(range(1, 16))
    assert max(len(row.loss_spans) for row in parts) == 20
    assert as_multiset(
        audit_formatted(formatted_df).drop("formatted_chars")
    ) == as_multiset(expected_audit(rows))
