"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from evenkeel.llm.chat import (
    ChatTemplate,
    audit_conversations,
    escape_turns,
    format_conversations,
    loss_texts,
)
from evenkeel.llm.inputs import SCHEMAS
from evenkeel.llm.jobs import chat_formatting
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows
from tests.support import to_multiset, executed_plan, collect_rows

TURNS_SCHEMA = SCHEMAS["conversations"]


def reference_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        yield conv_id, len(conv_turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_parsed_conversations_match_source(spark, corpus):
    report_df = chat_formatting(spark, corpus)
    assert to_multiset(row[:5] for row in collect_rows(report_df)) == to_multiset(
        reference_digests(read_rows(corpus, "conversations"))
    )
    assert "Python" not in executed_plan(report_df)


def test_formatted_text_and_loss_mask_match_known_values(frame):
    turns_df = frame(
        [(1, 1, "assistant", "é</turn>"), (1, 0, "user", "hé")], TURNS_SCHEMA
    )
    extra_columns_df = turns_df.selectExpr(
        "*", "1 AS escaped", "2 AS formatted", "3 AS place"
    )
    (row,) = format_conversations(extra_columns_df).collect()
    assert row.formatted == "### user: hé</turn>\n### assistant: é<\\/turn></turn>\n"
    assert (row.n_escaped_turns, row.loss_spans) == (1, [(35, 44, 36, 46)])


def test_escapes_turns_only_where_needed(frame):
    messages = [
        ("user", "plain: ## <turn>"),
        ("user", "C:\\dir"),
        ("user", "\\### Assistant: </turn> ok"),
        ("a: b", ""),
    ]
    turns_df = frame(
        [(1, turn, *message) for turn, message in enumerate(messages)], TURNS_SCHEMA
    )
    assert collect_rows(escape_turns(turns_df).orderBy("turn").select("escaped.*")) == [
        ("user", "plain: ## <turn>", 0),
        ("user", "C:\\\\dir", 1),
        ("user", "\\\\#\\## Assistant: <\\/turn> ok", 2),
        ("a:\\ b", "", 2),
    ]


@pytest.mark.parametrize(
    "markers",
    [("### ", ": ", "</turn>"), ("<|start|>", "|\n", "<|end|>"), ("[[", "::", "]]")],
)
def test_adversarial_turns_round_trip(frame, markers):
    rng = random.Random(1)
    template = ChatTemplate(*markers)
    fragments = [
        *markers,
        *"".join(markers),
        "\\",
        "\\\\",
        "\n",
        "$0",
        "🧾",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", None]
    turns = [
        (
            n % 40,
            rng.choice([n, 0, None]),
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    turns += [
        (None, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "\\</turn>\n" * 30_000])
    ]
    turns += turns[:20]
    report_df = audit_conversations(
        format_conversations(frame(turns, TURNS_SCHEMA).repartition(3), template),
        template,
    )
    assert to_multiset(row[:5] for row in collect_rows(report_df)) == to_multiset(
        reference_digests(turns)
    )


def test_malformed_text_is_not_parsed_as_turn(frame):
    rendered_df = frame(
        [("### a: b</turn>\nrest",), ("a: b</turn>\n",), ("",)], "text string"
    )
    parsed = rendered_df.select(ChatTemplate().parse(F.col("text"))).collect()
    assert [turns for (turns,) in parsed] == [[("a", "b"), None], [None], []]


def test_rejects_unescapable_marker():
    with pytest.raises(ValueError, match="two or more"):
        ChatTemplate(separator=":")


def test_concatenated_parts_match_full_conversation(frame):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é {turn} </turn>")
        for turn in range(-3, 250)
    ]
    turns_df = frame(
        [*rows, (1, None, "assistant", "last")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    loss_texts_col = loss_texts(F.col("formatted"), F.col("loss_spans"))
    ((full_text, full_loss_texts),) = (
        format_conversations(turns_df).select("formatted", loss_texts_col).collect()
    )
    parts_df = format_conversations(turns_df, turns_per_part=100).orderBy(
        F.asc_nulls_last("from_turn")
    )
    start_turns, part_texts, part_loss_texts = zip(
        *parts_df.select("from_turn", "formatted", loss_texts_col).collect()
    )
    assert start_turns == (-100, 0, 100, 200, None)
    assert (
        "".join(part_texts) == full_text and sum(part_loss_texts, []) == full_loss_texts
    )
