"""Tests for chat formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_native_plan, get_physical_plan
from tests.support import collect, create_df
from tickloom.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tickloom.session import session_settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<b>", "<:>", "<+>", "<e>", reserved=("</s>",))


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "😀 </s>"),
        (1, 1, "user", "1 < 2"),
        (1, 2, "assistant", "Yes."),
    ]
    chats = format_chats(create_df(spark, rows, TURNS_SCHEMA), SHORT_TEMPLATE)
    (chat,) = chats.collect()
    assert chat.formatted == r"<b>user<:>1 < 2<e><b>assistant<:>Yes.<+>😀 <\/s><e>"
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "Yes.",
        r"😀 <\/s>",
    ]
    assert_native_plan(compute_chat_digests(chats, SHORT_TEMPLATE))


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    controls = ChatTemplate().controls
    fragments = [
        *controls,
        *(control[1:] for control in controls),
        *"<[\\\n$ ",
        "<\\",
        "é😀",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_role() -> str:
        return rng.choice(
            ["user", "assistant", "assistant", generate_adversarial_text()]
        )

    conversations = [
        [(generate_role(), generate_adversarial_text()) for _ in range(6)]
        for _ in range(150)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    chats = format_chats(create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA))
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = chats.select(
        "conv_id", parse_turns(formatted), extract_loss_text(formatted, spans)
    )
    assert sorted(parsed.collect()) == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(conversations)
    ]


def test_edge_case_rows(spark):
    rows = [
        (None, None, "z", "last"),
        (None, 1, "b", "x"),
        (None, 1, "a", None),
        (2, 0, None, ""),
    ]
    rows += [(None, 1, "b", "x"), (3, 0, "a", "y" * 1_000_000)]
    turns = create_df(
        spark, rows, f"{TURNS_SCHEMA}, formatted string, part int, id int"
    )
    assert collect(
        format_chats(turns, SHORT_TEMPLATE).select("conv_id", "formatted")
    ) == [
        (None, "<b>a<:><e><b>b<:>x<+>x<e><b>z<:>last<e>"),
        (2, "<b><:><e>"),
        (3, f"<b>a<:>{'y' * 1_000_000}<e>"),
    ]
    assert (
        compute_chat_digests(format_chats(create_df(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


def test_long_conversation_is_split_and_digest_covers_all_parts(
    spark, without_broadcasts
):
    rows = [
        (1, 1000 * n, ("user", "assistant")[n % 2], f"text {n}") for n in range(100)
    ]
    turns = create_df(
        spark, [*rows, (2, 0, "user", ""), (2, 10**12, "user", "")], TURNS_SCHEMA
    )
    chats = format_chats(turns, turns_per_part=10)
    parts = collect(chats.select("conv_id", "part", "whole"))
    assert parts == [*((1, part, False) for part in range(10)), (2, 0, True)]
    digest = compute_chat_digests(chats).filter("conv_id = 1").first()
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    assert (digest.n_turns, digest.turns_sha256) == (
        100,
        sha256(transcript.encode()).hexdigest(),
    )


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_splitting_preserves_formatting_and_loss_mask(spark, turns_per_part):
    roles = (
        ["user"] * 2 + ["assistant"] * 7 + ["<e>"] * 4 + [""] * 3 + ["assistant"] * 2
    )
    rows = [(None, n, role, f"<+>{n}" if n % 3 else "") for n, role in enumerate(roles)]
    turns = create_df(spark, rows, TURNS_SCHEMA)
    unsplit_df = format_chats(turns, SHORT_TEMPLATE)
    split_df = format_chats(turns, SHORT_TEMPLATE, turns_per_part=turns_per_part)
    (full_chat,), parts = unsplit_df.collect(), sorted(
        split_df.collect(), key=lambda row: row.part
    )
    assert "".join(row.formatted for row in parts) == full_chat.formatted
    loss_texts = [
        row.formatted[start:end] for row in parts for start, end in row.loss_spans
    ]
    assert loss_texts == [
        full_chat.formatted[start:end] for start, end in full_chat.loss_spans
    ]
    assert (
        compute_chat_digests(split_df, SHORT_TEMPLATE).collect()
        == compute_chat_digests(unsplit_df, SHORT_TEMPLATE).collect()
    )


@pytest.mark.parametrize(
    "numbers",
    [[*range(199), 2**63 - 1], [7] * 200, [None, 1] * 100],
    ids=["one far off", "all tied", "half null"],
)
def test_part_size_is_bounded_for_skewed_turn_numbers(spark, numbers):
    rows = [
        (None, turn, "user", f"text {min(n, 99):02}") for n, turn in enumerate(numbers)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chats = format_chats(
            create_df(spark, rows, TURNS_SCHEMA).repartition(4), turns_per_part=16
        )
    parts = sorted(chats.select("part", parse_turns(F.col("formatted")).text).collect())
    texts = [text for *_, text in sorted(rows, key=lambda row: row[1] is None)]
    assert parts == [(part, texts[16 * part : 16 * (part + 1)]) for part in range(13)]


def test_multipart_digests_are_computed_without_collect_list(spark):
    conversations = {
        conv_id: [
            (("user", "assistant")[n % 5 > 1], f"é😀 {conv_id} {n}")
            for n in range(count)
        ]
        for conv_id, count in ((None, 21), (1, 40), (2, 3), (3, 9))
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    chats = format_chats(create_df(spark, rows, TURNS_SCHEMA), turns_per_part=4)
    parts = chats.collect()
    random.Random(2).shuffle(parts)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        digests = compute_chat_digests(spark.createDataFrame(parts, chats.schema))
        actual = digests.collect()
    assert "collect_list" not in get_physical_plan(digests)
    assert len(actual) == len(conversations)
    for row in actual:
        turns = conversations.pop(row.conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss_text))
        assert row.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize("control", ["<", "<<SYS>>", "<\\x>", "<|im_"])
def test_rejects_ambiguous_template(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))
