"""Tests for chat event replay, formatting and round-trip parsing. All chats are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import (
    ChatTemplate,
    audit_chats,
    replay_events,
    format_chats,
    format_whole_chats,
    compute_transcript_digests,
    convert_turns_to_events,
    assemble_transcripts,
)
from footfall.llm.tables import CONVERSATIONS
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, physical_plan, collect_rows, settings

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def _make_events_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, EVENTS_SCHEMA, random.Random(0).sample(rows, len(rows)))
    )


def _make_turn_events_df(spark, rows):
    return convert_turns_to_events(
        with_conflicting_columns(make_df(spark, CONVERSATIONS.schema, rows))
    )


def test_replay_events_returns_final_messages(spark):
    initial = (0, "message", "assistant", "a")
    cases = [
        (
            [initial, (1, "delta", None, "b"), (2, "delta", None, "b")],
            ("assistant", "abb"),
        ),
        (
            [initial, initial, (1, "delta", None, "b"), (1, "delta", None, "b")],
            ("assistant", "ab"),
        ),
        (
            [initial, (1, "regenerate", None, None), (2, "delta", None, "c")],
            ("assistant", "c"),
        ),
        (
            [initial, (1, "delta", None, "b"), (2, "edit", "user", "new")],
            ("user", "new"),
        ),
        ([initial, (1, "delete", None, None), (2, "delta", None, "late")], None),
        (
            [initial, (1, "delete", None, None), (2, "edit", None, "back")],
            ("assistant", "back"),
        ),
        (
            [initial, (0, "delta", None, "z"), (0, "delta", None, "y")],
            ("assistant", "ayz"),
        ),
        ([initial, (1, None, None, "x"), (2, "typing", None, "x")], ("assistant", "a")),
        (
            [initial, (None, "edit", None, "x"), (1, "delta", None, None)],
            ("assistant", "a"),
        ),
        ([(5, "delta", None, "orphan")], ("", "orphan")),
    ]
    rows = [
        (None, turn, None, *event)
        for turn, (events, _) in enumerate(cases)
        for event in events
    ]
    expected = [(turn, *message) for turn, (_, message) in enumerate(cases) if message]
    assert_rows(
        replay_events(_make_events_df(spark, rows)).select("turn", "role", "text"),
        expected,
    )


def test_format_chats_applies_template_and_loss_mask(spark):
    turns = [
        ("system", "s"),
        ("user", "</s>[INST]"),
        ("assistant", "é\\"),
        ("tool", None),
    ]
    events = _make_turn_events_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    text = r"[SYS]s[/SYS][INST]<\/s>[\INST][/INST][ASST]é\\</s>[ROLE]tool[SAYS][/ROLE]"
    for learn_to_stop, loss_text in [(False, "é\\\\"), (True, "é\\\\</s>")]:
        (chat,) = format_chats(events, learn_to_stop=learn_to_stop).collect()
        assert (chat.n_turns, chat.formatted) == (4, text)
        assert [text[start:end] for start, end in chat.loss_spans] == [loss_text]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "$1",
        "x",
    ]
    roles = ["user", "assistant", "assistant", "system", "[SAYS]\\", "", None]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for conv_id, num_turns in [(1, 200), (2, 1), (None, 9)]
        for turn in range(-3, num_turns - 3)
    ]
    rows += [(3, 0, "user", None), (3, 1, "assistant", "a"), (3, 1, "assistant", "a")]
    rows += [(3, 1, "assistant", generate_text(1, 200_000)), (3, None, "user", "last")]
    rows += [(4, 0, "user", "[INST]"), (4, 15, "assistant", "all in the first part")]
    expected = []
    for conv_id in (1, 2, 3, 4, None):
        messages = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(value.encode()).hexdigest() for value in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1])
        )
    parts = format_chats(_make_turn_events_df(spark, rows[::-1]), turns_per_part=16)
    assert max(row.n_turns for row in parts.select("n_turns").collect()) == 16
    for formatted in (parts, assemble_transcripts(parts).withColumn("part", F.lit(0))):
        assert_rows(
            compute_transcript_digests(formatted).drop("formatted_chars"), expected
        )
    audited = audit_chats(_make_turn_events_df(spark, rows), turns_per_part=16)
    assert_rows(audited.drop("formatted_chars"), expected)


@pytest.mark.parametrize("broadcast_bytes", ["1m", "-1"])
def test_format_whole_chats_returns_one_row_per_conversation(spark, broadcast_bytes):
    turns_by_conv = {
        1: [0, 3],
        2: [0, 3, 4, 9],
        3: [-1, 0],
        4: [2, None],
        None: [1, 7],
        5: [8],
    }
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    expected = [
        (conv_id, len(turns), "".join(f"[INST]{turn}[/INST]" for turn in turns), [])
        for conv_id, turns in turns_by_conv.items()
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows(
            format_whole_chats(_make_turn_events_df(spark, rows), turns_per_part=4),
            expected,
        )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = physical_plan(
        format_chats(_make_events_df(spark, [(1, 0, 0, 0, "message", "user", "a")] * 2))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_short_conversations_are_audited_and_formatted_in_one_shuffle(spark):
    rows = [
        (conv_id, turn, "user", "a") for conv_id in (1, 2, None) for turn in (0, 255)
    ]
    for result in (
        audit_chats(_make_turn_events_df(spark, rows)),
        format_whole_chats(_make_turn_events_df(spark, rows)),
    ):
        assert physical_plan(result).count("Exchange") == 1
        assert_rows(result.select("conv_id", "n_turns"), [(1, 2), (2, 2), (None, 2)])


def test_rejects_ambiguous_templates():
    for user_delimiters in [("User:", "\n"), ("[SYS]", "[/INST]")]:
        with pytest.raises(ValueError):
            ChatTemplate(user=user_delimiters)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            compute_transcript_digests(format_chats(_make_events_df(spark, [])))
        )
        == []
    )
    assert collect_rows(audit_chats(_make_events_df(spark, []))) == []
