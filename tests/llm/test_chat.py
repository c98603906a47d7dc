"""Tests for chat reconstruction and formatting. All chat turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gridpulse.llm.chat import (
    MOST_EVENTS,
    ChatTemplate,
    turns_to_events,
    reconstruct_messages,
    format_chats,
)
from tests.compare import get_executed_plan, sort_rows, collect_sorted_rows

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_chats(formatted, template=ChatTemplate()):
    text = F.col("text")
    masked = template.read_masked(text, F.col("loss_spans"))
    return collect_sorted_rows(
        formatted, "conv_id", "segment", template.read_turns(text), masked
    )


def test_formats_example_event_log(table):
    log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Go "),
        (0, "edit", None, "Hello 🙂 </s>"),
        (1, "delta", None, "away"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (2, "message", "user", "Never mind"),
        (1, "delta", None, "there"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
    ]
    events = [(1, turn, turn, seq, *rest) for seq, (turn, *rest) in enumerate(log)]
    text = r"<s>user<|text|>Hello 🙂 <\/s></s><s>assistant<|text|>Hi there</s>"
    assert collect_sorted_rows(
        format_chats(table(EVENTS_SCHEMA, events[::-1] + events[5:]))
    ) == [(1, 0, 0, 2, text, [(52, 60)])]


@pytest.mark.parametrize("most_events", [MOST_EVENTS, 40])
def test_reconstruct_messages_matches_sequential_event_replay(
    table, monkeypatch, most_events
):
    monkeypatch.setattr("gridpulse.llm.chat.MOST_EVENTS", most_events)
    rng = random.Random(0)
    log = []
    state = {}
    roles = {}
    for seq in range(3000):
        key = (
            rng.choice([None, *range(40)]),
            rng.choice([None, 0, 1, 2000]),
            rng.choice([None, 1]),
        )
        kind = rng.choice(
            ["delta"] * 6 + ["message", "edit", "regenerate", "delete", "typing", None]
        )
        role, text = rng.choice([None, None, "user", "assistant"]), rng.choice(
            [None, "", "a", f"<{seq}>"]
        )
        log += [(*key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        if kind not in ("typing", None):
            roles[key] = role or roles.get(key, "")
            prefix = (
                None
                if kind == "delete"
                else state.get(key, "") if kind == "delta" else ""
            )
            state[key] = None if prefix is None else prefix + (text or "")
    messages = reconstruct_messages(table(EVENTS_SCHEMA, rng.sample(log, len(log))))
    expected = [
        (*key, roles[key], text) for key, text in state.items() if text is not None
    ]
    assert collect_sorted_rows(messages.drop("segment")) == sort_rows(expected)


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ("$(x",)),
    ],
)
def test_arbitrary_text_and_roles_round_trip(table, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"<[\\\\\n $🙂",
        *[control[1:] for control in template.controls],
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(2000)
    ]
    formatted = format_chats(turns_to_events(table(TURNS_SCHEMA, turns)), template)
    chats = [
        [turn[2:] for turn in chat] for _, chat in groupby(turns, lambda turn: turn[0])
    ]
    expected = [
        (n, 0, chat, [text for role, text in chat if role == "assistant"])
        for n, chat in enumerate(chats)
    ]
    assert parse_formatted_chats(formatted, template) == expected
    for (text,) in collect_sorted_rows(formatted, "text"):
        assert [text.count(control) for control in template.controls] == [5, 5, 5] + [
            0
        ] * len(template.reserved)


def test_handles_nulls_ties_duplicate_rows_and_long_text(table, cluttered):
    long_text = "é" * 1_000_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    formatted = format_chats(
        cluttered(
            turns_to_events(
                table(TURNS_SCHEMA, [*turns, (None, 3, "assistant", long_text)])
            )
        )
    )
    assert [row[2:] for row in parse_formatted_chats(formatted)] == [
        ([("assistant", long_text)], [long_text]),
        ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], []),
        ([("user", "last")], []),
    ]


def test_large_conversation_is_distributed_across_partitions_in_one_shuffle(
    table, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = table(
        TURNS_SCHEMA, [(1, turn, "assistant", str(turn)) for turn in range(5000)]
    )
    formatted = format_chats(turns_to_events(turns), turns_per_segment=100)
    assert [
        text for *_, masked in parse_formatted_chats(formatted) for text in masked
    ] == [str(n) for n in range(5000)]
    assert formatted.select(F.spark_partition_id()).distinct().count() == 8
    assert get_executed_plan(formatted).count(") ShuffleQueryStage") == 1


def test_skewed_segments_split_into_parts_that_concatenate_to_same_chats(
    table, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    hot_keys = [(1, 5), (1, 6), (1, None), (None, 0)]
    roles = ["user", "assistant"]
    skewed_turns = [
        (*rng.choice(hot_keys), rng.choice(roles), rng.choice([None, f"<s>{n}"]))
        for n in range(900)
    ]
    events = turns_to_events(
        table(
            TURNS_SCHEMA,
            [*skewed_turns, (1, 99, "user", "between"), (2, 0, "assistant", "alone")],
        )
    )

    def concat_parts(formatted):
        masked = F.concat_ws(
            "", ChatTemplate().read_masked(F.col("text"), F.col("loss_spans"))
        )
        chats = groupby(
            collect_sorted_rows(
                formatted, "conv_id", "segment", "part", "text", masked
            ),
            lambda row: row[0],
        )
        return {
            conv_id: list(map("".join, zip(*[row[3:] for row in parts])))
            for conv_id, parts in chats
        }

    expected = concat_parts(format_chats(events, turns_per_segment=20))
    monkeypatch.setattr("gridpulse.llm.chat.MOST_EVENTS", 100)
    split_chats = format_chats(events, turns_per_segment=20)
    assert concat_parts(split_chats) == expected and max(
        collect_sorted_rows(split_chats, "n_turns")
    ) == (20,)


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<SYS>>")
