"""Rebuilding conversations from their event logs and rendering them for training, in built-in functions alone.

An event has ``conv_id``, ``seq`` (its order in the log), the ``turn`` and ``message_id`` of the message that it
concerns, ``kind``, ``role`` and ``text``. The kinds are:

- ``message`` starts a message with its text, and ``delta`` appends to it;
- ``edit`` replaces the text, and ``regenerate`` discards it for a new attempt that begins with the event's own;
- ``delete`` removes the message, until another ``message``, ``edit`` or ``regenerate`` brings it back.

A very long conversation is handled in segments of consecutive turns, so that it spreads over tasks. The log is
shuffled once, by conversation and segment; sorting, folding and rendering all keep that partitioning. Only a segment
that is counted to be crowded, as when very many messages share a turn, is instead folded by message and range-sorted.
"""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.columns import prefix_scan, sanitize_text
from gridpulse.operators.joins import filter_by_keys
from gridpulse.operators.ranking import global_rank
from gridpulse.session import materialize

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
SEGMENT_KEY = ["conv_id", "segment"]
MESSAGE_KEY = [*SEGMENT_KEY, "turn", "message_id"]

# A segment spans this many turn numbers, and is crowded if it has more than this many events.
TURNS_PER_SEGMENT, MOST_EVENTS = 1024, 32_768


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text, ``closing``. ``reserved`` lists further control strings.

    Inside roles and texts, a control string gets a backslash after its first character, and one that has backslashes
    there already gets one more. That can be undone exactly, and it leaves all other text as it is.
    """

    opening: str = "<s>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        firsts = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or firsts & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, and no backslash or first character inside."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_characters(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._first_characters()})\\", "$1")

    def read_turns(self, rendered: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a rendered conversation."""

        def read(turn: Column) -> Column:
            role, text = (
                F.substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = F.substr(role, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(rendered, re.escape(self.closing)), ""), read
        )

    def read_masked(self, rendered: Column, spans: Column) -> Column:
        """The unescaped text under each span of a loss mask."""
        return F.transform(
            spans,
            lambda at: self.unescape(
                rendered.substr(at["start"] + 1, at["end"] - at["start"])
            ),
        )

    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """One row per ``conv_id``, ``segment`` and ``part``: ``n_turns``, the rendered ``text`` and its ``loss_spans``.

    The spans cover the texts of ``trained_roles`` and no marks. A conversation is its rows by segment and part, and
    most have just one. The part is 0 but in a crowded segment, whose parts have rising positive numbers and at most
    ``turns_per_segment`` messages each. Messages that share a turn are ordered by role and text, and those with a null
    turn come last. A null role or text is empty, and all null ``conv_id`` form one conversation.
    """
    ordinary, crowded = _partition_events(events, turns_per_segment)
    whole = _render_segments(
        _aggregate_events(ordinary).withColumn("part", F.lit(0).cast("bigint")),
        template,
        trained_roles,
    )
    if crowded is None:
        return whole
    in_order = [*SEGMENT_KEY, F.asc_nulls_last("turn"), "role", "text", "message_id"]
    ranked = global_rank(materialize(_aggregate_events(crowded)), in_order, "rank")
    cut = ranked.withColumn("part", F.ceil(F.col("rank") / turns_per_segment))
    return whole.unionByName(_render_segments(cut, template, trained_roles))


def _render_segments(
    messages: DataFrame, template: ChatTemplate, trained_roles: tuple[str, ...]
) -> DataFrame:
    head = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        "role",
        "text",
        head.alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    segments = messages.groupBy(*SEGMENT_KEY, "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.closing)),
    )

    def span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.closing)
        start = end - F.length(turn["body"])
        return F.when(
            turn["role"].isin(*trained_roles),
            F.struct(start.alias("start"), end.alias("end")),
        )

    turn_ends = prefix_scan(
        F.transform("rendered", lambda turn: F.length(turn)), operator.add
    )
    return segments.withColumn("rendered", rendered).select(
        *SEGMENT_KEY,
        "part",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", "rendered").alias("text"),
        F.array_compact(F.zip_with("turns", turn_ends, span)).alias("loss_spans"),
    )


def reconstruct_messages(
    events: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """The final messages of a log: ``conv_id``, ``segment``, ``turn``, ``message_id``, ``role`` and ``text``.

    A message has the last role that its events gave. An event that was delivered twice counts once, and events of
    an unknown or null kind are ignored. A null ``seq`` comes first; at equal ``seq``, deltas come last.
    """
    ordinary, crowded = _partition_events(events, turns_per_segment)
    return (
        _aggregate_events(ordinary)
        if crowded is None
        else _aggregate_events(ordinary).unionByName(_aggregate_events(crowded))
    )


def _partition_events(
    events: DataFrame, turns_per_segment: int
) -> tuple[DataFrame, DataFrame | None]:
    """The events of ordinary segments, partitioned by segment, and those of crowded ones, if any, by message."""
    known = (
        events.filter(F.col("kind").isin("delta", *RESET_EVENT_TYPES))
        .select(
            "conv_id",
            "turn",
            "message_id",
            "seq",
            "kind",
            "role",
            sanitize_text().alias("text"),
        )
        .withColumn("segment", segment_for_turn(F.col("turn"), turns_per_segment))
    )
    crowds = materialize(
        known.groupBy(*SEGMENT_KEY).count().filter(F.col("count") > MOST_EVENTS)
    )
    if crowds.isEmpty():
        return known.repartition(*SEGMENT_KEY), None
    ordinary, crowded = (
        filter_by_keys(known, crowds, SEGMENT_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary.repartition(*SEGMENT_KEY), crowded.repartition(*MESSAGE_KEY)


def _aggregate_events(events: DataFrame) -> DataFrame:
    in_order = Window.partitionBy(*MESSAGE_KEY).orderBy(
        "seq", F.col("kind") == "delta", "kind", "text", "role"
    )
    all_events = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_restart = F.col("kind").isin(*RESET_EVENT_TYPES)
    places = {
        "place": F.row_number().over(in_order),
        "first_delivery": F.rank().over(in_order),
    }
    numbered = events.withColumns(places).filter("place = first_delivery")
    standing = numbered.withColumns(
        {
            "restart": F.max(F.when(is_restart, F.struct("place", "kind"))).over(
                all_events
            ),
            "last_role": F.last("role", ignorenulls=True).over(all_events),
        }
    ).filter("restart IS NULL OR place >= restart.place AND restart.kind != 'delete'")
    return standing.groupBy(*MESSAGE_KEY).agg(
        sanitize_text(F.first("last_role")).alias("role"),
        F.expr(
            "concat_ws('', sort_array(collect_list(struct(place, text))).text)"
        ).alias("text"),
    )


def segment_for_turn(
    turn: Column, turns_per_segment: int = TURNS_PER_SEGMENT
) -> Column:
    """The segment that holds a turn. Null turns go to a last one."""
    return F.coalesce(
        F.call_function("div", turn.cast("bigint"), F.lit(turns_per_segment)),
        F.lit(2**63 - 1),
    )


def turns_to_events(turns: DataFrame) -> DataFrame:
    """The log of a stored table of finished turns (``conv_id``, ``turn``, ``role``, ``text``): one message per row."""
    numbered = turns.withColumn("message_id", F.monotonically_increasing_id())
    return numbered.selectExpr(
        "conv_id",
        "turn",
        "message_id",
        "turn AS seq",
        "'message' AS kind",
        "role",
        "text",
    )
