"""Reconstruct training transcripts from a chat service's event log.

An **event** has ``conv_id, turn, message_id, seq, kind, role, text``. Within a conversation,
messages are keyed and ordered by ``turn, message_id``; events are ordered by ``seq``. The event
kinds are:

============== ===========================================================
``message``    starts a message, with its role and any initial text
``delta``      appends streamed text
``edit``       replaces the text
``regenerate`` discards the text and restarts it
``delete``     removes the message until it is restarted or edited
============== ===========================================================

This module uses only built-in Spark SQL functions. The log is shuffled once, by conversation and
**part** (a range of turns), so that very long conversations are spread across tasks to avoid skew.
Most conversations have a single part.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.joins import fits_broadcast
from footfall.plans.scratch import Checkpoint

TURNS_PER_PART = 256

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
_PART_KEY_COLUMNS = ("conv_id", "part")
_MESSAGE_KEY_COLUMNS = (*_PART_KEY_COLUMNS, "turn", "message_id")


def _build_alternation_pattern(literals: list[str]) -> str:
    return "|".join(map(re.escape, literals))


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that delimit each turn. Custom roles are written by name using ``named``.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    control token. Escaped text cannot open or close a turn, and escaping is always reversible.
    """

    system: tuple[str, str] = ("[SYS]", "[/SYS]")
    user: tuple[str, str] = ("[INST]", "[/INST]")
    assistant: tuple[str, str] = ("[ASST]", "</s>")
    named: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        # Require brackets at both ends and nowhere else so that control tokens cannot overlap.
        is_valid = all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in self.controls
        )
        if not is_valid or len({*self._openers.values(), self.named[0]}) < 4:
            raise ValueError(
                "control strings must be bracketed, and each role's opener its own"
            )

    @property
    def controls(self) -> list[str]:
        """All distinct control tokens, sorted."""
        return sorted({*self.system, *self.user, *self.assistant, *self.named})

    @property
    def _marks(self) -> dict[str, tuple[str, str]]:
        return {"system": self.system, "user": self.user, "assistant": self.assistant}

    @property
    def _openers(self) -> dict[str, str]:
        return {role: opener for role, (opener, _) in self._marks.items()}

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in the text."""
        return F.regexp_replace(
            text, rf"(?=\\|{_build_alternation_pattern(self.controls)})[\\<\[]", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the opening delimiter for the role."""
        custom_opener = F.concat(
            F.lit(self.named[0]), self.escape(role), F.lit(self.named[1])
        )
        cases = (F.when(role == name, opener) for name, opener in self._openers.items())
        return F.coalesce(*cases, custom_opener)

    def closing(self, role: Column) -> Column:
        """Return the closing delimiter for the role."""
        cases = (
            F.when(role == name, closer) for name, (_, closer) in self._marks.items()
        )
        return F.coalesce(*cases, F.lit(self.named[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse a transcript into an array of ``role, text`` structs, one per turn."""
        start, separator, end = map(re.escape, self.named)
        closers = _build_alternation_pattern(
            [closer for _, closer in self._marks.values()]
        )
        openers = _build_alternation_pattern(list(self._openers.values()))
        pattern = F.lit(
            rf"(?s)({openers}|{start}(.*?){separator})(.*?)(?:{closers}|{end})"
        )
        groups = ("opener", "name", "text")
        captures = (
            F.regexp_extract_all(formatted, pattern, group_index).alias(group)
            for group_index, group in enumerate(groups, 1)
        )

        def parse_turn(match: Column) -> Column:
            cases = (
                F.when(match["opener"] == token, role)
                for role, token in self._openers.items()
            )
            role = F.coalesce(*cases, self.unescape(match["name"]))
            return F.struct(
                role.alias("role"), self.unescape(match["text"]).alias("text")
            )

        return F.transform(F.arrays_zip(*captures), parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Concatenate the text in the loss mask spans, without a separator, and unescape it."""
        segments = F.transform(
            spans,
            lambda span: F.substr(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(segments, ""))


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay events into final messages: ``conv_id, part, turn, message_id, role, text``.

    Only events from a message's latest reset onward are collected, so its history can be
    arbitrarily long. Its role is the latest non-null role across all of its events.

    Events are deduplicated, and those with a null or unknown kind are dropped. Ties on ``seq`` are
    ordered with resets first, then by kind, role and text; a null ``seq`` sorts first. A null text
    or role becomes an empty string. Null ids and turns are valid keys and sort last.
    """
    is_reset = F.col("kind").isin(*_RESET_EVENT_KINDS)
    valid_events = (
        events.filter(is_reset | (F.col("kind") == "delta"))
        .select(*_EVENT_COLUMNS)
        .withColumn("part", _part_index(turns_per_part))
        .repartition(*_PART_KEY_COLUMNS)
    )
    event = F.struct("seq", (~is_reset).alias("appends"), "kind", "role", "text")
    desc_window = Window.partitionBy(*_MESSAGE_KEY_COLUMNS).orderBy(F.desc("event"))
    later_events_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_superseded = F.count_if(~F.col("event.appends")).over(later_events_window) > 0
    is_duplicate = F.lag("event").over(desc_window).eqNullSafe(F.col("event"))
    role_update = F.when(
        F.col("event.role").isNotNull(), F.struct("event.seq", "event.role")
    )
    return (
        valid_events.select(*_MESSAGE_KEY_COLUMNS, event.alias("event"))
        .withColumn("counts", ~is_superseded & ~is_duplicate)
        .groupBy(*_MESSAGE_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("counts"), F.col("event")))).alias(
                "live"
            ),
            F.coalesce(F.max(role_update)["role"], F.lit("")).alias("role"),
        )
        .filter(F.get("live", 0)["kind"] != "delete")
        .select(
            *_MESSAGE_KEY_COLUMNS, "role", F.array_join("live.text", "").alias("text")
        )
    )


def _concat_segments(
    segments: DataFrame, group_cols: tuple[str, ...], *sort_cols: str
) -> DataFrame:
    """Merge each group's ``n_turns, formatted, loss_spans`` in order, shifting span offsets."""
    window = Window.partitionBy(*group_cols).orderBy(*map(F.asc_nulls_last, sort_cols))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = F.sum(F.length("formatted")).over(cumulative_window) - F.length(
        "formatted"
    )
    shifted_spans = F.expr(
        "transform(loss_spans, span -> struct(span.start + at AS start, span.end + at AS end))"
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("at", "formatted", shifted_spans.alias("loss_spans")))
    )
    return (
        segments.withColumn("at", offset)
        .groupBy(*group_cols)
        .agg(F.sum("n_turns").alias("n_turns"), sorted_segments.alias("pieces"))
        .select(
            *group_cols,
            "n_turns",
            F.array_join("pieces.formatted", "").alias("formatted"),
            F.flatten("pieces.loss_spans").alias("loss_spans"),
        )
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Render the output of ``replay_events`` as ``conv_id, part, n_turns, formatted, loss_spans``.

    Spans are zero-based, end-exclusive code point ranges. They cover the assistant's text and,
    with ``learn_to_stop``, its closing control tokens.
    """
    role = F.col("role")
    opening = template.opening(role)
    closing = template.closing(role)
    end = F.length("formatted") - (0 if learn_to_stop else F.length(closing))
    span = F.struct(F.length(opening).alias("start"), end.alias("end"))
    turns = messages.select(
        *_MESSAGE_KEY_COLUMNS,
        "role",
        F.lit(1).alias("n_turns"),
        F.concat(opening, template.escape(F.col("text")), closing).alias("formatted"),
    ).withColumn(
        "loss_spans", F.when(role == "assistant", F.array(span)).otherwise(F.array())
    )
    return _concat_segments(turns, _PART_KEY_COLUMNS, "turn", "message_id")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Replay and render an event log, omitting conversations with no remaining messages."""
    return render_messages(
        replay_events(events, turns_per_part), template, learn_to_stop
    )


def assemble_transcripts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, for consumers that need full transcripts."""
    return _concat_segments(parts, ("conv_id",), "part")


def _aggregate_by_conversation(
    events: DataFrame,
    turns_per_part: int,
    agg_fn: Callable[[DataFrame, tuple[str, ...]], DataFrame],
) -> DataFrame:
    """Apply ``agg_fn(events, group_cols)`` with all parts of a conversation in one group.

    An initial scan of ids and turns finds conversations with turns outside part 0. All others are
    already co-located after replay and need no second shuffle.
    """
    is_outside_first_part = F.col("turn").isNull() | ~F.col("turn").between(
        0, turns_per_part - 1
    )
    long_ids = Checkpoint(
        events.filter(is_outside_first_part).selectExpr("conv_id AS long_id").distinct()
    )
    if not long_ids.count:
        return agg_fn(events, _PART_KEY_COLUMNS).drop("part")
    if not fits_broadcast(long_ids):
        return agg_fn(events, ("conv_id",))
    df = events.select(*_EVENT_COLUMNS)
    broadcast_ids = F.broadcast(long_ids.rows)
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_df = agg_fn(
        df.join(broadcast_ids, join_cond, "left_anti"), _PART_KEY_COLUMNS
    ).drop("part")
    return short_df.union(
        agg_fn(df.join(broadcast_ids, join_cond, "left_semi"), ("conv_id",))
    )


def format_whole_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Build ``assemble_transcripts`` output from a log, reshuffling only long conversations."""

    def build_transcripts(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
        parts = format_chats(df, template, turns_per_part, learn_to_stop)
        return _concat_segments(parts, group_cols, "part")

    return _aggregate_by_conversation(events, turns_per_part, build_transcripts)


def convert_turns_to_events(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert each ``conv_id, turn, role, text`` row to a ``message`` event.

    Rows with the same turn, including duplicates, become separate messages ordered by role and
    text. The output is partitioned by conversation and part, so replaying it with the same
    ``turns_per_part`` needs no additional shuffle.
    """
    part_keys = "conv_id", _part_index(turns_per_part)
    turn_window = Window.partitionBy(*part_keys, "turn").orderBy(
        F.asc_nulls_last("role"), "text"
    )
    partitioned_df = turns.select("conv_id", "turn", "role", "text").repartition(
        *part_keys
    )
    return partitioned_df.select(
        "conv_id",
        "turn",
        F.row_number().over(turn_window).alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def _aggregate_digests(
    parts: DataFrame, group_cols: tuple[str, ...], template: ChatTemplate
) -> DataFrame:
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        template.parse(formatted),
        lambda turn: F.concat(turn["role"], newline, turn["text"], newline),
    )
    loss_text = template.masked_text(formatted, F.col("loss_spans"))
    parsed_part = F.struct(
        F.isnull("part"), "part", lines.alias("lines"), loss_text.alias("loss")
    )
    conversations = parts.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(parsed_part)).alias("read"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    all_lines = F.flatten("read.lines")
    all_loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def compute_transcript_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and compute digests for round-trip validation of the training data.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each newline-terminated role and
    text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss mask; and
    ``formatted_chars``. Parts are parsed before the shuffle, but hashing requires collecting each
    conversation into a single row.
    """
    return _aggregate_digests(parts, ("conv_id",), template)


def audit_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format a log and return the same digests as ``compute_transcript_digests``.

    Only long conversations are shuffled a second time.
    """

    def compute_digests(df: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
        return _aggregate_digests(
            format_chats(df, template, turns_per_part), group_cols, template
        )

    return _aggregate_by_conversation(events, turns_per_part, compute_digests)
