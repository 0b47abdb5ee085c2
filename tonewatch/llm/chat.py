"""Reconstructs conversations from event logs and renders them for training.

Implemented entirely with the DataFrame API. An event log has these columns:

* ``conv_id`` and ``turn`` locate a message; ``message_id`` distinguishes messages within a turn;
* ``seq`` orders a message's events;
* ``kind`` is ``message``, ``edit`` or ``regenerate``, each of which replaces the content with
  ``text``; ``delta``, which appends ``text``; or ``delete``;
* ``role`` only needs to be set on one event per message.

Conversations are partitioned into *segments* of consecutive turns, so very long ones are spread
across tasks. Concatenating the segments in order gives the full rendered conversation.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm import frames

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_LAST_SEGMENT = (1 << 63) - 1


@dataclass(frozen=True)
class Template:
    """Chat template that formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of each control token (these markers plus the model's ``reserved`` tokens). Content
    can therefore never open or close a turn, and the escaping is reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        non_initial_chars = {char for token in self.controls for char in token[1:]}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or token[0] in non_initial_chars:
                raise ValueError(
                    f"{token!r} needs two characters, no backslash, and a first character "
                    "that no control string has in a later place"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens, which must not appear inside a rendered role or text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in a text column."""
        pattern = "|".join(map(re.escape, ("\\", *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.turn_start) + 1))
            parts = F.split(content, re.escape(self.role_end))
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss mask."""
        parts = F.transform(
            loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
        )
        return self.unescape(F.array_join(parts, ""))


def resolve_messages(events: DataFrame, turns_per_segment: int = 256) -> DataFrame:
    """Replay an event log into rows of ``conv_id``, ``segment``, ``turn``, ``role`` and ``text``.

    Events may arrive out of order and are deduplicated. A null ``seq`` sorts first, and ties are
    broken by kind, role and text. Events of unknown kind are ignored. A null text or role becomes
    an empty string, a null turn sorts last, and null ids are grouped like any other value.
    Deltas do not restore a deleted message. Extra columns are ignored.
    """
    segment = F.coalesce(
        F.floor(F.col("turn") / turns_per_segment), F.lit(_LAST_SEGMENT)
    )
    valid_events = events.filter(
        F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        "message_id",
        F.struct("seq", "kind", "role", "text").alias("event"),
    )
    # This is the only shuffle: rendering groups by the same two columns.
    partitioned_df = valid_events.repartition("conv_id", "segment")
    message_logs = partitioned_df.groupBy(
        "conv_id", "segment", "turn", "message_id"
    ).agg(F.sort_array(F.collect_set("event")).alias("log"))
    reset_indices = F.transform(
        "log", lambda event, index: F.when(event.kind != DELTA, index)
    )
    active_events = F.slice(
        "log", F.zeroifnull(F.array_max(reset_indices)) + 1, F.size("log")
    )
    active_messages = message_logs.withColumn("live", active_events).filter(
        F.col("live")[0].kind != DELETE
    )
    latest_role = F.try_element_at(F.array_compact("log.role"), F.lit(-1))
    return active_messages.select(
        "conv_id",
        "segment",
        "turn",
        frames.sanitize_text(latest_role).alias("role"),
        frames.sanitize_text(F.array_join("live.text", "")).alias("text"),
    )


def render(
    messages: DataFrame,
    template: Template = Template(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = False,
) -> DataFrame:
    """Apply the chat template to the output of ``resolve_messages``.

    Returns one row per segment with ``n_turns``, ``formatted`` and ``loss_spans``. Each span has a
    zero-based ``start`` and a ``length``, in code points of ``formatted``. It covers the text of a
    turn whose role is in ``loss_roles``, plus the end-of-turn marker if ``loss_on_turn_end`` is
    set. Messages within a turn are ordered by role and text.
    """
    role = template.escape(F.col("role"))
    text = template.escape(F.col("text"))
    header = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
    escaped_df = messages.withColumns({"head": header, "body": text})
    rendered_turn = F.concat("head", "body", F.lit(template.turn_end))
    window = Window.partitionBy("conv_id", "segment").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    offset = F.sum(F.length(rendered_turn)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        (F.col("offset") + F.length("head")).alias("start"),
        (F.length("body") + len(template.turn_end) * loss_on_turn_end).alias("length"),
    )
    turns = F.sort_array(
        F.collect_list(F.struct("offset", rendered_turn.alias("written")))
    )
    spans = F.sort_array(F.collect_list(F.when(F.col("role").isin(*loss_roles), span)))
    offsets_df = escaped_df.withColumn("offset", F.zeroifnull(offset).cast("int"))
    return offsets_df.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n_turns"),
        F.array_join(turns.written, "").alias("formatted"),
        spans.alias("loss_spans"),
    )
