"""Convert a chat service's event log into training text with a loss mask.

The log has one row per event: ``conv_id``, the message's ``turn`` and ``message_id``, the sequence number
``seq``, the event type ``kind``, ``role`` and ``text``. Conversations are processed and returned in parts of
``TURNS_PER_PART`` turns, so long conversations are distributed across tasks. Nearly all fit in one part;
for the rest, concatenating the parts in order gives the full conversation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from sproutline.llm.frames import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 64

# A delta event appends to the message text. These events replace the accumulated text with their own.
RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")

_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]


def format_chat_log(
    events_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Apply :func:`replay_events` and then :func:`render_conversations`, using a single shuffle."""
    return render_conversations(replay_events(events_df), trained_roles)


def replay_events(events_df: DataFrame) -> DataFrame:
    """Replay events in ``seq`` order and return the final ``role`` and ``text`` of each message.

    The last non-null role is used. Messages whose last reset event is a delete are dropped. Events are
    deduplicated, ties on ``seq`` are broken by kind, text and role, and null ``seq`` values sort last.
    Null text is treated as empty, and null IDs are valid grouping keys. Extra columns and events with a
    null or unknown kind are ignored. An empty log produces no messages.
    """
    valid_df = events_df.filter(
        col("kind").isin("delta", *RESET_EVENT_TYPES)
    ).withColumns({"part": _part_index(), "text": null_to_empty()})
    deduped_df = (
        valid_df.select(*_MESSAGE_KEY, "seq", "kind", "role", "text")
        .repartition(*_PART_KEY)
        .distinct()
    )
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    step = col("step")
    last_reset_step = col("restart")
    ordered_window = message_window.orderBy(
        asc_nulls_last("seq"), "kind", "text", "role"
    )
    numbered_df = deduped_df.withColumn("step", row_number().over(ordered_window))
    with_reset_df = numbered_df.withColumn(
        "restart",
        F.max(when(col("kind") != "delta", step).otherwise(0)).over(message_window),
    )
    messages_df = with_reset_df.groupBy(*_MESSAGE_KEY).agg(
        max_by("role", when(isnotnull("role"), step)).alias("role"),
        _concat_in_order(when(step >= last_reset_step, struct(step, "text"))).alias(
            "text"
        ),
        bool_or((step == last_reset_step) & (col("kind") == "delete")).alias("deleted"),
    )
    return messages_df.filter("NOT deleted").drop("deleted")


def render_conversations(
    messages_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render replayed messages into ``n_turns``, ``text`` and ``loss_spans`` for each conversation part.

    Messages are ordered by turn (nulls last), then by ID. Spans are code point offsets with an exclusive
    ``end`` and cover only the message bodies of ``trained_roles``. Text is escaped and roles are URL-encoded
    so that content cannot inject turn delimiters. A null role is treated as empty.
    """
    body = escape(col("text"))
    rendered_turn = concat(
        lit(TURN_START),
        url_encode(null_to_empty("role")),
        lit("\n"),
        body,
        lit(TURN_END),
    )
    turns_df = messages_df.select(
        *_MESSAGE_KEY,
        "role",
        rendered_turn.alias("text"),
        length(body).alias("body_chars"),
    )
    ordered_window = Window.partitionBy(*_PART_KEY).orderBy(
        asc_nulls_last("turn"), "message_id"
    )
    body_end = F.sum(length("text")).over(ordered_window) - len(TURN_END)
    with_offsets_df = turns_df.withColumns(
        {"step": row_number().over(ordered_window), "end": body_end}
    )
    span = struct((col("end") - col("body_chars")).alias("start"), "end")
    return with_offsets_df.groupBy(*_PART_KEY).agg(
        count("*").alias("n_turns"),
        _concat_in_order(struct("step", "text")).alias("text"),
        sort_array(collect_list(when(col("role").isin(*trained_roles), span))).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Escape delimiters by adding a backslash to every ``<|``, ``<\\|`` and so on, so that no ``<|`` remains."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(text: Column | str = "text") -> Column:
    """Parse a rendered conversation into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (split(turn, "\n", 2)[i] for i in range(2))
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(role.alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_texts(
    text: Column | str = "text", spans: Column | str = "loss_spans"
) -> Column:
    """Extract and unescape the text of each loss span in a rendered conversation."""
    return transform(
        spans,
        lambda span: unescape(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _part_index() -> Column:
    return expr(f"turn div {TURNS_PER_PART}")


def _concat_in_order(step_and_text: Column) -> Column:
    return array_join(sort_array(collect_list(step_and_text))["text"], "")
