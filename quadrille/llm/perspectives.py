"""Render chat transcripts from each participant's perspective using only native Spark expressions.

A conversation with n speakers yields n training examples. In each example, one speaker takes the assistant role, the
others become named users, and only the assistant's messages contribute to the loss.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.llm.ordering import with_global_rank
from quadrille.operators.joins import join_aggregated
from quadrille.workspace import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: opening marker, header line, message text, closing marker and a newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speakers: Sequence[str] = ("system",)
    unknown_speaker: str = "unknown"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, to prevent message injection."""
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        return F.regexp_replace(text, marker_pattern, "$0 ")

    def is_system(self, speaker: Column) -> Column:
        return speaker.isin(*self.system_speakers)

    def header(self, speaker: Column, assistant: Column) -> Column:
        user_role = F.concat(
            F.lit("user name="), self.defuse(F.regexp_replace(speaker, r"[\h\v]", "_"))
        )
        role = (
            F.when(self.is_system(speaker), "system")
            .when(speaker == assistant, "assistant")
            .otherwise(user_role)
        )
        return F.concat(F.lit(self.opening), role, F.lit("\n"))


def _assign_parts(
    messages: DataFrame, template: ChatTemplate, max_messages: int | None
) -> DataFrame:
    """Assign each message a ``part`` number, replicating a leading system prompt to every part.

    Ranking runs on a narrow projection that excludes the message text.
    """
    unsplit = messages.withColumn("part", F.lit(0).cast("bigint"))
    if max_messages is None:
        return unsplit
    oversized = materialize(
        messages.groupBy("conversation").count().filter(F.col("count") > max_messages)
    )
    if oversized.isEmpty():
        return unsplit
    keys = ["conversation", "order"]
    is_system = template.is_system(F.col("speaker")).alias("is_system")
    ranked = with_global_rank(
        messages.join(oversized, "conversation", "semi")
        .select(*keys, is_system)
        .distinct(),
        keys,
        "place",
    )
    rank_bounds = ranked.groupBy("conversation").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    message_part, last_part = (
        f"({name} - first) div {max_messages}" for name in ("place", "last")
    )
    parts_expr = f"if(is_system AND place = first, sequence(0L, {last_part}), array({message_part})) AS parts"
    joined = messages.join(
        materialize(
            join_aggregated(ranked, rank_bounds, keys[:1]).selectExpr(*keys, parts_expr)
        ),
        keys,
        "left",
    )
    return joined.withColumn("part", F.expr("explode(coalesce(parts, array(0L)))"))


def _loss_spans(messages: Column, assistant: Column, template: ChatTemplate) -> Column:
    """Return the transcript offsets of each assistant message's text, including its closing marker."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(template.header(message["speaker"], assistant))
        end = start + F.length(message["text"]) + len(template.closing)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["speaker"] == assistant, appended).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("offset"), empty_spans.alias("spans")
    )
    return F.aggregate(
        messages, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_messages: int | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each conversation once per non-system speaker. The output has the conversation ID and:

    - ``perspective``: the speaker in the assistant role;
    - ``part``: the part number, 0 unless the conversation was split;
    - ``n_messages`` and ``n_rows``: the message count and the number of input rows before deduplication;
    - ``transcript``: the rendered text;
    - ``loss_spans``: the loss mask as zero-based, half-open code point ranges, with total length ``n_loss_chars``.

    A transcript is a single value, so it must fit in a task's memory. If conversation length is unbounded, set
    ``max_messages`` to split longer conversations into parts of that many distinct messages. Each part is rendered
    separately for the speakers in it, and starts with the conversation's leading system prompt.

    Messages are ordered by turn with nulls last, and ties are broken by a hash of speaker and text. Duplicate rows
    count as one message. Null text is treated as empty, a null speaker becomes the template's unknown speaker, and
    rows with a null ID form one conversation. A system-only conversation is rendered once, with a null perspective and
    no spans. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    if max_messages is not None and max_messages < 1:
        raise ValueError(f"a part needs at least one message, not {max_messages}")
    sort_key = F.struct(
        F.isnull("turn").alias("is_late"),
        "turn",
        F.xxhash64("speaker", "text").alias("tie"),
    )
    messages = turns.select(
        F.struct(F.col(conv_id).alias("id")).alias("conversation"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(speaker, F.lit(template.unknown_speaker)).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("order", sort_key)
    message = F.struct("order", "speaker", template.defuse(F.col("text")).alias("text"))
    aggregations = F.sort_array(F.collect_set(message)).alias("messages"), F.count(
        "*"
    ).alias("n_rows")
    parts = (
        _assign_parts(messages, template, max_messages)
        .groupBy("conversation", "part")
        .agg(*aggregations)
    )

    participants = F.filter(
        F.array_distinct("messages.speaker"), lambda name: ~template.is_system(name)
    )
    assistant = F.col("perspective")
    suffix = F.lit(template.closing + "\n")
    rendered = F.transform(
        "messages",
        lambda m: F.concat(template.header(m["speaker"], assistant), m["text"], suffix),
    )
    examples = parts.withColumn("perspective", F.explode_outer(participants)).select(
        F.col("conversation.id").alias(conv_id),
        "perspective",
        "part",
        F.size("messages").alias("n_messages"),
        "n_rows",
        F.array_join(rendered, "").alias("transcript"),
        _loss_spans(F.col("messages"), assistant, template).alias("loss_spans"),
    )
    n_loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return examples.withColumn("n_loss_chars", n_loss_chars)
