"""Format conversations for supervised fine-tuning using only built-in Spark functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, null_to_empty
from orderloom.operators.joins import join_dimension
from orderloom.operators.lineup import DistributedWindow
from orderloom.runtime.scratch import materialize_with_count


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a message as ``begin``, the role, ``body``, the turn texts separated by ``more``, and ``end``.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first character
    of every marker or ``reserved`` string. This prevents marker injection and is lossless.
    """

    begin: str = "<s>"
    body: str = "<|body|>"
    more: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = self._controls[:4]
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError("a control string needs two characters and no backslash")
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker must not occur inside a marker"
            )
        if any(
            sum(other.startswith(marker) for other in markers) > 1 for marker in markers
        ):
            raise ValueError("no marker may begin with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.more, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1000
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows as ``formatted`` texts with their ``loss_spans``.

    Adjacent turns with the same role form one message. Each span (``start``, exclusive ``end``, in code points)
    covers the text of one turn of the trained role. A conversation produces one row unless it exceeds
    ``max_turns`` turns. It is then split into ``n_parts`` well-formed texts of up to that many turns,
    indexed by ``part``, so that no single task has to collect the whole conversation.

    Turns are sorted by ``turn`` with nulls last, then by role and text. Duplicate rows count as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty().alias("text")
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", role, text)
    parts = _split_long_conversations(
        turns.select("conv_id", entry.alias("entry")), max_turns
    )
    grouped = parts.groupBy("conv_id", "part", "n_parts").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    segmented = grouped.withColumn(
        "segments", _build_segments(_merge_adjacent_turns(F.col("entries")), template)
    )
    return segmented.select(
        "conv_id",
        "part",
        "n_parts",
        F.array_join("segments.text", "").alias("formatted"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into the ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(
            F.substr(
                F.substring_index(message, template.body, 1),
                F.lit(len(template.begin) + 1),
            )
        )
        texts = F.split(
            F.substring_index(message, template.body, -1), re.escape(template.more)
        )
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(template.end)), ""),
            parse_message,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return template.unescape(F.array_join(texts, ""))


def _split_long_conversations(entries: DataFrame, max_turns: int) -> DataFrame:
    part_counts = entries.groupBy("conv_id").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    oversized, num_oversized = materialize_with_count(
        part_counts.filter(F.col("n_parts") > 1)
    )
    single_part_columns = {
        "n_parts": F.lit(1).cast("long"),
        "part": F.lit(0).cast("long"),
    }
    if not num_oversized:
        return entries.withColumns(single_part_columns)
    joined = join_dimension(
        entries, oversized, ["conv_id"], "left", spread_by=["entry"], null_safe=True
    )
    ranked = (
        DistributedWindow.of(
            joined.filter(F.col("n_parts").isNotNull()), ["entry"], ["conv_id"]
        )
        .ahead("earlier")
        .rows()
    )
    split_entries = ranked.withColumn(
        "part", F.floor(F.col("earlier") / max_turns)
    ).drop("earlier")
    return (
        joined.filter(F.col("n_parts").isNull())
        .withColumns(single_part_columns)
        .unionByName(split_entries)
    )


def _merge_adjacent_turns(entries: Column) -> Column:
    """Merge sorted turns into messages, each holding a role and the texts of its consecutive turns."""

    def add_turn(messages: Column, entry: Column) -> Column:
        def append_message(preceding: Column, texts: Column) -> Column:
            return F.concat(
                preceding,
                F.array(F.struct(entry["role"].alias("role"), texts.alias("texts"))),
            )

        last = F.get(messages, F.size(messages) - 1)
        new_texts = F.array(entry["text"])
        merged = append_message(
            F.slice(messages, 1, F.size(messages) - 1),
            F.concat(last["texts"], new_texts),
        )
        return F.when(last["role"] == entry["role"], merged).otherwise(
            append_message(messages, new_texts)
        )

    return F.aggregate(
        entries,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        add_turn,
    )


def _build_segments(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as text segments, flagging those that contribute to the training loss."""

    def make_segment(text: Column, is_trained: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def render_message(message: Column) -> Column:
        def render_turn(text: Column, index: Column) -> Column:
            suffix = F.when(
                index < F.size(message["texts"]) - 1, template.more
            ).otherwise(template.end)
            return F.array(
                make_segment(
                    template.escape(text), message["role"] == template.trained_role
                ),
                make_segment(suffix),
            )

        header = F.concat(
            F.lit(template.begin),
            template.escape(message["role"]),
            F.lit(template.body),
        )
        return F.concat(
            F.array(make_segment(header)),
            F.flatten(F.transform(message["texts"], render_turn)),
        )

    return F.flatten(F.transform(messages, render_message))


def _loss_spans(segments: Column) -> Column:
    def add_segment(state: Column, segment: Column) -> Column:
        def advance_to(end: Column) -> Column:
            span = F.array(F.struct(state["position"].alias("start"), end.alias("end")))
            spans = F.when(
                segment["trained"], F.concat(state["spans"], span)
            ).otherwise(state["spans"])
            return F.struct(end.alias("position"), spans.alias("spans"))

        return let(state["position"] + F.length(segment["text"]), advance_to)

    initial = F.struct(
        F.lit(0).alias("position"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(segments, initial, add_segment, lambda state: state["spans"])
