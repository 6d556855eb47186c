"""Deduplicate logged conversations by prefix and render them as training text.

A service that logs every request stores a new snapshot of a conversation after each exchange. A rolling hash over the
turns gives every prefix a key, and a conversation is dropped as a snapshot if its full key matches a proper prefix of
another. Only keys are shuffled until the conversations to keep are known.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.llm.tables import read_table, materialise_and_release_shuffles
from apolaris.operators.joins import salted_join
from apolaris.operators.ordering import with_sequence_columns
from apolaris.operators.skew import HotKeys

# Use two independent 64-bit hashes, since a single one would collide across the prefixes of a large log.
HASH_HALVES = ("high", "low")
TURN_COLUMNS = ["conv_id", "turn", *HASH_HALVES]


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    The loss is computed over the text and closing marker of ``trained_role`` turns. Conversations with more than
    ``turns_per_part`` turns are split across several rows to bound memory usage per task.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    turns_per_part: int = 1024

    def defused(self, text: Column) -> Column:
        """Escape turn markers in ``text`` by inserting a space into each, so the text cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def drop_prefix_conversations(
    conversations: DataFrame, turns_per_part: int = Template.turns_per_part
) -> DataFrame:
    """Drop conversations that are a prefix of another and return the remaining turns.

    The output columns are ``conv_id``, ``position`` (1-based), ``role`` and ``text``. Identical conversations are
    deduplicated to the smallest id. Turns are ordered by ``turn``, nulls first, ignoring gaps. Turns with the same
    number are all kept and ordered deterministically by content, except that exact duplicates count once. Roles are
    trimmed and lower-cased, a missing role becomes "unknown", and null text becomes an empty string.
    """
    role = F.coalesce(F.nullif(F.lower(F.trim("role")), F.lit("")), F.lit("unknown"))
    turns = (
        conversations.filter(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            "turn",
            role.alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumns(
            {half: F.xxhash64(F.lit(half), "role", "text") for half in HASH_HALVES}
        )
    )
    digests = materialise_and_release_shuffles(turns.select(*TURN_COLUMNS).distinct())
    hot_keys = HotKeys.of(digests, "conv_id")
    prefixes = materialise_and_release_shuffles(
        _with_prefix_keys(
            with_sequence_columns(digests, hot_keys, TURN_COLUMNS[1:]), turns_per_part
        )
    )

    full_keys = (
        prefixes.filter("is_last")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select("prefix").distinct()
    retained_ids = full_keys.join(proper_prefixes, "prefix", "left_anti").select(
        "conv_id"
    )
    retained_turns = salted_join(
        prefixes.select(*TURN_COLUMNS, "position"),
        retained_ids,
        ["conv_id"],
        "left_semi",
        hot=hot_keys,
    )
    join_key = F.struct(*TURN_COLUMNS).alias("key")
    texts = turns.select(join_key, "role", "text").dropDuplicates(["key"])
    return texts.join(retained_turns.select(join_key, "position"), "key").select(
        "key.conv_id", "position", "role", "text"
    )


def _with_prefix_keys(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``prefix``, the rolling hash of the conversation up to and including each turn, and an ``is_last`` flag.

    The rolling hash is a cumulative XOR of the hashes of each turn and its position. XOR is associative, so it is
    computed within each part and then across parts, limiting a window to one part's turns or one conversation's parts.
    """
    turns = turns.withColumn("part", _part_index(turns_per_part))
    turn_hashes = {half: F.xxhash64("position", half) for half in HASH_HALVES}
    parts = turns.groupBy("conv_id", "part").agg(
        F.max("position").alias("last"),
        *[F.bit_xor(expr).alias(f"part_{half}") for half, expr in turn_hashes.items()],
    )
    conversation_window = Window.partitionBy("conv_id")
    preceding_parts_window = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_prefixes = parts.select(
        "conv_id",
        "part",
        F.max("last").over(conversation_window).alias("n_turns"),
        *[
            F.bit_xor(f"part_{half}")
            .over(preceding_parts_window)
            .alias(f"before_{half}")
            for half in HASH_HALVES
        ],
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("position")
    rolling_hashes = [
        F.bit_xor(expr)
        .over(running_window)
        .bitwiseXOR(F.coalesce(f"before_{half}", F.lit(0)))
        .alias(half)
        for half, expr in turn_hashes.items()
    ]
    is_last = F.col("position") == F.col("n_turns")
    return turns.join(part_prefixes, ["conv_id", "part"]).select(
        *TURN_COLUMNS,
        "position",
        F.struct(*rolling_hashes).alias("prefix"),
        is_last.alias("is_last"),
    )


def _part_index(turns_per_part: int) -> Column:
    return F.floor((F.col("position") - 1) / turns_per_part)


def render_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Render turns in ``position`` order as one row per ``conv_id`` and 0-based ``part``, with ``n_turns`` and ``text``.

    ``loss_spans`` lists the ``start`` and exclusive ``end`` of each span to train on, as 0-based code point offsets.
    """
    header = F.concat(
        F.lit(template.opening), template.defused(F.col("role")), F.lit("\n")
    )
    rendered_text = F.concat(
        header, template.defused(F.col("text")), F.lit(f"{template.closing}\n")
    )
    rendered_turns = turns.withColumns(
        {"part": _part_index(template.turns_per_part), "written": rendered_text}
    )

    length = F.length("written")
    end = F.sum(length).over(Window.partitionBy("conv_id", "part").orderBy("position"))
    span = F.struct(
        (end - length + F.length(header)).alias("start"), (end - 1).alias("end")
    )
    return (
        rendered_turns.withColumn(
            "span", F.when(F.col("role") == template.trained_role, span)
        )
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "written")))[
                    "written"
                ],
                "",
            ).alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def format_chats(
    conversations: DataFrame, template: Template = Template()
) -> DataFrame:
    """Deduplicate a conversation log with ``drop_prefix_conversations`` and render the result."""
    return render_turns(
        drop_prefix_conversations(conversations, template.turns_per_part), template
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prefix-deduplicated conversations as training text, with loss spans for the assistant's turns."""
    return format_chats(read_table(spark, data_dir, "conversations"))
