"""Parse quoted CSV fields and multiline records.

A quote opens a quoted section only at the start of a field. Inside that section, a doubled quote is an escaped quote
and an unescaped quote closes it. Any other quote is literal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from apolaris.operators.evaluation import materialise
from apolaris.operators.joins import lookup_join
from apolaris.sources.lines import ENCODING

# All patterns use possessive quantifiers to avoid backtracking on long fields.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED}"|(?!"))[^;]*+'
CLOSED_LINE = rf"\A{FIELD}(?:;{FIELD})*+\z"

# A well-formed field is either fully quoted or contains no quotes.
TIDY_FIELD = rf'(?:"{QUOTED}"|[^";]*+)'
TIDY_LINE = rf"\A{TIDY_FIELD}(?:;{TIDY_FIELD})*+\z"

# Files are partitioned across tasks in blocks of this many lines. A record may span any number of blocks.
LINES_PER_BLOCK = 16_384

# The possible initial quote states of a line or block: outside or inside quotes.
ENTRIES = {"outside": False, "inside": True}


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. The record must not have an unclosed quote."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({QUOTED})"(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            field.startswith('"'),
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(";")), F.lit(f"({FIELD});"), 1),
        unquote,
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ";"))


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, with its line range (``linha`` to ``last_linha``) and ``is_closed`` flag.

    A record still unclosed at end of file may span most of the file, so only its first line's content is kept.
    """
    marked_df = _mark_record_boundaries(lines)
    is_start = F.col("begins")
    is_end = F.col("ends")
    is_closed = F.col("is_closed")
    single_line_df = marked_df.filter(is_start & is_end).select(
        *lines.columns, F.col("linha").alias("last_linha"), is_closed
    )
    record_lines = F.collect_list(
        F.when(
            is_closed | is_start,
            F.struct("linha", F.decode("conteudo", ENCODING).alias("text")),
        )
    )
    multiline_df = (
        marked_df.filter(~(is_start & is_end))
        .groupBy("arquivo", "record_no", is_closed)
        .agg(
            F.min("linha").alias("linha"),
            F.max("linha").alias("last_linha"),
            F.encode(
                F.array_join(F.sort_array(record_lines)["text"], "\n"), ENCODING
            ).alias("conteudo"),
        )
    )
    return single_line_df.unionByName(multiline_df.drop("record_no"))


def _mark_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add each line's per-file ``record_no``, ``begins`` and ``ends`` flags, and whether its record ``is_closed``.

    Parsing a line depends on whether it starts inside quotes, and therefore on all preceding lines. Each block is
    evaluated for both initial states, then a pass over the block summaries determines which state applies.
    """
    text = F.decode("conteudo", ENCODING)
    transitions_df = lines.withColumns(
        {
            "block": F.floor(F.col("linha") / LINES_PER_BLOCK),
            "open_outside": text.contains('"') & ~text.rlike(CLOSED_LINE),
            "open_inside": ~text.contains('"')
            | ~F.concat(F.lit('"'), text).rlike(CLOSED_LINE),
        }
    )
    block_window = Window.partitionBy("arquivo", "block").orderBy("linha")
    running_counts = {
        f"ends_{entry}": F.count_if(~F.col(f"open_{entry}")).over(block_window)
        for entry in ENTRIES
    }
    previous_states = {
        f"was_open_{entry}": F.lag(f"open_{entry}", 1, state).over(block_window)
        for entry, state in ENTRIES.items()
    }
    line_states_df = materialise(
        _accumulate_quote_state(transitions_df, block_window).withColumns(
            running_counts | previous_states
        )
    )

    def select_by_state(prefix: str) -> Column:
        return F.when(F.col("entered_inside"), F.col(f"{prefix}_inside")).otherwise(
            F.col(f"{prefix}_outside")
        )

    file_window = Window.partitionBy("arquivo")
    ordered_file_window = file_window.orderBy("block")
    summary_cols = [
        f"{prefix}_{entry}" for prefix in ("open", "ends") for entry in ENTRIES
    ]
    blocks_df = line_states_df.groupBy("arquivo", "block").agg(
        *[F.max_by(name, "linha").alias(name) for name in summary_cols]
    )
    block_states_df = _accumulate_quote_state(
        blocks_df, ordered_file_window
    ).withColumn(
        "entered_inside", F.lag("open_outside", 1, False).over(ordered_file_window)
    )
    block_states_df = block_states_df.select(
        "arquivo",
        "block",
        "entered_inside",
        (
            F.sum(select_by_state("ends")).over(ordered_file_window)
            - select_by_state("ends")
        ).alias("earlier_records"),
        F.sum(select_by_state("ends")).over(file_window).alias("closed_records"),
    )

    is_end = ~select_by_state("open")
    record_no = F.col("earlier_records") + select_by_state("ends") - is_end.cast("int")
    return lookup_join(line_states_df, block_states_df, ["arquivo", "block"]).select(
        *lines.columns,
        record_no.alias("record_no"),
        (~select_by_state("was_open")).alias("begins"),
        is_end.alias("ends"),
        (record_no < F.col("closed_records")).alias("is_closed"),
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative states over ``window``, for both initial states.

    A transition preserves the state, toggles it or resets it to a fixed value. The cumulative state is therefore the
    last reset value (or the initial state if there is none), inverted once for each subsequent toggle.
    """
    outside = F.col("open_outside")
    inside = F.col("open_inside")
    toggle_parity = F.col("flipped")
    last_reset = F.last(
        F.when(outside == inside, outside != toggle_parity), ignorenulls=True
    ).over(window)
    cumulative_states = {
        f"open_{entry}": F.coalesce(last_reset, F.lit(state)) != toggle_parity
        for entry, state in ENTRIES.items()
    }
    toggle_count = F.count_if(outside & ~inside).over(window)
    return (
        transitions_df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumns(cumulative_states)
        .drop("flipped")
    )
