"""Deduplicate spans of lines across the corpus using only built-in Spark functions.

A rolling hash over each document's line hashes determines two kinds of boundary. A duplicate cannot cross a line
break whose hash is unique in the corpus, so those breaks delimit the shared spans. Content-defined chunking then
splits each span at local minima of the hash. Split points depend on nearby lines rather than on position, so
identical spans produce the same chunks wherever they occur. A duplicate passage may start or end inside a chunk, so
the shortest passages starting and ending at each line are also treated as chunks. Chunks with the same hash are
compared byte for byte, and only the first occurrence is kept.

Line hashes and chunk text are used as grouping keys, never join keys, so a passage that appears in every document
does not cause join skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.llm.tables import (
    read_table,
    restore_columns,
    stash_columns,
    materialise_and_release_shuffles,
)
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.joins import equi_join

# The text hash distinguishes rows that share a doc_id.
DOCUMENT_KEY = ["doc_id", "text_hash"]
CHUNK_KEY = [*DOCUMENT_KEY, "first_line", "n_lines"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting shared text into chunks.

    The rolling hash covers ``window`` lines, and a split point must have the lowest hash within ``radius`` line
    breaks. A chunk therefore has more than ``radius`` lines, unless its span is too short, and about twice as many on
    average. Matches shorter than ``least_characters`` within a longer text, such as two closing braces, are treated as
    coincidental. A single line with more than ``paragraph_words`` words is a paragraph and counts as a passage.
    """

    window: int = 2
    radius: int = 1
    least_characters: int = 64
    paragraph_words: int = 50

    def __post_init__(self) -> None:
        if self.window < 1 or self.radius < 1:
            raise ValueError("window and radius must be positive")


def find_shared_spans(
    documents: DataFrame,
    min_characters: int = ChunkingConfig.least_characters,
    paragraph_words: int = ChunkingConfig.paragraph_words,
) -> DataFrame:
    """Return maximal spans of ``lines`` in which every adjacent pair also occurs elsewhere, with a 0-based ``start``.

    A span qualifies if it has at least two non-blank lines and either reaches ``min_characters`` or covers its whole
    document. It also qualifies if it contains a line of more than ``paragraph_words`` words that occurs elsewhere,
    even if that is its only line.
    """
    texts = documents.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts_with_breaks = equi_join(
        texts,
        materialise_and_release_shuffles(
            _find_unique_positions(texts, paragraph_words)
        ).hint("shuffle_hash"),
        DOCUMENT_KEY,
        "left",
    )
    lines = F.col("lines")
    breaks = F.coalesce("breaks", F.array())

    def build_span(start: Column, end: Column) -> Column:
        return F.struct(
            start.alias("start"), F.slice(lines, start + 1, end - start).alias("lines")
        )

    starts = F.array_prepend(breaks, 0)
    ends = F.array_append(breaks, F.array_size(lines))
    multiline_spans = F.zip_with(
        starts, ends, lambda start, end: F.when(end - start > 1, build_span(start, end))
    )
    single_line_starts = F.zip_with(
        starts, ends, lambda start, end: F.when(end - start == 1, start)
    )
    single_line_starts = F.filter(
        single_line_starts,
        lambda start: _may_be_paragraph(F.get(lines, start), paragraph_words),
    )
    shared_line_starts = F.array_except(
        single_line_starts, F.coalesce("unique_lines", F.array())
    )
    spans = F.concat(
        multiline_spans,
        F.transform(shared_line_starts, lambda start: build_span(start, start + 1)),
    )
    document_spans = with_columns_once(
        texts_with_breaks, lines=F.split("text", "\n")
    ).select(
        *DOCUMENT_KEY,
        F.col("breaks").isNull().alias("is_whole"),
        F.array_compact(spans).alias("runs"),
    )
    has_two_lines = F.array_size(F.filter(lines, lambda line: line.rlike(r"\S"))) > 1
    is_passage = F.col("is_whole") | (
        F.length(F.array_join(lines, "\n")) >= min_characters
    )
    has_paragraph = F.exists(lines, lambda line: _is_paragraph(line, paragraph_words))
    candidates = document_spans.select(*DOCUMENT_KEY, "is_whole", F.inline("runs"))
    return candidates.filter(has_two_lines & is_passage | has_paragraph).drop(
        "is_whole"
    )


def _may_be_paragraph(line: Column, paragraph_words: int) -> Column:
    """Check whether the line has enough bytes to exceed ``paragraph_words``, which is cheaper than counting words."""
    return F.octet_length(line) > 2 * paragraph_words


def _is_paragraph(line: Column, paragraph_words: int) -> Column:
    return _may_be_paragraph(line, paragraph_words) & (
        F.regexp_count(line, F.lit(r"(?U)\S+")) > paragraph_words
    )


def _find_unique_positions(texts: DataFrame, paragraph_words: int) -> DataFrame:
    """Return each document's ``breaks``: sorted indices of lines that form a corpus-unique pair with the previous line.

    Also returns ``unique_lines``, the indices of candidate paragraph lines that occur only once in the corpus.
    """

    def build_hashes(line: Column, line_index: Column) -> Column:
        paragraph_hash = F.when(
            _may_be_paragraph(line, paragraph_words), F.get("line_hashes", line_index)
        )
        return F.create_map(
            F.lit(True),
            F.when(line_index > 0, F.get("rolling", line_index)),
            F.lit(False),
            paragraph_hash,
        )

    line_index = F.col("line")
    is_break = F.col("is_break")
    hashed = _with_rolling_hashes(
        with_columns_once(texts, lines=F.split("text", "\n")), window=2
    )
    return (
        hashed.select(
            *DOCUMENT_KEY,
            F.posexplode(F.transform("lines", build_hashes)).alias("line", "hashes"),
        )
        .select(*DOCUMENT_KEY, "line", F.explode("hashes").alias("is_break", "hash"))
        .filter(F.col("hash").isNotNull())
        .groupBy("is_break", "hash")
        .agg(
            F.count("*").alias("count"),
            *[F.max(name).alias(name) for name in (*DOCUMENT_KEY, "line")],
        )
        .filter(F.col("count") == 1)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(is_break, line_index))).alias("breaks"),
            F.collect_list(F.when(~is_break, line_index)).alias("unique_lines"),
        )
    )


def _with_rolling_hashes(df: DataFrame, window: int) -> DataFrame:
    """Add ``rolling``, the combined hash of the ``window`` line hashes ending at each element of ``lines``."""

    def hash_window(_: Column, line_index: Column) -> Column:
        return F.xxhash64(
            *[F.get("line_hashes", line_index - offset) for offset in range(window)]
        )

    hashed = with_columns_once(
        df, line_hashes=F.transform("lines", lambda line: F.xxhash64(line))
    )
    return with_columns_once(hashed, rolling=F.transform("line_hashes", hash_window))


def build_line_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split the shared spans into contiguous chunks with a 0-based ``first_line``, ``n_lines`` and ``chunk`` text."""
    return _split_into_chunks(
        find_shared_spans(documents, config.least_characters, config.paragraph_words),
        config,
    )


def _split_into_chunks(spans: DataFrame, config: ChunkingConfig) -> DataFrame:
    lines = F.col("lines")
    rolling_hashes = F.col("rolling")
    boundaries = F.col("cuts")
    radius = config.radius
    n_lines = F.array_size(lines)

    def is_chunk_boundary(line_index: Column) -> Column:
        neighbour_hashes = [
            F.get(rolling_hashes, line_index + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        is_interior = (line_index > radius) & (line_index < n_lines - radius)
        return (
            (line_index == 0)
            | (line_index == n_lines)
            | is_interior
            & (F.get(rolling_hashes, line_index) < F.least(*neighbour_hashes))
        )

    hashed = _with_rolling_hashes(spans, config.window)
    spans_with_boundaries = with_columns_once(
        hashed, cuts=F.filter(F.sequence(F.lit(0), n_lines), is_chunk_boundary)
    )
    chunks = F.transform(
        F.slice(boundaries, 2, F.array_size(boundaries)),
        lambda end, index: _chunk_struct(boundaries[index], end),
    )
    return spans_with_boundaries.select(*DOCUMENT_KEY, F.inline(chunks))


def _find_shortest_passages(spans: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return chunks for the shortest passage starting at each non-blank line and the shortest ending there.

    These chunks cover any longer passage and are identical in every copy of it, regardless of the surrounding text.
    """
    lines, nonblank_indices, line_lengths, gaps, last_indices = map(
        F.col, ["lines", "filled", "sizes", "gaps", "lasts"]
    )
    # Each additional line adds at least a newline and one character, so this many always reach the minimum length.
    max_extra_lines = max(1, config.least_characters // 2)

    def find_passage_boundary(anchor: Column, step: int) -> Column:
        def is_passage(acc: Column) -> Column:
            return (acc["other"] != anchor) & (acc["size"] >= config.least_characters)

        def extend_passage(acc: Column, index: Column) -> Column:
            size = (
                acc["size"] + gaps[F.least(index, acc["other"])] + line_lengths[index]
            )
            return F.when(is_passage(acc), acc).otherwise(
                F.struct(index.alias("other"), size.alias("size"))
            )

        limit = F.greatest(
            F.least(
                anchor + step * max_extra_lines, F.array_size(nonblank_indices) - 1
            ),
            F.lit(0),
        )
        candidates = F.sequence(anchor + step, limit)
        initial = F.struct(anchor.alias("other"), line_lengths[anchor].alias("size"))
        boundary = F.aggregate(
            candidates,
            initial,
            extend_passage,
            lambda acc: F.when(is_passage(acc), acc["other"]),
        )
        return F.when(F.col("paragraphs")[anchor], anchor).when(
            limit != anchor, boundary
        )

    def compute_gap_length(line_index: Column, previous: Column) -> Column:
        return (
            F.length(_text(nonblank_indices[previous], line_index))
            + 1
            - line_lengths[previous]
        )

    def build_forward_chunk(last: Column, first: Column) -> Column:
        return F.when(
            last.isNotNull(),
            _chunk_struct(nonblank_indices[first], nonblank_indices[last] + 1),
        )

    def build_backward_chunk(first: Column, last: Column) -> Column:
        return F.when(
            F.get(last_indices, first) != last,
            _chunk_struct(nonblank_indices[first], nonblank_indices[last] + 1),
        )

    line_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(line.rlike(r"\S"), index))
    )
    indexed_spans = with_columns_once(spans, filled=line_indices)
    indexed_spans = with_columns_once(
        indexed_spans,
        sizes=F.transform(nonblank_indices, lambda index: F.length(lines[index])),
    )
    indexed_spans = with_columns_once(
        indexed_spans,
        gaps=F.transform(
            F.slice(nonblank_indices, 2, F.array_size(nonblank_indices)),
            compute_gap_length,
        ),
        paragraphs=F.transform(
            nonblank_indices,
            lambda index: _is_paragraph(lines[index], config.paragraph_words),
        ),
    )
    spans_with_boundaries = with_columns_once(
        indexed_spans,
        lasts=F.transform(
            nonblank_indices, lambda _, first: find_passage_boundary(first, 1)
        ),
        firsts=F.transform(
            nonblank_indices, lambda _, last: find_passage_boundary(last, -1)
        ),
    )
    chunks = F.concat(
        F.transform(last_indices, build_forward_chunk),
        F.transform("firsts", build_backward_chunk),
    )
    return spans_with_boundaries.select(
        *DOCUMENT_KEY, F.inline(F.array_compact(chunks))
    )


def _text(start: Column, end: Column) -> Column:
    return F.array_join(F.slice("lines", start + 1, end - start), "\n")


def _chunk_struct(start: Column, end: Column) -> Column:
    text = _text(start, end).alias("chunk")
    return F.struct(
        (F.col("start") + start).alias("first_line"),
        (end - start).alias("n_lines"),
        text,
    )


def find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return non-blank chunks that duplicate one in a document with a smaller id or earlier in the same document.

    Hashes only narrow the search. Equality is checked on the text, so hash collisions cannot cause false positives.
    """
    candidates = materialise_and_release_shuffles(
        chunks.filter(F.col("chunk").rlike(r"\S"))
    )
    first_occurrences = candidates.groupBy(F.xxhash64("chunk"), "chunk").agg(
        F.min(F.struct(*CHUNK_KEY)).alias("place")
    )
    return candidates.drop("chunk").join(
        first_occurrences.select("place.*").hint("shuffle_hash"), CHUNK_KEY, "left_anti"
    )


def remove_duplicate_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks and add a ``removed_lines`` count, replacing any existing column with that name.

    Every later copy of a passage is removed in full. A passage is either two or more non-blank lines spanning at least
    ``least_characters``, or one line with more than ``paragraph_words`` whitespace-separated words. The first copy
    loses only lines that are part of a duplicate of an even earlier passage.

    Lines are split on line feeds, and all other bytes are preserved. Null text stays null, and a text with every line
    removed becomes empty. A shorter line that repeats without its neighbours is kept. Rows with the same id and text
    are treated as one document and get the same result. ``n_chars`` is recomputed if present.
    """
    spans = materialise_and_release_shuffles(
        find_shared_spans(documents, config.least_characters, config.paragraph_words)
    )
    duplicates = find_duplicate_chunks(
        _split_into_chunks(spans, config).unionByName(
            _find_shortest_passages(spans, config)
        )
    )
    line_index = F.explode(
        F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    ).alias("line")
    lines_to_remove = (
        duplicates.select(*DOCUMENT_KEY, line_index)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line").alias("removed"))
    )
    keyed_documents = stash_columns(documents, "text").withColumn(
        "text_hash", F.xxhash64("text")
    )
    joined = equi_join(
        keyed_documents, lines_to_remove.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )

    has_duplicates = F.col("removed").isNotNull()
    joined = with_columns_once(
        joined, lines=F.when(has_duplicates, F.split("text", "\n"))
    )
    text = F.when(
        has_duplicates, _remove_lines(F.col("lines"), F.col("removed"))
    ).otherwise(F.col("text"))
    removed_count = F.coalesce(F.array_size("removed"), F.lit(0))
    deduplicated = restore_columns(
        with_columns_once(joined, rest=text),
        documents,
        text=F.col("rest"),
        removed_lines=removed_count,
    )
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduplicated.columns
        else deduplicated
    )


def _remove_lines(lines: Column, indices: Column) -> Column:
    """Drop the lines at the 0-based ``indices`` and join the rest with newlines."""
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), indices
    )
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and remove spans of lines that occur earlier in the corpus."""
    return remove_duplicate_chunks(read_table(spark, data_dir, "documents"))
