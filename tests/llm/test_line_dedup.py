"""Tests that line chunks cover shared text exactly, are shift-resistant, and are removed only when duplicated."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import pytest
from pyspark.sql import functions as F

from apolaris.llm import line_dedup
from apolaris.llm.line_dedup import (
    ChunkingConfig,
    build_line_chunks,
    remove_duplicate_chunks,
    find_duplicate_chunks,
    find_shared_spans,
)
from apolaris.llm.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, shared_data_dir

PASSAGE = [f"shared line {i}" for i in range(60)]


def build_text_with_passage(doc_id: int) -> str:
    """Return ``PASSAGE`` with ``doc_id`` unique lines before it and one after it."""
    return "\n".join(
        [*(f"before {doc_id} {i}" for i in range(doc_id)), *PASSAGE, f"after {doc_id}"]
    )


def find_duplicate_lines(texts, min_chars: int = 64) -> set[tuple[int, int]]:
    """Return (doc_id, line index) for each line of a previously seen passage by checking every line span."""
    seen, duplicates = set(), set()
    for doc_id, text in sorted(texts):
        lines = text.split("\n")
        for first, last in combinations_with_replacement(
            [i for i, line in enumerate(lines) if line.strip()], 2
        ):
            span = tuple(lines[first : last + 1])
            if span in seen and (
                len("\n".join(span)) >= min_chars
                if first < last
                else len(span[0].split()) > 50
            ):
                duplicates.update((doc_id, i) for i in range(first, last + 1))
            seen.add(span)
    return duplicates


def expected_deduplicated_texts(texts, chunks, min_chars: int = 64) -> dict[int, str]:
    """Return each document's text after a sequential scan that drops previously seen chunks and passages."""
    seen = set()
    lines_by_doc = {doc_id: dict(enumerate(text.split("\n"))) for doc_id, text in texts}
    for row in sorted(chunks, key=lambda row: (row.doc_id, row.first_line)):
        if row.n_lines > 1 and row.chunk.strip() and row.chunk in seen:
            assert (
                "\n".join(
                    lines_by_doc[row.doc_id].pop(row.first_line + i)
                    for i in range(row.n_lines)
                )
                == row.chunk
            )
        seen.add(row.chunk)
    for doc_id, i in find_duplicate_lines(texts, min_chars):
        lines_by_doc[doc_id].pop(i, None)
    return {doc_id: "\n".join(lines.values()) for doc_id, lines in lines_by_doc.items()}


def test_shared_spans_match_adjacent_line_pair_counts(spark):
    rng = random.Random(2)
    texts = {
        i: rng.choices(["", " ", *"abcdefghijklmnopqrstuvwxyz"], k=rng.randrange(1, 15))
        for i in range(150)
    }
    pair_counts = Counter(pair for lines in texts.values() for pair in pairwise(lines))
    expected = []
    for doc_id, lines in texts.items():
        boundaries = [
            i for i, pair in enumerate(pairwise(lines), 1) if pair_counts[pair] == 1
        ]
        for start, end in pairwise([0, *boundaries, len(lines)]):
            text = "\n".join(lines[start:end])
            if len(text.split()) > 1 and (len(text) >= 6 or not boundaries):
                expected.append((doc_id, start, text))
    result_df = find_shared_spans(
        make_texts_df(spark, [(i, "\n".join(lines)) for i, lines in texts.items()]), 6
    )
    assert_rows(
        result_df.select("doc_id", "start", F.array_join("lines", "\n")), expected
    )


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (1, 1), (3, 3)])
def test_chunks_reconstruct_text_and_span_multiple_lines(spark, window, radius):
    rng = random.Random(0)
    texts = {
        i: "\n".join(["<", *rng.choices(["", "a", "b\r", " é", str(i)], k=i - 1), ">"])
        for i in range(1, 61)
    }
    duplicates = [(i + 100, text) for i, text in texts.items()]
    chunks = sorted(
        build_line_chunks(
            make_texts_df(spark, [*texts.items(), *duplicates]),
            ChunkingConfig(window, radius),
        ).collect()
    )
    for doc_id, text in texts.items():
        doc_chunks = [row for row in chunks if row.doc_id == doc_id]
        assert "\n".join(row.chunk for row in doc_chunks) == text
        assert all(
            row.n_lines == row.chunk.count("\n") + 1 > min(radius, doc_id)
            for row in doc_chunks
        )


def test_deduplicates_passage_at_any_offset_and_keeps_first_occurrence(spark):
    result_df = remove_duplicate_chunks(
        make_texts_df(spark, [(i, build_text_with_passage(i)) for i in range(1, 30)])
    )
    for doc_id, text, removed_lines in result_df.collect():
        assert text.count("before") == doc_id and text.endswith(f"after {doc_id}")
        assert removed_lines == 60 - text.count("shared")
        assert removed_lines == (0 if doc_id == 1 else 60)


def test_removes_short_duplicate_passages_and_keeps_incidental_matches(spark):
    passages = [
        "\n".join(f"line {i} of the passage that has {size} lines" for i in range(size))
        for size in (2, 3, 5)
    ]
    incidental_matches = ["}\n}", f"\n{'A heading between blank lines. ' * 5}\n"]
    snippets = [*passages, *incidental_matches] * 2
    rows = [
        (i, f"before {i}\n{snippet}\nafter {i}") for i, snippet in enumerate(snippets)
    ]
    expected = dict(rows) | {i: f"before {i}\nafter {i}" for i in (5, 6, 7)}
    assert_rows(
        remove_duplicate_chunks(make_texts_df(spark, rows)).drop("removed_lines"),
        expected.items(),
    )


def test_removes_excerpt_of_duplicated_document(spark):
    rows = [
        (1, "\n".join(PASSAGE)),
        (2, "\n".join(PASSAGE)),
        (3, "\n".join(["own", *PASSAGE[7:47], "own too"])),
    ]
    removed_counts = dict(
        remove_duplicate_chunks(make_texts_df(spark, rows)).drop("text").collect()
    )
    assert (removed_counts[1], removed_counts[2]) == (0, 60) and removed_counts[3] == 40


def test_matches_brute_force_with_frequent_lines_and_duplicate_documents(spark):
    rng = random.Random(3)
    frequent_lines = ["Home", "Share this", "Read more", "Back to top"]
    texts = []
    for i, sizes in enumerate(
        [(30, 30), (20, 20, 20), (12,) * 5, (1, 1, 30, 0, 30, 1, 1), (1,) * 60]
    ):
        passage = [
            " ".join(f"w{i}.{line}.{word}" for word in range(size))
            for line, size in enumerate(sizes)
        ]
        for copy_index in range(12):
            before, after = [f"{line} {i}" for line in rng.sample(frequent_lines, 2)]
            texts += [
                "\n".join([f"own {i} {copy_index}", before, *passage, after])
            ] * rng.choice([1, 2])
    rows = list(enumerate(texts))
    actual = remove_duplicate_chunks(make_texts_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in actual} == expected_deduplicated_texts(
        rows, []
    )
    assert sum(row.removed_lines for row in actual) == len(find_duplicate_lines(rows))
    assert set(
        Counter(
            word for row in actual for word in row.text.split() if "." in word
        ).values()
    ) == {1}


def test_removes_duplicate_single_line_paragraphs(spark):
    long = " ".join("p" * 51)
    short = " ".join(["word"] * 50)
    cases = [
        (f"a\n{long}\nb\n{short}", f"a\n{long}\nb\n{short}"),
        (f"c\n{long}\nd\n{short}", f"c\nd\n{short}"),
        (long, ""),
        (f"e\n\n{long}\nf", "e\n\nf"),
        (f"g\n{long}\nh", "g\nh"),
        (f"g\n{long}\nh", ""),
        (f"{long}!\ni\n{long}!", f"{long}!\ni"),
        (f"{long} ", f"{long} "),
    ]
    result_df = remove_duplicate_chunks(
        make_texts_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result_df.drop("removed_lines"),
        [(i, expected_text) for i, (_, expected_text) in enumerate(cases)],
    )


def test_paragraph_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    lowercase = " ".join("p" * 51)
    uppercase = " ".join("P" * 51)
    result_df = remove_duplicate_chunks(
        make_texts_df(spark, [(1, lowercase), (2, uppercase), (3, lowercase)])
    )
    assert_rows(result_df, [(1, lowercase, 0), (2, uppercase, 0), (3, "", 1)])


def test_skewed_chunks_match_sequential_scan(crowded_spark):
    rng = random.Random(1)
    rows = [
        (i, "\n".join(rng.choices(["", "x", "y", "z", str(i)], k=rng.randrange(1, 30))))
        for i in range(400)
    ]
    df = make_texts_df(
        crowded_spark, rows + [(i, "copied\ntext") for i in range(400, 600)]
    )
    for config in (ChunkingConfig(), ChunkingConfig(least_characters=0)):
        expected = expected_deduplicated_texts(
            df.collect(),
            build_line_chunks(df, config).collect(),
            config.least_characters,
        )
        assert_rows(
            remove_duplicate_chunks(df, config).drop("removed_lines"), expected.items()
        )


def test_shared_documents_match_sequential_scan_without_python_udfs(spark):
    documents_df = read_table(spark, shared_data_dir("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    chunks_df = build_line_chunks(documents_df)
    result_df = line_dedup.deduplicated_lines(spark, shared_data_dir("sf0.01"))
    expected_texts = expected_deduplicated_texts(
        documents_df.collect(), chunks_df.collect()
    )
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert_rows(result_df.select("doc_id", "text", "n_chars"), expected)
    assert not any(
        node in physical_plan(result_df) + physical_plan(chunks_df)
        for node in ("Python", "Arrow", "Pandas")
    )


def test_chunk_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    chunks_df = build_line_chunks(
        make_texts_df(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nb "), (4, "a\nB")])
    )
    assert chunks_df.count() == 4
    assert_rows(find_duplicate_chunks(chunks_df).select("doc_id"), [(4,)])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long = "\n".join(map(str, range(100_000)))
    rows = [
        (i, text, text)
        for i, text in enumerate([None, "", "\n\n", "\n\n", "one", "one", "a\nb"], 1)
    ]
    rows += [
        (7, "a\nb", "a\nb"),
        (7, "c\nd", "c\nd"),
        *[(8, "a\nb", "")] * 2,
        (9, long, long),
        (10, long, ""),
    ]
    df = make_texts_df(spark, [row[:2] for row in rows] + [(None, "a\nb")])
    result_df = remove_duplicate_chunks(with_conflicting_columns(df)).drop(
        "removed_lines"
    )
    assert_rows(
        result_df,
        [
            (doc_id, expected_text, *CONFLICTING_COLUMN_NAMES)
            for doc_id, _, expected_text in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_chunks(make_texts_df(spark, [])).collect() == []
