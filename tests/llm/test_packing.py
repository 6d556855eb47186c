"""Tests that packing preserves every token exactly once and that plans stay close to the LP lower bound."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apolaris.llm import packing
from apolaris.llm.cutting_stock import plan_cuts, solve_relaxation
from apolaris.llm.packing import (
    assemble_sequences,
    assign_sequences,
    tokenize_and_split,
)
from apolaris.llm.tables import read_table
from apolaris.llm.tokens import TextEncoder
from tests.llm.support import make_texts_df, with_conflicting_columns
from tests.support import shared_data_dir

FRAGMENTS = [
    *" \n\t\r.,'aZ9é漢😀\xa0 \x85\x1c\x00",
    "  ",
    "'s",
    "'ll",
    "word",
    "...",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = packing.TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(assignments) -> list[int]:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for chunk in sorted(assignments, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = TextEncoder(read_tokenizer_definition(name))

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


def test_solves_textbook_cutting_stock_instance_optimally():
    # Chvátal, Linear Programming, chapter 13. Greedy largest-first packing needs 471 bins.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, 1000 * demand, 100).uses.sum() == pytest.approx(
        452_250, abs=0.1
    )
    assert plan_cuts(sizes, demand, 100).uses.sum() == 453


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly_and_stays_near_lp_bound(histogram):
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    patterns, uses = plan_cuts(sizes, demand, 64)
    assert (
        (uses @ patterns == demand).all()
        and (patterns @ sizes <= 64).all()
        and (uses > 0).all()
    )
    assert uses.sum() <= solve_relaxation(sizes, demand, 64).uses.sum() + 2


def test_packs_shared_documents_losslessly_with_little_padding(spark, ids_of):
    assignments = packing.sequence_layout(spark, shared_data_dir("sf0.01")).collect()
    expected = []
    for row in read_table(spark, shared_data_dir("sf0.01"), "documents").collect():
        ids = np.array(ids_of(row.text), "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (row.doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert sorted(chunk[:5] for chunk in assignments) == sorted(expected)
    assert max(get_sequence_lengths(assignments)) <= 2048
    assert np.mean(get_sequence_lengths(assignments)) > 0.995 * 2048


@pytest.mark.parametrize(("capacity", "size_classes"), [(16, 512), (100, 7)])
def test_edge_case_documents_round_trip_through_sequences(
    spark, ids_of, capacity, size_classes
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * (capacity - 1)),
        (4, " a" * capacity),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [(6, "long é\n" * 20_000), *[(i, " b" * i) for i in range(7, 60)]]
    chunks_df = tokenize_and_split(
        with_conflicting_columns(make_texts_df(spark, [*rows, (None, "no id")])),
        capacity=capacity,
    )
    assignments_df = assign_sequences(
        with_conflicting_columns(chunks_df), capacity, size_classes
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assignments_df, capacity, pad_id=70_000).collect()
    }

    reconstructed = defaultdict(list)
    for chunk in assignments_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        assert (
            len(ids) == capacity
            and (ids[sum(sequences[chunk.sequence_id].lengths) :] == 70_000).all()
        )
        reconstructed[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == {
        doc_id: ids_of(text) * rows.count((doc_id, text)) for doc_id, text in rows
    }


def test_assigns_sequences_when_skewed_by_duplicate_chunks(crowded_spark):
    length = F.when(F.col("id") < 20_000, 600).otherwise(848).alias("length")
    chunks_df = crowded_spark.range(30_000).select(
        F.lit(1).alias("doc_id"), F.lit(0).alias("start"), length
    )
    assert (
        get_sequence_lengths(assign_sequences(chunks_df).collect()) == [2048] * 10_000
    )
    with pytest.raises(ValueError, match="from 1 to 800"):
        assign_sequences(chunks_df, capacity=800)


def test_empty_input_produces_no_sequences(spark):
    assert packing.build_sequence_layout(make_texts_df(spark, [])).collect() == []
