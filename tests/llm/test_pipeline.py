"""Tests that each corpus pipeline stage operates on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from apolaris.llm.tables import read_table, materialise_and_release_shuffles
from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import shared_data_dir


def test_injected_documents_are_filtered_at_expected_stages(spark):
    source_df = read_table(spark, shared_data_dir("sf0.001"), "documents")
    english_words = {
        word
        for row in source_df.filter("lang = 'en'").collect()
        for word in row.text.split()
    }
    english_words = sorted(filter(str.isalpha, english_words))
    single_line = " ".join(english_words[::20])
    multiline = "\n".join(" ".join(english_words[i::300]) for i in range(1, 9))
    injected_rows = [
        (-9, single_line),
        (-8, f"{single_line} the"),
        (-7, multiline),
        (-7, multiline),
        (-6, multiline),
        (None, single_line),
    ]
    injected_rows += [
        (-5, None),
        (-4, ""),
        (-3, "1234 5678"),
        (-2, "написано на другом языке"),
        (-1, " ".join(english_words * 20)),
    ]
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], DOCUMENT_SCHEMA
    )

    docs_df, ids_by_stage = source_df.union(injected_df), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise_and_release_shuffles(
            stage(spark, with_conflicting_columns(docs_df), "")
        )
        assert docs_df.schema == StructType.fromDDL(DOCUMENT_SCHEMA)
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())

    assert [doc_id for doc_id in ids_by_stage["language_id"] if doc_id < 0] == [
        -9,
        -8,
        -7,
        -7,
        -6,
        -1,
    ]
    assert len(ids_by_stage["language_id"]) == source_df.count() + 6
    assert [doc_id for doc_id in ids_by_stage["line_dedup"] if doc_id < 0] == [
        -9,
        -8,
        -7,
        -7,
        -1,
    ]
    assert [doc_id for doc_id in ids_by_stage["near_dedup"] if doc_id < 0] == [
        -9,
        -7,
        -1,
    ]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"]) and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])
    chunks = corpus_pipeline.pack(
        spark, with_conflicting_columns(docs_df), ""
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        ids_by_stage["mixing"]
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
