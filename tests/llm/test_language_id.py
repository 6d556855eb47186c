"""Tests for language identification on held-out documents and on synthetic texts that isolate each signal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from apolaris.llm.language_id import (
    corpus_languages,
    identify_languages,
    filter_identified_documents,
)
from apolaris.llm.language_model import LanguageModel
from apolaris.llm.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, shared_data_dir

# Two synthetic languages with equal-sized vocabularies and one word in common.
GERMAN = "nicht wurst zwölf"
FRENCH = "jouez léger quand"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (1, f"{GERMAN} {EITHER}", "de"),
        (2, f"{FRENCH} {EITHER}", "fr"),
        (3, "unlabelled", None),
        (4, None, "es"),
    ]
    return LanguageModel.fit(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )


def test_accuracy_on_held_out_documents(spark):
    documents_df = read_table(spark, shared_data_dir("sf0.1"), "documents")
    is_held_out = F.xxhash64("text") % 2 == 0
    trained_model = LanguageModel.fit(
        documents_df.filter(~is_held_out), sample_size=200
    )
    result_df = identify_languages(
        documents_df.filter(is_held_out), trained_model
    ).join(documents_df, "doc_id")
    is_correct = (F.col("language") == F.col("lang")) & F.col("accepted")
    assert result_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.995


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    crowded_spark, model
):
    corpus = [("http://a.one.com", "de", GERMAN)] * 60 + [
        ("http://b.one.com", "fr", FRENCH)
    ] * 20
    corpus += [("http://two.com", None, FRENCH)] * 40 + [
        (f"http://site{i}.org", None, FRENCH) for i in range(30)
    ]
    corpus += [(None, None, GERMAN)] * 30
    cases = {
        ("http://a.one.com", None, EITHER): "de",
        ("http://b.one.com", None, EITHER): "fr",
        ("http://new.one.com", None, EITHER): "de",
        ("http://new.org", None, EITHER): "fr",
        ("http://new.co.at", None, EITHER): "de",
        ("http://new.fr", None, EITHER): "fr",
        (None, "FR-ca", EITHER): "fr",
        ("http://other.org", "de", EITHER): "de",
        ("http://a.one.com", "de", FRENCH): "fr",
    }
    rows = [(i, *row) for i, row in enumerate([*cases, (None, "tlh", EITHER), *corpus])]
    df = crowded_spark.createDataFrame(
        rows, "doc_id long, url string, declared_language string, text string"
    )
    actual = sorted(identify_languages(df, model).collect())
    assert [(row.language, row.accepted) for row in actual[: len(cases)]] == [
        (language, True) for language in cases.values()
    ]
    assert (
        actual[len(cases)].confidence == pytest.approx(0.5, abs=0.01)
        and not actual[len(cases)].accepted
    )


def test_prior_uses_hierarchical_leave_one_out_smoothing(spark, model):
    rows = [
        (0, EITHER, "a"),
        *[(i, GERMAN, "a") for i in range(1, 11)],
        *[(i, FRENCH, "b") for i in range(11, 41)],
    ]
    result_df = identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), model
    )
    corpus_prior = (10 + 10 * 0.5) / (40 + 10)
    assert result_df.filter("doc_id = 0").first()[1:3] == (
        "de",
        pytest.approx((10 + 10 * corpus_prior) / (10 + 10)),
    )


def test_drops_unidentified_documents_and_preserves_columns(spark, model):
    known = [(1, GERMAN.upper(), "de")] * 2 + [
        (2, f"{GERMAN} " * 10**4 + f"{FRENCH} " * 10**5, "fr")
    ]
    unknown = [
        (3, None),
        (4, ""),
        (5, "12 + 34 !"),
        (6, "совсем другой язык taxi"),
        (None, GERMAN),
    ]
    df = with_conflicting_columns(
        make_texts_df(spark, [row[:2] for row in known] + unknown)
    )
    assert_rows(
        filter_identified_documents(df, model),
        [
            (doc_id, text, *CONFLICTING_COLUMN_NAMES, language)
            for doc_id, text, language in known
        ],
    )
    no_letters_df = identify_languages(df, model).filter("doc_id BETWEEN 3 AND 5")
    assert_rows(no_letters_df, [(doc_id, None, None, False) for doc_id in (3, 4, 5)])


def test_empty_input_or_untrained_model_identifies_no_languages(spark, model):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    untrained_model = LanguageModel.fit(empty_df)
    assert_rows(
        identify_languages(make_texts_df(spark, [(1, GERMAN)]), untrained_model),
        [(1, None, None, False)],
    )


def test_returns_prediction_for_every_document_and_page(spark):
    actual = corpus_languages(spark, shared_data_dir("sf0.001")).collect()
    pages = {
        row.page_id: row.html
        for row in read_table(spark, shared_data_dir("sf0.001"), "pages").collect()
    }
    assert (
        len(actual)
        == len(pages)
        + read_table(spark, shared_data_dir("sf0.001"), "documents").count()
    )
    assert all(
        f'lang="{row.language}"' in pages[row.page_id]
        for row in actual
        if row.doc_id is None
    )
