"""Language identification by Bayesian fusion of text evidence and source metadata.

    P(language | evidence)  ~  P(text | language) * P(declared language | language) * P(language | URL)

The text likelihood dominates for long texts; the other terms matter for short ones. The URL prior is learnt from
text-only predictions, aggregated over the whole corpus by suffix, domain and host. Each level is smoothed towards
its parent, so a host with few pages backs off to its domain and suffix. The reliability of the declared language is
learnt the same way, from how often it agrees with the text-only predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.llm.extraction import extract_articles, extract_host
from apolaris.llm.language_model import LanguageModel
from apolaris.llm.tables import (
    read_table,
    restore_columns,
    stash_columns,
    materialise_and_release_shuffles,
)
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.joins import lookup_join

HINT_COLUMNS = ("url", "source", "declared_language")
HOST_LEVELS = ("suffix", "domain", "host")

# Matches a host's top-level domain, or a generic second-level domain under a country code, such as co.uk.
SUFFIX_PATTERN = r"(?:(?:com?|org|net|edu|gov|ac)\.[a-z]{2}|[^.]+)\z"

# Country-code TLDs in which each language is dominant.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ru": "ru",
    "zh": "cn tw",
}


@dataclass(frozen=True)
class FusionConfig:
    """Smoothing and acceptance thresholds for evidence fusion.

    ``smoothing`` is the pseudo-count, in texts, given to a level's prior at the level below. A country suffix gives
    the same pseudo-count to its language. A text is accepted if its language's probability is at least
    ``least_confidence`` and its fraction of known trigrams is at least ``least_familiarity``. The second check rejects
    languages the model does not know.
    """

    smoothing: float = 10.0
    least_confidence: float = 0.7
    least_familiarity: float = 0.6


def identify_languages(
    texts: DataFrame,
    model: LanguageModel,
    config: FusionConfig = FusionConfig(),
    ids: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Classify each row's ``text``, returning its ``ids``, ``language``, ``confidence`` and an ``accepted`` flag.

    The host comes from ``url``, falling back to ``source``, and ``declared_language`` is the markup's language tag.
    These columns may be missing or null. A text with no trigrams known to the model gets a null language and
    confidence. Ties go to the language that sorts first. Duplicate rows are each counted.
    """
    valid_texts = texts.dropna("all", subset=list(ids)).select(
        *ids, "text", *_get_hint_columns(texts)
    )
    predictions = _fuse_evidence(
        materialise_and_release_shuffles(_with_evidence(valid_texts, model)),
        model.languages,
        config,
    )
    return predictions.select(*ids, "language", "confidence", "accepted")


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the documents that ``identify_languages`` accepts, with all their columns and the language as ``lang``.

    The texts are read twice, for the priors and for the prediction, which is cheaper than storing or shuffling them.
    """
    scored = _with_evidence(
        stash_columns(documents, "text", *_get_hint_columns(documents)), model
    )
    return restore_columns(
        _fuse_evidence(scored, model.languages, config).filter("accepted"),
        documents,
        lang=F.col("language"),
    )


def _get_hint_columns(df: DataFrame) -> list[str]:
    return [name for name in HINT_COLUMNS if name in df.columns]


def _with_evidence(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the text and hint columns with model evidence, ``host`` and the 1-based ``declared`` language index."""
    url, source, declared_tag = (
        (F.col(name) if name in df.columns else F.lit(None)).cast("string")
        for name in HINT_COLUMNS
    )
    tags = F.lit([name.lower() for name in model.languages]).cast("array<string>")
    declared_index = F.array_position(
        tags, F.regexp_extract(F.lower(declared_tag), "[a-z]+", 0)
    )
    scored = df.withColumns(
        {
            "evidence": model.evidence(df.sparkSession, "text"),
            "host": F.coalesce(extract_host(url), source),
            "declared": F.nullif(declared_index, F.lit(0)).cast("int"),
        }
    )
    return scored.select("*", "evidence.*").drop("evidence", "text", *HINT_COLUMNS)


def _fuse_evidence(
    scored: DataFrame, languages: list[str], config: FusionConfig
) -> DataFrame:
    """Compute the posterior and add the ``language``, ``confidence`` and ``accepted`` columns."""
    if not languages:
        null_columns = {
            "language": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return scored.withColumns(null_columns | {"accepted": F.lit(False)})

    has_trigram_coverage = (F.col("familiarity") > 0) & (
        F.col("familiarity") >= config.least_familiarity
    )
    df = _with_softmax(scored, "by_text", F.col("log_likelihoods"))
    df = with_columns_once(
        df,
        vote=F.transform(
            "by_text", lambda prob: prob * has_trigram_coverage.cast("int")
        ),
    )

    vote_counts, corpus_totals = _count_votes(df, len(languages))
    df = lookup_join(df, vote_counts, ["host"], "left")
    reliability = ((corpus_totals["agreements"] or 0) + 1) / (
        (corpus_totals["declarations"] or 0) + 2
    )

    def compute_log_posterior(prior: Column, index: Column) -> Column:
        error_prob = (1 - reliability) / max(len(languages) - 1, 1)
        declared_likelihood = F.when(
            F.col("declared") == index + 1, max(reliability, error_prob)
        ).otherwise(error_prob)
        return F.col("log_likelihoods")[index] + F.log(declared_likelihood * prior)

    prior = _host_prior(corpus_totals["votes"], languages, config.smoothing)
    df = _with_softmax(df, "posterior", F.transform(prior, compute_log_posterior))
    confidence = F.when(F.col("familiarity") > 0, F.array_max("posterior"))
    return with_columns_once(
        df,
        language=F.get(
            F.lit(languages),
            (F.array_position("posterior", confidence) - 1).cast("int"),
        ),
        confidence=confidence,
        accepted=has_trigram_coverage & (confidence >= config.least_confidence),
    )


def _count_votes(df: DataFrame, n_languages: int) -> tuple[DataFrame, dict]:
    """Return the host, domain and suffix vote counts for each ``host``, along with the corpus totals."""

    def sum_votes(column: str) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(F.col(column)[index]), F.lit(0.0))
                for index in range(n_languages)
            ]
        )

    has_voted = F.array_max("vote") > 0
    host_stats = materialise_and_release_shuffles(
        df.groupBy("host")
        .agg(
            sum_votes("vote").alias("host_votes"),
            F.count_if(has_voted & F.col("declared").isNotNull()).alias("declarations"),
            F.sum(F.try_element_at("vote", "declared")).alias("agreements"),
        )
        .withColumn(
            "suffix", F.regexp_substr("host", F.lit(rf"(?<=\.){SUFFIX_PATTERN}"))
        )
        .withColumn(
            "domain",
            F.regexp_substr("host", F.lit(rf"(?<![^.])[^.]++\.{SUFFIX_PATTERN}")),
        )
    )
    total_exprs = [F.sum(name).alias(name) for name in ("declarations", "agreements")]
    corpus_totals = (
        host_stats.agg(sum_votes("host_votes").alias("votes"), *total_exprs)
        .first()
        .asDict()
    )

    vote_counts = host_stats.filter(F.col("host").isNotNull()).drop(
        "declarations", "agreements"
    )
    for level in ("domain", "suffix"):
        level_votes = (
            host_stats.dropna(subset=level)
            .groupBy(level)
            .agg(sum_votes("host_votes").alias(f"{level}_votes"))
        )
        vote_counts = lookup_join(vote_counts, level_votes, [level], "left")
    return vote_counts, corpus_totals


def _host_prior(
    corpus_votes: list[float], languages: list[str], smoothing: float
) -> Column:
    """Compute a leave-one-out language prior. Each level excludes the row's own vote to avoid counting it twice."""

    def update_prior(prior: Column, votes: Column) -> Column:
        smoothed = F.zip_with(
            prior,
            votes,
            lambda prob, count: prob * smoothing + F.greatest(count, F.lit(0.0)),
        )
        return _normalise(smoothed)

    def exclude_own_vote(votes: Column) -> Column:
        return F.zip_with(
            F.coalesce(votes, "vote"), "vote", lambda total, own_vote: total - own_vote
        )

    country = F.substring_index("suffix", ".", -1)
    country_pseudo_counts = [
        F.when(country.isin(COUNTRY_SUFFIXES.get(name, "").split()), smoothing)
        for name in languages
    ]
    prior = update_prior(
        F.lit([1 / len(languages)] * len(languages)),
        exclude_own_vote(F.lit(corpus_votes)),
    )
    prior = update_prior(prior, F.array(*country_pseudo_counts))
    for level in HOST_LEVELS:
        prior = update_prior(prior, exclude_own_vote(F.col(f"{level}_votes")))
    return prior


def _normalise(weights: Column) -> Column:
    """Scale the array to sum to 1. Passing it through a lambda avoids duplicating its expression in the plan."""

    def scale(values: Column) -> Column:
        def divide_by(total: Column) -> Column:
            return F.transform(values, lambda value: value / total)

        return F.aggregate(
            values, F.lit(0.0), lambda total, value: total + value, divide_by
        )

    return F.transform(F.array(weights), scale)[0]


def _with_softmax(df: DataFrame, output_col: str, logits: Column) -> DataFrame:
    df = with_columns_once(df, logarithms=logits)
    df = with_columns_once(df, greatest=F.array_max("logarithms"))
    probabilities = _normalise(
        F.transform("logarithms", lambda value: F.exp(value - F.col("greatest")))
    )
    return with_columns_once(df, **{output_col: probabilities}).drop(
        "logarithms", "greatest"
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and extracted article, with a model trained on the document labels."""
    documents = read_table(spark, data_dir, "documents")
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    texts = documents.select("doc_id", "source", "text").unionByName(
        articles.select("page_id", "url", "declared_language", "text"),
        allowMissingColumns=True,
    )
    return identify_languages(
        texts, LanguageModel.fit(documents), ids=["doc_id", "page_id"]
    )
