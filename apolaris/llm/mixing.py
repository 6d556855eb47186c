"""Mix sources to target weights using Poisson resampling.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is lower. Each
document's copy count is drawn from a Poisson distribution whose mean is its source's sampling rate. The draw is
derived from a hash of the id, so it needs no ranking within a source and is deterministic across repartitioning and
task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.llm.tables import (
    read_table,
    restore_columns,
    stash_columns,
    materialise_and_release_shuffles,
    uniform,
)
from apolaris.operators.joins import lookup_join


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its total ``characters``, ``target_share`` of the mixture and sampling ``rate``.

    ``weights`` need not sum to 1. Unlisted sources get zero weight, and the weight of a source with no text is
    redistributed. By default, each source is weighted by its size raised to ``exponent``: 1 preserves the corpus
    proportions and 0 weights all sources equally. The mixture is ``epochs`` times the size of the corpus. Null is
    treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    source = F.col("source")
    characters = F.col("characters")
    if weights is None:
        weight = F.pow(characters, exponent)
    else:
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))

    source_stats = materialise_and_release_shuffles(
        documents.filter(F.col("doc_id").isNotNull())
        .groupBy(source)
        .agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters"))
        .withColumn("weight", F.when(characters > 0, weight).otherwise(0.0))
    )
    total_weight, total_characters = source_stats.agg(
        F.sum("weight"), F.sum(characters)
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.when(
        characters > 0, share * (epochs * (total_characters or 0)) / characters
    ).otherwise(0.0)
    return source_stats.select(
        source, characters, share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Probability masses are computed in log space to avoid underflow for large means. The search is truncated where the
    remaining tail mass is below double precision.
    """

    def accumulate_cdf(state: Column, count: Column) -> Column:
        cumulative = state["cumulative"] + F.exp(state["log_mass"])
        return F.struct(
            (state["log_mass"] + F.log(mean / (count + 1))).alias("log_mass"),
            cumulative.alias("cumulative"),
            F.when(cumulative <= probability, count + 1)
            .otherwise(state["quantile"])
            .alias("quantile"),
        )

    counts = F.sequence(F.lit(0), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))
    initial_state = F.struct(
        (-mean).alias("log_mass"),
        F.lit(0.0).alias("cumulative"),
        F.lit(0).alias("quantile"),
    )
    return F.aggregate(counts, initial_state, accumulate_cdf)["quantile"]


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates`` and shuffle them globally.

    Adds a zero-based ``copy`` index and the sort key ``shuffle_key``, replacing any existing columns with those names.
    Null or empty texts add nothing to a source's size but are still sampled at its rate. Rows with duplicate ids get
    the same random draw. The result is empty if no source has both a positive weight and text.
    """
    rates = compute_sampling_rates(documents, weights, exponent, epochs).select(
        "source", "rate"
    )
    with_rates = lookup_join(stash_columns(documents, "source"), rates, ["source"])
    n_copies = poisson_quantile(uniform(F.lit(seed), "doc_id"), F.col("rate"))
    copies = with_rates.select(
        "*",
        F.posexplode(F.array_repeat(F.lit(True), n_copies)).alias("copy", "is_drawn"),
    )
    mixed = restore_columns(
        copies,
        documents,
        copy=F.col("copy"),
        shuffle_key=F.xxhash64(F.lit(seed), "doc_id", "copy"),
    )
    return mixed.orderBy("shuffle_key")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
