"""Language identification using a naive Bayes model over the byte trigrams of each word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.llm.batches import (
    matrix_to_list_array,
    iter_slices_by_size,
    to_utf8_buffer,
)
from apolaris.llm.tables import uniform

BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
NO_TRIGRAM = BUCKETS
BYTES_PER_BATCH = 2**19

# Knuth's multiplier for hashing 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)

# ASCII letters and non-ASCII bytes map to themselves. All other bytes are word separators and map to zero.
LETTER_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)], np.uint32
)

# Expected fraction of a text's trigrams that are atypical of its language, such as those from names and noise.
NOISE_FRACTION = 0.01

# Each byte appears in three trigrams, which naive Bayes would count as three independent observations.
TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model with one row of ``weights`` per language, holding log-likelihoods relative to an unseen trigram."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, sample_size: int = 2000, max_languages: int = 256
    ) -> LanguageModel:
        """Train on the ``lang`` and full ``text`` of at most ``sample_size`` documents per language.

        Only the ``max_languages`` most frequent labels are used, which bounds the model size (0.5 MB per language).
        Rows with a null label or text are ignored.
        """
        labelled = documents.select("doc_id", "lang", "text").dropna()
        doc_counts = dict(
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .take(max_languages)
        )
        languages = sorted(doc_counts)
        counts = np.zeros((len(doc_counts), BUCKETS + 1))
        if languages:
            sample_key = uniform("doc_id")
            language_index = (
                F.array_position(F.lit(languages), F.col("lang")) - 1
            ).cast("int")
            is_candidate = (
                sample_key
                * F.get(F.lit([doc_counts[name] for name in languages]), language_index)
                < 1.1 * sample_size + 50
            )
            sample = (
                labelled.filter(is_candidate)
                .withColumn(
                    "place",
                    F.row_number().over(
                        Window.partitionBy("lang").orderBy(sample_key, "text")
                    ),
                )
                .filter(F.col("place") <= sample_size)
                .select(
                    language_index.alias("language"),
                    F.make_valid_utf8("text").alias("text"),
                )
            )
            count_table = (
                sample.mapInArrow(_count_trigrams, "cell long, count long")
                .groupBy("cell")
                .sum("count")
                .toArrow()
            )
            counts.flat[count_table[0].to_numpy()] = count_table[1].to_numpy()
        counts[:, NO_TRIGRAM] = 0
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log1p(
                frequencies * BUCKETS * (1 - NOISE_FRACTION) / NOISE_FRACTION
            ).astype(np.float32),
        )

    def evidence(self, spark: SparkSession, text: Column | str) -> Column:
        """Score the full text, returning a struct of ``log_likelihoods`` (up to a constant) and ``familiarity``.

        ``familiarity`` is the fraction of the text's trigrams seen in the training data for its most likely language,
        or 0 if the text has no letters.
        """
        weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("log_likelihoods array<double>, familiarity double")
        def score_batch(texts: pa.Array) -> pa.Array:
            slices = iter_slices_by_size(texts, BYTES_PER_BATCH)
            return pa.concat_arrays(
                [
                    _score_texts(texts[batch_slice], weights.value)
                    for batch_slice in slices
                ]
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each field and filter that uses it.
        return score_batch.asNondeterministic()(F.make_valid_utf8(text))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each byte (``NO_TRIGRAM`` outside words) and the text offsets."""
    space = pa.scalar(" ", texts.type)
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), space, space)
    )
    letters = LETTER_LOOKUP[data]
    codes = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    return (
        np.where(
            letters > 0, codes * HASH_MULTIPLIER >> (32 - BUCKET_BITS), NO_TRIGRAM
        ).astype(np.intp),
        offsets,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices_by_size(batch["text"], BYTES_PER_BATCH):
            buckets, offsets = _hash_trigrams(batch["text"][batch_slice])
            language_indices = np.repeat(
                batch["language"][batch_slice].to_numpy().astype(np.int64),
                np.diff(offsets),
            )
            flat_indices, counts = np.unique(
                language_indices * (BUCKETS + 1) + buckets, return_counts=True
            )
            yield pa.record_batch({"cell": flat_indices, "count": counts})


def _score_texts(texts: pa.Array, weights: np.ndarray) -> pa.StructArray:
    buckets, offsets = _hash_trigrams(texts)
    scores = np.zeros((len(texts), len(weights)))
    familiarity = np.zeros(len(texts))
    for language_index, language_weights in enumerate(weights):
        scores[:, language_index] = np.add.reduceat(
            language_weights[buckets], offsets[:-1]
        )
    if len(weights):
        is_seen = (
            weights[np.repeat(scores.argmax(axis=1), np.diff(offsets)), buckets] > 0
        )
        seen_counts, total_counts = (
            np.add.reduceat(mask, offsets[:-1])
            for mask in (is_seen, buckets != NO_TRIGRAM)
        )
        familiarity = seen_counts / np.maximum(total_counts, 1)
    return pa.StructArray.from_arrays(
        [matrix_to_list_array(scores / TRIGRAM_OVERLAP), familiarity],
        ["log_likelihoods", "familiarity"],
    )
