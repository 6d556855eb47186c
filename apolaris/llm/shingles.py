"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apolaris.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_size,
)

BYTES_PER_BATCH = 2**20

# Odd base for the polynomial hash that combines word hashes into a shingle hash: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    documents: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and distinct ``shingles`` as sorted 64-bit hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``width`` words yields
    one shingle; a null or blank text yields none. A ``sample_fraction`` below 1 keeps the same subset of the hash
    space for every text, while ``n_shingles`` still reports the count before sampling.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices_by_size(batch["text"], BYTES_PER_BATCH):
                hashes, offsets = _deduplicate_per_text(
                    *_hash_shingles(batch["text"][row_slice], width)
                )
                is_sampled = (hashes & 0xFFFF) < sample_fraction * 2**16
                shingles = to_list_array(
                    hashes[is_sampled], lengths_to_offsets(is_sampled)[offsets]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_shingles": np.diff(offsets),
                        "shingles": shingles,
                    }
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, shingles array<long>"
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count per text. Each distinct word is hashed only once."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = pc.dictionary_encode(words.flatten().cast(pa.large_binary()))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()],
        words.value_lengths().fill_null(0).to_numpy(),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, n_words = _hash_words(texts)

    # Zero-pad each text so that shingles never cross text boundaries and a short text still fills one shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        rolling_hashes *= HASH_BASE
        rolling_hashes += padded[step : step + len(rolling_hashes)]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return rolling_hashes[concat_ranges(starts[:-1], n_shingles)].view(
        np.int64
    ), lengths_to_offsets(n_shingles)


def _deduplicate_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
