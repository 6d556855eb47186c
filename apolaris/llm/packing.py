"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split into chunks only if it exceeds the sequence length. Spark computes a histogram of chunk lengths,
a cutting-stock plan is built from that histogram alone, and each chunk is assigned a slot in the plan by its rank
among chunks of the same length.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.llm.batches import lengths_to_offsets, iter_slices_by_size
from apolaris.llm.cutting_stock import CuttingPlan, plan_cuts
from apolaris.llm.tables import read_table, materialise_and_release_shuffles
from apolaris.llm.tokens import ID_TYPE, TextEncoder
from apolaris.operators.ordering import number_rows

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger batches contain more repeated words, which only need to be encoded once.
BYTES_PER_BATCH = 2**24
PIECES_PER_BATCH = 512

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the ``ids`` as little-endian 32-bit integers. Null or
    empty text yields only ``eos_id``. Rows are not deduplicated. The tokenizer file is read on the driver, from
    ``$TOKENIZER_DIR`` by default.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = TextEncoder(tokenizer_json.value)
        eos = np.array([eos_id], ID_TYPE)
        for batch in batches:
            for row_slice in iter_slices_by_size(batch["text"], BYTES_PER_BATCH):
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encoder.encode(batch["text"][row_slice]),
                ):
                    ids = np.concatenate([ids, eos])
                    for start in range(0, len(ids), capacity):
                        chunk = ids[start : start + capacity]
                        yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        while rows := list(itertools.islice(chunks, PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))),
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    valid_documents = documents.filter(F.col("doc_id").isNotNull())
    texts = valid_documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def assign_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, size_classes: int = 512
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a ``sequence_id`` and ``offset``. Both are zero-based and contiguous.

    Lengths are rounded up into ``size_classes`` equal-width buckets. This bounds the plan size at an average cost of
    half a bucket of padding per chunk. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    n_buckets = min(size_classes, capacity)
    size = F.ceil(F.col("length") * n_buckets / capacity).alias("size")
    bucketed = materialise_and_release_shuffles(
        chunks.select(
            size,
            F.monotonically_increasing_id().alias("piece_no"),
            F.struct("*").alias("row"),
        )
    )
    histogram = bucketed.groupBy("size").count().orderBy("size").take(n_buckets + 1)
    if not all(1 <= (size or 0) <= n_buckets for size, _ in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    plan = plan_cuts(sizes, demand, n_buckets)

    ranked = number_rows(
        bucketed, ["size", "row.doc_id", "row.start", "piece_no"], "rank", first=0
    )
    slots = chunks.sparkSession.createDataFrame(_build_slot_table(plan, sizes))
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = _interleaved_index(
        F.col("first_sequence") + slot_index % F.col("sequences"), int(plan.uses.sum())
    )
    assigned = (
        ranked.join(F.broadcast(slots), "size")
        .filter((slot_index >= 0) & (slot_index < F.col("places")))
        .select("row", "rank", sequence_id.alias("sequence_id"))
    )
    offset = F.sum("row.length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    ) - F.col("row.length")
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        assigned.withColumn("offset", offset)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _build_slot_table(plan: CuttingPlan, sizes: np.ndarray) -> pa.Table:
    """Return the rank range for each (size, pattern) pair. A plan has at most a few patterns per size class."""
    size_indices, pattern_indices = np.nonzero(plan.patterns.T)
    slot_counts = (
        plan.patterns[pattern_indices, size_indices] * plan.uses[pattern_indices]
    )
    return pa.table(
        {
            "size": sizes[size_indices],
            "first_rank": lengths_to_offsets(slot_counts)[:-1],
            "places": slot_counts,
            "first_sequence": lengths_to_offsets(plan.uses)[pattern_indices],
            "sequences": plan.uses[pattern_indices],
        }
    )


def _interleaved_index(index: Column, count: int) -> Column:
    """Permute the indices in ``[0, count)`` so that sequences with the same pattern are not consecutive."""
    stride = next(
        step
        for step in itertools.count(int(count * 0.618) + 1)
        if math.gcd(step, count) == 1
    )
    return (index.cast("decimal(19, 0)") * stride % max(count, 1)).cast("long")


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build one row per ``sequence_id``: ``ids`` padded to ``capacity``, plus per-chunk ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.rpad(
                ids,
                capacity * ID_TYPE.itemsize,
                F.lit(np.array([pad_id], ID_TYPE).tobytes()),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def build_sequence_layout(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with ``ids_crc32`` to avoid shuffling them."""
    chunks = tokenize_and_split(documents, tokenizer_file, capacity)
    checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_sequences(checksums, capacity)


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of every document chunk when packed into 2,048-token sequences."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
