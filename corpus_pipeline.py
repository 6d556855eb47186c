"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///layout

Each stage writes Parquet that the next stage reads back, so losing an executor only reruns that executor's tasks.
Rows with a null id are dropped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.llm.jaccard import drop_near_duplicates
from apolaris.llm.language_id import filter_identified_documents
from apolaris.llm.language_model import LanguageModel
from apolaris.llm.line_dedup import remove_duplicate_chunks
from apolaris.llm.mixing import mix_sources
from apolaris.llm.packing import build_sequence_layout
from apolaris.llm.tables import read_table
from apolaris.session import build_session, scratch_scope, create_scratch_space

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the existing labels, then keep and relabel the documents it identifies.

    Documents whose text is null or contains no letters are dropped.
    """
    return filter_identified_documents(docs.select(COLUMNS), LanguageModel.fit(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop the documents that become empty as a result."""
    is_empty_after_dedup = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return (
        remove_duplicate_chunks(docs.select(COLUMNS))
        .filter(~is_empty_after_dedup)
        .select(COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their original id.
    """
    return mix_sources(docs.select(COLUMNS)).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including upsampled copies, into 2,048-token sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``.

    Once a stage is written, its intermediate tables and the previous stage's output are cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = create_scratch_space(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(
                f"{output.location}/{name}.parquet"
            )
        if previous_output:
            previous_output.remove()
        docs = read_table(spark, output.location, name)
        previous_output = output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequence layout")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
