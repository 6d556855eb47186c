"""Shared helpers for the embedding operators: vector validation and bounded sampling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apolaris.llm.tables import materialise_and_release_shuffles, uniform


class Vectors(NamedTuple):
    """Embeddings deduplicated by ``vec_id``. Invalid ones are null in ``rows``; ``count`` is the number of valid ones."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, embeddings: DataFrame, *extra_columns: str) -> Vectors:
        """Validate and deduplicate the embeddings, keeping ``extra_columns``.

        A vector is valid if it is non-zero, all its components are finite, and it has the most common dimension
        among such vectors. For duplicate ids, the row with the greatest finite, non-zero vector is kept.
        """
        is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        valid_embedding = F.when(
            is_finite & F.exists("embedding", lambda value: value != 0),
            F.col("embedding"),
        )
        deduped_df = materialise_and_release_shuffles(
            embeddings.filter(F.col("vec_id").isNotNull())
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(
                F.max(
                    F.struct(valid_embedding.alias("embedding"), *extra_columns)
                ).alias("row")
            )
            .select("vec_id", "row.*")
        )
        length = F.array_size("embedding")
        length_counts = (
            deduped_df.filter(length > 0).groupBy(length.alias("length")).count()
        )
        dimensions, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        return cls(
            deduped_df.withColumn(
                "embedding", F.when(length == dimensions, F.col("embedding"))
            ),
            count,
        )

    @property
    def usable(self) -> DataFrame:
        return self.rows.filter(F.col("embedding").isNotNull())


def sample_rows(
    df: DataFrame, row_count: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``row_count`` rows, selected and ordered by a hash of ``vec_id``."""
    sample_key = uniform(F.lit(seed), "vec_id")
    return (
        df.filter(sample_key * row_count < 1.2 * sample_size + 100)
        .orderBy(sample_key)
        .limit(sample_size)
    )


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, dividing by its largest absolute value first to avoid overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
