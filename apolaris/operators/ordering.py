"""Row numbering and lag/lead columns, without sorting a whole table or a skewed group in a single task."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apolaris.operators.evaluation import checkpoint_lazily
from apolaris.operators.joins import equi_join, lookup_join
from apolaris.operators.skew import HotKeys

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    first: int = 1,
    if_empty: Exception | None = None,
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, starting at ``first`` and sorted by the unique key ``order``.

    The rows are range-partitioned, sorted and checkpointed, because range bounds are resampled on each evaluation.
    Only one count per partition is collected. The result keeps its partition and row order. If the input is empty,
    ``if_empty`` is raised when provided.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint_lazily(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, ROW_OFFSET_BITS).cast("int")
    counts = dict(indexed.groupBy(partition_id).count().collect())
    if if_empty and not counts:
        raise if_empty
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))),
            initial=first,
        )
    )
    partition_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    return indexed.withColumn(
        name, partition_offset + F.col(name).bitwiseAND(2**ROW_OFFSET_BITS - 1)
    )


def number_within(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows from 1 within each group using ``number_rows``. Intended for a few large groups."""
    numbered = number_rows(rows, [*group, *order], name)
    offsets = numbered.groupBy(*group).agg(F.min(name).alias("_first"))
    return (
        lookup_join(numbered, offsets, group)
        .withColumn(name, F.col(name) - F.col("_first") + 1)
        .drop("_first")
    )


def with_sequence_columns(
    rows: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group of ``hot_keys.columns``, plus optional lag and lead columns.

    ``previous`` and ``following`` map new column names to source columns in the previous and next row.
    Non-skewed groups use a window. Skewed groups are numbered across tasks and self-joined on position.
    """
    group = list(hot_keys.columns)
    columns_by_offset = {
        offset: columns
        for offset, columns in ((1, previous), (-1, following))
        if columns
    }
    window = Window.partitionBy(*group).orderBy(*order)
    window_exprs = {"position": F.row_number().over(window).cast("long")}
    for offset, columns in columns_by_offset.items():
        window_exprs |= {
            name: F.lag(source, offset).over(window) for name, source in columns.items()
        }
    if not hot_keys:
        return rows.withColumns(window_exprs)

    is_hot = hot_keys.ways() > 1
    hot_rows = numbered = number_within(rows.filter(is_hot), group, order, "position")
    for offset, columns in columns_by_offset.items():
        shifted = numbered.select(
            *group,
            (F.col("position") + offset).alias("position"),
            *[F.col(source).alias(name) for name, source in columns.items()],
        )
        hot_rows = equi_join(
            hot_rows, shifted, [*group, "position"], "left", null_safe=True
        )
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(hot_rows)
