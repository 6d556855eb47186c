"""Row-level helpers for null filtering, unions, deduplication and snapshot comparison."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the file scan."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``union_all`` with a leading ``label_col`` column that names each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorted first.

    Uses an aggregate, so hot keys are partially aggregated before the shuffle.
    """
    return _extreme_per_key(df, keys, order, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, with nulls sorted first."""
    return _extreme_per_key(df, keys, order, F.min)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*order, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Compare two snapshots of a table with one row per key, treating null as a valid key value.

    Returns the keys, ``old`` and ``new`` structs of the non-key columns (null where the key is absent), and
    ``action``: insert, delete, update or unchanged. If ``tracked_cols`` is provided, only changes to those columns
    count as updates.
    """
    value_cols = [name for name in new.columns if name not in keys]

    def pack_structs(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select(
            F.struct(*keys).alias("_key"), F.struct(*value_cols).alias(name)
        )

    joined = pack_structs(old, "old").join(pack_structs(new, "new"), "_key", "full")
    return joined.select(
        "_key.*", "old", "new", change_action(tracked_cols or value_cols)
    )


def change_action(tracked_cols: Sequence[str]) -> Column:
    """Derive the ``action`` column by comparing ``tracked_cols`` in the ``old`` and ``new`` structs."""
    before, after = F.col("old"), F.col("new")
    is_unchanged = reduce(
        operator.and_, [before[name].eqNullSafe(after[name]) for name in tracked_cols]
    )
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(is_unchanged, "unchanged")
    )
    return action.otherwise("update").alias("action")
