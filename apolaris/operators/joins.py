"""Equi-joins that handle skewed join keys.

Both sides must use the same key column names and share no other column name. The result keeps the left side's keys.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apolaris.operators.evaluation import (
    materialise,
    get_materialised_size,
    row_size_bytes,
)
from apolaris.operators.skew import HotKeys

# Lookup entries are binned by frequency per byte on a log scale, with this many bins per power of two.
BINS_PER_DOUBLING = 4


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without skew handling, for keys that are mostly unique.

    With ``null_safe``, null keys match each other. ``where`` is an additional join condition.
    """
    key_aliases = {key: f"_partner_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Run ``equi_join`` with the hot keys of ``left`` salted. They are detected unless ``hot`` is provided."""
    hot = HotKeys.of(left, *keys) if hot is None else hot
    left, right, salt_cols = hot.salt(left, right)
    return equi_join(
        left, right, [*keys, *salt_cols], how, null_safe=null_safe, where=where
    ).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join with skew on either side. A key that is hot on both gets two salts."""
    hot_left = HotKeys.of(left, *keys) if hot_left is None else hot_left
    hot_right = HotKeys.of(right, *keys) if hot_right is None else hot_right
    left, right, left_salt = hot_left.salt(left, right)
    right, left, right_salt = hot_right.salt(right, left)
    return equi_join(left, right, [*keys, *left_salt, *right_salt], where=where).drop(
        *left_salt, *right_salt
    )


def left_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_left: HotKeys
) -> DataFrame:
    """Perform the left outer equivalent of ``many_to_many_join``, keeping unmatched left rows."""
    hot_right = HotKeys.of(right, *keys)
    if not hot_right:
        return salted_join(left, right, keys, "left", hot=hot_left)
    matched = many_to_many_join(
        left, right, keys, hot_left=hot_left, hot_right=hot_right
    )
    unmatched = salted_join(
        left, right.select(*keys).distinct(), keys, "left_anti", hot=hot_left
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join to a lookup with one row per key that is expected, but not guaranteed, to be small.

    The lookup is materialised and measured. It is broadcast, which avoids shuffling ``df``, only if its
    uncompressed size is within ``spark.sql.autoBroadcastJoinThreshold``. A larger lookup uses ``salted_join``,
    with a merge hint that stops Spark from broadcasting it based on its compressed file size.
    """
    lookup = materialise(lookup)
    if (
        get_materialised_size(lookup).bytes
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return equi_join(df, F.broadcast(lookup), keys, how, null_safe=True)
    return salted_join(df, lookup.hint("merge"), keys, how, null_safe=True)


def weighted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left ``lookup_join``, partially broadcasting the lookup if it is too large.

    ``count_col`` is a lookup column holding each key's row count, and is dropped from the result. The entries with
    the highest frequency per byte are broadcast, up to the threshold, so only rows with other keys are shuffled.
    The counts must be positive and affect only how work is distributed, never the result. Only one size per bin
    is collected to the driver.
    """
    lookup = materialise(lookup)
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    row_bytes = row_size_bytes(lookup)
    broadcast_bins = []
    frequency_bin = F.floor(F.log2(F.col(count_col) / row_bytes) * BINS_PER_DOUBLING)
    if 0 < threshold < get_materialised_size(lookup).bytes:
        sizes = dict(
            sorted(
                lookup.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect(),
                reverse=True,
            )
        )
        broadcast_bins = [
            bin_id
            for bin_id, total in zip(sizes, accumulate(sizes.values()))
            if total <= threshold
        ]
    if not broadcast_bins:
        return lookup_join(df, lookup, keys, how).drop(count_col)

    frequent = F.broadcast(lookup.filter(frequency_bin >= min(broadcast_bins)))
    unmatched = equi_join(df, frequent.select(*keys), keys, "left_anti", null_safe=True)
    return (
        equi_join(df, frequent, keys, null_safe=True)
        .unionByName(lookup_join(unmatched, lookup, keys, how))
        .drop(count_col)
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    hot: HotKeys | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from_col <= time_col``, or to nulls if none exists.

    ``versions`` must have one row per key and ``valid_from_col``. Both sides are unioned and sorted by time, and the
    latest version is forward-filled, so the join costs one shuffle and no row matches more than one version.
    Spark chooses the partition count unless ``num_partitions`` is provided.
    """
    hot = HotKeys.of(df, *keys) if hot is None else hot
    version = F.struct(*[name for name in versions.columns if name not in keys])
    timed_rows = df.withColumn("_time", F.col(time_col))
    timed_versions = versions.select(
        *keys, F.col(valid_from_col).alias("_time"), version.alias("_version")
    )
    timed_rows, timed_versions, salt_cols = hot.salt(timed_rows, timed_versions)

    is_left = F.col("_version").isNull()
    window = (
        Window.partitionBy(*keys, *salt_cols)
        .orderBy("_time", is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = timed_rows.unionByName(timed_versions, allowMissingColumns=True)
    return (
        (
            timeline.repartition(num_partitions, *keys, *salt_cols)
            if num_partitions
            else timeline
        )
        .withColumn("_match", F.last("_version", ignorenulls=True).over(window))
        .filter(is_left)
        .select(*df.columns, "_match.*")
    )
