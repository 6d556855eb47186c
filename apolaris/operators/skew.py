"""Hot key detection and salting for skewed data."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.operators.evaluation import get_materialised_size

ROWS_PER_KEY_SETTING = "spark.apolaris.rowsPerKey"
DEFAULT_ROWS_PER_KEY = 100_000

ROWS_PER_TASK_SETTING = "spark.apolaris.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Expected sample count for a key at the threshold, which estimates its row count to within about 10%.
SAMPLED_ROWS_AT_THRESHOLD = 100

_HOT_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], HotKeys]] = (
    WeakKeyDictionary()
)


def rows_per_key(spark: SparkSession) -> int:
    """Return the row count up to which a key is never split across tasks."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that have too many rows for one task. Falsy if there are none.

    Hot keys affect only how work is distributed, never the result, so they can be detected on a cheaper table than
    the one they are applied to, such as an aggregate's source extract. ``table_rows`` is the estimated row count
    of the table used for detection.
    """

    columns: tuple[str, ...] = ()
    fingerprint: str = ""
    fingerprints_by_ways: Mapping[int, Sequence[int]] = field(default_factory=dict)
    table_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> HotKeys:
        """Detect hot keys from a sample. A hot key fills at least half a shuffle partition by itself.

        There are therefore at most twice as many hot keys as partitions, regardless of data size. Results are
        cached per DataFrame and key columns, so repeated joins or batches do not resample.
        """
        cache = _HOT_KEYS_CACHE.setdefault(df, {})
        if columns not in cache:
            cache[columns] = cls._sample(df, columns)
        return cache[columns]

    @classmethod
    def _sample(cls, df: DataFrame, columns: tuple[str, ...]) -> HotKeys:
        min_rows = rows_per_key(df.sparkSession)
        size = get_materialised_size(df)
        if size and size.rows <= min_rows:
            # Skip sampling: no key can exceed the threshold if the whole table does not.
            return cls(columns, table_rows=size.rows)

        dtypes = dict(df.dtypes)
        fingerprint = "xxhash64({})".format(
            ", ".join(f"CAST(`{name}` AS {dtypes[name]})" for name in columns)
        )
        max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / min_rows)
        sampled = df.select(F.expr(fingerprint).alias("key")).sample(fraction, seed=0)
        key_counts = dict(
            sampled.rollup("key")
            .count()
            .orderBy(F.desc("count"), "key")
            .take(max_hot_keys + 1)
        )
        sampled_rows = key_counts.pop(None, 0)
        threshold = max(min_rows * fraction, sampled_rows / max_hot_keys)

        # Use twice as many salt buckets as needed, since some will hash to the same partition.
        keys_by_bucket_count = defaultdict(list)
        for key, count in key_counts.items():
            if count > threshold:
                keys_by_bucket_count[
                    2 ** math.ceil(math.log2(2 * count / threshold))
                ].append(key)
        return cls(
            columns,
            fingerprint,
            dict(keys_by_bucket_count),
            round(sampled_rows / fraction),
        )

    def __bool__(self) -> bool:
        return bool(self.fingerprints_by_ways)

    def ways(self) -> Column:
        """Return the number of salt buckets for each row's key: 1 unless the key is hot."""
        cases = [
            f"WHEN {self.fingerprint} IN ({', '.join(f'{key}L' for key in keys)}) THEN {num_buckets}"
            for num_buckets, keys in self.fingerprints_by_ways.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else F.lit(1)

    def tasks(self, spark: SparkSession, growth: int = 1) -> int:
        """Return the task count for the target rows per task, assuming each row expands to ``growth`` rows."""
        rows_per_task = int(
            spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.table_rows * growth / rows_per_task),
        )

    def per_key(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        growth: int = 1,
    ) -> DataFrame:
        """Apply ``transform`` after a single shuffle by key. Its groups and windows must not span keys.

        The partition count is derived from the row count, because Spark would coalesce partitions by compressed size
        no matter how much the transform then expands and sorts them. Hot keys skip that shuffle so that the
        transform's first aggregation reduces them.
        """
        is_hot = self.ways() > 1
        non_skewed = transform(
            df.filter(~is_hot).repartition(
                self.tasks(df.sparkSession, growth), *self.columns
            )
        )
        return (
            non_skewed.unionByName(transform(df.filter(is_hot))) if self else non_skewed
        )

    def salt(
        self, df: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Split hot keys in ``df`` into salt buckets and replicate the matching rows of ``other`` to each bucket.

        Returns both sides and the salt columns to add to the join key. The salt is a hash of the row's values and
        partition id, so duplicate rows are distributed too, and a retried task assigns the same salts.
        """
        if not self:
            return df, other, []
        salt_col = f"_salt_{uuid.uuid4().hex[:8]}"
        num_buckets = self.ways()
        bucket = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_buckets)
        salted = df.withColumn(salt_col, F.when(num_buckets > 1, bucket).otherwise(0))
        replicated = other.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted, replicated, [salt_col]
