"""Exact Jaccard self-join of word-shingle sets, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Each set is sorted by corpus frequency, rarest shingle first. Two sets that overlap in ``o`` shingles share one among
the first ``size - o + 1`` of each, and share ``m`` if those prefixes are extended by ``m - 1``. A longer prefix costs
more to compare but leaves fewer pairs to verify, so each set uses the ``m`` with the lowest estimated cost.

Three optimisations keep the join linear on pathological corpora without causing false negatives:

- Texts with too many unique shingles cannot match any other text and are not indexed.
- Identical shingle sets are deduplicated before the join.
- When grouping, each set is first compared with one hub, and pairs already connected through hubs are never generated.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.llm.components import label_connected_components
from apolaris.llm.shingles import build_shingle_sets
from apolaris.llm.tables import (
    read_table,
    restore_columns,
    stash_columns,
    materialise_and_release_shuffles,
)
from apolaris.operators.evaluation import delete_materialised, with_columns_once
from apolaris.operators.joins import equi_join, salted_join
from apolaris.operators.skew import HotKeys

# The prefilter searches a fraction of the hash space for unique shingles: this multiple of (1 - threshold).
SCREENING_MARGIN = 2.5

# Longer posting lists are split into salt buckets (lanes) to spread them across tasks.
POSTINGS_PER_LANE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts link if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``most_matches`` caps the number of shared prefix shingles a set can require. It affects only performance.
    """

    width: int = 5
    threshold: float = 0.8
    most_matches: int = 6

    def __post_init__(self) -> None:
        if self.width < 1 or self.most_matches < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and most_matches must be positive, and the threshold above 0 and at most 1"
            )

    def needed_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the overlap required for sets of these sizes to link. Integer arithmetic keeps the boundary exact."""
        numerator, denominator = self._ratio()
        return _ceil_div((size + other_size) * numerator, numerator + denominator)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any set it links with."""
        numerator, denominator = self._ratio()
        return _ceil_div(size * numerator, denominator)

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join. Exact duplicates are not expanded into pairs.

    ``members`` maps each ``doc_id`` that may have a link to its ``set_id``. ``links`` has one row per pair of linked
    sets ``a`` and ``b``, with their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all links between distinct shingle sets. The output can be quadratic, so prefer groups if they suffice."""
    index = _PrefixIndex(documents, similarity)
    pairs = index.pairs_between(index.prefixes.withColumn("group", F.col("set_id")))
    return SimilarityJoinResult(
        index.members.select("doc_id", "set_id"),
        index.verify(index.with_enough_matches(pairs)),
    )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Null or wordless texts are never linked. Rows with duplicate ids are compared and returned like any others.
    """
    index = _PrefixIndex(documents, similarity)
    hub_groups = label_connected_components(index.verify(index.pairs_with_hubs())).toDF(
        "set_id", "group"
    )
    prefixes = index.prefixes.join(hub_groups, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    cross_group_links = index.verify(
        index.with_enough_matches(index.pairs_between(prefixes))
    )
    labels = label_connected_components(
        cross_group_links.select("a", "b").union(hub_groups)
    ).toDF("set_id", "label")

    labelled = salted_join(index.members, labels, ["set_id"], "left")
    labelled = materialise_and_release_shuffles(
        labelled.select(
            "doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label")
        )
    )
    grouped = salted_join(
        labelled,
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")),
        ["label"],
    )
    return grouped.drop("label").unionByName(
        index.loners.withColumn("component_id", F.col("doc_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Only one row per id is kept."""
    groups = group_near_duplicates(documents, similarity)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = stash_columns(documents, "text").join(
        canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    )
    return restore_columns(
        canonical_docs.withColumn("place", row_number).filter(F.col("place") == 1),
        documents,
        text=F.col("text"),
    )


class _PrefixIndex:
    """Index of distinct candidate ``sets``, their ``prefixes`` and ``members``. Pruned documents are in ``loners``."""

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
        prefilter_results = _prefilter_texts(texts, similarity)
        singletons = prefilter_results.filter(~F.col("may_link"))
        self.loners = singletons.select(
            "doc_id", F.explode(F.array_repeat("size", "rows")).alias("n_shingles")
        )

        candidates = texts.join(
            prefilter_results.filter("may_link").hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
        fingerprint = F.struct(
            F.xxhash64("shingles").alias("high"),
            F.xxhash64(F.lit(1), "shingles").alias("low"),
        )
        shingled = materialise_and_release_shuffles(
            build_shingle_sets(candidates, similarity.width).withColumn(
                "fingerprint", fingerprint
            )
        )
        distinct_sets = shingled.drop("doc_id").dropDuplicates(["fingerprint"])
        self.sets = materialise_and_release_shuffles(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        members = salted_join(
            shingled, self.sets.select("fingerprint", "set_id"), ["fingerprint"]
        )
        self.members = materialise_and_release_shuffles(
            members.select("doc_id", "n_shingles", "set_id")
        )
        delete_materialised(shingled)
        self.prefixes = materialise_and_release_shuffles(
            _build_adaptive_prefixes(_find_shared_shingles(self.sets), similarity)
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with one likely match: the set with the highest ``typicality`` in its longest posting list."""
        postings = _build_postings(self.prefixes)
        hub = F.max(F.struct("typicality", F.col("set_id").alias("b")))["b"].alias("b")
        hubs = postings.groupBy("shingle", "holders").agg(hub)
        candidates = _salted_join_postings(
            postings.withColumnRenamed("set_id", "a"), hubs, F.col("a") != F.col("b")
        )
        return candidates.groupBy("a").agg(
            F.max(F.struct("holders", "b"))["b"].alias("b")
        )

    def pairs_between(self, prefixes: DataFrame) -> DataFrame:
        """Return candidate pairs ``a``, ``b`` that differ in ``group`` and pass the prefix and positional filters.

        The larger set of a pair is the probe side. It is first joined to one summary per posting list and group, and
        is paired with the group's sets only if the summary's best-case bounds allow a link.
        """
        postings = _build_postings(prefixes).drop("typicality")
        size = F.col("size")
        other_size = F.col("other_size")
        needed_overlap = self.similarity.needed_overlap
        could_link = (other_size <= size) & (
            F.least("reach", "other_reach") >= needed_overlap(size, other_size)
        )

        indexed = postings.filter(
            F.col("reach") >= needed_overlap(size, size)
        ).withColumnsRenamed(
            {"set_id": "b"}
            | {name: f"other_{name}" for name in ("size", "reach", "group")}
        )
        summaries = indexed.groupBy("shingle", "holders", "other_group").agg(
            F.min(other_size).alias("other_size"),
            F.max("other_reach").alias("other_reach"),
        )
        is_cross_group = F.col("group") != F.col("other_group")
        probes = _salted_join_postings(
            postings.withColumnRenamed("set_id", "a"),
            summaries,
            is_cross_group & could_link,
        )

        is_canonical_order = (other_size < size) | (F.col("b") < F.col("a"))
        pairs = _salted_join_postings(
            indexed,
            probes.drop("other_size", "other_reach"),
            is_canonical_order & could_link,
            "other_group",
        )
        return pairs.select("a", "b").distinct()

    def with_enough_matches(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose prefixes, trimmed for the two set sizes, reach the lower of their required match counts."""
        prefixes = self.prefixes.withColumn("prefix", F.col("prefix.shingle"))
        required_matches = F.least("matches_a", "matches_b")
        suffix_length = (
            self.similarity.needed_overlap(F.col("size_a"), F.col("size_b"))
            - required_matches
        )
        trimmed = [
            F.slice(f"prefix_{side}", 1, F.col(f"n_shared_{side}") - suffix_length)
            for side in ("a", "b")
        ]
        return _join_pair_sets(pairs, prefixes).filter(
            F.array_size(F.array_intersect(*trimmed)) >= required_matches
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose full sets meet the threshold, with their ``jaccard`` similarity."""
        overlap = F.col("overlap")
        size = F.col("n_shingles_a")
        other_size = F.col("n_shingles_b")
        intersection_size = F.array_size(F.array_intersect("shingles_a", "shingles_b"))
        return (
            with_columns_once(
                _join_pair_sets(pairs, self.sets), overlap=intersection_size
            )
            .filter(overlap >= self.similarity.needed_overlap(size, other_size))
            .select(
                "a", "b", (overlap / (size + other_size - overlap)).alias("jaccard")
            )
        )


def _prefilter_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with its row count ``rows``, its shingle set ``size`` and a ``may_link`` flag.

    A text cannot link if too many of its shingles are unique to it. Undercounting them is safe: it only prunes less.
    """
    shingled = materialise_and_release_shuffles(
        build_shingle_sets(
            texts, similarity.width, SCREENING_MARGIN * (1 - similarity.threshold)
        )
    )
    unique_shingles = (
        shingled.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
        .filter(F.col("holders") == 1)
        .select("doc_id", F.lit(1).alias("own"))
    )
    size = F.max("n_shingles")
    n_rows = F.count("n_shingles").cast("int")
    may_link = (size > 0) & (
        (n_rows > 1) | (size - F.count("own") >= similarity.least_overlap(size))
    )
    prefilter_results = materialise_and_release_shuffles(
        unique_shingles.unionByName(shingled.drop("shingles"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(n_rows.alias("rows"), size.alias("size"), may_link.alias("may_link"))
    )
    delete_materialised(shingled)
    return prefilter_results


def _find_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return one row per set and shared shingle, with the shingle's set frequency (``holders``) and ``witness``.

    The witness is the MinHash of the posting list. It represents one random member and is equal for identical lists.
    """
    postings = sets.select(
        "set_id",
        F.col("n_shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min(F.hash("set_id")).alias("witness")
    )
    return salted_join(
        postings, shingle_stats.filter(F.col("holders") > 1), ["shingle"]
    )


def _build_adaptive_prefixes(
    shared: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each set's ``prefix``, excluding its unique shingles, and choose how many ``matches`` it can require.

    The prefix length minimises the expected number of shingle comparisons: the prefix for every set found by probing,
    plus the full set for every candidate. Both counts are estimated from the posting lists' MinHashes (``witness``).
    If one occurs in ``v`` of a set's lists, the sets it represents are counted once across those lists, and remain
    candidates only if at most ``v`` matches are required. ``typicality`` is the mean frequency of the set's shingles.
    """
    set_window = Window.partitionBy("set_id")
    size = F.col("size")
    position = F.col("place")
    min_length = F.col("shortest")
    longest_prefixes = (
        shared.withColumns(
            {
                "place": F.row_number().over(set_window.orderBy("holders", "shingle"))
                - 1,
                "n_shared": F.count("*").over(set_window),
                "typicality": F.sum("holders").over(set_window) / size,
            }
        )
        .withColumn("shortest", F.col("n_shared") - similarity.least_overlap(size) + 1)
        .filter(
            (min_length > 0) & (position < min_length + similarity.most_matches - 1)
        )
        .withColumn(
            "sightings", F.count("*").over(Window.partitionBy("set_id", "witness"))
        )
    )

    def estimate_candidates(required_matches: int) -> Column:
        is_counted = (position < min_length) & (F.col("sightings") >= required_matches)
        return F.sum(
            F.when(is_counted, (F.col("holders") - 1) / F.col("sightings")).otherwise(0)
        )

    match_counts = range(1, similarity.most_matches + 1)
    costs = F.array(
        *[
            estimate_candidates(1) * (min_length + m - 1)
            + estimate_candidates(m) * size
            for m in match_counts
        ]
    )
    matches = F.least(
        F.array_position("costs", F.array_min("costs")), similarity.least_overlap(size)
    )
    return (
        longest_prefixes.groupBy("set_id", "size", "n_shared", "shortest", "typicality")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
                "prefix"
            ),
            costs.alias("costs"),
        )
        .withColumns(
            {
                "matches": matches,
                "prefix": F.slice("prefix", 1, min_length + matches - 1),
            }
        )
        .drop("costs")
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Emit a posting per shingle that could be a set's first match, with the maximum possible overlap as ``reach``."""
    exploded = prefixes.select(
        "*",
        F.posexplode(F.slice("prefix", 1, F.col("shortest"))).alias("place", "entry"),
    )
    postings = exploded.select(
        "*", "entry.*", (F.col("n_shared") - F.col("place")).alias("reach")
    )
    return postings.drop("prefix", "matches", "shortest", "n_shared", "place", "entry")


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each pair to both of its sets, suffixing their columns with ``_a`` and ``_b``."""
    joined = pairs = materialise_and_release_shuffles(pairs.select("a", "b"))
    for side in ("a", "b"):
        renamed_sets = sets.toDF(
            *[side if name == "set_id" else f"{name}_{side}" for name in sets.columns]
        )
        joined = salted_join(joined, renamed_sets, [side], hot=HotKeys.of(pairs, side))
    return joined


def _salted_join_postings(
    postings: DataFrame, other: DataFrame, where: Column, *extra_keys: str
) -> DataFrame:
    """Join on the shingle, salting long posting lists and replicating ``other`` to every salt bucket."""
    n_buckets = F.ceil(F.col("holders") / POSTINGS_PER_LANE)
    salted = postings.withColumn(
        "lane", F.pmod(F.xxhash64(*postings.columns), n_buckets)
    )
    replicated = other.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).drop("holders")
    return equi_join(salted, replicated, ["shingle", "lane", *extra_keys], where=where)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.9."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=3, threshold=0.9),
    )
