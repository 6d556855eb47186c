"""Detection of dimension members that are mis-encoded or misspelled variants of another member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.text import clean, one_edit_signatures, skeleton, ungarble
from apolaris.operators.evaluation import materialise, with_columns_once
from apolaris.operators.joins import equi_join, lookup_join, salted_join
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import union_all
from apolaris.plans.dimensions import VALUE_DIMENSIONS
from apolaris.plans.staging import with_city
from apolaris.sources.extracts import CLAIMS

# Shorter names cause too many false positives: they are often one edit away from a different, real city.
MIN_SKELETON_LENGTH = 5

# A spelling is treated as canonical if it is at least this many times as frequent as the variant.
MIN_FREQUENCY_RATIO = 5


def find_mojibake(df: DataFrame, column: str) -> DataFrame:
    """Find UTF-8 values decoded as Latin-1, repair them, and flag those that then match a correctly encoded value."""
    value_counts = df.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    with_repairs = materialise(
        with_columns_once(value_counts, repaired=ungarble(F.col("raw_value")))
    )
    is_mojibake = F.col("repaired").isNotNull()
    members = with_repairs.filter(~is_mojibake).select(
        clean("raw_value").alias("member"), F.lit(True).alias("found")
    )
    repaired_values = with_repairs.filter(is_mojibake).withColumn(
        "member", clean("repaired")
    )
    return equi_join(repaired_values, members.distinct(), ["member"], "left").select(
        F.lit(column).alias("column_name"),
        "raw_value",
        "repaired",
        "row_count",
        F.col("found").isNotNull().alias("matches_member"),
    )


def suggest_city_spellings(spelling_counts: DataFrame) -> DataFrame:
    """Suggest a canonical spelling for each city by fuzzy matching on its normalised name (``skeleton``).

    ``spelling_counts`` holds each ``local_sinistro`` with its ``count`` of claim rows. The suggestion is the most
    frequent city within one edit, provided it meets ``MIN_FREQUENCY_RATIO``. No pairwise comparison is needed: if any
    match meets the ratio then the most frequent one does, so each edit signature keeps only its most frequent city,
    and each city takes the best match across its own signatures.
    """
    city_counts = (
        with_city(spelling_counts)
        .groupBy("cidade")
        .agg(F.sum("count").alias("claim_rows"))
    )
    normalised = with_columns_once(city_counts, skeleton=skeleton("cidade"))
    eligible = normalised.filter(F.length("skeleton") >= MIN_SKELETON_LENGTH)
    ranked_cities = number_rows(eligible, [F.desc("claim_rows"), "cidade"], "rank")

    signature = F.explode(one_edit_signatures(F.col("skeleton"))).alias("signature")
    exploded = materialise(
        _filter_candidates_by_length(ranked_cities).select("rank", signature)
    )
    min_ranks = exploded.groupBy("signature").agg(F.min("rank").alias("best_rank"))
    matches = (
        salted_join(exploded, min_ranks, ["signature"])
        .groupBy("rank")
        .agg(F.min("best_rank").alias("best_rank"))
    )
    matched_cities = materialise(equi_join(ranked_cities, matches, ["rank"]))
    suggestions = ranked_cities.toDF(
        "suggested", "suggested_rows", "suggested_skeleton", "best_rank"
    )
    edit_distance = (F.col("skeleton") != F.col("suggested_skeleton")).cast("int")
    return (
        salted_join(matched_cities, suggestions, ["best_rank"])
        .filter(F.col("suggested_rows") >= MIN_FREQUENCY_RATIO * F.col("claim_rows"))
        .select(
            "cidade",
            "claim_rows",
            "suggested",
            "suggested_rows",
            edit_distance.alias("distance"),
        )
    )


def _filter_candidates_by_length(cities: DataFrame) -> DataFrame:
    """Keep cities that meet the frequency ratio, in either direction, against a name of similar length.

    No other city can be the source or target of a suggestion. This avoids generating the many edit signatures of
    most long free-text values.
    """
    length = F.length("skeleton")
    count = F.col("claim_rows")
    length_buckets = cities.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length"), count
    )
    bounds = length_buckets.groupBy("length").agg(
        F.min(count).alias("fewest"), F.max(count).alias("most")
    )
    is_candidate = (F.col("most") >= MIN_FREQUENCY_RATIO * count) | (
        count >= MIN_FREQUENCY_RATIO * F.col("fewest")
    )
    return lookup_join(cities.withColumn("length", length), bounds, ["length"]).filter(
        is_candidate
    )


def repair_garbled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mis-encoded cities, brands and models in ``data_dir`` with their repaired values."""
    return union_all(
        find_mojibake(dim.extract.read(spark, data_dir), dim.source_column)
        for dim in VALUE_DIMENSIONS
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest canonical spellings for the misspelled and unaccented city names in ``data_dir``."""
    return suggest_city_spellings(
        CLAIMS.read(spark, data_dir).groupBy("local_sinistro").count()
    )
