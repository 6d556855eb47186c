"""Impute missing brands from chassis and model, so that fewer claims have a null brand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.dates import time_literal
from apolaris.functions.text import clean
from apolaris.operators.evaluation import with_columns_once
from apolaris.operators.joins import lookup_join
from apolaris.operators.rows import all_not_null, last_per_key
from apolaris.periods import YEAR_START
from apolaris.sources.extracts import CARS

# A chassis number consists of the manufacturer code, a vehicle descriptor and a serial number, in that order.
MAKER_CODE_LENGTH = 3
DESCRIPTOR_ENDS = (4, 7)


def _brand_features() -> Column:
    """Explode a row into indexed brand features. Feature 0 is an empty string, a fallback that matches every row."""
    maker = F.substring("chassis", 1, MAKER_CODE_LENGTH)
    model = F.col("model")
    descriptors = [F.substring("chassis", 1, end) for end in DESCRIPTOR_ENDS]
    features = F.array(
        F.lit(""), maker, model, F.concat(maker, F.lit("/"), model), *descriptors
    )
    return F.posexplode(features).alias("clue_no", "clue")


def impute_brands(cars: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the brand of rows that have none or were received on or after ``cutoff``, training on the rest.

    Uses a decision list: each feature value predicts its most frequent brand, and the most reliable matching rule
    is applied. Later rows with a known brand serve as a holdout set.
    """
    cleaned_df = with_columns_once(
        cars,
        known_brand=F.nullif(clean("marca"), F.lit("")),
        chassis=clean("chassi"),
        model=clean("modelo"),
    )
    is_training = all_not_null("known_brand") & (
        F.col("recebido_em") < time_literal(cutoff)
    )
    rules = (
        cleaned_df.filter(is_training)
        .select("known_brand", _brand_features())
        .filter(all_not_null("clue"))
        .groupBy("clue_no", "clue", "known_brand")
        .count()
        .groupBy("clue_no", "clue")
        .agg(
            (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
            F.max(F.struct("count", "known_brand"))["known_brand"].alias(
                "predicted_brand"
            ),
        )
    )
    inference_df = cleaned_df.filter(~is_training).select(
        "linha", "id", "known_brand", _brand_features()
    )
    candidates = lookup_join(inference_df, rules, ["clue_no", "clue"], "left").drop(
        "clue"
    )
    predictions = last_per_key(candidates, ["linha"], ["reliability", "clue_no"])
    return predictions.select("linha", "id", "known_brand", "predicted_brand")


def impute_car_brand(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Predict the brand of each car row in ``data_dir`` that has none or was received on or after ``cutoff``."""
    return impute_brands(CARS.read(spark, data_dir), cutoff)
