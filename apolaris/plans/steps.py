"""Individual load steps, for tracing the lineage of a value from source to warehouse.

Each query applies one of the load's operators to a full extract and retains enough source columns to trace
each result back to its source row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions import dates, text
from apolaris.operators.joins import equi_join
from apolaris.operators.ordering import number_rows
from apolaris.operators.rows import all_not_null, first_per_key, union_with_label
from apolaris.operators.skew import HotKeys
from apolaris.periods import AS_OF, AS_OF_DAY
from apolaris.plans.claims_fact import (
    CLAIMS_FACT,
    SOURCE_KEYS,
    insured_links,
    with_car_rows,
    with_clients,
)
from apolaris.plans.dimensions import (
    BRANDS,
    CITIES,
    MODELS,
    ValueDimension,
    build_calendar,
    require_rows,
)
from apolaris.plans.policy_fact import POLICY_FACT, POLICY_GRAIN
from apolaris.plans.staging import (
    filter_dated_claims,
    stage_claims,
    stage_policies,
    with_city,
)
from apolaris.plans.star import Star
from apolaris.session import create_scratch_folder
from apolaris.sources.csv_tables import read_csv_table, write_csv_table
from apolaris.sources.extracts import CAR, CARS, CLAIMS, CLIENT, CLIENTS, POLICIES
from apolaris.sources.warehouse import Warehouse


def stripped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each claim's city."""
    stripped = text.strip("local_sinistro").alias("stripped")
    return CLAIMS.read(spark, data_dir).select("linha", "local_sinistro", stripped)


def upper_cased_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each car's brand and convert it to uppercase."""
    return CARS.read(spark, data_dir).select(
        "linha", "marca", text.clean("marca").alias("cleaned")
    )


def names_without_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each client's name and remove apostrophes."""
    cleaned_name = text.remove_apostrophes(text.clean("nome")).alias(
        "without_apostrophes"
    )
    return CLIENTS.read(spark, data_dir).select("cod_cliente", "nome", cleaned_name)


def normalised_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each client's name to the unaccented uppercase form used in the dimension."""
    return CLIENTS.read(spark, data_dir).select(
        "cod_cliente", "nome", text.normalise_name("nome").alias("folded")
    )


def cpfs_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's CPF as a string, flagging leading zeros that a numeric type would lose."""
    has_leading_zero = F.col("cpf").startswith("0").alias("leading_zero")
    return CLIENTS.read(spark, data_dir).select("cod_cliente", "cpf", has_leading_zero)


def cars_with_load_date(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Return each car row with the load date, which is constant within a load."""
    return CARS.read(spark, data_dir).select(
        "linha", "id", dates.day_literal(load_date).alias("data_criacao")
    )


def _select_claim_date_columns(
    spark: SparkSession, data_dir: str, *extra_columns: Column
) -> DataFrame:
    return stage_claims(CLAIMS.read(spark, data_dir)).select(
        "linha", "data_sinistro", "claim_date", *extra_columns
    )


def parsed_claim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's raw date string and its parsed date, which is null if invalid."""
    return _select_claim_date_columns(spark, data_dir)


def claim_date_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each claim's date as an eight-digit ``yyyyMMdd`` string."""
    digits = F.lpad(dates.date_key("claim_date").cast("string"), 8, "0")
    return _select_claim_date_columns(spark, data_dir, digits.alias("digits"))


def claim_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each claim's date to the integer key of the calendar dimension."""
    return _select_claim_date_columns(
        spark, data_dir, dates.date_key("claim_date").alias("sk_data")
    )


def claim_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year of each claim."""
    return _select_claim_date_columns(
        spark, data_dir, F.year("claim_date").alias("ano")
    )


def claim_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month (1 to 12) of each claim."""
    return _select_claim_date_columns(
        spark, data_dir, F.month("claim_date").alias("mes")
    )


def claim_days_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month of each claim."""
    return _select_claim_date_columns(
        spark, data_dir, F.dayofmonth("claim_date").alias("dia")
    )


def claim_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Portuguese weekday name of each claim."""
    return _select_claim_date_columns(
        spark, data_dir, dates.weekday_name("claim_date").alias("nome_dia_semana")
    )


def claim_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Portuguese month name of each claim."""
    return _select_claim_date_columns(
        spark, data_dir, dates.month_name("claim_date").alias("nome_mes")
    )


def claims_per_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim rows for every day in the calendar dimension, to reveal gaps in the deliveries."""
    by_date = filter_dated_claims(CLAIMS.read(spark, data_dir)).groupBy(
        F.col("claim_date").alias("data")
    )
    return equi_join(
        build_calendar(spark),
        by_date.agg(F.count("*").alias("claim_rows")),
        ["data"],
        "left",
    ).fillna(0)


def policy_expiry_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each policy's end date and the expiry flag summed by the policy fact."""
    expired_flag = (
        dates.has_expired(F.col("end_date"), as_of).cast("int").alias("expired_flag")
    )
    return stage_policies(POLICIES.read(spark, data_dir)).select(
        "cod_apolice", "data_fim_vigencia", expired_flag
    )


def car_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw id and plate columns that feed the car dimension."""
    return CARS.read(spark, data_dir).select("id", "placa")


def policies_under_fact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each policy's ids, renaming the foreign keys to their warehouse column names."""
    return (
        POLICIES.read(spark, data_dir)
        .select("cod_apolice", CLIENT, CAR)
        .withColumnsRenamed(SOURCE_KEYS)
    )


def claims_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cleaned city name to each claim row."""
    return with_city(CLAIMS.read(spark, data_dir))


def policies_with_both_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy rows with non-null client and car keys, as required by the fact grain."""
    return POLICIES.read(spark, data_dir).filter(all_not_null(CLIENT, CAR))


def required_extract_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each extract that feeds a dimension. Fails, as a load would, if any is empty."""
    required = {
        spec.table: require_rows(spec.read(spark, data_dir), spec)
        for spec in (CARS, CLIENTS, CLAIMS)
    }
    row_count = F.count("*").alias("row_count")
    return union_with_label(
        "table_name", {table: df.agg(row_count) for table, df in required.items()}
    )


def claims_by_car_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim and matching car extract row. This is the first source of join fan-out."""
    claims = CLAIMS.read(spark, data_dir).select("linha", CAR)
    return with_car_rows(claims, CARS.read(spark, data_dir), HotKeys.of(claims, CAR))


def claims_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim and client who ever insured its car. This is the second source of join fan-out."""
    claims = CLAIMS.read(spark, data_dir).select("linha", CAR)
    return with_clients(claims, POLICIES.read(spark, data_dir), HotKeys.of(claims, CAR))


def _lookup_dimension_key(
    spark: SparkSession, data_dir: str, df: DataFrame, dimension: ValueDimension
) -> DataFrame:
    return dimension.add_key(df, Star.read(spark, data_dir)[dimension.name], "left")


def claim_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the city key for each claim. A missing city maps to the null member."""
    return _lookup_dimension_key(
        spark,
        data_dir,
        claims_with_city(spark, data_dir).select("linha", "cidade"),
        CITIES,
    )


def claim_brand_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the brand key for each claim and car row. An unknown car maps to the null member, if one exists."""
    return _lookup_dimension_key(
        spark, data_dir, claims_by_car_row(spark, data_dir).drop("modelo"), BRANDS
    )


def claim_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the model key for each claim and car row. An unknown car maps to the null member, if one exists."""
    return _lookup_dimension_key(
        spark, data_dir, claims_by_car_row(spark, data_dir).drop("marca"), MODELS
    )


def distinct_client_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client rows with exact duplicates removed."""
    return CLIENTS.read(spark, data_dir).select(*CLIENTS.columns).distinct()


def first_claim_of_each_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first claim row for each city, which determines the city's surrogate key."""
    return first_per_key(claims_with_city(spark, data_dir), ["cidade"], ["linha"])


def car_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the model key for each car row. The key is the position of the model's first occurrence."""
    models = CARS.read(spark, data_dir).select(
        "linha", text.clean("modelo").alias("modelo")
    )
    return _lookup_dimension_key(spark, data_dir, models, MODELS)


def counted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims fact before row ids are assigned."""
    return Star.read(spark, data_dir)[CLAIMS_FACT]


def counted_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy fact before row ids are assigned."""
    return Star.read(spark, data_dir)[POLICY_FACT]


def counted_policies_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy fact without row ids, sorted in the key order used to assign them."""
    return counted_policies(spark, data_dir).orderBy(*POLICY_GRAIN)


def numbered_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the client-car pairs from 1 to N in key order, using the operator that assigns fact row ids."""
    return number_rows(
        insured_links(POLICIES.read(spark, data_dir)), [CLIENT, CAR], "link_no"
    )


def clients_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the client dimension through the warehouse's CSV format."""
    dimension = Star.read(spark, data_dir)["dim_clientes"]
    folder = f"{create_scratch_folder(spark, 'csv')}/dim_clientes"
    write_csv_table(dimension, folder)
    return read_csv_table(spark, folder, dimension.schema)


def saved_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city dimension to a scratch warehouse and read it back as the fact stage would."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    return warehouse.publish({CITIES.name: Star.read(spark, data_dir)[CITIES.name]})[
        CITIES.name
    ]
