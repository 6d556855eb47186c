"""The six dimension tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apolaris.errors import EmptyExtractError, SavedTableError
from apolaris.functions.dates import date_key, day_literal, month_name, weekday_name
from apolaris.functions.text import clean, normalise_name
from apolaris.operators.evaluation import has_rows, materialise
from apolaris.operators.joins import lookup_join, weighted_lookup_join
from apolaris.periods import AS_OF_DAY, CALENDAR_END, CALENDAR_START
from apolaris.sources.extracts import CARS, CLAIMS, CLIENTS, Extract, Extracts

DIMENSIONS = (
    "dim_carros",
    "dim_carros_marcas",
    "dim_carros_modelos",
    "dim_clientes",
    "dim_cidades",
    "dim_calendario",
)


@dataclass(frozen=True)
class ValueDimension:
    """A dimension whose members are the distinct cleaned values of one source column.

    Null and the empty string are separate members. A member's surrogate key is the row number of its first
    occurrence, so keys have gaps.
    """

    name: str
    extract: Extract
    source_column: str
    member: str
    id_column: str
    fact_key: str

    def spellings(self, source: DataFrame) -> DataFrame:
        """Return each distinct raw value with its first row number, row count (``uses``) and cleaned member.

        Cleaning the distinct values is much cheaper than cleaning every row.
        """
        raw_values = source.groupBy(self.source_column).agg(
            F.min("linha").alias("linha"), F.count("*").alias("uses")
        )
        return raw_values.withColumn(self.member, clean(self.source_column))

    def build(self, source: DataFrame, load_date: date) -> DataFrame:
        """Build the dimension table from ``source``."""
        return (
            self.spellings(source)
            .groupBy(self.member)
            .agg(F.min("linha").alias(self.id_column))
            .select(
                self.member,
                day_literal(load_date).alias("data_criacao"),
                self.id_column,
            )
        )

    def keys(self, dimension: DataFrame) -> DataFrame:
        """Return each member with its surrogate key, aliased to the fact table's foreign key name."""
        return dimension.select(self.member, F.col(self.id_column).alias(self.fact_key))

    def add_key(
        self, rows: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Look up the surrogate key for each row's cleaned member value."""
        return lookup_join(rows, self.keys(dimension), [self.member], how)

    def add_key_by_spelling(
        self,
        rows: DataFrame,
        source: DataFrame,
        dimension: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Look up surrogate keys by raw value for rows derived from ``source``, which avoids cleaning every row.

        Without a ``dimension``, the keys are those ``build`` would assign, and one scan of the source yields both
        the raw values and their keys.
        """
        if dimension is None:
            first_row_number = F.min("linha").over(Window.partitionBy(self.member))
            keys = self.spellings(source).withColumn(self.fact_key, first_row_number)
        else:
            keys = self.add_key(materialise(self.spellings(source)), dimension)
        lookup = keys.select(self.source_column, self.fact_key, "uses")
        return weighted_lookup_join(rows, lookup, [self.source_column], "uses", how)

    def add_member(self, rows: DataFrame, dimension: DataFrame) -> DataFrame:
        """Look up the member value for each row's foreign key, or null if there is no match."""
        return lookup_join(rows, self.keys(dimension), [self.fact_key], "left")

    def require_unique(self, dimension: DataFrame) -> None:
        """Raise ``SavedTableError`` on a duplicate member, since joining to it would double-count claims."""
        duplicate = (
            dimension.groupBy(self.member).count().filter(F.col("count") > 1).first()
        )
        if duplicate is not None:
            raise SavedTableError(
                self.name, f"holds the member {duplicate[self.member]!r} more than once"
            )


CITIES = ValueDimension(
    "dim_cidades", CLAIMS, "local_sinistro", "cidade", "id_cidade", "sk_cidade"
)
BRANDS = ValueDimension(
    "dim_carros_marcas", CARS, "marca", "marca", "id_carro_marca", "sk_carro_marca"
)
MODELS = ValueDimension(
    "dim_carros_modelos", CARS, "modelo", "modelo", "id_carro_modelo", "sk_carro_modelo"
)
VALUE_DIMENSIONS = (CITIES, BRANDS, MODELS)


def build_car_dimension(cars: DataFrame, load_date: date) -> DataFrame:
    """Return one row per source id and cleaned licence plate. A car that changed plates has several rows."""
    members = cars.select(
        F.col("id").alias("id_carro"), clean("placa").alias("placa")
    ).distinct()
    return members.withColumn("data_criacao", day_literal(load_date))


def build_client_dimension(clients: DataFrame, load_date: date) -> DataFrame:
    """Return one row per source id, normalised name and CPF. The CPF stays a string to preserve leading zeros."""
    normalised = clients.withColumn("nome", normalise_name("nome"))
    members = normalised.select(
        F.col("cod_cliente").alias("id_cliente"), "nome", "cpf"
    ).distinct()
    return members.withColumn("data_criacao", day_literal(load_date))


def build_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per day in the inclusive range, with date parts, Portuguese labels and a yyyymmdd key."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(day_literal(start_date), F.col("id").cast("int")).alias("data")
    ).select(
        "data",
        F.year("data").alias("ano"),
        F.month("data").alias("mes"),
        F.dayofmonth("data").alias("dia"),
        weekday_name("data").alias("nome_dia_semana"),
        month_name("data").alias("nome_mes"),
        date_key("data").alias("id_calendario"),
    )


def build_dimension(
    spark: SparkSession, name: str, extracts: Extracts, load_date: date
) -> DataFrame:
    """Build the named dimension, reading only the extract it needs."""
    if name == "dim_calendario":
        return build_calendar(spark)
    if name == "dim_carros":
        return build_car_dimension(extracts.cars, load_date)
    if name == "dim_clientes":
        return build_client_dimension(extracts.clients, load_date)
    dimension = {dim.name: dim for dim in VALUE_DIMENSIONS}[name]
    return dimension.build(extracts.open(dimension.extract), load_date)


def require_rows(
    rows: DataFrame, extract: Extract, needed_for: str = "its dimensions"
) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``EmptyExtractError`` if it is empty.

    An empty extract indicates a failed delivery, which must not overwrite the warehouse with empty tables.
    """
    if not has_rows(rows):
        raise EmptyExtractError(extract.table, f"no rows to build {needed_for} from")
    return rows


def _read_and_build(
    spark: SparkSession, data_dir: str, name: str, extract: Extract, load_date: date
) -> DataFrame:
    rows = require_rows(extract.read(spark, data_dir), extract, name)
    return build_dimension(spark, name, Extracts.of({extract: rows}), load_date)


def dim_carros(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Build the car dimension: source ids with cleaned licence plates."""
    return _read_and_build(spark, data_dir, "dim_carros", CARS, load_date)


def dim_carros_marcas(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Build the brand dimension."""
    return _read_and_build(spark, data_dir, BRANDS.name, CARS, load_date)


def dim_carros_modelos(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Build the model dimension. A model name shared by several brands is a single member."""
    return _read_and_build(spark, data_dir, MODELS.name, CARS, load_date)


def dim_clientes(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Build the client dimension: source ids with normalised uppercase names and the unmodified CPF."""
    return _read_and_build(spark, data_dir, "dim_clientes", CLIENTS, load_date)


def dim_cidades(
    spark: SparkSession, data_dir: str, load_date: date = AS_OF_DAY
) -> DataFrame:
    """Build the city dimension from all claim rows, regardless of date or car."""
    return _read_and_build(spark, data_dir, CITIES.name, CLAIMS, load_date)
