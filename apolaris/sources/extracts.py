"""Schemas and Parquet readers for the four source extracts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.errors import MissingColumnsError
from apolaris.functions.dates import time_literal
from apolaris.sources.filesystem import find_missing_columns

CAR = "carro_cod_carro"
CLIENT = "cliente_cod_cliente"


class Field(NamedTuple):
    """A source field's CSV header name, column name and data type."""

    header: str
    column: str
    type: str = "string"


@dataclass(frozen=True)
class Extract:
    """Schema definition of an extract. The first field is the source system's ID.

    Stored rows also have the ingestion timestamp ``recebido_em`` and, if ``positioned``, the row number ``linha``,
    which is unique within the extract. All other columns are nullable, and IDs may be duplicated.
    """

    table: str
    kind: str
    fields: tuple[Field, ...]
    positioned: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].column

    @property
    def field_schema(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def schema(self) -> str:
        return f"{'linha bigint, ' if self.positioned else ''}{self.field_schema}, recebido_em timestamp_ntz"

    def location(self, data_dir: str) -> str:
        """Return the path of the extract's Parquet file or folder in ``data_dir``."""
        return f"{data_dir}/{self.table}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the extract with its declared schema. Every file must contain all columns, matched by name."""
        df = spark.read.schema(self.schema).parquet(self.location(data_dir))
        if missing_columns := find_missing_columns(spark, df.inputFiles(), df.columns):
            raise MissingColumnsError(
                [f"{self.table}.{column}" for column in missing_columns]
            )
        return df


CARS = Extract(
    "cargas_carro",
    "CargasCarro",
    (
        Field("ID", "id", "bigint"),
        Field("Marca", "marca"),
        Field("Modelo", "modelo"),
        Field("Chassi", "chassi"),
        Field("Placa", "placa"),
        Field("Cor", "cor"),
    ),
    positioned=True,
)
CLIENTS = Extract(
    "cargas_cliente",
    "CargasCliente",
    (
        Field("CodCliente", "cod_cliente", "bigint"),
        Field("Nome", "nome"),
        Field("CPF", "cpf"),
    ),
)
POLICIES = Extract(
    "cargas_apolice",
    "CargasApolice",
    (
        Field("CodApolice", "cod_apolice", "bigint"),
        Field("DataInicioVigencia", "data_inicio_vigencia"),
        Field("DataFimVigencia", "data_fim_vigencia"),
        Field("Cliente_CodCliente", CLIENT, "bigint"),
        Field("Carro_CodCarro", CAR, "bigint"),
    ),
)
CLAIMS = Extract(
    "cargas_sinistro",
    "CargasSinistro",
    (
        Field("CodSinistro", "cod_sinistro", "bigint"),
        Field("DataSinistro", "data_sinistro"),
        Field("Local Sinistro", "local_sinistro"),
        Field("Carro_CodCarro", CAR, "bigint"),
    ),
    positioned=True,
)
EXTRACTS = (CARS, CLIENTS, POLICIES, CLAIMS)


class Extracts:
    """The four extracts as lazily loaded DataFrames, so a job only requires the ones it reads."""

    def __init__(self, load_extract: Callable[[Extract], DataFrame]):
        self.open = cache(load_extract)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Extracts:
        """Create extracts backed by the Parquet tables in ``data_dir``."""
        return cls(lambda extract: extract.read(spark, data_dir))

    @classmethod
    def of(cls, extract_dfs: Mapping[Extract, DataFrame]) -> Extracts:
        """Create extracts from existing DataFrames."""
        return cls(extract_dfs.__getitem__)

    def require(self, *extracts: Extract) -> Extracts:
        """Load the given extracts eagerly, reporting all their missing columns in a single error."""
        missing_columns = []
        for extract in extracts:
            try:
                self.open(extract)
            except MissingColumnsError as error:
                missing_columns += error.columns
        if missing_columns:
            raise MissingColumnsError(missing_columns)
        return self

    def split_at(self, cutoff: datetime) -> tuple[Extracts, Extracts]:
        """Split the extracts into rows received before ``cutoff`` and rows received at or after it."""
        is_before_cutoff = F.col("recebido_em") < time_literal(cutoff)
        return (
            Extracts(lambda extract: self.open(extract).filter(is_before_cutoff)),
            Extracts(lambda extract: self.open(extract).filter(~is_before_cutoff)),
        )

    @property
    def cars(self) -> DataFrame:
        return self.open(CARS)

    @property
    def clients(self) -> DataFrame:
        return self.open(CLIENTS)

    @property
    def policies(self) -> DataFrame:
        return self.open(POLICIES)

    @property
    def claims(self) -> DataFrame:
        return self.open(CLAIMS)
