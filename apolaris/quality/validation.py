"""Pre-load data quality checks and CPF (Brazilian taxpayer number) validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apolaris.functions.cpf import cpf_digits, is_placeholder, passes_check
from apolaris.functions.dates import is_malformed_date
from apolaris.operators.evaluation import materialise, with_columns_once
from apolaris.operators.joins import salted_join
from apolaris.operators.rows import union_all
from apolaris.sources.extracts import CLIENTS, Extracts


def _rule_result(
    rule_name: str, failure_count: Column, example: Column | None = None
) -> Column:
    return F.struct(
        F.lit(rule_name).alias("rule_name"),
        F.count("*").alias("rows_checked"),
        failure_count.alias("failures"),
        (failure_count == 0).alias("passed"),
        (F.lit(None).cast("string") if example is None else example).alias("example"),
    )


def _not_empty_rule(rule_name: str) -> Column:
    return _rule_result(rule_name, (F.count("*") == 0).cast("bigint"))


def _valid_date_rule(rule_name: str, column: str) -> Column:
    malformed = F.when(is_malformed_date(column), F.col(column))
    return _rule_result(rule_name, F.count(malformed), F.min(malformed))


def check_extracts(extracts: Extracts) -> DataFrame:
    """Evaluate the rules a strict load enforces, in one pass per extract, and return one row per rule."""

    def evaluate_rules(df: DataFrame, *rules: Column) -> DataFrame:
        return df.agg(F.array(*rules).alias("rules")).select(F.inline("rules"))

    return union_all(
        [
            evaluate_rules(extracts.cars, _not_empty_rule("cars_not_empty")),
            evaluate_rules(extracts.clients, _not_empty_rule("clients_not_empty")),
            evaluate_rules(
                extracts.claims,
                _not_empty_rule("claims_not_empty"),
                _rule_result(
                    "claim_date_present", F.count_if(F.col("data_sinistro").isNull())
                ),
                _valid_date_rule("claim_date_valid", "data_sinistro"),
            ),
            evaluate_rules(
                extracts.policies,
                _valid_date_rule("policy_start_valid", "data_inicio_vigencia"),
                _valid_date_rule("policy_end_valid", "data_fim_vigencia"),
            ),
        ]
    )


def with_cpf_status(df: DataFrame) -> DataFrame:
    """Add ``cpf_digits`` and a ``status``: missing, malformed, placeholder, bad_check or valid."""
    digits = F.col("cpf_digits")
    status = (
        F.when(F.col("cpf").isNull(), "missing")
        .when(digits.isNull(), "malformed")
        .when(is_placeholder(digits), "placeholder")
        .when(passes_check(digits), "valid")
        .otherwise("bad_check")
    )
    return with_columns_once(df, cpf_digits=cpf_digits("cpf")).withColumn(
        "status", status
    )


def check_cpfs(clients: DataFrame) -> DataFrame:
    """Return each client's CPFs with their status and, if valid, the number of client ids that share them."""
    cpf_statuses = materialise(
        with_cpf_status(clients.select("cod_cliente", "cpf").distinct())
    )
    valid_cpfs = cpf_statuses.filter(F.col("status") == "valid")
    client_counts = valid_cpfs.groupBy("cpf_digits").agg(
        F.count_distinct("cod_cliente").alias("clients_sharing")
    )
    return salted_join(cpf_statuses, client_counts, ["cpf_digits"], "left")


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extracts in ``data_dir`` against the strict load rules. Violations are reported, never raised."""
    return check_extracts(Extracts.read(spark, data_dir))


def cpf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and validate the CPFs of the clients in ``data_dir``."""
    return check_cpfs(CLIENTS.read(spark, data_dir))
