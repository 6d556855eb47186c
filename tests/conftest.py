"""Spark session and data fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from apolaris.operators.skew import ROWS_PER_KEY_SETTING
from apolaris.session import build_session
from tests.awkward import generate_edge_case_extracts
from tests.support import write_extracts

# The tests run many tiny jobs, so fast compilation and small buffers matter more than peak throughput.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms2g -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a session that treats small inputs as large tables: no automatic broadcasts, and hot keys are salted.

    It also uses a different time zone and ANSI mode, since results must not depend on either.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_KEY_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_extracts(seed=0)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))
