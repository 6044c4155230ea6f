"""Shared fixtures. `TEST_DATA_DIR` points to the directory containing the sample snapshots."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farehouse import Lakehouse, build_session
from farehouse.operators.bloom import FILTER_WORDS_SETTING
from farehouse.operators.groups import TASK_ROWS_SETTING
from farehouse.operators.joins import BROADCAST_LIMIT_SETTING
from tests import odd_tables
from tests.building import write_snapshot

# Tests run many tiny plans, for which the JVM's optimizing compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(odd_tables.generate_tables(), ()),
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), f"lake_{tmp_path.name.lower()}")


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["fits", "too large"])
def either_size(request, setting) -> None:
    """Run a test with default limits, then as if the data exceeded broadcast and task limits."""
    if request.param == "too large":
        setting(BROADCAST_LIMIT_SETTING, -1)
        setting(FILTER_WORDS_SETTING, 1)
        setting(TASK_ROWS_SETTING, 3)
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
