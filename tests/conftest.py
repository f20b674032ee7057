"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hornwork.session import get_session
from hornwork.settings import HOT_KEY_ROWS_KEY, MAX_BROADCAST_BYTES_KEY

pytest.register_assert_rewrite("tests.comparison")

# Test inputs are tiny, so a small, frequently reused young generation is fastest.
_JVM_OPTIONS = "-Xms4g -Xmn500m -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path of the smallest shared dataset that has hubs and pruned rules."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Force large-scale query plans by disabling broadcasts and lowering the hot key threshold."""
    settings = {
        MAX_BROADCAST_BYTES_KEY: "0",
        HOT_KEY_ROWS_KEY: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
