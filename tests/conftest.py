"""Shared fixtures for the Spark session and the shop test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderlake.session import build_session
from tests import awkward_shop as awkward
from tests.building import LARGE_DATA_SETTINGS, settings, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once to mimic task retries on a cluster.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_shop(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_shop(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_shop(samples) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
