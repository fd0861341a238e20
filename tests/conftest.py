"""Shared pytest fixtures for the Spark session and input folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from callmart.session import build_session
from callmart.sources.store import Store
from tests import awkward
from tests.support import (
    LARGE_TABLE_CONF,
    DST_TIMEZONE_CONF,
    session_settings,
    write_input,
)


def get_data_folder(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample dataset: about 50,000 call rows for 1,200 customers."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Return the path to a dataset ten times the sample size, large enough for model evaluation."""
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_input(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def any_folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def daylight_saving_zone(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, DST_TIMEZONE_CONF):
        yield
