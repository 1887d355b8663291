from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from keelmark.sources.store import Store
from keelmark.sources.tables import Inputs
from tests.odd_market import odd_market, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a local session in an unusual time zone to catch results that depend on session settings."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_market"), odd_market())


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> Inputs:
    return Inputs(spark, odd_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
