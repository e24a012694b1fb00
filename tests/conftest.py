"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables
from wearline.operators.skew import BLOCK_ROWS_SETTING
from wearline.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tables are tiny, so optimising the generated code costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> str:
    """Return the root directory of the tables generated at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, infinities and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def typical(data: str) -> str:
    """Return a directory of tables with a typical amount of dirty data."""
    return f"{data}/sf0.01"


@pytest.fixture(params=["whole groups", "cut groups"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with groups intact, and with all but tiny ones split into 2-row blocks."""
    block_rows = 2 if request.param == "cut groups" else 1_000_000
    with settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        yield
