"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from outskirts.plans import limits
from outskirts.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite(
    "tests.comparing", "tests.brute_force", "tests.query_checks"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with task retries and a non-UTC zone to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with low thresholds that force large-table query plans on small inputs."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_ROWS_KEY, 12)
    session.conf.set(limits.TASK_ROWS_KEY, 100)
    session.conf.set(limits.TILE_ROWS_KEY, 100)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the generated dataset's path at the smallest scale factor with dense regions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables: missing values, duplicates, ties and degenerate clusters."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def no_baseline_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables with no baseline points to fit on."""
    rows = odd_tables.make_edge_case_rows() | {"points": [], "group_points": []}
    return odd_tables.write(tmp_path_factory.mktemp("no_baseline"), rows)


@pytest.fixture(scope="session")
def no_centers_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables with no initial centres."""
    rows = odd_tables.make_edge_case_rows() | {"start_centers": []}
    return odd_tables.write(tmp_path_factory.mktemp("no_centers"), rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
