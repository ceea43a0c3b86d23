import os
from pathlib import Path

import pytest

from lakelearn.session import build_session
from tests.awkward import write_edge_case_tables
from tests.runs import Runs
from tests.support import ALL_TABLES, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Fail the test on an accidental cross join.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with DST, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def runs(spark, tmp_path_factory, request) -> Runs:
    """Cache job runs with default settings. Tests that override a limit or setting call the job directly."""
    num_dependent_tests = sum(
        "runs" in test.fixturenames for test in request.session.items
    )
    return Runs(spark, tmp_path_factory.mktemp("runs"), ahead=num_dependent_tests > 50)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
