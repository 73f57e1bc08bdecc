from __future__ import annotations

import os
from pathlib import Path

import pytest

from rosterline.schemas import TABLE_SCHEMAS
from rosterline.session import (
    BATCH_BYTES,
    EDGES_PER_TASK,
    MIN_SKEWED_ROWS,
    build_session,
    configured,
)
from tests.made_up import EdgeCaseTables, append_rows

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SKEWED_ROWS: "4",
    EDGES_PER_TASK: "12",
    BATCH_BYTES: "1",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large, fractional-hour UTC offset to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        # Some tests repeatedly remove shuffle output, forcing stage retries.
        "spark.stage.maxConsecutiveAttempts": "100",
        # The suite runs thousands of tiny jobs, so share the codegen cache and reduce checkpoint overhead.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small inputs: no broadcast joins, salted keys, one batch per file."""
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseTables().all()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.items():
        append_rows(folder, table, rows[::2])
        append_rows(folder, table, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_rows(folder, table, [])
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Use the sample tables on the small-data code paths, then the edge-case tables on the large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
