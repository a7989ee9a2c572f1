"""Fixtures shared by all tests."""

import os

import pytest

from fleetgauge.primitives import crowding
from fleetgauge.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import StreamFixture, TableFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use an unusual time zone and tiny Arrow batches; results must not depend on either.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory that contains one dataset per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_rows):
    """Write the edge-case tables in ``awkward_rows`` and return their data directory."""
    table_fixture = TableFixture(spark, tmp_path_factory.mktemp("awkward"))
    for name, rows in awkward_rows.items():
        table_fixture.fill(name, rows)
    return table_fixture.folder


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the row threshold so that even small groups are treated as skewed."""
    monkeypatch.setattr(crowding, "MAX_PIECE_ROWS", 20)


@pytest.fixture
def tables(spark, tmp_path):
    return TableFixture(spark, tmp_path / "tables")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates a ``StreamFixture`` with the given table's schema."""
    return lambda table: StreamFixture(spark, tmp_path / table, table)
