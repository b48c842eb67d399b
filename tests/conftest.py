"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from corate import build_session
from corate.operators import skew
from tests.odd_rows import write_warehouse
from tests.support import connect_duckdb, make_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Catch time-zone-dependent results and implicit cross joins.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory that contains the sample warehouses at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def warehouse(data_root, tmp_path_factory):
    """Return the smallest sample warehouse, with edge-case rows added to every table."""
    return write_warehouse(data_root / "sf0.001", tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def duck(warehouse):
    return connect_duckdb(warehouse)


@pytest.fixture(scope="session")
def larger_warehouse(data_root):
    """Return a sample warehouse large enough to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_duck(larger_warehouse):
    return connect_duckdb(larger_warehouse)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from a schema and a list of tuples."""
    return lambda schema, rows: make_table(spark, schema, rows)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the hot-key threshold to five rows so that small tables exercise skew handling."""
    monkeypatch.setattr(skew, "TILE_ROWS", 4)
