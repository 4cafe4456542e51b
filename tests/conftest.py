"""Shared fixtures: one local Spark session, data folders and a DuckDB checker."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerloom.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerloom-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": f"{work}/checkpoints",
                                  "spark.sql.warehouse.dir": f"{work}/warehouse",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
