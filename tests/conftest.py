"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cadence.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cadence-tests-")
    session = build_session(
        "local[8]",
        app_name="cadence-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return f"{data_root()}/odd"
