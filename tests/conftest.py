"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from weatherline.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "weatherline-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set in the data folder")
    return path
