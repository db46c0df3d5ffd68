"""Shared Spark session for the tests; tables come from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tellerframe.session import build_session

    scratch = tempfile.mkdtemp(prefix="tellerframe-tests-")
    session = build_session(
        master="local[*]", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": f"{scratch}/checkpoint"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tellerframe-scratch-")
