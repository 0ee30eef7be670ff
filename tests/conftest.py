"""Shared fixtures: one local Spark session and the table folders under test.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and the
``odd`` set with nulls, repeated rows and repeated keys) comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pytest

from moodlens.session import local_session

# Spark hands timestamps to Python in the process's local time zone; the
# comparisons with DuckDB are made in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8, app_name="moodlens-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodlens-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_dir() / "odd")
