"""Shared fixtures: one local Spark session and the folder of test tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import os

import pytest

from parcelrisk.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="parcelrisk-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
