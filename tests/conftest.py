"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from candlewick.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app="candlewick-tests", shuffle_partitions=8)
    shared_dir(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
