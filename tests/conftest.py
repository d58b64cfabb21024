"""Shared fixtures: one local Spark session and the staged test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from trailmark.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", app_name="trailmark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: Path) -> str:
    return str(data_root / "odd")
