"""Shared Spark session and table folders for the tests.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the sf* table folders")
    return d.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="chainlens-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("chainlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.maxMetadataStringLength", "10000")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
