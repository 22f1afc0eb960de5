"""Small document tables with odd rows."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Workers import the operators too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def table(spark):
    def make(rows, schema="doc_id bigint, text string"):
        return spark.createDataFrame(rows, schema)

    return make
