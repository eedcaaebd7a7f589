"""Shared fixtures: one local session and the table folders.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "tidemark-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    if not s.sparkContext.getConf().get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()
