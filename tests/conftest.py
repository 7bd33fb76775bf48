"""Shared Spark session for the tests; table folders come from TEST_DATA_DIR."""

from __future__ import annotations

import pytest

from holdscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(ckpt),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
