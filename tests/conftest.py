"""Shared Spark session and test data folders."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from timelines.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.showConsoleProgress": "false",
             "spark.timelines.stageNamespace": f"tests-{uuid.uuid4().hex[:10]}"}
    session = build_session("local[4]", shuffle_partitions=8, extra=extra)
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="timelines-tests-"))
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path
