from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_site import EDGE_CASE_SITE
from tests.support import write_site
from threadmill.runtime.session import build_session, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "threadmill tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes accidental conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the site tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_SITE)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["tables", "awkward"])
def site(request) -> str:
    """Parametrize a test over the typical dataset and the handwritten edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    """Lower the advisory partition size and disable auto-broadcast so small inputs take the large-data code paths."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
