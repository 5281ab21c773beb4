from __future__ import annotations

import os
from pathlib import Path

import pytest

from hourbook.session import build_session
from hourbook.sources.inputs import Inputs
from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test in one with its own DST transitions.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that small groups span partitions as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_inputs(spark, tmp_path):
    """Return a factory that writes the given rows as input tables. Unspecified tables are empty."""
    return lambda **tables: Inputs(spark, write_tables(tmp_path / "inputs", **tables))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
