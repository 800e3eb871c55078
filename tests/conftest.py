"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pitchframe.session import build_session
from tests import odd_world
from tests.building import table_builder


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, the default manager spawns a process for every checkpoint rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        # A large, fractional-hour UTC offset exposes code that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-world")
    odd_world.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("learnable-world")
    odd_world.write(data_dir, learnable=11_000)
    return str(data_dir)


@pytest.fixture(scope="session")
def table(spark):
    return table_builder(spark)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "not there" / "yet, either")
