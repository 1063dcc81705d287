from __future__ import annotations

import os
from pathlib import Path

import pytest

from roadflow.session import open_session
from roadflow.sources.dataset import Workspace
from tests.datasets import write_edge_case_dataset, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
        # Tests run many short queries, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    session = open_session("roadflow-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
