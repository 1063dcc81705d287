"""Publishing to and synchronising the serving table, in an embedded database."""

import math

import pytest

from roadflow.functions.times import KPI_WINDOW
from roadflow.sources.dataset import SERVING_CONFIG_PREFIX
from roadflow.sources.tables import Table
from tests.datasets import NOON, make_kpi, make_kpi_df
from tests.feeds import records

EXISTING_KPIS = [make_kpi(NOON - KPI_WINDOW), make_kpi(NOON, 0.1)]
NEW_KPIS = [
    make_kpi(NOON, math.nan, None, speed=-math.inf),
    make_kpi(NOON, 0.9, ""),
    make_kpi(NOON, None, "Ring ", vehicles=None),
]


@pytest.fixture
def served(spark, work):
    """Return the KPI table name, the serving database and the name of a stale serving table."""
    database, target = work.serving()
    database.replace(make_kpi_df(spark, EXISTING_KPIS), target)
    Table(spark, work.table("kpis")).replace(make_kpi_df(spark, NEW_KPIS))
    return work.table("kpis"), database, target


def test_database_uses_session_config_and_hides_password_in_repr(spark, work):
    # Dummy URL and password; no connection is opened.
    jdbc_config = {"url": "jdbc:postgresql://db.invalid/traffic", "password": "made-up"}
    for key, value in jdbc_config.items():
        spark.conf.set(SERVING_CONFIG_PREFIX + key, value)
    try:
        database, _ = work.serving()
    finally:
        for key in jdbc_config:
            spark.conf.unset(SERVING_CONFIG_PREFIX + key)
    assert (database.url, database.properties) == (
        jdbc_config["url"],
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


@pytest.fixture
def shared_by_uri(tmp_path_factory, monkeypatch):
    """Return a temporary shared directory that workspaces receive as a ``file:///...`` URI."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(
        "roadflow.sources.dataset.shared_folder", lambda spark: f"file://{shared_dir}"
    )
    return shared_dir
