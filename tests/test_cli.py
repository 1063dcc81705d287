"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import shutil
from pathlib import Path

import pytest

from roadflow.cli import main
from roadflow.operators.kpis import critical_alerts
from roadflow.plans import sql
from roadflow.sources.dataset import Dataset
from roadflow.sources.tables import Table
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark):
    def run_command(command: str, **options) -> None:
        main(
            [
                command,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ],
            spark,
        )

    return run_command


@pytest.fixture
def source(small, tmp_path) -> Path:
    (tmp_path / "records").mkdir()
    shutil.copy(f"{small}/stream_records.parquet", tmp_path / "records")
    return tmp_path / "records"


def test_live_monitor_jams_and_forecasts_populate_output_tables(
    spark, work, run, source, small
):
    dataset = Dataset(spark, small)
    common_options = {"source": source, "database": work.database}
    run(
        "live-monitor",
        camera_table=dataset.register("cameras", work),
        checkpoint=work.folder("monitor"),
        **common_options,
    )
    for name in ("feed_metrics", "camera_state", "silent_cameras"):
        assert_matches_sql(
            Table(spark, work.table(name)).read(),
            small,
            sql.load_statement(f"stream_{name}"),
        )

    run("live-jams", checkpoint=work.folder("jams"), **common_options)
    run(
        "train",
        raw_table=dataset.register("readings", work),
        test_from="2025-03-13",
        model_folder=work.folder("model"),
    )
    path_options = {
        "model_folder": work.folder("model"),
        "checkpoint": work.folder("scoring"),
    }
    run(
        "live-forecasts",
        source=source,
        forecast_table=work.table("forecasts"),
        **path_options,
    )
    for name in (
        "sliding_congestion",
        "congestion_sessions",
        "critical_readings",
        "forecasts",
    ):
        assert not spark.table(work.table(name)).isEmpty()


def test_replayed_readings_are_sent_or_reported_as_unkeyed(spark, work, run, small):
    raw_table = Dataset(spark, small).register("readings", work)
    run(
        "replay",
        raw_table=raw_table,
        target=work.folder("sent"),
        unkeyed_table=work.table("unkeyed"),
    )
    sent_df = spark.read.parquet(work.folder("sent"))
    unkeyed_df = spark.table(work.table("unkeyed"))
    assert sent_df.columns == ["partition_key", "payload"]
    assert sent_df.count() + unkeyed_df.count() == spark.table(raw_table).count()


def test_query_command_writes_csv(run, small, tmp_path):
    run("query", name="report_critical_zones", data_folder=small, output=tmp_path)
    assert (
        next(tmp_path.glob("*.csv"))
        .read_text()
        .startswith('"zone","critical_events"\n')
    )


def test_publish_requires_jdbc_url(run, capsys):
    with pytest.raises(SystemExit):
        run("publish", kpi_table="kpis", target_table="kpis")
    assert "--jdbc-url" in capsys.readouterr().err
