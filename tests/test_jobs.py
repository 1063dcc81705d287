"""Tests for batch job outputs and idempotency."""

import csv
import json
import logging
import sys
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roadflow.functions.times import DAY
from roadflow.jobs.governance import ReaderGroup, create_governed_views
from roadflow.jobs.kpi_table import (
    BY_WINDOW_DAY,
    KpiRefresh,
    backfill_kpis,
    export_alerts,
    read_kpis,
    rebuild_kpis,
)
from roadflow.operators import kpis
from roadflow.plans import sql
from roadflow.schemas import CAMERA, KPI, READING, STREAM_RECORD
from roadflow.sources.tables import Table
from tests.compare import assert_rows
from tests.datasets import (
    NOON,
    make_df,
    make_kpi,
    make_kpi_df,
    make_payload,
    make_reading,
    make_timed_df,
)


def read_csv_files(folder) -> list[str]:
    return [path.read_text() for path in sorted(Path(folder).glob("*.csv"))]


def write_test_table(spark, work, rows, name="kpis") -> str:
    Table(spark, work.table(name), BY_WINDOW_DAY).replace(make_kpi_df(spark, rows))
    return work.table(name)


def test_rebuild_logs_and_raises_on_missing_raw_table(spark, work, caplog):
    table_name = write_test_table(spark, work, [make_kpi(NOON)])
    with caplog.at_level(logging.ERROR), pytest.raises(AnalysisException):
        rebuild_kpis(spark, work.table("absent"), table_name, work.folder("alerts"))
    assert "cannot read table" in caplog.text
    assert_rows(read_kpis(spark, table_name), [make_kpi(NOON)])


def test_alert_export_writes_standard_csv_and_overwrites_previous_output(spark, work):
    header = ",".join(KPI.names) + "\n"
    export_alerts(
        spark,
        write_test_table(
            spark, work, [make_kpi(NOON, 0.75, ' Old "Mill", é'), make_kpi(NOON)]
        ),
        work.folder("alerts"),
    )
    line = '" Old ""Mill"", é",40.0,10,0.75,CRITICAL,2025-03-17T12:00:00.000Z,2025-03-17T12:05:00.000Z\n'
    assert read_csv_files(work.folder("alerts")) == [header + line]
    export_alerts(
        spark, write_test_table(spark, work, [make_kpi(NOON)]), work.folder("alerts")
    )
    assert read_csv_files(work.folder("alerts")) == [header]


def test_backfill_is_idempotent(spark, work):
    historical_kpi = make_kpi(NOON - DAY, 0.9, flag="Y")
    table_name = write_test_table(
        spark, work, [historical_kpi, make_kpi(NOON, 0.1, None)]
    )
    readings_df = make_timed_df(
        spark, [make_reading(NOON, 0.8, None), make_reading(NOON + DAY)]
    )
    expected = [
        (*historical_kpi, "kept"),
        (*make_kpi(NOON, 0.8, None), "replaced"),
        (*make_kpi(NOON + DAY), "inserted"),
    ]
    assert_rows(backfill_kpis(readings_df, table_name), expected)
    assert_rows(
        backfill_kpis(readings_df, table_name).drop("origin"),
        [row[:-1] for row in expected],
    )


def test_refresh_handles_replays_out_of_order_days_and_interruption(
    spark, work, monkeypatch
):
    late_readings = [
        (1, make_reading(NOON, 0.6)),
        (2, make_reading(NOON, 0.4)),
        (2, make_reading(NOON + 2 * DAY)),
    ]
    records = [
        (record_id, "shard", "C0", NOON + days * DAY, make_payload(row))
        for record_id, (days, row) in enumerate(late_readings)
    ]
    records_df = make_df(spark, STREAM_RECORD, records)
    refresh = KpiRefresh(spark, work.table("kpis"), work.table("ledger"))
    refresh.start_from(
        make_timed_df(
            spark,
            [
                make_reading(NOON, 0.9),
                make_reading(NOON, 0.9),
                make_reading(NOON - DAY),
            ],
        )
    )
    unaffected_files = {
        path for path in refresh.kpis.read().inputFiles() if "2025-03-16" in path
    }

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", Mock(side_effect=InterruptedError))
        refresh.merge_day(records_df, date(2025, 3, 19))
    for day in (19, 18, 19):
        refresh.merge_day(records_df, date(2025, 3, day))
    assert_rows(
        refresh.kpis.read(),
        [
            make_kpi(NOON - DAY),
            make_kpi(NOON, 0.7, vehicles=40),
            make_kpi(NOON + 2 * DAY),
        ],
    )
    assert unaffected_files <= set(refresh.kpis.read().inputFiles())


def test_catch_up_resumes_from_last_day_and_merges_its_remaining_records(
    spark, work, monkeypatch
):
    records = [
        (n, "shard", "C0", NOON + days * DAY, make_payload(make_reading(NOON)))
        for n, days in enumerate((0, 1, 1, 2))
    ]
    refresh = KpiRefresh(spark, work.table("kpis"), work.table("ledger"))
    refresh.catch_up(make_df(spark, STREAM_RECORD, records[:2]))

    merge_day = Mock(wraps=refresh.merge_day)
    monkeypatch.setattr(refresh, "merge_day", merge_day)
    refresh.catch_up(make_df(spark, STREAM_RECORD, records))
    assert [call.kwargs["mark"] for call in merge_day.call_args_list] == [
        "2025-03-18",
        "2025-03-19",
    ]
    assert_rows(refresh.kpis.read(), [make_kpi(NOON, vehicles=40)])


@pytest.fixture
def raw_folder(tmp_path):
    # Synthetic lines, two of which are intentionally malformed.
    (tmp_path / "2025/03/17").mkdir(parents=True)
    invalid_timestamp_line = (
        b'{"timestamp": "soon", "lanes": [1], "health": {"up": true}}\n'
    )
    lines = [
        make_payload(make_reading(NOON)),
        b"\n",
        b'{"zone": "cut\n',
        invalid_timestamp_line,
    ]
    (tmp_path / "2025/03/17/feed.json").write_bytes(b"".join(lines))
    return str(tmp_path)


def test_governed_views_show_only_granted_zones_and_columns(spark, work):
    sources = {
        "kpis": write_test_table(
            spark,
            work,
            [make_kpi(NOON, zone=zone) for zone in ("Ring", "Quay", "ring", None)],
        )
    }
    grants = Table(spark, work.table("grants"))

    def grant_zones(*zones):
        rows = [("north", zone) for zone in zones] + [("south", "Quay")]
        grants.replace(spark.createDataFrame(rows, "reader_group string, zone string"))

    grant_zones("Ring", "Ring", None)
    groups = [
        ReaderGroup("north", {"kpis": ["zone", "critical_flag"]}),
        ReaderGroup("control", {"kpis": ["zone"]}, all_zones=True),
    ]
    views = create_governed_views(spark, work.database, sources, grants.name, groups)
    assert_rows(
        spark.table(views["north", "kpis"]), [("Ring", "NORMAL"), (None, "NORMAL")]
    )
    assert spark.table(views["control", "kpis"]).count() == 4

    grant_zones("Quay")
    assert_rows(spark.table(views["north", "kpis"]), [("Quay", "NORMAL")])
    create_governed_views(
        spark, work.database, sources, grants.name, [ReaderGroup("north")]
    )
    assert not spark.catalog.tableExists(views["north", "kpis"])
    with pytest.raises(ValueError, match="group name"):
        create_governed_views(
            spark, work.database, sources, grants.name, [ReaderGroup("x; DROP VIEW y")]
        )


def test_embedded_database_rejects_reserved_sentinel_value(spark, work):
    kpi_df = make_kpi_df(spark, [make_kpi(NOON)]).withColumn(
        "avg_speed", F.lit(sys.float_info.max)
    )
    database, target = work.serving()
    with pytest.raises(Exception, match="stands for NaN or infinity"):
        database.replace(kpi_df, target)
