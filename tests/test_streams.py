"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from roadflow.functions.times import DAY, HOUR, MINUTE
from roadflow.jobs.kpi_table import read_kpis
from roadflow.operators.feed import readings_from_records
from roadflow.operators.readings import with_valid_event_time
from roadflow.plans import sql
from roadflow.schemas import READING
from roadflow.sources.dataset import TABLES, Dataset, Workspace
from roadflow.sources.tables import Table, by_day, by_hour
from roadflow.streaming import backlog, jams
from roadflow.streaming.runner import StreamOptions, await_queries
from tests.compare import assert_rows
from tests.datasets import NOON, make_kpi, make_reading
from tests.feeds import Feed, records


@dataclass(frozen=True)
class StreamingJobSpec:
    """A streaming job, its input table, and whether it requires input in arrival order."""

    start: Callable
    table: str = "stream_records"
    in_order: bool = True


def split_into_micro_batches(data_dir: str, table_name: str, in_order: bool = True):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    if in_order:
        rows = rows.sort_by([("arrival_time", "ascending"), ("record_id", "ascending")])
    else:
        rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    batch_size = len(rows) // 3 + 1
    return [
        rows.slice(0, batch_size),
        rows.slice(batch_size, batch_size),
        rows.slice(0, 0),
        rows.slice(2 * batch_size),
    ]


def run_with_restart(spark, data_dir: str, job: StreamingJobSpec) -> DataFrame:
    work = Workspace(spark)
    feed = Feed(work, TABLES[job.table])
    batches = split_into_micro_batches(data_dir, job.table, job.in_order)
    for run_batches in (batches[:2], batches[2:]):
        for batch in run_batches:
            feed.add(batch)
        await_queries(
            *job.start(
                feed.stream(),
                Dataset(spark, data_dir),
                work.table("output"),
                feed.options,
            )
        )
        feed.forget_last_commit()
    return Table(spark, work.table("output")).read()


@pytest.mark.parametrize("partitioning", [by_day, by_hour])
def test_late_reading_merges_two_sessions_across_midnight(spark, work, partitioning):
    feed = Feed(work, READING)
    midnight = NOON + 12 * HOUR
    feed.add(
        [
            make_reading(midnight - 15 * MINUTE, 0.9),
            make_reading(midnight + 15 * MINUTE, 0.95),
        ]
    )
    feed.add([make_reading(midnight, 0.86)])
    options = StreamOptions(work.folder("checkpoint"), partitioning=partitioning)
    await_queries(
        jams.maintain_congestion_sessions(
            with_valid_event_time(feed.stream()), work.table("sessions"), options
        )
    )
    sessions_df = Table(spark, work.table("sessions")).read()
    assert_rows(
        sessions_df, [("C0", midnight - 15 * MINUTE, midnight + 15 * MINUTE, 3, 0.95)]
    )


def test_multi_day_batch_extends_existing_sessions(spark, work):
    feed = Feed(work, READING)
    for minutes in (0, 15):
        feed.add(
            [
                make_reading(NOON + day * DAY + minutes * MINUTE, 0.9)
                for day in range(52)
            ]
        )
    await_queries(
        jams.maintain_congestion_sessions(
            with_valid_event_time(feed.stream()), work.table("sessions"), feed.options
        )
    )
    assert_rows(spark.table(work.table("sessions")).select("readings"), [(2,)] * 52)


def test_jam_is_confirmed_by_reading_in_later_batch(spark, work):
    feed = Feed(work)
    confirmed_at = NOON + 100 * MINUTE
    feed.add(records((NOON, make_reading(NOON, 0.9))))
    feed.add(records((confirmed_at, make_reading(confirmed_at, 0.9, camera="C1"))))
    await_queries(
        jams.maintain_confirmed_jams(
            readings_from_records(feed.stream()),
            work.table("critical"),
            feed.options,
            3 * HOUR,
        )
    )
    assert_rows(
        spark.table(work.table("critical")).select("camera_id", "confirmed_at"),
        [("C0", confirmed_at), ("C1", None)],
    )


def test_backlog_is_processed_in_fixed_size_batches_across_restart(
    spark, work, monkeypatch
):
    readings = [
        make_reading(NOON, 0.8),
        make_reading(NOON, 0.9, None),
        make_reading(NOON, 0.6),
        make_reading(NOON + 5 * HOUR),
        make_reading("soon"),
    ]
    feed = Feed(work)
    feed.add(
        records(*[(NOON + n * MINUTE, row) for n, row in enumerate(readings)])[::-1]
    )

    def run_backlog_job():
        await_queries(
            backlog.process_backlog(
                feed.stream(), work.table("kpis"), work.table("log"), feed.options, 2
            )
        )

    def fail_on_second_batch(table, changes, mark=None):
        if mark and table.mark():
            raise RuntimeError("stopped")
        original_upsert(table, changes, mark=mark)

    original_upsert = Table.upsert
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "upsert", fail_on_second_batch)
        run_backlog_job()
    run_backlog_job()
    assert_rows(
        spark.table(work.table("log")),
        [(1, 2, 2, 3, 2, 2, 2), (2, 2, 1, 1, 1, 2, 1), (3, 1, 0, 0, 0, 2, 1)],
    )
    assert_rows(
        read_kpis(spark, work.table("kpis")),
        [make_kpi(NOON, 0.7, vehicles=20), make_kpi(NOON, 0.9, None)],
    )


def test_backlog_log_is_independent_of_source_file_boundaries(spark, work):
    feed = Feed(work)
    input_records = records(
        *[
            (NOON + n // 2 * MINUTE, make_reading(NOON + n * 5 * MINUTE))
            for n in range(7)
        ]
    )

    def process_and_read_log(*files):
        for rows in files:
            feed.add(rows)
        await_queries(
            backlog.process_backlog(
                feed.stream(), work.table("kpis"), work.table("log"), feed.options, 3
            )
        )
        feed.forget_last_commit()
        return spark.table(work.table("log")).select(
            "batch_no", "records", "used_readings", "waiting", "total_windows"
        )

    expected = [(1, 3, 3, 4, 3), (2, 3, 3, 1, 6), (3, 1, 1, 0, 7)]
    assert_rows(
        process_and_read_log(input_records[5:], input_records[:1], input_records[1:5]),
        expected,
    )
    queued_files = sorted(Path(feed.options.checkpoint, "queue").glob("*.parquet"))
    assert_rows(process_and_read_log(), expected)
    assert (
        sorted(Path(feed.options.checkpoint, "queue").glob("*.parquet")) == queued_files
    )
    # A lagging shard delivers a record older than those already processed.
    assert_rows(
        process_and_read_log(records((NOON, make_reading(NOON)))),
        [*expected, (4, 1, 1, 0, 7)],
    )
