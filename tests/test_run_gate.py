"""Tests for the KPI table's data quality gate, using synthetic runs with hand-computed expected results."""

import math

import pytest

from roadflow.cli import main
from roadflow.functions.times import DAY, HOUR, KPI_WINDOW
from roadflow.jobs.kpi_table import BY_WINDOW_DAY, read_kpis
from roadflow.jobs.run_gate import gate_runs
from roadflow.operators.kpis import has_invalid_measure
from roadflow.schemas import KPI_RUN
from roadflow.sources.tables import Table
from tests.compare import assert_rows
from tests.datasets import NOON, make_df, make_kpi, make_kpi_df

EXISTING_KPIS = [
    make_kpi(NOON, zone=None, speed=math.nan),
    make_kpi(NOON, 0.5),
    make_kpi(NOON, None, "Quay"),
]
NEW_KPIS = [make_kpi(NOON + n * KPI_WINDOW) for n in range(1, 8)]
# Exactly 1/10 of the rows are invalid in the first run, and 1/9 in the second.
RUN_BATCHES = [
    [EXISTING_KPIS[0], make_kpi(NOON, 0.9), make_kpi(NOON, 0.1, "Quay"), *NEW_KPIS],
    [make_kpi(NOON, 90.0), make_kpi(NOON + DAY), *NEW_KPIS],
    [make_kpi(NOON, 0.9), make_kpi(NOON + DAY)],
]
EXPECTED_RUN_LOG = [
    (NOON, "applied", 1, 7, 1, 2, 1),
    (NOON + HOUR, "held", 1, 1, 7, 1, 0),
    (NOON + 2 * HOUR, "applied", 0, 1, 1, 0, 0),
]


@pytest.fixture
def runs(spark):
    return make_df(
        spark,
        KPI_RUN,
        [(NOON + n * HOUR, *row) for n, rows in enumerate(RUN_BATCHES) for row in rows][
            ::-1
        ],
    )


def test_detects_invalid_measures(spark):
    valid_rows = [make_kpi(NOON, level, speed=0.0, vehicles=0) for level in (0.0, 1.0)]
    valid_rows += [make_kpi(NOON, None, None, "N", None, None)]
    invalid_rows = [
        make_kpi(NOON, level) for level in (-0.01, 1.0000001, math.nan, math.inf)
    ] + [make_kpi(NOON, vehicles=-1)]
    invalid_rows += [
        make_kpi(NOON, None, speed=speed) for speed in (-1.0, math.nan, math.inf)
    ]
    assert_rows(
        make_kpi_df(spark, valid_rows + invalid_rows).filter(~has_invalid_measure()),
        valid_rows,
    )


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_runs_are_processed_and_logged_exactly_once_after_failure(
    spark, work, runs, monkeypatch, stop_after
):
    tables = [work.table(name) for name in ("kpis", "log", "held")]
    original_upsert = Table.upsert
    upsert_calls = []
    Table(spark, tables[0], BY_WINDOW_DAY).replace(make_kpi_df(spark, EXISTING_KPIS))

    def upsert_with_failure(table, rows, mark=None):
        original_upsert(table, rows, mark=mark)
        upsert_calls.append(table.name)
        if len(upsert_calls) == stop_after:
            raise RuntimeError("stopped")

    monkeypatch.setattr(Table, "upsert", upsert_with_failure)
    with pytest.raises(RuntimeError, match="stopped"):
        gate_runs(runs, *tables)
    for _ in range(2):
        assert_rows(gate_runs(runs, *tables), EXPECTED_RUN_LOG)
    assert (upsert_calls.count(tables[0]), upsert_calls.count(tables[1])) == (2, 3)
    assert_rows(read_kpis(spark, tables[0]), [*RUN_BATCHES[0], make_kpi(NOON + DAY)])
    assert_rows(read_kpis(spark, tables[2]), RUN_BATCHES[1])


def test_existing_rows_are_scanned_once_for_all_pending_runs(
    spark, work, runs, monkeypatch
):
    tables = [work.table(name) for name in ("kpis", "log", "held")]
    original_read = Table.read_partitions_of
    Table(spark, tables[0], BY_WINDOW_DAY).replace(make_kpi_df(spark, EXISTING_KPIS))
    rows_scanned = spark.sparkContext.accumulator(0)

    def read_and_count(table, rows):
        existing_df = original_read(table, rows)
        return existing_df.mapInArrow(
            lambda batches: (rows_scanned.add(len(b)) or b for b in batches),
            existing_df.schema,
        )

    monkeypatch.setattr(Table, "read_partitions_of", read_and_count)
    assert_rows(gate_runs(runs, *tables), EXPECTED_RUN_LOG)
    assert rows_scanned.value == len(EXISTING_KPIS)


def test_run_is_compared_with_last_applied_row_per_key(spark, work):
    tables = [work.table(name) for name in ("kpis", "log", "held")]
    Table(spark, tables[0], BY_WINDOW_DAY).replace(
        make_kpi_df(spark, [make_kpi(NOON, 0.5, None), make_kpi(NOON, 0.9, "")])
    )
    updates = [
        make_kpi(NOON, level, None) for level in (90.0, 0.5, 0.9, 0.2, 90.0, 0.2)
    ]
    runs_df = make_df(
        spark, KPI_RUN, [(NOON + n * HOUR, *row) for n, row in enumerate(updates)]
    )
    run_log = (
        gate_runs(runs_df, *tables)
        .orderBy("run_time")
        .select("verdict", "unchanged_rows", "flag_changes")
        .collect()
    )
    assert [row.verdict for row in run_log] == [
        "held",
        "applied",
        "applied",
        "applied",
        "held",
        "applied",
    ]
    assert [row[1:] for row in run_log] == [
        (0, 1),
        (1, 0),
        (0, 1),
        (0, 1),
        (0, 1),
        (1, 0),
    ]
    assert_rows(read_kpis(spark, tables[0]), [updates[-1], make_kpi(NOON, 0.9, "")])


def test_cli_creates_table_and_respects_allowed_share(spark, work, runs):
    Table(spark, work.table("runs")).replace(runs)
    table_args = [
        f"--{name}-table={work.table(name)}" for name in ("runs", "kpi", "log", "held")
    ]
    main(["gate", "--allowed-share=0", *table_args], spark)
    verdicts_df = spark.table(work.table("log")).select("verdict", "new_rows")
    assert_rows(verdicts_df, [("held", 10), ("held", 9), ("applied", 2)])
    assert_rows(read_kpis(spark, work.table("kpi")), RUN_BATCHES[2])
