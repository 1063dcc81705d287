"""Data quality gate for the KPI table: validate each run before writing, and quarantine failing runs in full."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.jobs.kpi_table import BY_WINDOW_DAY
from roadflow.operators.kpis import (
    RUN_COUNT_COLUMNS,
    has_invalid_measure,
    rows_before_runs,
    count_upsert_changes,
)
from roadflow.schemas import KPI, KPI_RUN, ZONE_WINDOW
from roadflow.session import cached, materialize
from roadflow.sources.tables import Layout, Table, by_day, create_log_row

log = logging.getLogger(__name__)

MAX_INVALID_RATIO = 0.1
APPLIED, HELD = "applied", "held"

_COMMIT_MARKER_PREFIX = "gate "


def _build_log_row(spark: SparkSession, entry: dict) -> DataFrame:
    return create_log_row(spark, entry).withColumn(
        "run_time", F.timestamp_micros("run_time")
    )


def _run_time_filter(run_times: Iterable[int]) -> Column:
    return F.col("run_time").isin(
        [F.timestamp_micros(F.lit(run_time)) for run_time in run_times]
    )


def _validate_runs(runs: DataFrame, max_invalid_ratio: float) -> dict[int, str]:
    """Return each run's verdict, keyed by run time in epoch microseconds. A verdict depends only on that run's rows."""
    run_counts = (
        runs.groupBy(F.unix_micros("run_time"))
        .agg(F.count("*"), F.count_if(has_invalid_measure()))
        .collect()
    )
    threshold = Fraction(str(max_invalid_ratio))
    return {
        run_time: HELD if invalid_count > threshold * row_count else APPLIED
        for run_time, row_count, invalid_count in run_counts
    }


def gate_runs(
    runs: DataFrame,
    kpi_table: str,
    log_table: str,
    quarantine_table: str,
    max_invalid_ratio: float = MAX_INVALID_RATIO,
) -> DataFrame:
    """Process runs that are not yet in the audit log in ``run_time`` order, and return the log.

    A run whose fraction of invalid rows exceeds ``max_invalid_ratio`` (e.g. after a unit change) is ``held``: all its
    rows go to ``quarantine_table`` and never reach the KPI table. Other runs are ``applied``: all their rows are
    upserted atomically. In both cases the log records ``count_upsert_changes`` against the table state just before
    the run. Only the affected daily partitions are read for this, once for all runs.

    Each KPI upsert stores its log entry as a commit marker, so a rerun after any failure applies and logs each run
    exactly once.
    """
    spark = runs.sparkSession
    kpis = Table(spark, kpi_table, BY_WINDOW_DAY)
    audit_log = Table(spark, log_table, Layout(("run_time",)))
    quarantine = Table(
        spark, quarantine_table, by_day("run_time", ("run_time", *ZONE_WINDOW))
    )
    runs = runs.select(*KPI_RUN.names)
    log_template = _build_log_row(
        spark, {"run_time": 0, "verdict": "", **dict.fromkeys(RUN_COUNT_COLUMNS, 0)}
    )
    for table, template in (
        (audit_log, log_template),
        (quarantine, runs),
        (kpis, runs.select(*KPI.names)),
    ):
        if not table.exists():
            table.replace(template.limit(0))

    unlogged_runs = (
        runs.select("run_time")
        .dropna()
        .distinct()
        .join(audit_log.read(), "run_time", "anti")
    )
    pending_times = sorted(
        run_time
        for (run_time,) in unlogged_runs.select(F.unix_micros("run_time")).collect()
    )
    if (marker := kpis.mark() or "").startswith(_COMMIT_MARKER_PREFIX) and (
        entry := json.loads(marker[len(_COMMIT_MARKER_PREFIX) :])
    )["run_time"] in pending_times:
        audit_log.upsert(_build_log_row(spark, entry))
        pending_times.remove(entry["run_time"])
    if not pending_times:
        return audit_log.read()

    pending_runs = runs.filter(_run_time_filter(pending_times))
    verdicts = _validate_runs(pending_runs, max_invalid_ratio)
    is_applied = _run_time_filter(
        run_time for run_time in pending_times if verdicts[run_time] == APPLIED
    )
    # Materialize instead of caching, because each upsert into the KPI table invalidates the cache.
    previous_rows = materialize(
        rows_before_runs(
            pending_runs, kpis.read_partitions_of(pending_runs), is_applied
        )
    )

    for run_time in pending_times:
        with cached(runs.filter(_run_time_filter([run_time]))) as run:
            counts = count_upsert_changes(
                run, previous_rows.filter(_run_time_filter([run_time]))
            ).first()
            row_count = counts.new_rows + counts.unchanged_rows + counts.changed_rows
            entry = {
                "run_time": run_time,
                "verdict": verdicts[run_time],
                **counts.asDict(),
            }
            if verdicts[run_time] == HELD:
                quarantine.upsert(run)
                log.warning(
                    "held back a run with %d impossible rows of %d in %s",
                    counts[0],
                    row_count,
                    quarantine.name,
                )
            else:
                kpis.upsert(
                    run.select(*KPI.names),
                    mark=_COMMIT_MARKER_PREFIX + json.dumps(entry),
                )
        audit_log.upsert(_build_log_row(spark, entry))
    return audit_log.read()
