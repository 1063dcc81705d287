"""KPI table jobs: full rebuild, backfill and incremental daily refresh."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.levels import ALERT_THRESHOLD
from roadflow.functions.times import DAY, HOUR, period_start
from roadflow.jobs.ingest import read_readings
from roadflow.operators.feed import readings_from_records
from roadflow.operators.joins import join_on_key
from roadflow.operators.kpis import (
    rollup_totals,
    critical_alerts,
    hourly_from_totals,
    kpis_from_totals,
    window_totals,
)
from roadflow.operators.readings import with_valid_event_time
from roadflow.schemas import KPI, ZONE_WINDOW
from roadflow.session import cached, materialize
from roadflow.sources.exports import write_alerts
from roadflow.sources.tables import Layout, Table, by_day, read_table

log = logging.getLogger(__name__)

BY_WINDOW_DAY = by_day("window_start", ZONE_WINDOW)

_LEDGER_LAYOUT = Layout(partitions={**BY_WINDOW_DAY.partitions, "delivery": "delivery"})
_FIRST_DELIVERY = "rebuild"


def read_raw_readings(spark: SparkSession, raw_table: str) -> DataFrame:
    """Load readings with a valid timestamp from a catalog table. Timestamps in curated tables are already parsed."""
    raw_df = read_table(spark, raw_table)
    if ("event_time", "timestamp") in raw_df.dtypes:
        return raw_df.dropna(subset=["event_time"])
    return with_valid_event_time(read_readings(spark, raw_table))


def read_kpis(spark: SparkSession, kpi_table: str) -> DataFrame:
    """Read the KPI columns from a catalog table."""
    return read_table(spark, kpi_table).select(*KPI.names)


def export_alerts(spark: SparkSession, kpi_table: str, alert_folder: str) -> None:
    """Overwrite the alert files with the KPI table's critical windows."""
    write_alerts(critical_alerts(read_kpis(spark, kpi_table)), alert_folder)


def rebuild_kpis(
    spark: SparkSession,
    raw_table: str,
    kpi_table: str,
    alert_folder: str,
    hourly_table: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Rebuild the KPI table from all raw readings and export its alerts. This is the main batch job.

    The readings are scanned once. Alerts are read from the new table, so the two are always
    consistent, and hourly congestion is rolled up from the same window totals.
    """
    totals = window_totals(read_raw_readings(spark, raw_table))
    if hourly_table:
        totals = materialize(totals)
    Table(spark, kpi_table, BY_WINDOW_DAY).replace(
        kpis_from_totals(totals, threshold=threshold)
    )
    export_alerts(spark, kpi_table, alert_folder)
    if hourly_table:
        hourly_totals = rollup_totals(
            totals.withColumn("window_start", period_start("window_start", HOUR))
        )
        Table(spark, hourly_table, BY_WINDOW_DAY).replace(
            hourly_from_totals(hourly_totals)
        )
    log.info("rebuilt %s from %s; alerts are in %s", kpi_table, raw_table, alert_folder)


def backfill_kpis(readings: DataFrame, kpi_table: str) -> DataFrame:
    """Recompute and upsert the windows covered by ``readings``, preserving history with no remaining source data.

    Returns the merged table with each row's ``origin``: ``replaced``, ``inserted`` or ``kept``.
    """
    table = Table(readings.sparkSession, kpi_table, BY_WINDOW_DAY)
    updates = kpis_from_totals(window_totals(readings))
    existing = (table.read() if table.exists() else updates.limit(0)).select(
        *ZONE_WINDOW, F.lit(True).alias("stored")
    )
    origin = F.when(F.col("stored"), "replaced").otherwise("inserted")
    updates = materialize(
        join_on_key(updates, existing, ZONE_WINDOW, "left").withColumn("origin", origin)
    )
    table.upsert(updates.select(*KPI.names))
    origins = updates.select(*ZONE_WINDOW, "origin")
    return join_on_key(table.read(), origins, ZONE_WINDOW, "left").fillna(
        {"origin": "kept"}
    )


class KpiRefresh:
    """Incrementally refreshes a KPI table, one day of stream records at a time, to match a full rebuild.

    A mean cannot be updated from the mean alone, so a ledger table stores each delivery's partial aggregates
    per window. Merging a day overwrites that day's entries and re-aggregates the affected windows,
    so merges are idempotent, order-independent and safe to interrupt.
    """

    def __init__(self, spark: SparkSession, kpi_table: str, ledger_table: str):
        self.kpis = Table(spark, kpi_table, BY_WINDOW_DAY)
        self.ledger = Table(spark, ledger_table, _LEDGER_LAYOUT)

    def start_from(self, readings: DataFrame) -> None:
        """Reinitialize the ledger and KPI tables from readings that predate the stream."""
        self.ledger.replace(
            window_totals(readings).withColumn("delivery", F.lit(_FIRST_DELIVERY))
        )
        self.kpis.replace(kpis_from_totals(self.ledger.read()))

    def merge_day(self, records: DataFrame, day: date, mark: str | None = None) -> None:
        """Merge the records that arrived on the given UTC day, regardless of event time."""
        day_records = records.filter(
            _arrived_on_or_after(day) & ~_arrived_on_or_after(day + DAY)
        )
        with cached(window_totals(readings_from_records(day_records))) as totals:
            self.ledger.overwrite_partitions(
                totals.withColumn("delivery", F.lit(day.isoformat()))
            )
            ledger_entries = self.ledger.read_partitions_of(totals)
            affected_entries = join_on_key(
                ledger_entries, totals.select(*ZONE_WINDOW), ZONE_WINDOW, "left_semi"
            )
            self.kpis.upsert(
                kpis_from_totals(rollup_totals(affected_entries)), mark=mark
            )
        log.info("merged the records of %s into %s", day, self.kpis.name)

    def catch_up(self, records: DataFrame) -> None:
        """Merge each arrival day, oldest first, resuming from the previous catch-up's high-water mark.

        The last merged day is reprocessed because more records may have arrived for it.
        """
        if last_day := self.kpis.mark():
            records = records.filter(_arrived_on_or_after(date.fromisoformat(last_day)))
        for (day,) in sorted(
            records.select(F.to_date("arrival_time")).distinct().collect()
        ):
            self.merge_day(records, day, mark=day.isoformat())


def _arrived_on_or_after(day: date) -> Column:
    return F.col("arrival_time") >= F.lit(day).cast("timestamp")
