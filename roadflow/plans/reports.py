"""Standard reports, their underlying aggregations, and SQL queries across historical and live data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.jobs.reporting import DAILY_VEHICLES_SQL, run_sql, save_report
from roadflow.operators import reports
from roadflow.sources.dataset import Dataset, Workspace


def _run_and_save_report(
    spark: SparkSession, data_folder: str, report_name: str
) -> DataFrame:
    workspace = Workspace(spark)
    return save_report(
        spark,
        Dataset(spark, data_folder).register("stored_kpis", workspace),
        report_name,
        workspace.folder(report_name),
    )


def report_avg_speed_per_zone(spark: SparkSession, data_folder: str) -> DataFrame:
    """Save and return each zone's mean speed, slowest first."""
    return _run_and_save_report(spark, data_folder, "avg_speed_per_zone")


def report_vehicles_per_hour(spark: SparkSession, data_folder: str) -> DataFrame:
    """Save and return vehicle counts per calendar hour, in chronological order."""
    return _run_and_save_report(spark, data_folder, "vehicles_per_hour")


def report_critical_zones(spark: SparkSession, data_folder: str) -> DataFrame:
    """Save and return the ten zones with the most critical windows."""
    return _run_and_save_report(spark, data_folder, "critical_zones")


def report_top_congested_zones(spark: SparkSession, data_folder: str) -> DataFrame:
    """Save and return the five most congested zones for each hour of day."""
    return _run_and_save_report(spark, data_folder, "top_congested_zones")


def critical_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count critical windows per zone, omitting zones with none."""
    return reports.critical_counts(Dataset(spark, data_folder).read("stored_kpis"))


def congestion_by_hour_of_day(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum window-level congestion by zone and hour of day."""
    return reports.congestion_by_hour_of_day(
        Dataset(spark, data_folder).read("stored_kpis")
    )


def avg_speed_per_zone_raw(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute mean speed per zone from raw readings, both unweighted and weighted by vehicle count."""
    return reports.reading_speed_per_zone(Dataset(spark, data_folder).read("readings"))


def sql_history_and_live(spark: SparkSession, data_folder: str) -> DataFrame:
    """Query daily vehicle counts per zone with SQL, across stored KPIs and readings not yet aggregated."""
    dataset = Dataset(spark, data_folder)
    return run_sql(
        dataset.timed_readings(), dataset.read("stored_kpis"), DAILY_VEHICLES_SQL
    )
