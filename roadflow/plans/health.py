"""Camera health and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import feed, quality
from roadflow.sources.dataset import Dataset


def raw_column_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile each column of the raw readings for missing values, error codes and spelling variants."""
    return quality.column_profile(Dataset(spark, data_folder).read("readings"))


def kpi_table_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return stored KPI windows that fail a validation rule, for review before publishing."""
    return quality.kpi_table_audit(Dataset(spark, data_folder).read("stored_kpis"))


def camera_zone_mismatch(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check reporting cameras against the registry to find unregistered or relocated ones."""
    dataset = Dataset(spark, data_folder)
    return quality.camera_zone_mismatch(
        dataset.read("readings"), dataset.read("cameras")
    )


def zone_spelling_variants(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find spelling variants of more common zone names, which split a zone's KPIs across keys."""
    return quality.zone_spelling_variants(Dataset(spark, data_folder).read("readings"))


def camera_clock_offsets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure each camera's clock offset from the broker to find clocks that need resyncing."""
    return quality.camera_clock_offsets(
        feed.readings_from_records(Dataset(spark, data_folder).read("stream_records"))
    )


def camera_outages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find periods in which a camera sent no readings for more than three hours."""
    dataset = Dataset(spark, data_folder)
    return quality.camera_outages(dataset.timed_readings(), dataset.read("cameras"))


def stuck_sensor_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find runs of five or more consecutive readings in which a camera reports identical values."""
    return quality.stuck_sensor_runs(Dataset(spark, data_folder).timed_readings())


def camera_age_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize non-reporting cameras and invalid readings by installation year."""
    dataset = Dataset(spark, data_folder)
    return quality.camera_age_quality(dataset.read("readings"), dataset.read("cameras"))
