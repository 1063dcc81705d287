"""Exact and approximate queries for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import dashboard, flow, kpis, sketches
from roadflow.sources.dataset import Dataset, Workspace
from roadflow.sources.tables import Table


def zone_kpi_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize speed, congestion, vehicle counts and critical windows per zone."""
    return dashboard.zone_kpi_summary(Dataset(spark, data_folder).read("stored_kpis"))


def congestion_heatmap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a congestion heatmap by zone and hour of day."""
    return dashboard.congestion_heatmap(Dataset(spark, data_folder).read("stored_kpis"))


def congestion_map_grid(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute mean congestion per 0.01-degree grid cell and hour of day."""
    dataset = Dataset(spark, data_folder)
    return dashboard.congestion_map_grid(
        dataset.timed_readings(), dataset.read("cameras")
    )


def rolling_averages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the zone's trailing 5-minute average congestion and speed at each reading."""
    return dashboard.rolling_averages(Dataset(spark, data_folder).timed_readings())


def hourly_congestion_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute hourly congestion and its hour-over-hour change per zone."""
    return dashboard.hourly_congestion_trend(
        kpis.hourly_congestion(Dataset(spark, data_folder).timed_readings())
    )


def week_over_week(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each zone's daily metrics with the same weekday of the previous week."""
    return dashboard.week_over_week(Dataset(spark, data_folder).timed_readings())


def kpi_time_rollup(spark: SparkSession, data_folder: str) -> DataFrame:
    """Roll up KPIs by zone and hour, with daily, zone and grand totals for drill-down."""
    return dashboard.kpi_time_rollup(Dataset(spark, data_folder).read("stored_kpis"))


def kpi_gap_fill(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a continuous 5-minute time series per zone, filling short gaps and flagging long ones."""
    return dashboard.kpi_gap_fill(Dataset(spark, data_folder).read("stored_kpis"))


def dashboard_sample(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of 200 readings per zone."""
    return dashboard.sample_per_zone(Dataset(spark, data_folder).timed_readings())


def zone_peak_hour(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the busiest 60 minutes per zone and day, and measure the sharpness of the peak."""
    return flow.zone_peak_hour(Dataset(spark, data_folder).read("stored_kpis"))


def speed_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute exact slow, median and free-flow speed percentiles by zone and hour of day."""
    return flow.speed_percentiles(Dataset(spark, data_folder).timed_readings())


def travel_time_reliability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute typical and high-percentile travel times relative to free flow, by zone and hour."""
    return flow.travel_time_reliability(Dataset(spark, data_folder).timed_readings())


def speed_flow_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute speed and flow by congestion level for each zone, and identify the point of maximum flow."""
    return flow.speed_flow_curve(Dataset(spark, data_folder).read("readings"))


def approx_speed_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store a speed sketch per zone and day, and estimate daily and overall percentiles from the sketches."""
    table = Table(spark, Workspace(spark).table("speed_sketches"))
    table.replace(sketches.speed_sketches(Dataset(spark, data_folder).timed_readings()))
    return sketches.percentiles_from_sketches(table.read())


def approx_active_cameras(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store hourly camera sketches and use them to estimate distinct active cameras per hour, day and week."""
    table = Table(spark, Workspace(spark).table("camera_sketches"))
    table.replace(
        sketches.camera_sketches(Dataset(spark, data_folder).timed_readings())
    )
    return sketches.active_cameras(table.read())


def approx_heavy_cameras(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find heavy hitters: cameras and gateways that send at least 1% of a shard's records."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_folder).read("stream_records")
    )
