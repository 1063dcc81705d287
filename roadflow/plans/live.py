"""Streaming plans. Each processes all available input in the dataset and returns its final output."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.jobs import raw_zone
from roadflow.jobs.kpi_table import read_kpis
from roadflow.models.hour_ahead import CongestionModel
from roadflow.operators.feed import readings_from_lines, readings_from_records
from roadflow.operators.forecasts import hourly_history
from roadflow.operators.readings import with_valid_event_time
from roadflow.plans.forecasting import FORECAST_ORIGIN
from roadflow.schemas import ZONE_WINDOW
from roadflow.session import materialize
from roadflow.sources.dataset import Dataset, Workspace
from roadflow.sources.exports import read_alerts
from roadflow.sources.files import read_lines_stream
from roadflow.sources.tables import Table, read_table
from roadflow.streaming import backlog, jams, kpis, landing, monitoring
from roadflow.streaming.runner import StreamOptions, await_queries


def _prepare(
    spark: SparkSession, data_folder: str
) -> tuple[Dataset, Workspace, StreamOptions]:
    workspace = Workspace(spark)
    return (
        Dataset(spark, data_folder),
        workspace,
        StreamOptions(workspace.folder("checkpoint")),
    )


def stream_land_raw(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write each record as one line in hourly landing folders, and read the files back."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        landing.land_records(
            dataset.stream("stream_records"), workspace.folder("raw"), options
        )
    )
    return landing.read_landed(spark, workspace.folder("raw"))


def raw_zone_rollover(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land the records, replace each completed hour's files with compacted ones, and load the raw zone."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        raw_zone.land_and_roll_over(
            dataset.stream("stream_records"), workspace.folder("raw"), options
        )
    )
    return raw_zone.load_raw_zone(spark, workspace.folder("raw"))


def stream_deduplicate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate stream records by dropping producer retries."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        landing.drop_retries(
            dataset.stream("stream_records"), workspace.table("records"), options
        )
    )
    return Table(spark, workspace.table("records")).read()


def stream_zone_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Maintain the live KPI table, including open windows."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        kpis.keep_zone_kpis(
            dataset.stream("stream_records"),
            workspace.table("kpis"),
            workspace.folder("set_aside"),
            options,
        )
    )
    return read_kpis(spark, workspace.table("kpis"))


def stream_backlog_catchup(
    spark: SparkSession, data_folder: str, batches: int = 10
) -> DataFrame:
    """Process the backlog in batches (ten by default) that each update the KPI table, and return the progress log."""
    dataset, workspace, options = _prepare(spark, data_folder)
    batch_size = max(ceil(dataset.read("stream_records").count() / batches), 1)
    records = dataset.stream("stream_records")
    await_queries(
        backlog.process_backlog(
            records,
            workspace.table("kpis"),
            workspace.table("progress"),
            options,
            batch_size,
        )
    )
    return read_table(spark, workspace.table("progress"))


def stream_critical_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Emit final alerts for critical windows that have closed."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        kpis.emit_critical_alerts(
            dataset.stream("stream_records"), workspace.folder("alerts"), options
        )
    )
    return read_alerts(spark, workspace.folder("alerts"))


def stream_hourly_from_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally update the hourly congestion table as raw files arrive."""
    dataset, workspace, options = _prepare(spark, data_folder)
    readings = readings_from_lines(
        read_lines_stream(spark, dataset.unpack("raw_lines", workspace))
    )
    await_queries(
        kpis.keep_hourly_congestion(readings, workspace.table("hourly"), options)
    )
    if not spark.catalog.tableExists(workspace.table("hourly")):
        # No files have arrived, so no micro-batch has run to create the table.
        schema = "zone string, window_start timestamp, readings bigint, hourly_congestion double"
        return spark.createDataFrame([], schema)
    return read_table(spark, workspace.table("hourly")).select(
        *ZONE_WINDOW, "readings", "hourly_congestion"
    )


def stream_sliding_congestion(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute congestion and speed per zone over 5-minute windows that slide every minute."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        kpis.keep_sliding_congestion(
            with_valid_event_time(dataset.stream("readings")),
            workspace.table("sliding"),
            options,
        )
    )
    return read_table(spark, workspace.table("sliding")).select(
        *ZONE_WINDOW, "window_end", "readings", "rolling_congestion_index", "avg_speed"
    )


def stream_baseline_deviation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare live hourly congestion with each zone's historical baseline and flag anomalous hours."""
    dataset, workspace, options = _prepare(spark, data_folder)
    readings = readings_from_records(dataset.stream("stream_records"))
    await_queries(
        kpis.keep_baseline_deviation(
            readings, dataset.read("stored_kpis"), workspace.table("deviation"), options
        )
    )
    deviations = read_table(spark, workspace.table("deviation"))
    return deviations.select(
        *ZONE_WINDOW, "live_congestion", "usual_congestion", "unusual"
    )


def stream_forecast_scoring(
    spark: SparkSession, data_folder: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Train a congestion model on readings before ``origin``, and score the stream from ``origin`` onward."""
    dataset, workspace, options = _prepare(spark, data_folder)
    CongestionModel.train(
        materialize(hourly_history(dataset.timed_readings())), origin
    ).save(workspace.folder("model"))
    readings = readings_from_records(dataset.stream("stream_records")).filter(
        F.col("event_time") >= F.lit(origin)
    )
    await_queries(
        kpis.keep_forecasts(
            readings, workspace.folder("model"), workspace.table("forecasts"), options
        )
    )
    return read_table(spark, workspace.table("forecasts")).select(
        *ZONE_WINDOW, "hourly_congestion", "predicted_next"
    )


def stream_congestion_sessions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sessionize each camera's critical congestion readings, returning one row per session with its duration."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        jams.maintain_congestion_sessions(
            with_valid_event_time(dataset.stream("readings")),
            workspace.table("sessions"),
            options,
        )
    )
    return Table(spark, workspace.table("sessions")).read()


def stream_confirmed_jams(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return critical readings confirmed by another camera in the same zone within five minutes."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        jams.maintain_confirmed_jams(
            readings_from_records(dataset.stream("stream_records")),
            workspace.table("critical"),
            options,
        )
    )
    return (
        Table(spark, workspace.table("critical")).read().dropna(subset=["confirmed_at"])
    )


def stream_feed_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count records, bytes, rejects and clock errors per shard and 5-minute window."""
    dataset, workspace, options = _prepare(spark, data_folder)
    await_queries(
        monitoring.maintain_feed_metrics(
            dataset.stream("stream_records"), workspace.table("metrics"), options
        )
    )
    return Table(spark, workspace.table("metrics")).read()


def stream_camera_state(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each camera's latest reading and location for the live map."""
    dataset, workspace, options = _prepare(spark, data_folder)
    records = dataset.stream("stream_records")
    cameras = dataset.read("cameras")
    await_queries(
        monitoring.maintain_camera_state(
            records, cameras, workspace.table("state"), options
        )
    )
    return Table(spark, workspace.table("state")).read()


def stream_silent_cameras(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return registered cameras that have not reported for more than three hours."""
    dataset, workspace, options = _prepare(spark, data_folder)
    records = dataset.stream("stream_records")
    cameras = dataset.read("cameras")
    await_queries(
        monitoring.maintain_silent_cameras(
            records, cameras, workspace.table("silent"), options
        )
    )
    return Table(spark, workspace.table("silent")).read()
