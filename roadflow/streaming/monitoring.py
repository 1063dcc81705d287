"""Feed and camera monitoring: shard metrics, camera state for the live map and silent camera detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import (
    KPI_WINDOW,
    format_interval,
    to_micros,
    micros_between,
    seconds_between,
)
from roadflow.operators.feed import (
    decode_keyed_records,
    is_early,
    is_late,
    readings_from_records,
)
from roadflow.operators.quality import OUTAGE_THRESHOLD
from roadflow.sources.tables import Table, hash_layout
from roadflow.streaming.runner import (
    StreamOptions,
    compact_when_due,
    for_each_batch,
    upsert_into,
)

_CAMERA_LAYOUT = hash_layout("camera_id")


def maintain_feed_metrics(
    records: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain record, byte, reject and clock fault counts per shard and five-minute arrival window."""
    is_accepted = F.col("event_time").isNotNull()
    metrics = (
        decode_keyed_records(records)
        .withWatermark("arrival_time", format_interval(options.shard_lag))
        .groupBy("shard", F.window("arrival_time", format_interval(KPI_WINDOW)))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.length("payload")).alias("payload_bytes"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("rejected"),
            F.count_if(is_late()).alias("late"),
            F.count_if(is_early()).alias("early"),
        )
    )
    output = metrics.select(
        "shard", F.col("window.start").alias("window_start"), *metrics.columns[2:]
    )
    table = Table(
        records.sparkSession,
        table_name,
        options.partitioning("window_start", ("shard", "window_start")),
    )
    return upsert_into(table, output, options)


def maintain_camera_state(
    records: DataFrame, cameras: DataFrame, table_name: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain each camera's latest reading and position. The state is one row per camera.

    Readings are ordered by event time, so a late arrival never replaces a newer reading. Readings
    timestamped far in the future are ignored, as they would block all subsequent updates.
    """
    reading = F.struct(
        "record_id",
        "event_time",
        "zone",
        "vehicle_count",
        "avg_speed",
        "congestion_index",
    )
    latest_readings = (
        readings_from_records(records)
        .filter(F.col("camera_id").isNotNull() & ~is_early())
        .groupBy("camera_id")
        .agg(F.max_by(reading, F.struct("event_time", "record_id")).alias("newest"))
        .select("camera_id", "newest.*")
    )
    positions = cameras.select("camera_id", "latitude", "longitude")
    table = Table(records.sparkSession, table_name, _CAMERA_LAYOUT)
    return upsert_into(
        table,
        latest_readings,
        options,
        lambda batch: batch.join(positions, "camera_id", "left"),
    )


def silent_cameras(
    last_seen: DataFrame, cameras: DataFrame, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Return registered cameras that never reported, or last reported over ``threshold`` before the latest record.

    ``last_seen`` holds ``camera_id`` and ``last_heard`` for each partition key. The current time is taken
    from the feed, so a stalled job or a replay does not flag every camera as silent.
    """
    now = last_seen.select(F.max("last_heard")).scalar()
    return (
        cameras.join(last_seen, "camera_id", "left")
        .withColumn("now", now)
        .filter(
            F.col("last_heard").isNull()
            | (micros_between("last_heard", "now") > to_micros(threshold))
        )
        .select(
            "camera_id",
            "zone",
            "last_heard",
            seconds_between("last_heard", "now").alias("silent_seconds"),
        )
    )


def maintain_silent_cameras(
    records: DataFrame,
    cameras: DataFrame,
    table_name: str,
    options: StreamOptions,
    threshold: timedelta = OUTAGE_THRESHOLD,
) -> StreamingQuery:
    """Maintain a table of ``silent_cameras``. The state is one row per partition key.

    A silent camera sends no record to trigger an update, so each batch re-evaluates all keys.
    """
    table = Table(records.sparkSession, table_name, _CAMERA_LAYOUT)
    last_seen = records.groupBy(F.col("partition_key").alias("camera_id")).agg(
        F.max("arrival_time").alias("last_heard")
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(
            silent_cameras(batch, cameras, threshold),
            removed=table.read() if table.exists() else None,
        )
        compact_when_due(table, options)

    return for_each_batch(last_seen, upsert_batch, options, "complete")
