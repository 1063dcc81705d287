"""Streaming jam detection: per-camera congestion sessions and cross-camera confirmation.

Both jobs merge each batch with the stored rows close to it in time, so readings may arrive out of order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.columns import is_true
from roadflow.functions.levels import CRITICAL_THRESHOLD
from roadflow.functions.measures import finite_or_null
from roadflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
    add_interval,
)
from roadflow.operators.series import (
    AFTER,
    BEFORE,
    RunningAggregate,
    assign_time_blocks,
    with_running,
)
from roadflow.session import cached, materialize
from roadflow.sources.tables import Table, by_hour
from roadflow.streaming.runner import StreamOptions, merge_exactly_once

SESSION_GAP = 15 * MINUTE
CONFIRM_WITHIN = 5 * MINUTE

# Partition by hour: with one row per reading, daily partitions would be too large for lookups.
_CRITICAL_READINGS_LAYOUT = by_hour("event_time", ("record_id",))


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each camera's partial sessions that overlap or are at most ``gap`` apart."""
    window_secs = (micros_between("first_time", "last_time") + to_micros(gap)).cast(
        "decimal(18, 0)"
    ) * F.expr("0.000001")
    return (
        partial_sessions.groupBy(
            "camera_id",
            F.session_window(
                "first_time", F.make_interval(secs=window_secs.cast("decimal(18, 6)"))
            ),
        )
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
            F.max("peak_congestion").alias("peak_congestion"),
        )
        .drop("session_window")
    )


def covering_ranges(sessions: DataFrame) -> list[tuple[int, int]]:
    """Return fewer than 100 ranges of epoch microseconds that cover every session, regardless of clock skew.

    Ranges are narrow near the median time, where accurate timestamps cluster, and widen with distance from it.
    """
    first_micros = F.unix_micros("first_time")
    last_micros = F.unix_micros("last_time")
    days_from_median = (
        first_micros
        - (sessions.agg(F.percentile_approx(first_micros, 0.5)).first()[0] or 0)
    ) / to_micros(DAY)
    bucket = (
        F.signum(days_from_median) * 2 * F.log2(F.abs(days_from_median) + 1)
    ).cast("int")
    return [
        (start, end)
        for _, start, end in sessions.groupBy(bucket)
        .agg(F.min(first_micros), F.max(last_micros))
        .collect()
    ]


def maintain_congestion_sessions(
    readings: DataFrame,
    table_name: str,
    options: StreamOptions,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain per-camera sessions of critical readings at most ``gap`` apart, including open sessions.

    Readings in the same ``gap``-long time slot always share a session, so they are pre-aggregated per
    slot to avoid skew from high-volume cameras. A late reading can merge two existing sessions.
    """
    table = Table(
        readings.sparkSession,
        table_name,
        options.partitioning("first_time", ("camera_id", "first_time")),
    )

    def read_nearby_sessions(partial_sessions: DataFrame) -> DataFrame:
        # Literal bounds on both time columns enable file skipping based on Parquet statistics.
        range_filters = [
            (F.col("last_time") >= F.timestamp_micros(F.lit(start - to_micros(gap))))
            & (F.col("first_time") <= F.timestamp_micros(F.lit(end + to_micros(gap))))
            for start, end in covering_ranges(partial_sessions)
        ]
        padded_bounds = partial_sessions.select(
            "camera_id",
            add_interval("first_time", -gap),
            add_interval("last_time", gap),
        )
        overlaps = F.expr(
            "camera_id = piece_camera AND last_time >= reach_start AND first_time <= reach_end"
        )
        stored = table.read().filter(_any_of(range_filters))
        return stored.join(
            padded_bounds.toDF("piece_camera", "reach_start", "reach_end"),
            overlaps,
            "left_semi",
        )

    def merge_batch(batch: DataFrame, commit_marker: str) -> None:
        slots = batch.groupBy(
            "camera_id", period_start("event_time", gap).alias("slot")
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("readings"),
            F.max("congestion_index").alias("peak_congestion"),
        )
        if not table.exists():
            table.replace(merge_sessions(slots, gap), commit_marker)
            return
        with cached(slots.drop("slot")) as partial_sessions:
            nearby_sessions = read_nearby_sessions(partial_sessions)
            table.upsert(
                merge_sessions(nearby_sessions.unionByName(partial_sessions), gap),
                removed=nearby_sessions,
                mark=commit_marker,
            )

    critical_readings = readings.filter(
        F.col("camera_id").isNotNull()
        & (finite_or_null("congestion_index") > CRITICAL_THRESHOLD)
    )
    return merge_exactly_once(
        table,
        critical_readings.select("camera_id", "event_time", "congestion_index"),
        merge_batch,
        options,
    )


def confirm_readings(
    critical_readings: DataFrame, within: timedelta = CONFIRM_WITHIN
) -> DataFrame:
    """Add ``confirmed_at``: the first report from another camera in the same zone, up to ``within`` later.

    This avoids a self-join, which would pair all readings of a jam. In event-time order, a reading's
    first confirmation is the next timestamp at which its camera is not the only one reporting.
    """
    is_single_camera = F.min("camera_id") == F.max("camera_id")
    zone_timestamps = critical_readings.groupBy("zone", "event_time").agg(
        F.when(is_single_camera, F.min("camera_id")).alias("only_camera")
    )
    blocks = assign_time_blocks(
        zone_timestamps, "event_time", HOUR, after=within
    ).withColumn("at", F.unix_micros("event_time"))
    blocks = blocks.withColumn("report", F.struct("at", "only_camera"))
    blocks = with_running(
        blocks,
        ["zone", "block"],
        "at",
        {"previous": RunningAggregate(F.max, "report", BEFORE)},
    )
    is_camera_change = ~is_true(F.col("only_camera") == F.col("previous.only_camera"))
    blocks = blocks.withColumn(
        "takeover", F.when(is_camera_change, F.col("event_time"))
    ).drop("report", "previous")
    next_change_time = F.col("next_takeover")
    confirmations = (
        with_running(
            materialize(blocks),
            ["zone", "block"],
            "at",
            {"next_takeover": RunningAggregate(F.min, "takeover", AFTER)},
        )
        .withColumn(
            "confirmed_at",
            F.when(F.col("only_camera").isNull(), F.col("event_time")).otherwise(
                next_change_time
            ),
        )
        .filter(
            F.col("own")
            & (micros_between("event_time", "confirmed_at") <= to_micros(within))
        )
        .select("zone", "event_time", "confirmed_at")
    )
    return critical_readings.join(confirmations, ["zone", "event_time"], "left").select(
        *critical_readings.columns, "confirmed_at"
    )


def maintain_confirmed_jams(
    readings: DataFrame,
    table_name: str,
    options: StreamOptions,
    within: timedelta = CONFIRM_WITHIN,
) -> StreamingQuery:
    """Maintain a table of critical readings from decoded records, setting ``confirmed_at`` once they are confirmed."""
    table = Table(readings.sparkSession, table_name, _CRITICAL_READINGS_LAYOUT)
    columns = ("record_id", "camera_id", "zone", "event_time")

    def read_nearby_readings(batch: DataFrame) -> DataFrame:
        slot = period_start("event_time", within)
        nearby_slot = F.explode(
            F.array(add_interval(slot, -within), slot, add_interval(slot, within))
        )
        slots = batch.select("zone", nearby_slot.alias("slot")).distinct()
        hours = F.sequence(
            period_start("slot", HOUR), add_interval("slot", within), F.lit(HOUR)
        )
        stored = table.read_partitions_of(
            slots.select(F.explode(hours).alias("event_time"))
        )
        return stored.withColumn("slot", slot).join(
            slots, ["zone", "slot"], "left_semi"
        )

    def compute_changes(batch: DataFrame) -> DataFrame:
        stored = read_nearby_readings(batch).select(
            *columns, F.col("confirmed_at").alias("known"), F.lit(False).alias("is_new")
        )
        combined = stored.unionByName(
            batch.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        # A stored confirmation may come from outside the nearby rows, so only replace it with an earlier one.
        merged = confirm_readings(combined, within).withColumn(
            "confirmed_at", F.least("confirmed_at", "known")
        )
        changed = merged.filter(
            F.col("is_new") | ~F.col("confirmed_at").eqNullSafe(F.col("known"))
        )
        return changed.select(*columns, "confirmed_at")

    def merge_batch(batch: DataFrame, commit_marker: str) -> None:
        with cached(batch):
            table.upsert(
                (
                    compute_changes(batch)
                    if table.exists()
                    else confirm_readings(batch, within)
                ),
                mark=commit_marker,
            )

    critical_readings = readings.dropna(subset=["camera_id", "zone"]).filter(
        F.col("congestion_index") > CRITICAL_THRESHOLD
    )
    return merge_exactly_once(
        table, critical_readings.select(*columns), merge_batch, options
    )
