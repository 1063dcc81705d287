"""Row-level operations on readings: casting, classification, validation and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import (
    prevent_inlining,
    first_matching_label,
    is_true,
    is_blank,
)
from roadflow.functions.levels import (
    BUSY_THRESHOLD,
    CRITICAL_THRESHOLD,
    congestion_status,
)
from roadflow.functions.measures import finite_or_null, is_finite
from roadflow.functions.times import parse_timestamp
from roadflow.schemas import READING

ACCEPTED = "accepted"


def conform_to_schema(raw: DataFrame) -> DataFrame:
    """Cast a raw table with an inferred schema to the reading schema.

    A single string value makes schema inference type a numeric column as string, so values that
    cannot be cast become null, as do missing columns.
    """
    source_columns = {name.lower() for name in raw.columns}
    return raw.select(
        *[
            (F.col(f.name) if f.name in source_columns else F.lit(None))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in READING
        ]
    )


def parse_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the ``timestamp`` string, or null if parsing fails."""
    return readings.withColumn(
        "event_time", prevent_inlining(parse_timestamp("timestamp"))
    )


def with_valid_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop readings whose timestamp cannot be parsed."""
    return parse_event_time(readings).filter(F.col("event_time").isNotNull())


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return readings.withColumns(
        {name: finite_or_null(name) for name in ("avg_speed", "congestion_index")}
    )


def classify_status(
    readings: DataFrame,
    busy_threshold: float = BUSY_THRESHOLD,
    critical_threshold: float = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Classify each reading by congestion index, and flag whether the device-reported status ``agrees``."""
    status = congestion_status("congestion_index", busy_threshold, critical_threshold)
    return readings.select(
        "camera_id",
        "timestamp",
        "zone",
        finite_or_null("congestion_index").alias("congestion_index"),
        status.alias("status"),
        F.col("status").alias("reported_status"),
        status.eqNullSafe(F.col("status")).alias("agrees"),
    )


def enrich_with_cameras(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Left join readings to the camera register, keeping readings from unregistered cameras.

    The register grows with the fleet, so there is no broadcast hint. Spark broadcasts it if it is
    small enough, and otherwise splits the skewed partitions of high-volume cameras.
    """
    register = cameras.withColumnRenamed("zone", "camera_zone").withColumn(
        "registered", F.lit(True)
    )
    enriched = with_finite_measures(readings).join(register, "camera_id", "left")
    return enriched.withColumn("registered", is_true(F.col("registered")))


def validate(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` and a ``verdict``: the first validation rule that a reading fails, or ``accepted``.

    Null measures pass validation; out-of-range values fail.
    """
    verdict = first_matching_label(
        {
            "bad_time": F.col("event_time").isNull(),
            "no_camera": is_blank("camera_id"),
            "no_zone": is_blank("zone"),
            "bad_count": F.col("vehicle_count") < 0,
            "bad_speed": (F.col("avg_speed") < 0) | ~is_finite("avg_speed"),
            "bad_congestion": ~F.col("congestion_index").between(0, 1),
        },
        otherwise=ACCEPTED,
    )
    return parse_event_time(readings).withColumn("verdict", verdict)


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep one reading per camera and event time, with the number of ``copies`` and whether they differed.

    For ``conflicting`` readings, the greatest row by vehicle count, congestion, speed, zone and status is kept.
    Using an aggregate collapses large bursts of retries map-side, before the shuffle.
    """
    values = F.struct(
        "vehicle_count", "congestion_index", "avg_speed", "zone", "status"
    )
    aggregated = (
        with_finite_measures(readings)
        .filter(F.col("camera_id").isNotNull())
        .groupBy("camera_id", "event_time")
        .agg(
            F.max(values).alias("greatest"),
            F.min(values).alias("least"),
            F.count("*").alias("copies"),
        )
    )
    return aggregated.select(
        "camera_id",
        "event_time",
        *[
            f"greatest.{name}"
            for name in (
                "zone",
                "vehicle_count",
                "avg_speed",
                "congestion_index",
                "status",
            )
        ],
        "copies",
        (F.col("greatest") != F.col("least")).alias("conflicting"),
    )
