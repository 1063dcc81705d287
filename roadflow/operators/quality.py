"""Data quality checks for cameras, their readings and the KPI table."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from roadflow.functions.columns import first_matching_label, is_true, is_blank
from roadflow.functions.levels import CRITICAL, NORMAL, congestion_flag
from roadflow.functions.measures import KPI_SCALE, is_finite, fast_round
from roadflow.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
    parse_timestamp,
    seconds_between,
)
from roadflow.operators.percentiles import histogram, percentiles_from_histogram
from roadflow.operators.series import consecutive_runs

# Maximum gap between a camera's readings before it counts as an outage.
OUTAGE_THRESHOLD = 3 * HOUR

# Event times outside these years come from reset or misconfigured clocks.
PLAUSIBLE_YEARS = (2000, 2029)


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per string or numeric column with its null, unusable and distinct counts and its extremes.

    Blank strings and non-finite numbers are unusable. Each column is scanned separately and
    pre-aggregated by value, so a heavily skewed value shuffles only one row per task.
    """

    def profile_field(field: StructField) -> DataFrame:
        value, row_count = F.col("value"), F.col("rows")
        is_string = field.dataType == StringType()
        is_usable = is_true(
            ~is_blank(value) if is_string else is_finite(value.cast("double"))
        )
        numeric_value = F.when(is_usable, F.lit(None) if is_string else value).cast(
            "double"
        )
        length = F.when(is_usable, F.length(value) if is_string else F.lit(None)).cast(
            "int"
        )
        value_counts = df.groupBy(F.col(field.name).alias("value")).agg(
            F.count("*").alias("rows")
        )
        return value_counts.agg(
            F.lit(field.name).alias("column_name"),
            F.coalesce(F.sum(row_count), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(value.isNull(), row_count)), F.lit(0)).alias(
                "null_rows"
            ),
            F.coalesce(
                F.sum(F.when(value.isNotNull() & ~is_usable, row_count)), F.lit(0)
            ).alias("unusable_rows"),
            F.count_if(is_usable).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length).alias("max_length"),
        )

    return reduce(DataFrame.unionByName, map(profile_field, df.schema))


def kpi_table_audit(kpis: DataFrame) -> DataFrame:
    """Return one row per window and violated ``rule``. The result is empty for a valid table."""
    flag = F.col("critical_flag")
    congestion = F.col("rolling_congestion_index")
    speed = F.col("avg_speed")
    vehicles = F.col("vehicle_count_total")
    is_known_flag = is_true(flag.isin(CRITICAL, NORMAL))
    rules = {
        "no_zone": is_blank("zone"),
        "unknown_flag": ~is_known_flag,
        "wrong_flag": is_known_flag
        & (flag != congestion_flag(fast_round(congestion, KPI_SCALE))),
        "missing_measure": speed.isNull() | vehicles.isNull() | congestion.isNull(),
        "impossible_measure": ~is_finite(speed)
        | (speed < 0)
        | (vehicles < 0)
        | ~congestion.between(0, 1),
    }
    violations = F.array(
        *[F.when(condition, rule) for rule, condition in rules.items()]
    )
    return kpis.select(
        "zone", "window_start", F.explode(violations).alias("rule")
    ).dropna(subset=["rule"])


def camera_zone_mismatch(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compare each camera's most frequently reported zone with its registered zone.

    ``verdict`` is ``unregistered``, ``unknown`` (either zone is missing), ``moved`` or ``ok``.
    """
    registry = cameras.select(
        "camera_id",
        F.col("zone").alias("registered_zone"),
        F.lit(True).alias("registered"),
    )
    zone, reading_count = F.col("zone"), F.col("seen")
    reported_zones = (
        readings.filter(F.col("camera_id").isNotNull())
        .groupBy("camera_id", "zone")
        .agg(F.count("*").alias("seen"))
        .join(registry, "camera_id", "left")
        .groupBy("camera_id", "registered_zone", "registered")
        .agg(
            F.sum(reading_count).alias("readings"),
            F.min_by(
                zone, F.when(zone.isNotNull(), F.struct(-reading_count, zone))
            ).alias("main_zone"),
            F.sum(
                F.when(zone != F.col("registered_zone"), reading_count).otherwise(0)
            ).alias("mismatched_readings"),
        )
    )
    has_moved = F.col("main_zone") != F.col("registered_zone")
    status = first_matching_label(
        {
            "unregistered": F.col("registered").isNull(),
            "unknown": has_moved.isNull(),
            "moved": has_moved,
        },
        otherwise="ok",
    )
    return reported_zones.select(
        "camera_id",
        "readings",
        "main_zone",
        "registered_zone",
        "mismatched_readings",
        status.alias("verdict"),
    )


def zone_spelling_variants(readings: DataFrame) -> DataFrame:
    """Find variant spellings of zone names, with the most frequent form as ``usual_spelling``.

    Zones are matched exactly everywhere else, so a variant's readings are left out of its road's KPIs.
    Spellings are equivalent if they differ only in case, surrounding spaces or Unicode normalization form.
    """
    spelling_counts = (
        readings.filter(~is_blank("zone"))
        .groupBy("zone")
        .agg(F.count("*").alias("readings"))
    )
    frequency_window = Window.partitionBy(
        F.collate(F.trim("zone"), "UNICODE_CI")
    ).orderBy(F.desc("readings"), "zone")
    return spelling_counts.withColumn(
        "usual_spelling", F.first("zone").over(frequency_window)
    ).filter(F.col("zone") != F.col("usual_spelling"))


def camera_clock_offsets(
    records: DataFrame, tolerance: timedelta = 5 * MINUTE
) -> DataFrame:
    """Estimate each camera's clock skew from decoded records, as event time minus arrival time in whole minutes.

    A reading cannot arrive before it is taken, so a camera is ``ahead`` if its median offset exceeds
    the tolerance. It is ``behind`` if even its least delayed readings (the 95th percentile) lag by more
    than the tolerance, since a slow connection delays only some readings. Otherwise its clock is ``ok``.
    """
    offset_minutes = F.floor(
        micros_between("arrival_time", "event_time") / to_micros(MINUTE)
    )
    offsets = records.filter(F.col("camera_id").isNotNull()).withColumn(
        "minutes", offset_minutes
    )
    percentiles = percentiles_from_histogram(
        histogram(offsets, ["camera_id"], "minutes"),
        ["camera_id"],
        "minutes",
        [5, 50, 95],
    )
    max_offset = tolerance / MINUTE
    status = first_matching_label(
        {"ahead": F.col("p50") > max_offset, "behind": F.col("p95") < -max_offset},
        otherwise="ok",
    )
    return percentiles.select(
        "camera_id",
        "readings",
        *[F.col(p).alias(f"{p}_minutes") for p in ("p5", "p50", "p95")],
        status.alias("clock"),
    )


def camera_outages(
    readings: DataFrame, cameras: DataFrame, max_gap: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a camera's consecutive readings.

    Such a gap cannot fit inside a time block of length ``max_gap``, so only the first and last reading
    of each block are sorted. This bounds the sort size regardless of how often a camera reports.
    """
    block_bounds = (
        readings.filter(
            F.col("camera_id").isNotNull()
            & F.year("event_time").between(*PLAUSIBLE_YEARS)
        )
        .groupBy("camera_id", period_start("event_time", max_gap))
        .agg(
            F.min("event_time").alias("back_at"),
            F.max("event_time").alias("last_in_block"),
        )
    )
    last_seen = F.lag("last_in_block").over(
        Window.partitionBy("camera_id").orderBy("back_at")
    )
    return (
        block_bounds.select("camera_id", last_seen.alias("last_seen"), "back_at")
        .filter(micros_between("last_seen", "back_at") > to_micros(max_gap))
        .withColumn("silent_seconds", seconds_between("last_seen", "back_at"))
        .join(
            cameras.select("camera_id", F.col("zone").alias("registered_zone")),
            "camera_id",
            "left",
        )
    )


def stuck_sensor_runs(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs in which a camera repeats exactly the same three measures, which can leave an alert stuck on or off.

    Readings are deduplicated, so retries never form a run.
    """
    measures = ("vehicle_count", "avg_speed", "congestion_index")
    complete_readings = readings.dropna(subset=["camera_id", "vehicle_count"]).filter(
        is_finite("avg_speed") & is_finite("congestion_index")
    )
    runs = consecutive_runs(
        complete_readings,
        ["camera_id"],
        "event_time",
        6 * HOUR,
        same=measures,
        min_length=min_length,
        unique=False,
    )
    return runs.select(
        "camera_id",
        F.col("first_time").alias("run_start"),
        F.col("last_time").alias("run_end"),
        F.col("length").alias("readings"),
        *measures,
    )


def camera_age_quality(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count non-reporting cameras and faulty readings per installation year, for replacement planning.

    A reading is faulty if its timestamp cannot be parsed or a measure is missing or out of range.
    """
    is_valid = (
        parse_timestamp("timestamp").isNotNull()
        & (F.col("vehicle_count") >= 0)
        & is_finite("avg_speed")
        & (F.col("avg_speed") >= 0)
        & F.col("congestion_index").between(0, 1)
    )
    camera_stats = readings.groupBy("camera_id").agg(
        F.count("*").alias("readings"),
        F.count_if(~is_true(is_valid)).alias("faulty_readings"),
    )
    return (
        cameras.join(camera_stats, "camera_id", "left")
        .groupBy("installation_year")
        .agg(
            F.count("*").alias("cameras"),
            F.count_if(F.col("readings").isNull()).alias("silent_cameras"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("readings", "faulty_readings")
            ],
        )
        .withColumn("fault_rate", F.try_divide("faulty_readings", "readings"))
    )
