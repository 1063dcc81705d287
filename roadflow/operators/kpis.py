"""Aggregation of timestamped readings into KPIs per zone and window.

Every KPI derives from *totals*: counts and exact sums that are additive across batches. The full
rebuild, the incremental refresh and the streaming jobs all use them, so their results are bit-identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.columns import first_matching_label, is_true
from roadflow.functions.levels import (
    ALERT_THRESHOLD,
    CRITICAL,
    congestion_flag,
    has_flag,
)
from roadflow.functions.measures import (
    count_sum,
    finite_or_null,
    is_finite,
    fixed_point_mean,
    to_fixed_point,
)
from roadflow.functions.times import (
    HOUR,
    KPI_WINDOW,
    floor_micros,
    to_micros,
    period_start,
    add_interval,
)
from roadflow.operators.joins import join_on_key
from roadflow.operators.series import assign_time_blocks
from roadflow.schemas import KPI, ZONE_WINDOW

TOTAL_COLUMNS = (
    "readings",
    "vehicles",
    "speed_units",
    "speed_count",
    "congestion_units",
    "congestion_count",
)
RUN_COUNT_COLUMNS = (
    "impossible_rows",
    "new_rows",
    "unchanged_rows",
    "changed_rows",
    "flag_changes",
)

# Approximate maximum number of sliding windows per task, since a task aggregates all of its windows in memory.
WINDOWS_PER_TASK = 2_000_000


def reading_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTAL_COLUMNS`` from readings."""
    return [
        F.count("*").alias("readings"),
        count_sum("vehicle_count").alias("vehicles"),
        F.sum(to_fixed_point("avg_speed")).alias("speed_units"),
        F.count(finite_or_null("avg_speed")).alias("speed_count"),
        F.sum(to_fixed_point("congestion_index")).alias("congestion_units"),
        F.count(finite_or_null("congestion_index")).alias("congestion_count"),
    ]


def mean_speed() -> Column:
    """Compute the mean speed from a row of totals."""
    return fixed_point_mean("speed_units", "speed_count")


def mean_congestion() -> Column:
    """Compute the mean congestion from a row of totals."""
    return fixed_point_mean("congestion_units", "congestion_count")


def window_totals(
    readings: DataFrame, length: timedelta = KPI_WINDOW, by: Sequence[str] = ("zone",)
) -> DataFrame:
    """Compute totals for each zone and non-empty, epoch-aligned window.

    Partial aggregation limits the shuffle to one row per window and task, even for skewed zones.
    """
    return readings.groupBy(
        *by, period_start("event_time", length).alias("window_start")
    ).agg(*reading_total_aggs())


def rollup_total_aggs() -> list[Column]:
    """Return the aggregate expressions that sum ``TOTAL_COLUMNS`` across pre-aggregated rows."""
    return [
        (count_sum if name == "vehicles" else F.sum)(name).alias(name)
        for name in TOTAL_COLUMNS
    ]


def rollup_totals(
    totals: DataFrame, group_keys: Sequence[str] = ZONE_WINDOW
) -> DataFrame:
    """Sum pre-aggregated totals by ``group_keys``."""
    return totals.groupBy(*group_keys).agg(*rollup_total_aggs())


def sliding_totals(
    readings: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Compute totals per zone over sliding windows of ``length`` that advance by ``step``.

    Readings are pre-aggregated per step, shuffled once by time block, and only then exploded into
    their windows. Spark sizes tasks by shuffle size and does not account for the explode, so the
    partition count is derived from the number of readings and the windows they can produce.
    """
    if length % step:
        raise ValueError("the window length must be a multiple of the step")
    max_windows = readings.count() * (length // step)
    num_partitions = max(
        ceil(max_windows / WINDOWS_PER_TASK),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    block_length = 12 * length
    start_micros = F.unix_micros("window_start")
    step_totals = assign_time_blocks(
        window_totals(readings, step), "window_start", block_length, after=length - step
    )
    exploded = (
        step_totals.repartition(num_partitions, "zone", "block")
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    start_micros - to_micros(length - step),
                    start_micros,
                    F.lit(to_micros(step)),
                )
            ),
        )
        .filter(floor_micros(F.col("start"), block_length) == F.col("block"))
        .withColumn("window_start", F.timestamp_micros("start"))
    )
    return rollup_totals(exploded, ("zone", "block", "window_start")).drop("block")


def flag_critical(kpis: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Set ``critical_flag`` from each window's mean congestion."""
    return kpis.withColumn(
        "critical_flag", congestion_flag("rolling_congestion_index", threshold)
    )


def kpis_from_totals(
    totals: DataFrame,
    length: timedelta = KPI_WINDOW,
    threshold: float = ALERT_THRESHOLD,
    keep_totals: bool = False,
) -> DataFrame:
    """Convert window totals to KPI rows. ``keep_totals`` retains the totals for incremental updates."""
    unflagged = totals.withColumns(
        {
            "avg_speed": mean_speed(),
            "vehicle_count_total": F.col("vehicles"),
            "rolling_congestion_index": mean_congestion(),
            "window_end": add_interval("window_start", length),
        }
    )
    return flag_critical(unflagged, threshold).select(
        *KPI.names, *(TOTAL_COLUMNS if keep_totals else ())
    )


def zone_window_kpis(
    readings: DataFrame,
    length: timedelta = KPI_WINDOW,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Build the KPI table: mean speed, vehicle count, mean congestion and alert flag per zone and tumbling window.

    Means are not weighted by vehicle count, and one reading is enough to raise an alert.
    """
    return kpis_from_totals(window_totals(readings, length), length, threshold)


def hourly_from_totals(totals: DataFrame) -> DataFrame:
    """Convert hourly totals to rows of the hourly table."""
    return totals.select(
        *ZONE_WINDOW,
        add_interval("window_start", HOUR).alias("window_end"),
        mean_congestion().alias("hourly_congestion"),
    )


def hourly_congestion(readings: DataFrame) -> DataFrame:
    """Compute mean congestion per zone and hour from individual readings rather than window means."""
    return hourly_from_totals(window_totals(readings, HOUR))


def critical_alerts(kpis: DataFrame, flag: str = CRITICAL) -> DataFrame:
    """Return the windows whose flag exactly matches ``flag``."""
    return kpis.filter(has_flag(flag))


def alert_revisions(
    existing: DataFrame, added: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the alerts that change when ``added`` readings are combined with the ``existing`` ones.

    ``revision`` is ``new`` for a critical window that previously had no readings, ``raised`` for an
    existing window that becomes critical, and ``withdrawn`` for one that is no longer critical.
    """
    input_cols = (
        "zone",
        "event_time",
        "vehicle_count",
        "avg_speed",
        "congestion_index",
    )
    is_added = F.col("added")
    all_readings = existing.select(
        *input_cols, F.lit(False).alias("added")
    ).unionByName(added.select(*input_cols, F.lit(True).alias("added")))
    windows = (
        window_totals(all_readings, by=("zone", "added"))
        .groupBy(*ZONE_WINDOW)
        .agg(
            F.bool_or(~is_added).alias("existed"),
            F.max(F.when(~is_added, mean_congestion())).alias("congestion_before"),
            fixed_point_mean(
                F.sum("congestion_units"), F.sum("congestion_count")
            ).alias("congestion_after"),
            F.sum(F.when(is_added, F.col("readings"))).alias("added_readings"),
        )
    )
    was_critical, is_critical = (
        is_true(F.col(name) > threshold)
        for name in ("congestion_before", "congestion_after")
    )
    revision = first_matching_label(
        {"withdrawn": was_critical, "raised": F.col("existed")}, otherwise="new"
    )
    return windows.filter(was_critical != is_critical).select(
        *ZONE_WINDOW,
        revision.alias("revision"),
        "congestion_before",
        "congestion_after",
        "added_readings",
    )


def diff_serving_table(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the changes that sync the ``target`` serving table with ``source``, with one ``action`` per key.

    The serving database has no unique constraint, so a duplicated key also produces an ``update``.
    ``served_rows`` is the number of target rows for the key.
    """
    value_cols = [name for name in KPI.names if name not in ZONE_WINDOW]
    expected = source.select(*ZONE_WINDOW, F.struct(*value_cols).alias("stored"))
    actual = target.groupBy(*ZONE_WINDOW).agg(
        F.count("*").alias("served_rows"), F.max(F.struct(*value_cols)).alias("served")
    )
    action = first_matching_label(
        {
            "insert": F.col("served").isNull(),
            "delete": F.col("stored").isNull(),
            "update": (F.col("served_rows") > 1) | (F.col("stored") != F.col("served")),
        }
    )
    return (
        join_on_key(expected, actual, ZONE_WINDOW, "full")
        .select(
            *[name if name in ZONE_WINDOW else f"stored.{name}" for name in KPI.names],
            action.alias("action"),
            F.coalesce("served_rows", F.lit(0)).alias("served_rows"),
        )
        .filter(F.col("action").isNotNull())
    )


def daily_checksums(kpis: DataFrame) -> DataFrame:
    """Compute an order-independent ``checksum`` of the rows for each UTC ``day``."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        *KPI.names, *(F.col(name).isNull() for name in KPI.names)
    ).cast("decimal(20, 0)")
    return kpis.groupBy(F.to_date("window_start").alias("day")).agg(
        F.sum(row_hash).cast("string").alias("checksum")
    )


def has_invalid_measure() -> Column:
    """Return whether a KPI row has a negative or non-finite measure, or congestion above 1. Nulls are valid."""
    speed = F.col("avg_speed")
    vehicles = F.col("vehicle_count_total")
    congestion = F.col("rolling_congestion_index")
    return is_true(
        (speed < 0) | ~is_finite(speed) | (vehicles < 0) | ~congestion.between(0, 1)
    )


def rows_before_runs(runs: DataFrame, kpis: DataFrame, is_applied: Column) -> DataFrame:
    """Return the KPI rows for each run's keys as of just before its ``run_time``.

    Starting from ``kpis``, the runs matching ``is_applied`` are upserted in time order.
    The table is shuffled once, regardless of the number of runs.
    """
    kpi_row = F.struct(*KPI.names)
    prior_runs_window = (
        Window.partitionBy(*ZONE_WINDOW)
        .orderBy("run_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = runs.repartition(*ZONE_WINDOW).dropDuplicates(
        ["run_time", *ZONE_WINDOW]
    )
    last_upsert = F.last(F.when(is_applied, kpi_row), ignorenulls=True).over(
        prior_runs_window
    )
    run_keys = deduplicated.select(
        "run_time", *ZONE_WINDOW, last_upsert.alias("upserted")
    )
    run_keys = run_keys.withColumn("from_table", F.col("upserted").isNull())
    # Force a sort-merge join: KPI files compress so well that Spark would broadcast tables that are far too large.
    stored = kpis.select(
        *ZONE_WINDOW, F.lit(True).alias("from_table"), kpi_row.alias("stored")
    ).hint("merge")
    joined = join_on_key(run_keys, stored, (*ZONE_WINDOW, "from_table"), "left")
    prior_rows = joined.select(
        "run_time", F.coalesce("upserted", "stored").alias("before")
    )
    return prior_rows.filter(F.col("before").isNotNull()).select("run_time", "before.*")


def count_upsert_changes(updates: DataFrame, kpis: DataFrame) -> DataFrame:
    """Summarize the effect of upserting ``updates`` into ``kpis`` as one row of ``RUN_COUNT_COLUMNS``.

    Comparisons are exact and null-safe, and NaN equals NaN.
    """
    stored = kpis.select(*ZONE_WINDOW, F.struct(*KPI.names).alias("stored"))
    matched = F.col("stored").isNotNull()
    unchanged = F.col("stored").eqNullSafe(F.struct(*KPI.names))
    flag_changed = matched & ~F.col("stored.critical_flag").eqNullSafe(
        F.col("critical_flag")
    )
    conditions = zip(
        RUN_COUNT_COLUMNS,
        (
            has_invalid_measure(),
            ~matched,
            unchanged,
            matched & ~unchanged,
            flag_changed,
        ),
    )
    return join_on_key(updates, stored, ZONE_WINDOW, "left").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions]
    )
