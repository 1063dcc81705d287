"""Seasonal baselines by zone and hour of day, and the model features derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.measures import exact_sum
from roadflow.functions.times import HOUR, is_weekend, add_interval
from roadflow.operators.joins import join_on_key

# Weight of the current hour in the baseline, in days of history. Zones with no history fall back to the current value.
_PRIOR_DAYS = 0.5

# Number of readings at which an hour's residual is shrunk by half.
_SHRINKAGE_READINGS = 5.0


def fit_seasonal_pattern(hourly_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count ``days`` and sum each measure by zone and hour of day, both overall and for weekends."""
    weekend = is_weekend("window_start")
    return hourly_df.groupBy("zone", F.hour("window_start").alias("hour_of_day")).agg(
        F.count("*").alias("days"),
        F.count_if(weekend).alias("weekend_days"),
        *[exact_sum(name).alias(name) for name in measures],
        *[
            exact_sum(F.when(weekend, F.col(name)).otherwise(0.0)).alias(
                f"weekend_{name}"
            )
            for name in measures
        ],
    )


def _seasonal_baselines(
    stats_col: str, timestamp: Column, measure: str, left_out: str | None
) -> list[Column]:
    """Return a measure's baselines at ``timestamp``: for the same day type (weekday or weekend), and for all days."""
    total = F.col(f"{stats_col}.{measure}")
    days = F.col(f"{stats_col}.days")
    weekend_total = F.col(f"{stats_col}.weekend_{measure}")
    weekend_days = F.col(f"{stats_col}.weekend_days")
    day_type_total = F.when(is_weekend(timestamp), weekend_total).otherwise(
        total - weekend_total
    )
    day_type_count = F.when(is_weekend(timestamp), weekend_days).otherwise(
        days - weekend_days
    )

    def smoothed_mean(total: Column, days: Column) -> Column:
        if left_out:
            total, days = total - F.col(left_out), days - 1
        return F.coalesce(
            (total + _PRIOR_DAYS * F.col(measure)) / (days + _PRIOR_DAYS),
            F.col(measure),
        )

    return [smoothed_mean(day_type_total, day_type_count), smoothed_mean(total, days)]


def with_features(
    hourly_df: DataFrame,
    pattern: DataFrame,
    measures: Sequence[str],
    training: bool = False,
) -> DataFrame:
    """Add the ``values`` feature array: the measures, their current and next-hour baselines, and a shrunk residual.

    Training rows were used to fit the pattern, so their baselines are computed leave-one-out to prevent target
    leakage. This requires the ``next_`` measure columns.
    """
    stats = F.struct(
        *[name for name in pattern.columns if name not in ("zone", "hour_of_day")]
    )
    baselines = []
    for horizon, timestamp, prefix in (
        ("now", F.col("window_start"), ""),
        ("next", add_interval("window_start", HOUR), "next_"),
    ):
        lookup_df = pattern.select("zone", "hour_of_day", stats.alias(horizon))
        hourly_df = join_on_key(
            hourly_df.withColumn("hour_of_day", F.hour(timestamp)),
            lookup_df,
            ["zone", "hour_of_day"],
            "left",
        )
        for name in measures:
            baselines += _seasonal_baselines(
                horizon, timestamp, name, left_out=prefix + name if training else None
            )

    # The more readings an hour has, the more likely its deviation from the baseline is to be real and to persist.
    reliability = F.col("readings") / (F.col("readings") + _SHRINKAGE_READINGS)
    residual = reliability * (F.col(measures[0]) - baselines[0])
    return hourly_df.withColumn("values", F.array(*measures, *baselines, residual))


def constant_features(level: Column, measures: Sequence[str]) -> Column:
    """Build the ``values`` feature array for a zone where every measure is constant at ``level``."""
    return F.array(*[level] * (5 * len(measures)), F.lit(0.0))
