"""Approximate metrics from sketches that can be stored and merged without the original readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.measures import is_finite
from roadflow.functions.times import HOUR, period_start
from roadflow.operators.flow import SPEED_PERCENTILES

# A KLL sketch of this size has a rank error below 0.5 percent.
_QUANTILE_SKETCH_SIZE = 800

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14


def speed_sketches(readings: DataFrame) -> DataFrame:
    """Build a quantile sketch of speeds for each zone and day."""
    return (
        readings.filter(is_finite("avg_speed"))
        .groupBy("zone", F.to_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.kll_sketch_agg_double("avg_speed", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def percentiles_from_sketches(
    sketches: DataFrame, percentiles: Sequence[int] = SPEED_PERCENTILES
) -> DataFrame:
    """Estimate speed percentiles per zone and day, plus a rollup per zone in which ``day`` is null."""
    merged = sketches.groupingSets([("zone", "day"), ("zone",)], "zone", "day").agg(
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    ]
    return merged.select("zone", "day", "readings", *estimates)


def camera_sketches(readings: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of the cameras that reported in each hour."""
    # Hash the ids because the sketch would ignore an empty string.
    camera_sketch = F.hll_sketch_agg(F.xxhash64("camera_id"), _DISTINCT_SKETCH_BITS)
    return (
        readings.filter(F.col("camera_id").isNotNull())
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("readings"), camera_sketch.alias("sketch"))
    )


def active_cameras(
    sketches: DataFrame, grains: Sequence[str] = ("hour", "day", "week")
) -> DataFrame:
    """Estimate the number of distinct cameras per period at each grain; weeks start on Monday."""
    periods = [
        F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "hour").alias("period_start"))
        for g in grains
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "readings", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_cameras"),
        )
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of a shard's records, using fixed memory per shard.

    The frequent-items sketch is sized for an error below 25% of ``min_share``. Filtering at 75% of
    ``min_share`` therefore misses no heavy hitter and returns no key below 50% of it.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    shards = records.groupBy("shard").agg(
        F.count("*").alias("shard_records"),
        F.expr(f"approx_top_k(partition_key, {top_k}, {max_items_tracked})").alias(
            "heaviest"
        ),
    )
    return (
        shards.select(
            "shard",
            "shard_records",
            F.inline("heaviest").alias("partition_key", "estimated_records"),
        )
        .filter(F.col("estimated_records") >= 0.75 * min_share * F.col("shard_records"))
        .select("shard", "partition_key", "shard_records", "estimated_records")
    )
