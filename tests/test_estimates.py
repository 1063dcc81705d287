"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadflow.functions.times import DAY
from roadflow.operators import sketches
from roadflow.plans import dashboards
from roadflow.sources.dataset import Dataset
from tests.compare import collect_rows
from tests.datasets import NOON


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_readings(spark, folder, *columns):
    return collect_rows(Dataset(spark, folder).timed_readings().select(*columns))


def make_high_cardinality_readings(spark, num_rows: int):
    """Build three days of readings for one zone, with too many distinct speeds and cameras for exact sketches."""
    return spark.range(num_rows, numPartitions=5).select(
        F.lit("Ring").alias("zone"),
        (F.col("id") / 2).cast("long").cast("string").alias("camera_id"),
        F.col("id").cast("double").alias("avg_speed"),
        F.timestamp_seconds(
            F.lit(NOON.timestamp()) + F.col("id") % 3 * DAY.total_seconds()
        ).alias("event_time"),
    )


def test_speed_percentile_rank_error_is_within_two_percent(spark, folder):
    speeds = defaultdict(list)
    for zone, event_time, speed in collect_readings(
        spark, folder, "zone", "event_time", "avg_speed"
    ):
        if speed is not None and math.isfinite(speed):
            speeds[zone, event_time.date()].append(speed)
            speeds[zone, None].append(speed)
    actual = collect_rows(dashboards.approx_speed_percentiles(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(speeds.keys())
    for zone, day, count, *estimates in actual:
        exact = sorted(speeds[zone, day])
        assert count == len(exact) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates):
            low = math.floor((quantile - 0.02) * count)
            high = math.ceil((quantile + 0.02) * count)
            assert exact[max(low, 1) - 1] <= estimate <= exact[min(high, count) - 1]


def test_merged_speed_sketches_are_accurate_at_high_cardinality(spark):
    count = 300_000
    for row in sketches.percentiles_from_sketches(
        sketches.speed_sketches(make_high_cardinality_readings(spark, count))
    ).collect():
        assert [row.p15, row.p50, row.p85] == pytest.approx(
            [0.15 * count, 0.5 * count, 0.85 * count], abs=0.01 * count
        )


def test_active_camera_estimates_are_within_five_percent(spark, folder):
    cameras_by_period = defaultdict(list)
    for camera, event_time in collect_readings(
        spark, folder, "camera_id", "event_time"
    ):
        hour = event_time.replace(minute=0, second=0, microsecond=0)
        day = hour.replace(hour=0)
        for period in (
            ("hour", hour),
            ("day", day),
            ("week", day - day.weekday() * DAY),
        ):
            if camera is not None:
                cameras_by_period[period].append(camera)
    actual = collect_rows(dashboards.approx_active_cameras(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(cameras_by_period.keys())
    for grain, start, reading_count, active_cameras in actual:
        assert reading_count == len(cameras_by_period[grain, start])
        assert active_cameras == pytest.approx(
            len(set(cameras_by_period[grain, start])), rel=0.05, abs=0.5
        )


def test_weekly_rollup_counts_distinct_cameras_at_high_cardinality(spark):
    weekly_df = sketches.active_cameras(
        sketches.camera_sketches(make_high_cardinality_readings(spark, 300_000)),
        ["week"],
    )
    assert weekly_df.first().active_cameras == pytest.approx(150_000, rel=0.03)


def assert_heavy_keys(records_df):
    exact = {
        (shard, key): count
        for shard, key, count in records_df.groupBy("shard", "partition_key")
        .count()
        .collect()
    }
    totals = dict(records_df.groupBy("shard").count().collect())
    actual = {
        (shard, key): (total, estimate)
        for shard, key, total, estimate in sketches.find_heavy_hitters(
            records_df
        ).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * totals[key[0]]
    } <= set(actual)
    for key, (total, estimate) in actual.items():
        assert total == totals[key[0]] and exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= math.ceil(0.005 * total)


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    assert_heavy_keys(Dataset(spark, folder).read("stream_records"))


def test_finds_heavy_hitters_when_keys_exceed_sketch_capacity(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, "at the limit")
        .when(row_id % 250 == 1, "too light")
        .when(row_id % 3 == 0, "hot")
    )
    assert_heavy_keys(
        spark.range(300_000, numPartitions=6).select(
            F.lit("s").alias("shard"),
            key.otherwise(row_id.cast("string")).alias("partition_key"),
        )
    )


def test_stratified_sample_is_representative_subset_of_each_zone(spark, folder):
    rows_by_zone = defaultdict(list)
    for row in collect_readings(
        spark, folder, "zone", "camera_id", "event_time", "congestion_index"
    ):
        if row[3] is not None and math.isfinite(row[3]):
            rows_by_zone[row[0]].append(row)
    sample = collect_rows(dashboards.dashboard_sample(spark, folder))
    z_scores = []
    for zone, rows in rows_by_zone.items():
        zone_sample, sample_size = [row for row in sample if row[0] == zone], min(
            200, len(rows)
        )
        assert len(zone_sample) == sample_size and Counter(
            row[:4] for row in zone_sample
        ) <= Counter(rows)
        assert {row[4:] for row in zone_sample} == {
            (len(rows), len(rows) / sample_size)
        }
        if len(rows) > sample_size:
            values = [row[3] for row in rows]
            mean_diff = statistics.fmean(
                row[3] for row in zone_sample
            ) - statistics.fmean(values)
            z_scores.append(
                abs(mean_diff) / (statistics.pstdev(values) / math.sqrt(sample_size))
            )
    assert z_scores and sum(z_score > 3 for z_score in z_scores) <= math.ceil(
        len(z_scores) / 10
    )
