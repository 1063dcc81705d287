"""Tests that trained models outperform their baselines on held-out days without leaking future data."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.functions.times import HOUR
from roadflow.models import zone_profiles
from roadflow.plans import live, sql
from roadflow.plans.forecasting import FORECAST_ORIGIN
from roadflow.sources.dataset import Dataset
from tests.compare import assert_rows, collect_rows, run_in_duckdb
from tests.datasets import NOON, make_reading, make_timed_df


def compute_hourly_means(rows) -> dict:
    values = defaultdict(list)
    for zone, event_time, congestion in rows:
        if congestion is not None and 0 <= congestion <= 1:
            values[zone, event_time.replace(minute=0, second=0, microsecond=0)].append(
                congestion
            )
    return {key: statistics.fmean(group) for key, group in values.items()}


def mean_absolute_error(pairs) -> float:
    return statistics.fmean(abs(a - b) for a, b in pairs)


def inject_congestion_from(readings_df, start_time):
    congestion = F.when(F.col("event_time") >= start_time, 1.0).otherwise(
        F.col("congestion_index")
    )
    return readings_df.withColumn("congestion_index", congestion)


@pytest.fixture(scope="module")
def readings(spark, medium):
    return Dataset(spark, medium).timed_readings()


def test_streaming_forecasts_outperform_persistence_baseline(spark, medium):
    forecasts = collect_rows(live.stream_forecast_scoring(spark, medium))
    decoded = run_in_duckdb(medium, sql.load_statement("keyed_record_decode"))
    decoded = decoded.select(["zone", "event_time", "congestion_index"])
    means = compute_hourly_means(
        row for row in collect_rows(decoded) if row[1] and row[1] >= FORECAST_ORIGIN
    )
    assert_rows(
        [row[:3] for row in forecasts], [(*key, value) for key, value in means.items()]
    )
    eval_rows = [
        (means[z, h + HOUR], baseline, predicted)
        for z, h, baseline, predicted in forecasts
        if (z, h + HOUR) in means
    ]
    assert mean_absolute_error(
        (row[0], row[2]) for row in eval_rows
    ) < 0.9 * mean_absolute_error(row[:2] for row in eval_rows)


def test_clusters_zones_by_daily_profile_regardless_of_congestion_level(spark):
    peak_hours = (2, 7, 12, 17, 21)
    rows = [
        make_reading(
            NOON.replace(hour=hour),
            level / 20 + (0.5 + level / 100) * (abs(hour - peak) <= 1),
            f"{peak}/{level}",
        )
        for peak in peak_hours
        for level in range(6)
        for hour in list(range(24)) * 5
    ]
    clusters = defaultdict(set)
    readings_df = make_timed_df(spark, [*rows, make_reading(NOON, zone="rare")])
    for zone, _, _, cluster, _ in zone_profiles.cluster_zones(readings_df).collect():
        clusters[cluster].add(zone.partition("/")[0])
    assert sorted(clusters) == list(range(5))
    assert sorted(map(list, clusters.values())) == sorted(
        [str(peak)] for peak in peak_hours
    )


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, request, dataset):
    readings_df = Dataset(spark, request.getfixturevalue(dataset)).timed_readings()
    rows_by_zone = defaultdict(list)
    for zone, event_time, congestion in collect_rows(
        readings_df.select("zone", "event_time", "congestion_index")
    ):
        if congestion is not None and 0 <= congestion <= 1:
            rows_by_zone[zone].append((event_time.hour, congestion))
    assignments = zone_profiles.cluster_zones(readings_df).collect()
    assert {row.zone for row in assignments} == {
        zone for zone, rows in rows_by_zone.items() if len(rows) >= 100
    }

    profiles = {}
    for row in assignments:
        rows = rows_by_zone[row.zone]
        mean = statistics.fmean(value for _, value in rows)
        assert (row.readings, row.avg_congestion) == (len(rows), pytest.approx(mean))
        values_by_hour = [
            [value for event_hour, value in rows if event_hour == hour]
            for hour in range(24)
        ]
        profiles[row.zone] = [
            statistics.fmean(values or [mean]) - mean for values in values_by_hour
        ]
    centroids = {
        cluster: np.mean(
            [profiles[row.zone] for row in assignments if row.cluster == cluster],
            axis=0,
        )
        for cluster in {row.cluster for row in assignments}
    }
    assert len(centroids) == min(5, len(assignments))
    for row in assignments:
        distances = {
            cluster: math.dist(profiles[row.zone], centroid)
            for cluster, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster], abs=1e-9)
        assert distances[row.cluster] == min(distances.values())
