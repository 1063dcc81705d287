"""Tests for KPI rules and recurring reports, using inputs whose results can be verified by hand."""

import math

import pytest
from pyspark.sql import functions as F

from roadflow.functions.measures import fast_round
from roadflow.functions.times import DAY, HOUR, KPI_WINDOW, MINUTE, parse_timestamp
from roadflow.operators import kpis, readings
from roadflow.schemas import READING
from roadflow.sources.dataset import Dataset
from tests.compare import assert_rows, collect_rows, utc
from tests.datasets import (
    NOON,
    TICK,
    UNREADABLE_TIMES,
    make_df,
    make_kpi,
    make_reading,
    make_timed_df,
)

EIGHT_AM = utc("2024-03-01 08:00:00")

READINGS = [
    make_reading(EIGHT_AM, 0.60, "Centre", vehicles=10, speed=30.0),
    make_reading(EIGHT_AM + KPI_WINDOW - TICK, 0.80, "Centre", vehicles=30, speed=50.0),
    make_reading(EIGHT_AM + KPI_WINDOW, 0.85, "Centre", vehicles=0, speed=20.0),
    make_reading(EIGHT_AM + DAY + MINUTE, 0.86, "Centre", vehicles=100, speed=48.0),
    make_reading(EIGHT_AM + 2 * MINUTE, None, "Ring", vehicles=None, speed=math.nan),
    make_reading("not-a-time", 0.99, "Ring"),
    make_reading(EIGHT_AM + HOUR, 0.61, None, vehicles=5, speed=45.0),
    make_reading(EIGHT_AM + HOUR + MINUTE, 0.61, "Park", vehicles=5, speed=45.0),
]


@pytest.fixture
def windows(spark):
    return kpis.zone_window_kpis(make_timed_df(spark, READINGS))


def test_windows_are_half_open_and_alert_threshold_is_exclusive(windows):
    assert_rows(
        windows,
        [
            make_kpi(EIGHT_AM, 0.70, "Centre", "NORMAL", 40, 40.0),
            make_kpi(EIGHT_AM, None, "Ring", "NORMAL", None, None),
            make_kpi(EIGHT_AM + KPI_WINDOW, 0.85, "Centre", "CRITICAL", 0, 20.0),
            make_kpi(EIGHT_AM + HOUR, 0.61, "Park", "NORMAL", 5, 45.0),
            make_kpi(EIGHT_AM + HOUR, 0.61, None, "NORMAL", 5, 45.0),
            make_kpi(EIGHT_AM + DAY, 0.86, "Centre", "CRITICAL", 100, 48.0),
        ],
    )


def test_alerts_require_exact_flag_match(windows):
    assert kpis.critical_alerts(windows).count() == 2
    assert kpis.critical_alerts(windows, flag="Y").count() == 0


def test_threshold_and_window_duration_are_configurable(spark):
    hourly_df = kpis.zone_window_kpis(
        make_timed_df(spark, READINGS[:3]), HOUR, threshold=0.8
    )
    assert_rows(
        hourly_df, [("Centre", 100 / 3, 40, 0.75, "NORMAL", EIGHT_AM, EIGHT_AM + HOUR)]
    )


def test_hourly_congestion_averages_readings_not_windows(spark):
    assert_rows(
        kpis.hourly_congestion(make_timed_df(spark, READINGS[:3])),
        [("Centre", EIGHT_AM, EIGHT_AM + HOUR, 0.75)],
    )


def test_floating_point_error_does_not_trigger_alert(spark):
    readings_df = make_timed_df(spark, [make_reading(NOON, 0.7)] * 7).coalesce(1)
    assert readings_df.agg(F.avg("congestion_index")).first()[0] > 0.7
    window = kpis.zone_window_kpis(readings_df).first()
    assert (window.rolling_congestion_index, window.critical_flag) == (0.7, "NORMAL")


def test_extreme_measures_do_not_raise_overflow_errors(spark):
    rows = [make_reading(NOON, 3e38, speed=-1e200)] * 2 + [
        make_reading(NOON, zone="Quay", vehicles=2**63 - 1)
    ] * 2
    expected = [
        make_kpi(NOON, 3e38, vehicles=20, speed=-1e200),
        make_kpi(NOON, zone="Quay", vehicles=2**63 - 1),
    ]
    assert_rows(kpis.zone_window_kpis(make_timed_df(spark, rows)), expected)


def test_kpis_are_identical_regardless_of_row_order(spark, small):
    readings_df = Dataset(spark, small).timed_readings()
    shuffled_df = readings_df.orderBy(F.rand(1)).repartition(7)
    assert set(collect_rows(kpis.zone_window_kpis(readings_df))) == set(
        collect_rows(kpis.zone_window_kpis(shuffled_df))
    )


def test_late_readings_add_raise_and_withdraw_alerts(spark):
    existing_rows = [
        make_reading(NOON, 0.7, "raised"),
        make_reading(NOON, 0.9, "withdrawn"),
        make_reading(NOON, 0.9, "stands"),
    ]
    late_rows = [make_reading(NOON, 0.8, zone) for zone in ("new", "raised", "stands")]
    late_rows += [
        make_reading(NOON, 0.5, "withdrawn"),
        make_reading(NOON, None, "withdrawn"),
    ]
    assert_rows(
        kpis.alert_revisions(
            make_timed_df(spark, existing_rows), make_timed_df(spark, late_rows)
        ),
        [
            ("new", NOON, "new", None, 0.8, 1),
            ("raised", NOON, "raised", 0.7, 0.75, 1),
            ("withdrawn", NOON, "withdrawn", 0.9, 0.7, 2),
        ],
    )


def test_halves_are_rounded_away_from_zero(spark):
    df = spark.createDataFrame(
        [(0.7000005,), (0.7000004,), (-0.0000025,), (math.inf,)], "value double"
    )
    assert collect_rows(df.select(fast_round("value", 6))) == [
        (0.700001,),
        (0.7,),
        (-0.000003,),
        (None,),
    ]


def test_parses_valid_timestamps_and_returns_null_for_invalid(spark):
    valid_times = [
        " 2025-03-17 12:00:00 ",
        "2025-03-17T12:00:00Z",
        "2025-03-17T17:30:00.000+05:30",
        "2025-03-17 12:00:00.0000009",
    ]
    df = spark.createDataFrame(
        [(text,) for text in valid_times + UNREADABLE_TIMES], "text string"
    )
    assert collect_rows(df.select(parse_timestamp("text"))) == [(NOON,)] * len(
        valid_times
    ) + [(None,)] * len(UNREADABLE_TIMES)


def test_status_thresholds_are_exclusive(spark):
    values = [0.6, 0.61, 0.85, 0.86, None, math.nan, 2.55]
    rows = [make_reading(NOON, value, status="BUSY") for value in values]
    classified_df = readings.classify_status(make_df(spark, READING, rows))
    statuses = ["NORMAL", "BUSY", "BUSY", "CRITICAL", "NORMAL", "NORMAL", "CRITICAL"]
    assert collect_rows(classified_df.select("status", "agrees")) == [
        (status, status == "BUSY") for status in statuses
    ]


def test_conforms_inferred_schema_to_declared_schema(spark):
    inferred_schema = "vehicle_count string, Zone string, signal int"
    raw_df = spark.createDataFrame(
        [("12", "Ring", 1), ("twelve", "Quay", 2)], inferred_schema
    )
    conformed_df = readings.conform_to_schema(raw_df)
    assert conformed_df.dtypes == make_df(spark, READING, []).dtypes
    assert collect_rows(conformed_df.select("zone", "vehicle_count", "status")) == [
        ("Ring", 12, None),
        ("Quay", None, None),
    ]
