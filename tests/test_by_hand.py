"""Edge case tests for the analytic operators, using small inputs with hand-computed expected results."""

import math

import pytest

from roadflow.functions.times import DAY, HOUR, MINUTE
from roadflow.operators import feed, kpis, readings, spread
from roadflow.schemas import CAMERA, FILE_LINE, READING, STREAM_RECORD
from tests.compare import assert_rows
from tests.datasets import (
    NOON,
    TICK,
    make_df,
    make_kpi,
    make_kpi_df,
    make_payload,
    make_reading,
)

MIDNIGHT = NOON + 12 * HOUR


def at_minute(minutes):
    return MIDNIGHT + minutes * MINUTE


def test_lateness_requires_lag_above_allowance_and_ignores_future_timestamps(spark):
    event_times = [
        NOON,
        NOON + DAY,
        NOON - 10 * MINUTE,
        NOON - 10 * MINUTE - TICK,
        NOON - 12 * MINUTE,
        NOON - 2 * HOUR,
    ]
    rows = [
        (seq_num, "shard", "C0", NOON, make_payload(make_reading(event_time)))
        for seq_num, event_time in enumerate(event_times)
    ]
    lateness_df = feed.arrival_lateness(make_df(spark, STREAM_RECORD, rows)).filter(
        "allowance_minutes <= 180"
    )
    assert_rows(lateness_df, [(10, 5, 3, 2), (60, 5, 1, 1), (180, 5, 0, 0)])


def test_spillover_detects_five_minute_lag_between_neighbouring_zones(spark):
    series = [0.1, 0.9] * 6
    lags = {"A": 0, "B": 5, "C": 5}
    rows = [
        make_kpi(at_minute(5 * n + lag), value, zone)
        for zone, lag in lags.items()
        for n, value in enumerate(series)
    ]
    locations = [("A", 50.0), ("A", 50.0), ("B", 50.0044), ("C", 49.9954)]
    cameras = make_df(
        spark,
        CAMERA,
        [
            (str(n), zone, latitude, 8.0, 2020)
            for n, (zone, latitude) in enumerate(locations)
        ],
    )
    assert_rows(
        spread.zone_spillover_lag(make_kpi_df(spark, rows), cameras),
        [("A", "B", 5, 12, 1.0)],
    )


def test_reconciliation_flags_missing_duplicate_and_unknown_lines_and_ignores_blanks(
    spark,
):
    sent = [
        (n, "shard", "C0", NOON, text)
        for n, text in enumerate([b"a\r\nb\n", b"b", b" \n", b"c\n"])
    ]
    delivered = [
        ("file", n, line) for n, line in enumerate(["a", "b", "c", "c", "d", ""], 1)
    ]
    mismatches_df = feed.reconcile_delivery(
        make_df(spark, STREAM_RECORD, sent), make_df(spark, FILE_LINE, delivered)
    )
    assert_rows(
        mismatches_df,
        [("b", 2, 1, "lost"), ("c", 1, 2, "doubled"), ("d", 0, 1, "unknown")],
    )


def test_enrichment_requires_exact_camera_id_match(spark):
    cameras = make_df(
        spark,
        CAMERA,
        [("C0", "Quay", 52.5, 13.4, 2019), ("C1", None, None, None, None)],
    )
    rows = [
        make_reading(NOON, camera=camera)
        for camera in ("C0", "C0", "C1", None, "C0 ", "c0", "C9")
    ]
    enriched_df = readings.enrich_with_cameras(make_df(spark, READING, rows), cameras)
    assert_rows(
        enriched_df.select(
            "camera_id",
            "zone",
            "camera_zone",
            "latitude",
            "longitude",
            "installation_year",
            "registered",
        ),
        [
            *[("C0", "Ring", "Quay", 52.5, 13.4, 2019, True)] * 2,
            ("C1", "Ring", None, None, None, None, True),
            *[
                (camera, "Ring", None, None, None, None, False)
                for camera in (None, "C0 ", "c0", "C9")
            ],
        ],
    )
