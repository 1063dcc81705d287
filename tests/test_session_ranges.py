"""Tests for the time ranges used to look up stored sessions that a micro-batch may extend."""

from roadflow.functions.times import DAY, MINUTE, to_micros
from roadflow.streaming.jams import covering_ranges


def make_sessions_df(spark, start_times):
    df = spark.createDataFrame(
        [(start, start + to_micros(MINUTE)) for start in start_times],
        "first long, last long",
    )
    return df.selectExpr(
        "timestamp_micros(first) AS first_time", "timestamp_micros(last) AS last_time"
    )


def test_bounded_number_of_ranges_covers_sessions_with_extreme_clock_skew(spark):
    normal_start_times = [to_micros(20_000 * DAY) + offset for offset in range(5_000)]
    start_times = normal_start_times + [
        day * to_micros(DAY) for day in range(-700_001, 2_900_000, 1_300)
    ]
    ranges = covering_ranges(make_sessions_df(spark, start_times))
    assert len(ranges) < 100
    assert (normal_start_times[0], normal_start_times[-1] + to_micros(MINUTE)) in ranges
    assert all(
        any(lower <= start <= upper - to_micros(MINUTE) for lower, upper in ranges)
        for start in start_times
    )


def test_empty_input_returns_no_ranges(spark):
    assert covering_ranges(make_sessions_df(spark, [])) == []
