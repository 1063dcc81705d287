"""Tests that physical plans scale to large inputs and that hot keys are distributed across tasks."""

import contextlib
import io
import math
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow import plans
from roadflow.functions.times import DAY, HOUR, KPI_WINDOW, MINUTE
from roadflow.operators import feed, quality, series
from roadflow.operators.kpis import sliding_totals
from roadflow.plans import sql
from roadflow.session import shared_folder
from roadflow.sources.database import embedded_database
from roadflow.sources.dataset import Dataset
from tests.compare import assert_rows, collect_rows
from tests.datasets import NOON, TICK, make_reading, make_timed_df, write_dataset


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_payload_is_parsed_once_regardless_of_filters(spark, small):
    readings_df = feed.readings_from_records(
        Dataset(spark, small).read("stream_records")
    )
    assert (
        get_query_plan(
            readings_df.filter((F.col("zone") == "Ring") & (F.col("avg_speed") > 1))
        ).count("from_json(")
        == 1
    )


@pytest.mark.parametrize("zones", [20, 80])
def test_sliding_windows_per_task_stay_bounded_as_input_grows(
    spark, monkeypatch, zones
):
    monkeypatch.setattr("roadflow.operators.kpis.WINDOWS_PER_TASK", 2000)
    rows = [
        make_reading(NOON + 5 * n * MINUTE, zone=f"Z{zone}")
        for zone in range(zones)
        for n in range(200)
    ]
    windows_df = sliding_totals(make_timed_df(spark, rows), KPI_WINDOW, MINUTE)
    partition_counts = (
        windows_df.groupBy(F.spark_partition_id(), "readings").count().collect()
    )
    assert {row.readings for row in partition_counts} == {1}
    assert (
        sum(row["count"] for row in partition_counts) == 5 * len(rows)
        and max(row["count"] for row in partition_counts) < 4000
    )


def test_consecutive_runs_are_merged_across_blocks(spark):
    rows = [
        make_reading(NOON + step * KPI_WINDOW, vehicles=1 if step != 70 else 2)
        for step in range(100)
    ]
    runs_df = series.consecutive_runs(
        make_timed_df(spark, rows),
        ["camera_id"],
        "event_time",
        HOUR,
        same=["vehicle_count"],
    )
    assert collect_rows(runs_df.orderBy("first_time").select("length")) == [
        (70,),
        (1,),
        (29,),
    ]


def test_local_folder_and_embedded_database_are_rejected_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="embedded database"):
        embedded_database(cluster_session, "serving")


def test_skewed_key_is_split_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr("roadflow.operators.series.PART_ROWS", 1000)
    df = spark.range(30_000).select(
        F.when(F.col("id") >= 10_000, F.col("id") % 50).alias("camera"), "id"
    )
    split_counts = (
        series.with_skew_splits(df, ["camera"], "id")
        .groupBy("camera", "part")
        .count()
        .collect()
    )
    assert max(row["count"] for row in split_counts) == 1000
    assert all((row.part is None) == (row.camera is not None) for row in split_counts)


@pytest.fixture(scope="module")
def uneven(tmp_path_factory) -> str:
    """Write synthetic readings: a dense day between two sparse days, with duplicates, conflicts, nulls and clock skew."""
    rng = random.Random(5)
    day_start = NOON - 12 * HOUR
    day_end = NOON + 12 * HOUR
    times = [day_start + n * MINUTE / 4 for n in range(150)] + [
        day_end - n * MINUTE / 4 for n in range(150)
    ]
    times += [day_start - n * MINUTE for n in (1, 5, 16)] + [
        day_end + n * MINUTE for n in (1, 5, 15)
    ]
    times += [
        day_start - TICK,
        day_end - TICK,
        NOON,
        NOON.replace(year=1969),
        NOON.replace(year=2036),
    ]
    levels = [
        level
        for _ in times
        for level in [rng.choice([0.6, 0.85, 0.9])] * rng.randint(1, 14)
    ]
    rows = [make_reading(time, level) for time, level in zip(sorted(times), levels)]
    rows += rng.choices(rows, k=40) + [make_reading(day_start, 0.9)] * 120
    rows += [
        make_reading(time, 0.7, vehicles=rng.choice([9, 10, 11]), speed=40.5)
        for time in rng.sample(times, 12)
    ]
    for special_value in (None, math.nan, math.inf):
        rows += [
            make_reading(rng.choice(times), special_value),
            make_reading(rng.choice(times) + TICK, speed=special_value),
        ]
    for name in (None, "", "c0"):
        rows += [
            make_reading(day_start + n * MINUTE, zone=name, camera=name)
            for n in range(-3, 3)
        ] * 2
    rows += [make_reading(day_start + n * DAY, camera="C1") for n in range(-2, 4)]
    rows += [
        make_reading(None),
        make_reading("n/a"),
        make_reading(NOON + TICK, vehicles=None),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("uneven"), readings=rng.sample(rows, len(rows))
    )


def test_only_skewed_blocks_are_isolated_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr("roadflow.operators.series.PART_ROWS", 100)
    camera = F.when(F.col("id") < 100, "C0").alias("camera")
    df = spark.range(1100).select(
        camera, (F.col("id") % 2).alias("at"), F.lit(1).alias("copies")
    )
    regular_df, skewed_df = series.split_skewed_blocks(
        df, ["camera"], {"copies": F.sum}
    )
    assert_rows(regular_df, [("C0", 0, 1), ("C0", 1, 1)] * 50)
    assert_rows(skewed_df, [(None, 0, 500), (None, 1, 500)])


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_stuck_sensor_detection_shuffles_readings_and_day_boundary_runs_once(spark):
    rows = [
        make_reading(NOON + n * KPI_WINDOW, vehicles=max(n, -140))
        for n in range(-144, 144)
    ]
    runs_df = quality.stuck_sensor_runs(make_timed_df(spark, rows))
    assert operators(runs_df).count("Sort") == 2
    assert count_shuffled_rows(runs_df) == len(rows) + 2
    assert_rows(
        runs_df, [("C0", NOON - 12 * HOUR, NOON - 140 * KPI_WINDOW, 5, -140, 40.0, 0.5)]
    )
