"""Compare neighbours, hotspots and connected components with brute-force results on dense and edge-case inputs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadflow.functions.geo import EARTH_RADIUS_M
from roadflow.functions.times import KPI_WINDOW
from roadflow.operators import proximity, spread
from roadflow.operators.graph import connected_components
from roadflow.schemas import CAMERA
from tests.compare import assert_rows
from tests.datasets import (
    NOON,
    make_df,
    make_kpi,
    make_kpi_df,
    make_reading,
    make_timed_df,
)

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def distance(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[2:4], *b[2:4]))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, h)))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


@pytest.fixture(scope="module")
def cameras():
    """Return cameras that cover spatial edge cases.

    Includes sparse points, dense clusters, identical coordinates, the North Pole,
    the antimeridian, and cluster pairs just inside and outside the 500 m radius.
    """
    rng = random.Random(3)

    def make_cluster(count, latitude, longitude, extent_m):
        return [
            (
                latitude + rng.uniform(0, extent_m) * DEGREES_PER_METRE,
                longitude + rng.uniform(0, extent_m) * DEGREES_PER_METRE,
            )
            for _ in range(count)
        ]

    points = (
        make_cluster(150, 48, 11, 6000)
        + make_cluster(80, 48.01, 11.01, 40)
        + make_cluster(30, 48.02, 11.02, 0.5)
    )
    points += [(48.03, 11.03)] * 20
    points += [
        (90 - rng.uniform(0, 900) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(20)
    ] + [(90.0, 0.0)]
    points += [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in make_cluster(30, -17, 179.99, 2500)
    ]
    for index, gap_m in enumerate((498, 499.5, 500.2, 503)):
        points += make_cluster(25, 0, index, 10) + make_cluster(
            25, (10 + gap_m) * DEGREES_PER_METRE, index, 10
        )
    rng.shuffle(points)
    return [
        (
            f"C{camera_index}",
            f"Z{rng.randrange(300)}",
            round(latitude, 6),
            round(longitude, 6),
            2020,
        )
        for camera_index, (latitude, longitude) in enumerate(points)
    ]


def test_nearest_cameras(spark, cameras):
    expected = []
    for camera in cameras:
        distances = {
            other[0]: distance(camera, other)
            for other in cameras
            if other is not camera
        }
        neighbours = sorted(
            (round(d, 3), other, d) for other, d in distances.items() if d <= 1000
        )
        expected += [
            (camera[0], rank, other, d)
            for rank, (_, other, d) in enumerate(neighbours[:3], 1)
        ]
    actual = proximity.nearest_cameras(make_df(spark, CAMERA, cameras)).collect()
    assert {row[:3]: pytest.approx(row[3], abs=1e-6) for row in actual} == {
        row[:3]: row[3] for row in expected
    }
    assert len(actual) == len(expected)


def test_neighbouring_zones(spark, cameras):
    expected = {
        (a[1], b[1])
        for a in cameras
        for b in cameras
        if a[1] != b[1] and distance(a, b) <= 500
    }
    assert_rows(
        proximity.neighbouring_zones(make_df(spark, CAMERA, cameras), 500), expected
    )


def test_hotspots(spark, cameras, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    congested = [camera for index, camera in enumerate(cameras) if index % 5]
    components = find_connected_components(
        [c[0] for c in congested],
        [(a[0], b[0]) for a in congested for b in congested if distance(a, b) <= 500],
    )
    readings_df = make_timed_df(
        spark,
        [
            make_reading(NOON, 0.71 if c in congested else 0.7, camera=c[0])
            for c in cameras
        ],
    )
    assert_rows(
        spread.hotspot_clusters(readings_df, make_df(spark, CAMERA, cameras)),
        [
            (NOON, camera, min(component), len(component))
            for camera, component in components.items()
        ],
    )


def test_spread_events(spark, cameras):
    rng = random.Random(9)
    windows = sorted(
        {(rng.randrange(40), f"Z{rng.randrange(310)}") for _ in range(700)}
    )
    adjacent_zones = {
        (a[1], b[1]) for a in cameras for b in cameras if distance(a, b) <= 500
    }
    adjacent_zones |= {(zone, zone) for _, zone in windows}
    edges = [
        (a, b)
        for a in windows
        for b in windows
        if abs(a[0] - b[0]) <= 1 and (a[1], b[1]) in adjacent_zones
    ]
    expected = []
    for event in {
        frozenset(component)
        for component in find_connected_components(windows, edges).values()
    }:
        (first_window, origin_zone), (last_window, _) = min(event), max(event)
        bounds = NOON + first_window * KPI_WINDOW, NOON + (last_window + 1) * KPI_WINDOW
        expected.append(
            (origin_zone, *bounds, len(event), len({zone for _, zone in event}))
        )
    kpis_df = make_kpi_df(
        spark,
        [
            make_kpi(NOON + window_index * KPI_WINDOW, 0.9, zone)
            for window_index, zone in windows
        ],
    )
    assert_rows(
        spread.congestion_spread_events(kpis_df, make_df(spark, CAMERA, cameras)),
        expected,
    )


def test_many_colocated_zones_form_one_event_without_pairwise_join(spark):
    zones_df = spark.range(20_000).select(F.col("id").cast("string").alias("zone"))
    cameras_df = zones_df.withColumns({"latitude": F.lit(0.0), "longitude": F.lit(0.0)})
    kpis_df = make_kpi_df(
        spark, [make_kpi(NOON, 0.9, str(zone)) for zone in range(20_000)]
    )
    assert_rows(
        spread.congestion_spread_events(kpis_df, cameras_df),
        [("0", NOON, NOON + KPI_WINDOW, 20_000, 20_000)],
    )


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", 6)
    rng = random.Random(5)
    nodes = [f"{rng.getrandbits(64):016x}" for _ in range(3000)]
    edges = list(zip(nodes[:1000], nodes[1:1000])) + [
        (nodes[1000], node) for node in nodes[1000:2000]
    ]
    edges += [tuple(rng.sample(nodes[2000:], 2)) for _ in range(600)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert_rows(
        labels_df, [(node, min(component)) for node, component in components.items()]
    )
