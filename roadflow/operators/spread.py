"""Spatial clustering of congestion and its propagation between zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.geo import has_valid_coordinates
from roadflow.functions.levels import ALERT_THRESHOLD
from roadflow.functions.measures import is_finite
from roadflow.functions.times import (
    DAY,
    HOUR,
    KPI_WINDOW,
    MINUTE,
    floor_micros,
    to_micros,
)
from roadflow.operators.congestion import congestion_episodes
from roadflow.operators.graph import node_id, with_component
from roadflow.operators.kpis import mean_congestion, window_totals
from roadflow.operators.proximity import (
    with_patch_id,
    neighbouring_zones,
    neighbouring_patches,
)
from roadflow.session import materialize

# Cameras within this distance observe the same traffic.
NEIGHBOUR_RADIUS_M = 500.0

SPILLOVER_LAGS_MINUTES = tuple(range(0, 35, 5))


def hotspot_clusters(
    readings: DataFrame,
    cameras: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Cluster each hour's congested cameras into hotspots: connected components of cameras linked within ``radius_m``.

    A hotspot is identified by its lowest camera id. Zone boundaries are ignored.
    """
    congested = (
        window_totals(readings, HOUR, by=["camera_id"])
        .filter(mean_congestion() > threshold)
        .join(cameras.filter(has_valid_coordinates()), "camera_id")
        .select("window_start", "camera_id", "latitude", "longitude")
    )
    points = with_patch_id(congested, ["window_start"], radius_m)
    edges = neighbouring_patches(points, radius_m, within=["window_start"])
    members = with_component(points, "patch", edges, locality="window_start")
    hotspots = members.groupBy("component").agg(
        F.min("camera_id").alias("hotspot_id"), F.count("*").alias("hotspot_cameras")
    )
    return members.join(hotspots, "component").select(
        "window_start", "camera_id", "hotspot_id", "hotspot_cameras"
    )


def _assign_places(cameras: DataFrame) -> DataFrame:
    """Assign a ``place`` id to each ``zone`` and position in the register.

    A place is either all positions exclusive to one zone, or one position shared by several zones.
    This avoids a pairwise join of zones, however many are registered at the same default position.
    """
    coord_cols = ["latitude", "longitude"]
    geolocated = cameras.filter(
        has_valid_coordinates() & F.col("zone").isNotNull()
    ).select("zone", *coord_cols)
    sites = geolocated.groupBy(*coord_cols).agg(
        (F.min("zone") != F.max("zone")).alias("shared")
    )
    place_id = F.when(F.col("shared"), node_id(*coord_cols)).otherwise(node_id("zone"))
    return geolocated.join(sites, coord_cols).select(
        "zone", *coord_cols, place_id.alias("place")
    )


def congestion_spread_events(
    kpis: DataFrame, cameras: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Merge overlapping or back-to-back congestion episodes in neighbouring zones into events.

    Each episode is a graph node, active at its zone's places from start to end. Episodes active at the same
    place and time are linked to one representative, the leader. Two episodes overlap if and only if one
    starts while the other is active, so leaders of neighbouring places are linked only at start times.
    """
    episodes = congestion_episodes(kpis.filter(F.col("zone").isNotNull()))
    episodes = materialize(
        episodes.withColumn("episode", node_id("zone", "episode_start"))
    )
    places = _assign_places(cameras)
    neighbours = neighbouring_zones(
        places.withColumn("zone", F.col("place")), radius_m
    ).toDF("place", "neighbour")

    start = F.unix_micros("episode_start")
    end = F.unix_micros("episode_end")
    active_windows = episodes.join(
        places.select("zone", "place").distinct(), "zone"
    ).withColumn("at", F.explode(F.sequence(start, end, F.lit(to_micros(KPI_WINDOW)))))
    leaders = materialize(
        active_windows.groupBy("place", "at").agg(
            F.min("episode").alias("leader"),
            F.bool_or(F.col("at") == start).alias("has_start"),
        )
    )
    same_place_edges = active_windows.join(leaders, ["place", "at"]).selectExpr(
        "episode AS a", "leader AS b", "at"
    )
    neighbour_edges = (
        leaders.filter("has_start")
        .selectExpr("leader AS a", "place", "at")
        .join(neighbours, "place")
        .join(
            leaders.selectExpr("leader AS b", "place AS neighbour", "at"),
            ["neighbour", "at"],
        )
        .select("a", "b", "at")
    )
    edges = same_place_edges.unionByName(neighbour_edges).filter(
        F.col("a") != F.col("b")
    )
    return (
        with_component(
            episodes,
            "episode",
            edges.withColumn("day", floor_micros(F.col("at"), DAY)),
            locality="day",
        )
        .groupBy("component")
        .agg(
            F.min_by("zone", F.struct("episode_start", "zone")).alias("origin_zone"),
            F.min("episode_start").alias("event_start"),
            F.max("episode_end").alias("event_end"),
            F.sum("windows").alias("windows"),
            F.count_distinct("zone").alias("zones"),
        )
        .drop("component")
    )


def zone_spillover_lag(
    kpis: DataFrame,
    cameras: DataFrame,
    lags_minutes: Sequence[int] = SPILLOVER_LAGS_MINUTES,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_pairs: int = 12,
    num_salts: int = 16,
) -> DataFrame:
    """Compute the lagged correlation between each zone's congestion and each neighbour's later congestion.

    One side is replicated per neighbour and the other per lag, so their cross product is never shuffled.
    The joins fan out, so hints prevent broadcast joins, which would concentrate the work in the few
    tasks that hold the neighbour list. For the same reason, a zone's windows are salted across
    ``num_salts`` tasks. ``correlation`` is null if either series is constant.
    """
    valid_kpis = kpis.filter(is_finite("rolling_congestion_index"))
    micros = F.unix_micros("window_start")
    congestion = F.col("rolling_congestion_index")
    zone_series = valid_kpis.select(
        "zone",
        micros.alias("at"),
        congestion.alias("here"),
        F.pmod(F.hash(micros), num_salts).alias("salt"),
    )
    neighbours = neighbouring_zones(cameras, radius_m).withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    )
    neighbour_series = valid_kpis.withColumn(
        "lag_minutes", F.explode(F.lit(list(lags_minutes)))
    ).select(
        F.col("zone").alias("neighbour_zone"),
        "lag_minutes",
        (micros - F.col("lag_minutes").cast("long") * to_micros(MINUTE)).alias("at"),
        congestion.alias("there"),
    )
    both_vary = (F.min("here") < F.max("here")) & (F.min("there") < F.max("there"))
    correlation = F.try_divide(
        F.covar_pop("here", "there"), F.stddev_pop("here") * F.stddev_pop("there")
    )
    return (
        zone_series.join(neighbours.hint("shuffle_hash"), ["zone", "salt"])
        .join(neighbour_series.hint("merge"), ["neighbour_zone", "at"])
        .groupBy("zone", "neighbour_zone", "lag_minutes")
        .agg(
            F.count("*").alias("window_pairs"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("window_pairs") >= min_pairs)
    )
