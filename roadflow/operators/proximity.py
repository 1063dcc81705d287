"""Grid-based spatial joins that avoid all-pairs comparison, even where cameras are dense.

Positions are binned into cubic cells in Earth-centred (ECEF) coordinates. With cells at least half as wide
as the search radius, any point in range is at most two cells away on each axis, and so lies in one of
eight *blocks* of 4x4x4 cells. Candidate pairs can therefore be found with an equi-join on the block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.geo import distance_m, to_ecef, has_valid_coordinates
from roadflow.functions.measures import to_fixed_point
from roadflow.operators.graph import node_id
from roadflow.session import materialize

_AXES = ("x", "y", "z")
_SITE = ("latitude", "longitude")

# The search radius shrinks by a factor of four at each scale: from 1 km down to 24 cm.
_SCALES = 7

# This ratio of radius to cell width keeps the cell diagonal just under the radius.
_PATCH_CELLS_PER_RADIUS = 1.75

# An unresolved cell is subdivided into 2**3 parts along each axis.
_SPLIT_BITS = 3


def _grid_cell(width: Column | float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / width).alias(axis) for axis in _AXES])


def _parent_cell(cell: str, bits: int) -> Column:
    return F.struct(
        *[F.shiftright(f"{cell}.{axis}", bits).alias(axis) for axis in _AXES]
    )


def _containing_block(cell: str) -> Column:
    return _parent_cell(cell, 2)


def _neighbouring_blocks(cell: str) -> Column:
    blocks = [
        f"struct(shiftright({cell}.x + {dx}, 2) AS x, shiftright({cell}.y + {dy}, 2) AS y,"
        f" shiftright({cell}.z + {dz}, 2) AS z)"
        for dx, dy, dz in product((-2, 2), repeat=3)
    ]
    return F.explode(F.expr(f"array({', '.join(blocks)})"))


def nearest_cameras(
    cameras: DataFrame, num_neighbours: int = 3, radius_m: float = 1000.0
) -> DataFrame:
    """Find each camera's nearest neighbours within the radius, ranked by distance in millimetres, then by id.

    Cameras at the same site share one search, and only the first ``num_neighbours + 1`` are candidates.
    Each site uses the smallest radius at which its own cell contains enough cameras, since no
    camera beyond it can then be a nearest neighbour. The result is therefore exact, and the
    cost per camera does not grow with camera density.
    """
    num_candidates = num_neighbours + 1
    valid_cameras = cameras.filter(has_valid_coordinates()).select("camera_id", *_SITE)
    candidates = (
        valid_cameras.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*_SITE).orderBy("camera_id")),
        )
        .filter(F.col("place") <= num_candidates)
        .withColumns(to_ecef())
        .withColumn(
            "reach", F.explode(F.lit([radius_m / 4**scale for scale in range(_SCALES)]))
        )
        .withColumn("cell", _grid_cell(F.col("reach") / 2))
    )
    dense_cells = (
        candidates.groupBy("reach", "cell")
        .count()
        .filter(F.col("count") >= num_candidates)
    )
    site_queries = (
        candidates.filter(F.col("place") == 1)
        .join(dense_cells, ["reach", "cell"], "left")
        .filter(F.col("count").isNotNull() | (F.col("reach") == radius_m))
        .groupBy(*_SITE)
        .agg(F.min("reach").alias("reach"), F.min_by("cell", "reach").alias("cell"))
        .withColumn("block", _neighbouring_blocks("cell"))
    )
    targets = candidates.select(
        "reach",
        _containing_block("cell").alias("block"),
        F.col("camera_id").alias("neighbour_id"),
        F.col("latitude").alias("their_latitude"),
        F.col("longitude").alias("their_longitude"),
    )
    sort_keys = (to_fixed_point("distance_m", 3), "neighbour_id")
    site_neighbours = (
        site_queries.join(targets, ["reach", "block"])
        .withColumn(
            "distance_m", distance_m(*_SITE, "their_latitude", "their_longitude")
        )
        .filter(F.col("distance_m") <= F.col("reach"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(*_SITE).orderBy(*sort_keys))
        )
        .filter(F.col("place") <= num_candidates)
    )
    return (
        valid_cameras.join(site_neighbours, list(_SITE))
        .filter(F.col("camera_id") != F.col("neighbour_id"))
        .withColumn(
            "neighbour_rank",
            F.row_number().over(Window.partitionBy("camera_id").orderBy("place")),
        )
        .filter(F.col("neighbour_rank") <= num_neighbours)
        .select("camera_id", "neighbour_rank", "neighbour_id", "distance_m")
    )


def with_patch_id(
    points: DataFrame, group_keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Add a ``patch`` id per group and grid cell. All points in a patch are within the radius of each other."""
    cells = points.withColumns(to_ecef()).withColumn(
        "cell", _grid_cell(radius_m / _PATCH_CELLS_PER_RADIUS)
    )
    return materialize(
        cells.withColumn("patch", node_id(*group_keys, "cell")).drop("cell")
    )


def neighbouring_patches(
    points: DataFrame, radius_m: float, within: Sequence[str] = ()
) -> DataFrame:
    """Find patch pairs ``a`` and ``b`` that match on ``within`` and have points within the radius of each other.

    ``points`` is the output of ``with_patch_id``. The join compares cells rather than individual points.
    A cell pair is accepted if its sample points are in range and pruned if its bounding boxes are
    not. The few remaining pairs are subdivided into smaller cells until they are resolved.
    """

    def compute_bounding_boxes(depth: int) -> DataFrame:
        width = radius_m / _PATCH_CELLS_PER_RADIUS / 2 ** (_SPLIT_BITS * depth)
        return points.groupBy(*within, "patch", _grid_cell(width).alias("cell")).agg(
            F.struct(
                *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
                *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
                F.min(F.struct(*_SITE)).alias("sample"),
            ).alias("box")
        )

    def rename_for_join(cells: DataFrame, side: str) -> DataFrame:
        return cells.withColumnsRenamed(
            {"patch": side, "cell": f"{side}_cell", "box": f"{side}_box"}
        )

    squared_gaps = [
        f"pow(greatest(0, a_box.low_{x} - b_box.high_{x}, b_box.low_{x} - a_box.high_{x}), 2)"
        for x in _AXES
    ]
    boxes_in_range = F.sqrt(F.expr(" + ".join(squared_gaps))) <= radius_m + 1e-6
    can_split = F.expr(
        " OR ".join(
            f"{side}_box.low_{x} < {side}_box.high_{x}" for side in "ab" for x in _AXES
        )
    )
    samples_in_range = (
        distance_m(*[f"{side}_box.sample.{name}" for side in "ab" for name in _SITE])
        <= radius_m
    )

    cells = compute_bounding_boxes(0)
    pairs = (
        rename_for_join(cells.withColumn("block", _neighbouring_blocks("cell")), "a")
        .join(
            rename_for_join(cells.withColumn("block", _containing_block("cell")), "b"),
            [*within, "block"],
        )
        .filter(F.col("a") < F.col("b"))
    )
    matches = []
    for depth in count(1):
        candidates = pairs.filter(boxes_in_range & (samples_in_range | can_split))
        candidates = materialize(
            candidates.select(
                *within, "a", "b", "a_cell", "b_cell", samples_in_range.alias("touches")
            )
        )
        matches.append(candidates.filter("touches").select(*within, "a", "b"))
        pairs = candidates.filter(~F.col("touches")).join(
            matches[-1], ["a", "b"], "left_anti"
        )
        if pairs.isEmpty():
            break
        subcells = (
            compute_bounding_boxes(depth)
            .drop(*within)
            .withColumn("parent", _parent_cell("cell", _SPLIT_BITS))
        )
        for side in "ab":
            pairs = pairs.withColumnRenamed(f"{side}_cell", "parent")
            pairs = pairs.join(rename_for_join(subcells, side), [side, "parent"]).drop(
                "parent"
            )
    return reduce(DataFrame.unionByName, matches)


def neighbouring_zones(cameras: DataFrame, radius_m: float) -> DataFrame:
    """Return pairs of distinct zones with cameras within the radius of each other, in both directions."""
    valid_cameras = cameras.filter(
        has_valid_coordinates() & F.col("zone").isNotNull()
    ).select("zone", *_SITE)
    points = with_patch_id(valid_cameras, ["zone"], radius_m)
    patch_zones = points.select("patch", "zone").distinct()
    reversed_pair = F.struct(
        F.col("neighbour_zone").alias("zone"), F.col("zone").alias("neighbour_zone")
    )
    symmetric_pairs = F.array(F.struct("zone", "neighbour_zone"), reversed_pair)
    return (
        neighbouring_patches(points, radius_m)
        .join(patch_zones.toDF("a", "zone"), "a")
        .join(patch_zones.toDF("b", "neighbour_zone"), "b")
        .filter(F.col("zone") != F.col("neighbour_zone"))
        .select(F.inline(symmetric_pairs))
        .distinct()
    )
