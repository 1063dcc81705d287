"""Tests for repairing camera IDs and zones. The camera registry and its misspellings are synthetic."""

import math

import pytest
from roadflow.operators.repair import repair_readings
from roadflow.schemas import CAMERA, READING
from roadflow.sources.tables import Table
from tests.compare import assert_rows
from tests.datasets import make_df, make_reading

CAMERA_ZONES = {
    "CAM1": "Ring",
    "cam1": "quay",
    "CAM2": "ring",
    "CAM3": "Ring",
    "CAM4": "Quay",
    "CAMÉ": "Café",
    "CAM5": " ",
}
CAMERA_REGISTRY_ROWS = [
    (camera, zone, None, None, None) for camera, zone in CAMERA_ZONES.items()
]
REPAIR_CASES = [
    (("CAM1", "Ring"), ("CAM1", "Ring")),
    (("cam1", None), ("cam1", "Quay")),
    ((" Cam1 ", ""), ("CAM1", "Ring")),
    (("CAM2", "  "), ("CAM2", "Ring")),
    (("CAM1", " QUAY"), ("CAM1", "Quay")),
    (("camé", "CAFÉ"), ("CAMÉ", "Café")),
    (("CAM1\t", "Cafe"), ("CAM1\t", "Cafe")),
    (("CAM1", "Mill "), ("CAM1", "Mill ")),
    (("cam5", None), ("CAM5", None)),
    (("CAM9", ""), ("CAM9", "")),
    ((None, "RING"), (None, "Ring")),
    ((" ", None), (" ", None)),
    ((None, None), (None, None)),
]


def test_repair_normalizes_and_fills_names_without_overriding_and_is_idempotent(spark):
    rows = [
        make_reading("soon", math.nan, zone, camera)
        for (camera, zone), _ in REPAIR_CASES * 2
    ]
    repaired_df = repair_readings(
        make_df(spark, READING, rows), make_df(spark, CAMERA, CAMERA_REGISTRY_ROWS)
    )
    assert_rows(
        repaired_df,
        [
            (*make_reading("soon", None, zone, camera), *raw)
            for raw, (camera, zone) in REPAIR_CASES * 2
        ],
    )
    rerun_df = repair_readings(
        repaired_df, make_df(spark, CAMERA, CAMERA_REGISTRY_ROWS)
    )
    assert_rows(
        rerun_df.select("camera_id", "zone"),
        [expected for _, expected in REPAIR_CASES * 2],
    )
