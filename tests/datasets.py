"""Builders for small test datasets. All data is synthetic, including the corrupted payloads and lines."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow.functions.times import DAY, HOUR, KPI_WINDOW, MINUTE
from roadflow.operators.readings import with_valid_event_time
from roadflow.schemas import KPI, READING
from roadflow.sources.dataset import TABLES
from tests.compare import utc

TICK = timedelta(microseconds=1)
NOON = utc("2025-03-17 12:00:00")

ZONES = ["Ring", "Quay", 'Old "Mill", East', None]
RARE_ZONES = [
    "",
    " ",
    "ring",
    "Ring ",
    "Café",
    "Café",
    "\U0001f6a6",
    "￮",
    "back\\slash",
    "two\nlines",
    "L" * 400,
]
CAMERA_IDS = ["C0", "C1", "C2", "C3"]
RARE_CAMERA_IDS = [
    None,
    "",
    " ",
    "c0",
    "C0 ",
    "UNLISTED",
    "POLE1",
    "POLE2",
    "EAST",
    "WEST",
    "MAST1",
    "MAST2",
    "LOST",
]

UNREADABLE_TIMES = [
    None,
    "",
    "n/a",
    "1741339800",
    "13/03/2025 17:40",
    "2025-02-30 10:00:00",
    "0000-00-00 00:00:00",
]
UNREADABLE_TIMES += [
    "2025",
    "10:00:00",
    "2025-03-03 24:00:00",
    "now",
    "2025-03-03 10:00:00 Europe/Paris",
]

MALFORMED_PAYLOADS = [
    b"",
    b"\n",
    b"   \n",
    b"ping\n",
    b"null\n",
    b"42\n",
    b"[]\n",
    b'[{"zone": "Ring", "timestamp": "2025-03-17 10:00:00"}]\n',
    b'{"zone": "Ring", "timestamp": "2025-03-17 10:00:00"\n',
    b'{"zone": "Ring", "timestamp": "2025-03-17 10:00:00"}{"zone": "Quay"}\n',
    b'{"zone": "Ring", "timestamp": "2025-03-17 10:00:00"},{"zone": "Quay"}\n',
    b'{"zone": "Ring", "timestamp": "2025-03-17 10:00:00"},null]}\n',
    b'{"zone": "Ring", "timestamp": "2025-03-17 10:00:00"} ok\n',
    b'{"zone": "Ring", "timestamp": "2025-03-17 10:00:00",}\n',
    b"{'zone': 'Ring', 'timestamp': '2025-03-17 10:00:00'}\n",
    b'{"zone": 7, "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"status": {"code": 1}, "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"camera_id": true, "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"timestamp": 1741339800}\n',
    b'{"vehicle_count": 3.0, "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"vehicle_count": "3", "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"vehicle_count": "", "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"avg_speed": NaN, "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"avg_speed": "NaN", "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"congestion_index": [0.9], "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"zone": "Ri\xffng", "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"zone": "Ring\xe2\x82", "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"zone": "Ri\nng", "timestamp": "2025-03-17 10:00:00"}\n',
]

UNUSUAL_PAYLOADS = [
    b"{}",
    b' \t{"zone": "Ring", "timestamp": "2025-03-17 10:00:00", "avg_speed": 40, "congestion_index": 9e-1} \r\n',
    b'{\r\n "timestamp": "2025-03-17 10:00:00",\r\n "zone": "Qu\\"ay\\\\"\r\n}\r\n',
    b'{"Zone": 1, "fault": "x", "seal": 1, "health": {"zone": 7, "fans": [{"on": true}]},'
    b' "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"lanes": [1, 2.5, "x"], "night": false, "signal": -3, "spare": null, "odd`name": {},'
    b' "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"zone": "12", "camera_id": "true", "status": "[1]", "timestamp": "2025-03-17 10:00:00"}\n',
    b'{"fans": [{"rpm": 1}, {"RPM": 2.5, "": null, "a b`<c>": [[]], "OBJECT<": 1, "VOID": 1}], "": 1}\n',
    b'{"probe": {"": null, "a b`<c>": [[]], "OBJECT<": 1, "VOID": 1e400, "select": 0.000001}}\n',
    b'{"lanes": [], "night": true, "signal": -3.0, "health": {"up": null}}\n',
]


def as_arrow(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(as_arrow(schema, rows), schema)


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset with the given rows, leaving unspecified tables empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            as_arrow(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_reading(
    timestamp,
    congestion=0.5,
    zone="Ring",
    camera="C0",
    vehicles=10,
    speed=40.0,
    status=None,
) -> tuple:
    timestamp_str = (
        str(timestamp.replace(tzinfo=None))
        if isinstance(timestamp, datetime)
        else timestamp
    )
    return camera, timestamp_str, zone, vehicles, speed, congestion, status


def make_timed_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_valid_event_time(make_df(spark, READING, rows))


def make_payload(row: Sequence) -> bytes:
    return json.dumps(dict(zip(READING.names, row))).encode() + b"\n"


def make_kpi(
    start: datetime, congestion=0.5, zone="Ring", flag=None, vehicles=10, speed=40.0
) -> tuple:
    flag = flag or ("CRITICAL" if congestion and congestion > 0.7 else "NORMAL")
    return zone, speed, vehicles, congestion, flag, start, start + KPI_WINDOW


def make_kpi_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, KPI, rows)


def _pick(
    rng: random.Random,
    common_values: Sequence,
    rare_values: Sequence,
    rare_probability: float = 0.1,
):
    return rng.choice(rare_values if rng.random() < rare_probability else common_values)


def _format_time_randomly(rng: random.Random, timestamp: datetime) -> str:
    naive = timestamp.replace(tzinfo=None)
    offset = timezone(rng.choice([5.5 * HOUR, -3 * HOUR]))
    return _pick(
        rng,
        [str(naive)],
        [
            f" {naive} ",
            f"{naive.isoformat()}Z",
            timestamp.astimezone(offset).isoformat(),
        ],
    )


def _edge_case_reading(
    rng: random.Random, timestamp: datetime, finite: bool = False
) -> tuple:
    non_finite_values = [] if finite else [math.nan, math.inf, -math.inf]
    return make_reading(
        _pick(rng, [_format_time_randomly(rng, timestamp)], UNREADABLE_TIMES, 0.04),
        _pick(
            rng,
            [0.0, 0.3, 0.6, 0.61, 0.7, 0.8, 0.85, 0.86, 0.9, 1.0],
            [None, -1.0, 2.55, *non_finite_values],
        ),
        _pick(rng, ZONES, RARE_ZONES),
        _pick(rng, CAMERA_IDS, RARE_CAMERA_IDS, 0.25),
        _pick(rng, [0, 5, 10, 50], [None, -1, 65535]),
        _pick(rng, [0.0, 20.5, 33.3, 60.0], [None, -1.0, 999.9, *non_finite_values]),
        _pick(rng, ["NORMAL", "BUSY", "CRITICAL"], [None, "", "busy ", "é" * 50]),
    )


def _time_near_boundary(
    rng: random.Random, start: datetime, num_windows: int
) -> datetime:
    return (
        start
        + rng.randrange(num_windows) * KPI_WINDOW
        + rng.choice([0 * TICK, 0 * TICK, TICK, -TICK, 2 * MINUTE])
    )


def _edge_case_readings(rng: random.Random) -> list[tuple]:
    """Generate 15 nights of readings around midnight, on and near window boundaries, plus a frozen camera."""
    first_night = utc("2025-03-02 22:00:00")
    timestamps = [
        _time_near_boundary(rng, first_night + rng.randrange(15) * DAY, 48)
        for _ in range(3000)
    ]
    for skewed_start in (utc("1969-12-31 23:00:00"), utc("2036-02-07 00:00:00")):
        timestamps += [_time_near_boundary(rng, skewed_start, 24) for _ in range(20)]
    rows = [_edge_case_reading(rng, timestamp) for timestamp in timestamps]
    for index in range(120):
        vehicles = 7 if index % 23 not in (6, 9, 10, 17) else index
        rows.append(
            make_reading(
                first_night + index * 50 * MINUTE, camera="FROZEN", vehicles=vehicles
            )
        )
    rows += [
        make_reading(first_night + gap, camera="PAUSED")
        for gap in (0 * HOUR, 3 * HOUR, 6 * HOUR + TICK)
    ]
    return rows + rng.sample(rows, 200)


def _edge_case_records(rng: random.Random) -> list[tuple]:
    """Generate one night of records with clock drift at and near the tolerance, plus repeated retries."""
    start = utc("2025-03-17 16:00:00")
    messages = []
    for _ in range(1200):
        arrival = _time_near_boundary(rng, start, 200)
        clock_reset_drift = utc("1969-12-31 23:00:00") - arrival
        drifts = [
            4 * HOUR,
            4 * HOUR + TICK,
            -4 * HOUR,
            -4 * HOUR - TICK,
            -3 * DAY,
            4000 * DAY,
            clock_reset_drift,
        ]
        drift = _pick(rng, [0 * MINUTE, -5 * MINUTE, 25 * MINUTE], drifts, 0.2)
        row = _edge_case_reading(rng, arrival + drift, finite=True)
        messages.append(
            (_pick(rng, [row[0] or "gateway"], ["gateway"]), arrival, make_payload(row))
        )
    messages += [
        ("C1", _time_near_boundary(rng, start, 200), payload)
        for payload in MALFORMED_PAYLOADS + UNUSUAL_PAYLOADS
    ]
    for key, arrival, payload in rng.sample(messages, 60):
        for _ in range(3):
            arrival += rng.choice([0 * HOUR, HOUR, 3 * HOUR, 4 * HOUR, 4 * HOUR + TICK])
            messages.append((key, arrival, payload))
    ids = rng.sample(range(len(messages)), len(messages))
    return [
        (n, f"shard-{len(key) % 3}", key, arrival, payload)
        for n, (key, arrival, payload) in zip(ids, messages)
    ]


def _edge_case_lines(rng: random.Random, records: Sequence[tuple]) -> list[tuple]:
    lines = [
        (f"{arrival:%Y/%m/%d/%H}/feed.json", line)
        for _, _, _, arrival, payload in records
        for line in payload.decode(errors="replace")
        .replace("\r", "")
        .removesuffix("\n")
        .split("\n")
        for _ in range(_pick(rng, [1], [0, 2], 0.05 if len(payload) > 150 else 0))
    ]
    lines.append(("stray files/100% odd=name.json", "never sent"))
    return [
        (file_name, line_number, line)
        for line_number, (file_name, line) in enumerate(lines, 1)
    ]


def _edge_case_kpis(rng: random.Random) -> list[tuple]:
    rows = []
    for start in (
        utc("2025-03-01 21:00:00"),
        utc("2025-03-02 21:00:00"),
        utc("1969-12-31 23:00:00"),
    ):
        for step in range(72):
            for zone in [*ZONES, "Far", *RARE_ZONES]:
                if rng.random() < (
                    0.05 if zone in RARE_ZONES else 0.3 if zone == "Far" else 0.8
                ):
                    common_values = [
                        0.5,
                        0.6,
                        0.7,
                        0.7000000000000001,
                        0.75,
                        0.85,
                        0.9,
                        0.9,
                        1 / 3,
                    ]
                    congestion = _pick(
                        rng, common_values, [None, math.nan, math.inf, -1.0, 1.61]
                    )
                    flag = _pick(
                        rng, [None], ["Y", "N", "critical", "CRITICAL", "NORMAL"]
                    )
                    vehicles = _pick(rng, [0, 10, 10, 99], [None, -1])
                    speed = _pick(
                        rng, [20.0, 100 / 3], [None, math.nan, -math.inf, -1.0]
                    )
                    rows.append(
                        make_kpi(
                            start + step * KPI_WINDOW,
                            congestion,
                            zone,
                            flag,
                            vehicles,
                            speed,
                        )
                    )
    return rows


def _stale_served_kpis(rng: random.Random, kpis: Sequence[tuple]) -> list[tuple]:
    served = [
        make_kpi(utc("2025-01-01 00:00:00"), zone=zone)
        for zone in ("Ring", "Ring", None, "")
    ]
    for row in kpis:
        stale_row = (row[0], 1.5, *row[2:])
        served += _pick(
            rng, [[row]], [[], [row, row], [stale_row], [row, stale_row]], 0.3
        )
    return served


EDGE_CASE_CAMERAS = [
    ("C0", "Ring", 36.29, -54.001, 2020),
    ("C1", "Quay", 36.293, -54.001, 2020),
    ("C2", 'Old "Mill", East', 36.297, -54.001, None),
    ("C3", None, 36.31, -54.0, 2011),
    ("MAST1", "Ring", 36.29, -54.001, 2011),
    ("MAST2", "ring", 36.29, -54.001, 2011),
    *[(f"MAST{n}", "Ring", 36.29, -54.001, 2012) for n in range(3, 8)],
    ("POLE1", "Far", 90.0, 0.0, 2013),
    ("POLE2", "", 89.999, 180.0, 2013),
    ("EAST", "Far", -0.0, 179.999, 2014),
    ("WEST", "Quay", 0.001, -179.999, 2014),
    ("LOST", "Ring", 364.5, -54.0, 2015),
    ("", "Ring", None, -54.0, 2015),
    ("ADRIFT", "Ring", math.nan, -54.0, 2016),
]

EDGE_CASE_SHEETS = {
    "a.csv": [
        "C0,Quay,1,2,1999",
        'C1,"Quay",36.293,-54.001,2020',
        'C2,"Old ""Mill"", East",,,',
        "NEW1, padded é ,-90,180,2025",
        'NEW2,"",1e1,+.5,-3',
        "NEW3,back\\slash\\,0,0,0",
        "#NEW4,Ring,0,0,0",
        "",
        "   ",
        ",Ring,1,2,2020",
        "C3,Ring,north,2,2020",
        "C3,Ring,NaN,2,2020",
        'C3,Ring,1,"2,5",2020',
        "C3,Ring,90.000001,2,2020",
        "C3,Ring,1,-180.5,2020",
        "C3,Ring,1d,2,2020",
        "C3,Ring,1,2,2020.0",
        "C3,Ring,1,2,99999999999",
        "C3,Ring,1,2",
        "C3,Ring,1,2,2020,",
        "C3,Ring,1,2,2020,moved",
    ],
    "b.csv": ["C0,Ring,3,4,2001", "C0,Ring,5,6,2002", "C0,Ring,7,8,new"],
}


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    """Write a dataset covering ties, boundary values, nulls, duplicates and every known fault type."""
    rng = random.Random(seed)
    records = _edge_case_records(rng)
    kpis = _edge_case_kpis(rng)
    header = "camera_id,zone,latitude,longitude,installation_year"
    return write_dataset(
        folder,
        readings=_edge_case_readings(rng),
        stream_records=records,
        raw_lines=_edge_case_lines(rng, records),
        cameras=EDGE_CASE_CAMERAS,
        camera_csv_lines=[
            (file_name, line_number, line)
            for file_name, lines in EDGE_CASE_SHEETS.items()
            for line_number, line in enumerate([header, *lines], 1)
        ],
        stored_kpis=kpis,
        served_kpis=_stale_served_kpis(rng, kpis),
        kpi_runs=[
            (NOON + run * HOUR, *make_kpi(row[5] + late * 400 * DAY, run / 4, row[0]))
            for run in range(3)
            for late in (0, 1)
            for row in rng.sample(kpis, 100)
        ],
        reader_zones=[
            *[("north", zone, False) for zone in ("Ring", "Ring", None, "*", "%")],
            ("North", "Quay", False),
            ("it's \\ all", "Ring", True),
            ("no columns", None, True),
        ],
        reader_columns=[
            *[
                ("north", "readings", column)
                for column in ("status", "camera_id", "status", "Zone", "*")
            ],
            *[
                (group, "stored_kpis", "zone")
                for group in ("north", "North", "it's \\ all", "no zones")
            ],
            ("North", "Readings", "zone"),
        ],
    )
