"""Tests for the wire format against Python's JSON and UTF-8 handling. All payloads are synthetic."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions.payloads import payload_line
from roadflow.functions.times import MINUTE
from roadflow.operators import feed
from roadflow.operators.quality import camera_clock_offsets
from roadflow.schemas import READING, STREAM_RECORD
from roadflow.sources.records import from_kafka, to_kafka
from tests.compare import assert_rows, collect_rows
from tests.datasets import (
    MALFORMED_PAYLOADS,
    NOON,
    UNUSUAL_PAYLOADS,
    make_df,
    make_payload,
    make_reading,
)

FIELD_TYPES = dict(
    zip(
        READING.names,
        [(str,), (str,), (str,), (int,), (int, float), (int, float), (str,)],
    )
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def decode_in_python(data: bytes) -> tuple | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(data.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(value, dict) or any(
        type(value.get(n)) not in (*t, type(None)) for n, t in FIELD_TYPES.items()
    ):
        return None
    return tuple(value.get(name) for name in READING.names)


def make_records_df(spark, payloads):
    return make_df(
        spark,
        STREAM_RECORD,
        [(n, "shard", "key", NOON, data) for n, data in enumerate(payloads)],
    )


def assert_decodes_like_python(spark, payloads):
    decoded_df = feed.decode_keyed_records(make_records_df(spark, payloads)).select(
        "record_id", "well_formed", *READING.names
    )
    for record_id, well_formed, *values in collect_rows(decoded_df):
        expected = decode_in_python(payloads[record_id])
        assert (well_formed, *values) == (
            expected is not None,
            *(expected or [None] * 7),
        ), payloads[record_id]


def test_rejects_malformed_payloads_and_accepts_unusual_formatting(spark):
    assert not any(map(decode_in_python, MALFORMED_PAYLOADS))
    assert_decodes_like_python(
        spark,
        [*MALFORMED_PAYLOADS, *UNUSUAL_PAYLOADS, b'{"zone": "first", "zone": "last"}'],
    )


def test_truncated_and_corrupted_payloads_decode_like_python(spark):
    payload = b'{"camera_id": "C\\u00e9", "vehicle_count": 12, "avg_speed": 4.5, "x": [1, {"zone": 2}], "status": null}\n'
    truncated = [
        part
        for i in range(len(payload))
        for part in (payload[:i], payload[i:], payload[:i] + payload[i + 1 :])
    ]
    corrupted = [
        payload[:i] + bytes([byte]) + payload[i + 1 :]
        for i in range(len(payload))
        for byte in b'\x00\n",0:]{}\xff'
    ]
    assert_decodes_like_python(spark, truncated + corrupted)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"\r\n a\x80\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff")
        ).map(bytes),
        min_size=100,
    )
)
def test_any_payload_is_normalized_to_single_line(spark, payloads):
    expected = [
        data.decode(errors="replace")
        .rstrip("\r\n")
        .replace("\r", " ")
        .replace("\n", " ")
        for data in payloads
    ]
    assert [
        line
        for (line,) in collect_rows(
            make_records_df(spark, payloads).select(payload_line("payload"))
        )
    ] == expected


def finite_or_none(row) -> tuple:
    return tuple(
        None if isinstance(value, float) and not math.isfinite(value) else value
        for value in row
    )


TEXT = st.none() | st.text()
NUMBER = st.none() | st.floats()
COUNT = st.none() | st.integers(-(2**63), 2**63 - 1)
READINGS = st.tuples(st.text(min_size=1), TEXT, TEXT, COUNT, NUMBER, NUMBER, TEXT)


@HYPOTHESIS_SETTINGS
@given(st.lists(READINGS, min_size=30))
def test_encode_decode_round_trip(spark, rows):
    decoded_df = feed.decode_keyed_records(
        feed.encode_keyed_records(make_df(spark, READING, rows))
    )
    assert collect_rows(decoded_df.select(*READING.names)) == [
        finite_or_none(row) for row in rows
    ]


def test_distinguishes_clock_skew_from_network_latency(spark):
    offsets = {"ahead": [60, 60, -1], "behind": [-60, -61, -90], "ok": [0, -200, -300]}
    payloads = [
        make_payload(make_reading(NOON + m * MINUTE, camera=camera))
        for camera, minutes in offsets.items()
        for m in minutes
    ]
    offsets_df = camera_clock_offsets(
        feed.readings_from_records(make_records_df(spark, payloads))
    )
    assert_rows(
        offsets_df.select("camera_id", "clock"),
        [(camera, camera) for camera in offsets],
    )


def test_kafka_format_round_trip(spark):
    row = make_reading(NOON)
    messages_df = to_kafka(
        feed.encode_keyed_records(make_df(spark, READING, [row] * 2))
    ).withColumns(
        {
            "key": F.col("key").cast("binary"),
            "partition": F.lit(3),
            "offset": F.monotonically_increasing_id(),
            "timestamp": F.lit(NOON),
        }
    )
    records_df = from_kafka(messages_df)
    assert records_df.dtypes == make_df(spark, STREAM_RECORD, []).dtypes
    assert records_df.select("record_id").distinct().count() == 2
    assert [
        decode_in_python(data) for (data,) in collect_rows(records_df.select("payload"))
    ] == [row] * 2
