"""Tests that landing scales with load and raw zone rollover preserves readings. Malformed payloads are synthetic."""

from itertools import count
from pathlib import Path

import pytest

from roadflow.functions.times import HOUR, MINUTE
from roadflow.jobs import raw_zone
from roadflow.sources.folders import FolderCommitter, Location
from tests.datasets import NOON, make_payload, make_reading
from tests.feeds import records

VALID_PAYLOAD = make_payload(make_reading(NOON))
MALFORMED_PAYLOADS = [
    VALID_PAYLOAD.replace(b"Ring", b"Ri\xffng"),
    VALID_PAYLOAD.replace(b"Ring", b"Ri\nng"),
    b"\xef\xbb\xbf" + VALID_PAYLOAD,
    b"",
]


def make_hourly_records(hour, first_id=0):
    payloads = [
        MALFORMED_PAYLOADS[2],
        VALID_PAYLOAD,
        VALID_PAYLOAD,
        *MALFORMED_PAYLOADS,
    ]
    return [
        (first_id + n, "shard", "C0", NOON + hour * HOUR + MINUTE, payload)
        for n, payload in enumerate(payloads)
    ]


def files(folder, pattern="*"):
    return sorted(path for path in Path(folder).glob(f"*/{pattern}/*/[!.]*"))


def fail_after_file_moves(monkeypatch, max_moves):
    """Patch `Location.move_to` to raise on every call after the first `max_moves`."""
    move_counter = count()
    original_move = Location.move_to

    def move_or_fail(source, target):
        if next(move_counter) >= max_moves:
            raise OSError("stopped")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)


@pytest.mark.parametrize("move_no", range(7))
def test_commit_resumes_or_restarts_after_failure_at_any_file_move(
    spark, tmp_path, monkeypatch, move_no
):
    zone_dir = tmp_path / "zone"
    (zone_dir / "a").mkdir(parents=True)
    for name in ("old1", "old2", "other"):
        (zone_dir / "a" / name).write_text(name)

    def commit():
        def write(staging_dir):
            for name in ("a/new", "b/new"):
                (staging_dir / f"{name}-{next(attempts)}").write(name)

        FolderCommitter(Location(spark, str(zone_dir)), "job").deliver(
            write, ["a/old1", "a/old2"], "first"
        )

    attempts = count()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_after_file_moves(patch, move_no)
        commit()
    for _ in range(2):
        commit()
        assert sorted(path.read_text() for path in zone_dir.glob("*/[!.]*")) == [
            "a/new",
            "b/new",
            "other",
        ]


def test_compaction_rejects_file_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        raw_zone.roll_over(spark, str(tmp_path))
