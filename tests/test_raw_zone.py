"""Tests for compacting raw files and salvaging their readings. Malformed lines are synthetic."""

import json
import random
import time
from pathlib import Path

import pytest

from roadflow.functions.times import MINUTE
from roadflow.jobs import raw_zone
from roadflow.operators import raw_files, series
from roadflow.operators.raw_files import file_copies, salvage_readings
from roadflow.schemas import FILE_LINE
from roadflow.sources.files import read_raw_files
from tests.compare import assert_rows
from tests.datasets import NOON, make_df, make_payload, make_reading


def make_json_record(minute):
    return make_payload(make_reading(NOON + minute * MINUTE)).decode().strip()


def test_salvage_recovers_only_concatenated_and_multiline_records(spark):
    head, tail = make_json_record(4).split(", ", 1)
    files = {
        "a": [
            make_json_record(0),
            make_json_record(1) + make_json_record(2),
            f'é{{"camera_id": "cut{make_json_record(3)}',
            head + ",",
            "",
            tail,
            f"  {make_json_record(5)}\t",
            '{"around":',
            make_json_record(6),
            "}",
            make_json_record(7).replace("40.0", "NaN")
            + make_json_record(8).replace("10,", '"ten",'),
            head + ",",
        ],
        "b": [tail, f"[{make_json_record(9)}]"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    salvaged_df = salvage_readings(make_df(spark, FILE_LINE, rows))
    positions = [
        ("a", 2, 1, 1),
        ("a", 2, len(make_json_record(1)) + 1, 2),
        ("a", 3, 20, 3),
        ("a", 4, 1, 4),
        ("b", 2, 2, 9),
    ]
    expected = [
        (*position, "spread" if minute == 4 else "glued", NOON + minute * MINUTE)
        for *position, minute in positions
    ]
    assert_rows(
        salvaged_df.select("file_name", "line_no", "start_at", "damage", "timestamp"),
        expected,
    )


def test_compaction_deduplicates_whole_files_per_folder_and_is_idempotent(
    spark, work, tmp_path
):
    files = {
        "09/b": "y\n\nx\n",
        "09/c": "y\n\nx",
        "09/a": "x\n\ny\n",
        "09/d": "y\n\nx\nx\n",
    }
    files |= {"10/b": "y\n\nx\n", "e": "z"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    target = work.folder("compacted")
    for _ in range(2):
        raw_zone.compact_raw_files(
            read_raw_files(spark, str(tmp_path)), target, work.table("copies")
        )
    assert_rows(spark.table(work.table("copies")), [("09/c", "09/b")])
    assert [path.read_text() for path in Path(target, "09").glob("*.json")] == [
        "x\n\ny\ny\n\nx\ny\n\nx\nx\n"
    ]
    assert_rows(
        raw_zone.read_compacted(spark, target).groupBy("folder").count(),
        [("09", 10), ("10", 3), ("", 1)],
    )


def test_compaction_preserves_folder_names_and_boms_and_prevents_path_traversal(
    spark, work
):
    folders = [
        "2025/03/17/09",
        "2025/03",
        "a b%2F+é=[1]",
        "../up",
        "/root",
        "_x/.y//",
        "~_x",
        "~",
    ]
    rows = [
        (f"{folder}/f.json", line_no, f"\ufeff{line_no}")
        for folder in folders
        for line_no in (1, 2)
    ]
    raw_zone.compact_raw_files(
        make_df(spark, FILE_LINE, rows),
        target := work.folder("zone"),
        work.table("copies"),
    )
    assert_rows(
        raw_zone.read_compacted(spark, target),
        [(name[:-7], line) for name, _, line in rows],
    )
    assert all(
        len(list(Path(target, folder).glob("*.json"))) == 1 for folder in folders[:3]
    )


def test_large_files_are_read_in_splits_and_compacted_to_target_size(
    spark, work, tmp_path, settings
):
    contents = [[f"{name} {line_no:04}" for line_no in range(500)] for name in "abcd"]
    for lines in contents:
        (tmp_path / lines[0][0]).write_text("\n".join(lines))
    settings("spark.sql.files.maxPartitionBytes", 1000)
    lines = read_raw_files(spark, str(tmp_path))
    assert_rows(
        lines,
        [
            (line[0], line_no, line)
            for content in contents
            for line_no, line in enumerate(content, 1)
        ],
    )
    raw_zone.compact_raw_files(
        lines, work.folder("zone"), work.table("copies"), file_bytes=7000
    )
    compacted = sorted(
        path.read_text().splitlines()
        for path in Path(work.folder("zone")).glob("*.json")
    )
    assert compacted == [contents[0] + contents[1], contents[2] + contents[3]]


def test_salvage_scales_linearly_with_concatenated_and_truncated_records(spark):
    def time_salvage(count):
        long_record = make_json_record(1).replace(
            "{", '{"note": "' + "x" * 5000 + '", ', 1
        )
        lines_df = make_df(
            spark,
            FILE_LINE,
            [
                (
                    "a",
                    1,
                    (make_json_record(0) + make_json_record(0)[:40]) * count
                    + "\t"
                    + long_record,
                )
            ],
        )
        start_time = time.perf_counter()
        assert salvage_readings(lines_df).count() == count + 1
        return time.perf_counter() - start_time

    baseline_seconds = time_salvage(2_000)
    assert time_salvage(60_000) < 30 * baseline_seconds


def find_misplaced_readings(lines):
    """Find concatenated and multiline readings by scanning the whole file for JSON objects."""
    text = "\n".join(lines)
    start = text.find("{")
    while start >= 0:
        try:
            value, end = json.JSONDecoder().raw_decode(text, start)
        except ValueError:
            value, end = {}, start + 1
        line_index = text.count("\n", 0, start)
        record_text = text[start:end]
        if "timestamp" in value and record_text != lines[line_index].strip():
            yield line_index, start - text.rfind("\n", 0, start), (
                "spread" if "\n" in record_text else "glued"
            )
        start = text.find("{", end)


@pytest.mark.parametrize("block_lines", [1, 20, raw_files.BLOCK_LINES])
def test_blockwise_salvage_matches_whole_file_scan(spark, monkeypatch, block_lines):
    monkeypatch.setattr(raw_files, "BLOCK_LINES", block_lines)
    rng = random.Random(5)
    values = (
        '[ [ ] , { } , -1 , 2e3 , true , false , null , "é" , [ 1 ] , { "a" : null } ]'
    )
    tokens = f'{{ "timestamp" : "2025-03-17T12:00:00" , "more" : {values} , "vehicle_count" : 7 }}'.split()

    def make_fragment():
        multiline = "".join(
            token + rng.choice(["", "", "\n", " \n\n\t"]) for token in tokens
        )
        truncated = multiline[: rng.randrange(len(multiline))]
        return rng.choice(
            [
                make_json_record(0),
                make_json_record(1),
                multiline,
                truncated,
                "plain text",
                '{"around":',
                "}",
                ",",
            ]
        )

    files = {
        name: "".join(
            make_fragment() + rng.choice(["\n", "\n", ""]) for _ in range(150)
        ).split("\n")
        for name in "abc"
    }
    rows = [
        (name, 3 * index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    expected = [
        (name, 3 * index, *rest)
        for name, lines in files.items()
        for index, *rest in find_misplaced_readings(lines)
    ]
    salvaged_df = salvage_readings(make_df(spark, FILE_LINE, rows))
    assert len(expected) > 60
    assert_rows(
        salvaged_df.select("file_name", "line_no", "start_at", "damage"), expected
    )


def test_duplicate_files_are_detected_by_line_order_not_line_numbers(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "PART_ROWS", 4)
    line_numbers = {
        "a": range(1, 21),
        "b": range(5, 25),
        "c": range(1, 140, 7),
        "d": range(40, 0, -2),
    }
    rows = [
        (name, line_no, str(index))
        for name, numbers in line_numbers.items()
        for index, line_no in enumerate(numbers)
    ]
    duplicates_df = file_copies(make_df(spark, FILE_LINE, rows)).select(
        "file_name", "same_as"
    )
    assert_rows(duplicates_df, [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")])
