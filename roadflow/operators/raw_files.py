"""File-level operations on raw data: duplicate file detection and recovery of multiline or concatenated readings.

Both take the files as rows of ``file_name``, ``line_no`` and ``line``, and distribute a large file across many tasks.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadflow.functions.columns import is_true
from roadflow.operators.feed import with_parsed_reading
from roadflow.operators.series import UNTIL, RunningAggregate, with_running
from roadflow.schemas import READING
from roadflow.session import materialize

# Salvage sorts a file in blocks of at most this many lines.
BLOCK_LINES = 1 << 16

_JSON_WHITESPACE = " \t\r"
# JSON allows line breaks only between tokens. Matches the character pairs that can end one token and begin the next.
_ADJACENT_TOKENS = r"""[}\]"0-9el][,}\]]|":|\{["}]|\[\]|[\[,:][-{\["0-9tfn]"""


def _file_digests(lines: DataFrame, place: str) -> DataFrame:
    """Return each file's ``bytes``, content ``digest``, and whether its line numbers (``place``) are ``gapless``."""
    line_count = F.count("*")
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), F.col(place).cast("long"), "line"))
        for seed in (1, 2)
    ]
    return lines.groupBy("file_name").agg(
        F.array(line_count, *hashes).alias("digest"),
        (F.coalesce(F.sum(F.octet_length("line")), F.lit(0)) + line_count).alias(
            "bytes"
        ),
        is_true((F.min(place) == 1) & (F.max(place) == line_count)).alias("gapless"),
    )


def file_copies(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` with ``folder``, ``bytes`` and ``same_as``, the first identical file in that folder.

    Files are compared by a 128-bit digest of their numbered lines, which is aggregated map-side.
    Only files with gaps in their line numbers are shuffled, in order to renumber them.
    """
    files = materialize(_file_digests(lines, "line_no"))
    files_with_gaps = files.filter("NOT gapless")
    if not files_with_gaps.isEmpty():
        to_renumber = lines.join(files_with_gaps, "file_name", "semi").withColumn(
            "one", F.lit(1)
        )
        renumbered = with_running(
            to_renumber,
            ["file_name"],
            "line_no",
            {"place": RunningAggregate(F.sum, "one", UNTIL)},
        )
        files = materialize(
            files.filter("gapless").unionAll(_file_digests(renumbered, "place"))
        )
    files = files.withColumn("folder", F.regexp_extract("file_name", r"(?s)\A(.*)/", 1))
    canonical_files = files.groupBy("folder", "digest").agg(
        F.min("file_name").alias("same_as")
    )
    return files.join(canonical_files, ["folder", "digest"]).select(
        "file_name", "folder", "bytes", "same_as"
    )


def _is_segment_boundary(window: WindowSpec) -> Column:
    """Return true if valid JSON cannot continue from the previous row's ``tail`` character to this row's ``head``."""
    return ~is_true(
        F.concat(F.lag("tail").over(window), "head").rlike(_ADJACENT_TOKENS)
    )


def _is_salvage_candidate(lines_col: str) -> Column:
    """Return true if a segment may hold a misaligned object. A single flat ``{...}`` line is either intact or invalid."""
    is_single_object = (F.size(lines_col) == 1) & F.col(lines_col)[0]["line"].rlike(
        r"\A\{[^{}]*+\}\z"
    )
    return ~is_single_object & F.array_join(f"{lines_col}.line", "").contains("{")


def _block_segments(lines: DataFrame) -> DataFrame:
    """Split each block of a file into segments, flagging the block's first and last. Blank lines are skipped."""
    trimmed = F.trim("line", F.lit(_JSON_WHITESPACE))
    edge_chars = {
        "head": F.substring(trimmed, 1, 1),
        "tail": F.substring(trimmed, -1, 1),
    }
    non_blank = lines.filter(trimmed != "").select("file_name", "line_no", "line")
    blocks = non_blank.withColumns(
        {"block": F.floor(F.col("line_no") / BLOCK_LINES), **edge_chars}
    )
    window = Window.partitionBy("file_name", "block").orderBy("line_no")
    flagged = blocks.withColumns(
        {
            "begins": _is_segment_boundary(window),
            "closes_block": F.lead("head").over(window).isNull(),
        }
    )
    numbered = flagged.withColumn("stretch", F.count_if("begins").over(window))
    return numbered.groupBy("file_name", "block", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.min_by("head", "line_no").alias("head"),
        F.max_by("tail", "line_no").alias("tail"),
        (F.col("stretch") == 1).alias("opens_block"),
        F.bool_or("closes_block").alias("closes_block"),
    )


def _candidate_segments(lines: DataFrame) -> DataFrame:
    """Return the segments that may contain misaligned objects. No JSON value spans two segments.

    Only the first and last segment of a block can continue in another block, so only those are merged per file.
    """
    at_boundary = F.col("opens_block") | F.col("closes_block")
    block_segments = _block_segments(lines).filter(
        at_boundary | _is_salvage_candidate("lines")
    )
    # A file's boundary segments share the null partition; every other segment is complete and gets its own.
    partitioned = block_segments.withColumn(
        "part", F.when(~at_boundary, F.col("first_line"))
    )
    window = Window.partitionBy("file_name", "part").orderBy("first_line")
    flagged = partitioned.withColumn(
        "begins", ~F.col("opens_block") | _is_segment_boundary(window)
    )
    numbered = flagged.withColumn("stretch", F.count_if("begins").over(window))
    merged_lines = F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines")
    segments = (
        numbered.groupBy("file_name", "part", "stretch")
        .agg(merged_lines)
        .filter(_is_salvage_candidate("lines"))
    )
    return segments.select(
        "file_name", "lines.line_no", F.array_join("lines.line", "\n").alias("text")
    )


def salvage_readings(lines: DataFrame) -> DataFrame:
    """Recover valid readings from misaligned JSON objects, i.e. those that do not occupy exactly one line.

    Each file is scanned from the start for the earliest brace that opens a complete object; truncated records are
    not repaired. ``line_no`` and ``start_at`` locate that brace, and ``damage`` is ``spread`` for a multiline
    object and ``glued`` otherwise. Only the few candidate segments are scanned in Python.
    """
    json_whitespace = _JSON_WHITESPACE

    # Defined locally so that they are pickled by value and executors do not need the package installed.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def get_object_length(decoder: json.JSONDecoder, text: str, start: int) -> int:
        # A decode error counts all lines before the error position, so keep the input slice small.
        slice_size = 1024
        while True:
            try:
                return decoder.raw_decode(text[start : start + slice_size])[1]
            except json.JSONDecodeError as error:
                is_truncated = error.pos > slice_size - 16 or error.msg.startswith(
                    "Unterminated string"
                )
                if not is_truncated or start + slice_size >= len(text):
                    return 0
            except (ValueError, RecursionError):
                return 0
            slice_size *= 4

    def find_misaligned_objects(text: str) -> list[tuple[int, int, str]]:
        decoder = json.JSONDecoder(parse_constant=reject_constant, parse_int=str)
        matches = []
        start = text.find("{")
        lines = text.split("\n")
        line_starts = list(accumulate((len(line) + 1 for line in lines), initial=0))
        stripped_lines = [line.strip(json_whitespace) for line in lines]
        while start >= 0:
            if length := get_object_length(decoder, text, start):
                index = bisect_right(line_starts, start) - 1
                object_text = text[start : start + length]
                if stripped_lines[index] != object_text:
                    matches.append((index, start - line_starts[index] + 1, object_text))
            start = text.find("{", start + max(length, 1))
        return matches

    @F.arrow_udf("array<struct<index: int, start_at: long, object: string>>")
    def extract_objects(texts: pa.Array) -> pa.Array:
        element_type = pa.struct(
            {"index": pa.int32(), "start_at": pa.int64(), "object": pa.string()}
        )
        return pa.array(
            map(find_misaligned_objects, texts.to_pylist()), pa.list_(element_type)
        )

    objects = _candidate_segments(lines).select(
        "file_name", "line_no", F.inline(extract_objects.asNondeterministic()("text"))
    )
    return (
        with_parsed_reading(objects, F.col("object"))
        .filter(F.col("event_time").isNotNull())
        .select(
            "file_name",
            F.col("line_no")[F.col("index")].alias("line_no"),
            "start_at",
            F.when(F.col("object").contains("\n"), "spread")
            .otherwise("glued")
            .alias("damage"),
            *[
                F.col("event_time").alias(name) if name == "timestamp" else name
                for name in READING.names
            ],
        )
    )
