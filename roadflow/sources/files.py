"""Read and write text files as DataFrames of lines: raw JSON Lines files and camera CSV sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.operators.feed import readings_from_lines
from roadflow.operators.register import latest_entries, parse_camera_sheets
from roadflow.schemas import READING
from roadflow.session import materialize
from roadflow.sources.folders import Location
from roadflow.sources.records import file_stream_options

TARGET_FILE_BYTES = 128 << 20
# File name prefix for compacted raw files. Files newly written by Spark start with "part-".
COMPACTED_PREFIX = "compacted-"
BYTE_ORDER_MARK = "\ufeff"

_LINE_END = "\r\n|\n|\r"


def _as_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def partition_value(path_col: str, partition_col: str) -> Column:
    """Extract the value of ``partition_col`` from a file's parent folder, or an empty string if there is none."""
    value = _percent_decode(
        F.regexp_extract(
            _percent_decode(F.col(path_col)), f"/{partition_col}=([^/]*)/[^/]*$", 1
        )
    )
    return F.when(value == "__HIVE_DEFAULT_PARTITION__", "").otherwise(value)


def original_file_name(path_col: str) -> Column:
    """Return the URL-decoded file path, or the original file name for files written by ``unpack_lines``."""
    original_name = partition_value(path_col, "file_name")
    return F.when(original_name != "", original_name).otherwise(
        _percent_decode(F.col(path_col))
    )


def relative_path(spark: SparkSession, folder: str, path_col: str) -> Column:
    """Return the file path relative to ``folder``."""
    return F.regexp_replace(
        _percent_decode(F.col(path_col)),
        rf"(?s)\A.*?\Q{Location(spark, folder).path}/\E",
        "",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively into ``file_name`` and ``line`` columns. Large files are split across tasks."""
    return _as_lines(spark.read.text(folder, recursiveFileLookup=True))


def read_lines_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the lines under ``folder``, processing each file once regardless of its arrival time or age.

    Compacted files are skipped because their lines were already ingested, so the stream must stay ahead of rollover.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, **file_stream_options(files_per_batch, batch_bytes)
    )
    return _as_lines(reader.text(folder)).filter(~is_compacted("file_name"))


def is_compacted(path_col: str) -> Column:
    """Return whether the path in ``path_col`` refers to a compacted file, which replaces landed files."""
    return F.col(path_col).rlike(f"/intact=[^/]*/{COMPACTED_PREFIX}[^/]*$")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line``. Each file is loaded whole, so this is best for small files."""
    files_df = _as_lines(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    )
    content = F.regexp_replace("line", rf"({_LINE_END})\z", "")
    lines_df = files_df.select(
        "file_name", F.posexplode(F.split(content, _LINE_END)).alias("index", "line")
    )
    return lines_df.select(
        "file_name", (F.col("index") + 1).cast("long").alias("line_no"), "line"
    )


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read numbered lines from the files under ``folder``, with ``file_name`` relative to that folder.

    Files of any size are scanned once, in splits. Line numbers continue from one split of a file to the next.
    """
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    position_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines_df = materialize(
        text_df.select("value", *position_cols).toDF("line", "path", "split", "place")
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    offset = F.sum("lines").over(Window.partitionBy("path").orderBy("split")) - F.col(
        "last_place"
    )
    rel_path = F.coalesce(
        F.nullif(partition_value("path", "file_name"), F.lit("")),
        relative_path(spark, folder, "path"),
    )
    joined_df = lines_df.join(
        splits_df.withColumns({"shift": offset, "file_name": rel_path}),
        ["path", "split"],
    )
    return joined_df.select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def repartition_for_write(
    df: DataFrame, folder_sizes: Mapping[str, int], target_bytes: int, salt: Column
) -> DataFrame:
    """Repartition by a ``writer`` ID, allocating writers to each ``folder`` by its bytes in ``folder_sizes``.

    Rows in a folder with the same ``salt`` stay together. Small folders share tasks to limit the task count.
    """
    spark = df.sparkSession
    counts = [max(ceil(size / target_bytes), 1) for size in folder_sizes.values()]
    allocation = pa.table(
        [list(folder_sizes), counts, list(accumulate(counts))],
        names=["folder", "writers", "beyond"],
    )
    writer_id = (F.col("beyond") - 1 - F.pmod(salt, "writers")).cast("int")
    assigned_df = df.join(spark.createDataFrame(allocation), "folder").select(
        *df.columns, writer_id.alias("writer")
    )
    max_tasks = max(
        2 * ceil(sum(folder_sizes.values()) / target_bytes),
        spark.sparkContext.defaultParallelism,
    )
    return assigned_df.repartitionById(min(sum(counts), max_tasks), "writer")


def sort_and_escape_bom(
    df: DataFrame, file_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Sort each writer's lines by ``file_cols`` and ``sort_cols``, and double any byte-order mark that starts a file.

    Readers strip a file's leading BOM, which would otherwise alter the first line.
    """
    is_first_line = (
        F.row_number().over(
            Window.partitionBy("writer", *file_cols).orderBy(*sort_cols)
        )
        == 1
    )
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    return df.withColumn(
        "line", F.concat_ws("", bom_prefix, "line")
    ).sortWithinPartitions(*file_cols, *sort_cols)


def unpack_lines(lines_df: DataFrame, folder: str) -> None:
    """Write a DataFrame of lines back to text files, partitioned by ``file_name``."""
    lines_df.select("file_name", "line").write.partitionBy("file_name").text(folder)


def read_json_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid readings and their ``event_time`` from the JSON Lines files under ``folder``."""
    return readings_from_lines(read_lines(spark, folder)).select(
        *READING.names, "event_time"
    )


def read_camera_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the camera register from the CSV files under ``folder``, skipping invalid lines."""
    return latest_entries(parse_camera_sheets(read_numbered_lines(spark, folder)))
