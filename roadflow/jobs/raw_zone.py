"""Raw zone maintenance: batch compaction, hourly compaction of streamed files and recovery of malformed readings."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators.feed import decode_lines
from roadflow.operators.raw_files import file_copies, salvage_readings
from roadflow.operators.readings import ACCEPTED
from roadflow.schemas import READING
from roadflow.session import materialize
from roadflow.sources.files import (
    COMPACTED_PREFIX,
    TARGET_FILE_BYTES,
    repartition_for_write,
    is_compacted,
    sort_and_escape_bom,
    relative_path,
    read_lines,
)
from roadflow.sources.folders import FolderCommitter, Location
from roadflow.sources.tables import Table
from roadflow.streaming.landing import land_records, landing_hour, raw_zone
from roadflow.streaming.runner import StreamOptions

log = logging.getLogger(__name__)

# A path segment that is empty or starts with a dot or underscore would resolve outside the target or be hidden from
# readers. Such segments are escaped with a leading tilde, as are segments that already look escaped.
_UNSAFE_SEGMENT_PATTERN = r"(?=~*(?:[._/]|$))"


def _write_compacted(
    lines: DataFrame,
    sizes: Mapping[str, int],
    file_bytes: int,
    salt: Column,
    order: Sequence[str],
    staged: Location,
) -> None:
    """Write each ``folder``'s lines under ``staged``. Spark picks its own directory names, so files are moved after writing."""
    repartitioned = repartition_for_write(lines, sizes, file_bytes, salt).withColumn(
        "digest", F.sha2("folder", 256)
    )
    temp_dir = staged.beside("written")
    sorted_lines = sort_and_escape_bom(repartitioned, ["digest"], order).select(
        "digest", "line"
    )
    sorted_lines.write.partitionBy("digest").text(str(temp_dir))
    for folder in sizes:
        for file in (
            temp_dir / f"digest={sha256(folder.encode()).hexdigest()}"
        ).entries():
            name = file.name.removeprefix("part-").replace(".txt", ".json")
            file.move_to(staged / f"{_escape_path(folder)}/{COMPACTED_PREFIX}{name}")


def _escape_path(folder: str) -> str:
    return folder and re.sub(f"(?:^|(?<=/)){_UNSAFE_SEGMENT_PATTERN}", "~", folder)


def compact_raw_files(
    lines: DataFrame,
    target: str,
    duplicates_table: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact numbered lines into files of about ``file_bytes`` under ``target``, preserving the source folder structure.

    Each file's lines stay contiguous and in order. Duplicate files within a folder are skipped and recorded
    in ``duplicates_table``. The source is never modified, and a rerun replaces the compacted files of each input folder.
    """
    spark = lines.sparkSession
    files = materialize(file_copies(lines))
    Table(spark, duplicates_table).replace(
        files.filter("file_name != same_as").select("file_name", "same_as")
    )
    byte_offset = F.sum("bytes").over(
        Window.partitionBy("folder").orderBy("file_name")
    ) - F.col("bytes")
    unique_files = files.filter("file_name = same_as").withColumn(
        "lot", F.floor(byte_offset / file_bytes)
    )
    committer = FolderCommitter(Location(spark, target), "compaction")
    committer.target.make()
    committer.resume()
    if sizes := dict(unique_files.groupBy("folder").agg(F.sum("bytes")).collect()):
        paths = map(_escape_path, sizes)
        old_files = [
            f"{path}/{name}"
            for path in paths
            for name in (committer.target / path).sizes(f"{COMPACTED_PREFIX}*")
        ]
        binned_lines = lines.join(
            unique_files.select("file_name", "folder", "lot"), "file_name"
        )
        write = partial(
            _write_compacted,
            binned_lines,
            sizes,
            file_bytes,
            F.col("lot"),
            ["file_name", "line_no"],
        )
        committer.deliver(write, old_files)


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of ``compact_raw_files`` as ``folder`` and ``line`` columns."""
    path = F.regexp_extract(
        relative_path(spark, target, "file_name"), r"(?s)\A(.*)/", 1
    )
    folder = F.regexp_replace(path, f"(?:^|(?<=/))~{_UNSAFE_SEGMENT_PATTERN}", "")
    return read_lines(spark, target).select(folder.alias("folder"), "line")


def roll_over(
    spark: SparkSession,
    raw_folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
    open_hours: int = 1,
) -> None:
    """Compact landed files to about ``file_bytes`` each, in all hourly partitions except the latest ``open_hours``.

    Only files listed at the start are replaced, so ingestion can run concurrently. Compacted files are never rewritten:
    late data is compacted into a separate file. Each day is a separate commit that a rerun resumes or retries. A read
    that overlaps a day's file swap can miss lines, but never sees duplicates.
    """
    if open_hours < 1:
        raise ValueError("the latest hour is not finished, and must stay open")
    committer = FolderCommitter(zone := raw_zone(spark, raw_folder), "rollover")
    committer.resume()
    file_sizes = zone.sizes("arrival_date=*/arrival_hour=*/intact=*/part-*")
    closed_hours = set(
        sorted({path.rsplit("/", 2)[0] for path in file_sizes})[:-open_hours]
    )
    pending_paths = sorted(
        path for path in file_sizes if path.rsplit("/", 2)[0] in closed_hours
    )
    for day, files in groupby(pending_paths, lambda path: path.partition("/")[0]):
        paths, sizes = list(files), Counter()
        for path in paths:
            sizes[path.rpartition("/")[0]] += file_sizes[path]
        folder = F.regexp_extract(
            "_metadata.file_path", "([^/]*/[^/]*/[^/]*)/[^/]*$", 1
        ).alias("folder")
        lines = spark.read.text(
            [str(zone / path) for path in paths], recursiveFileLookup=True
        )
        lines = lines.select(
            folder,
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        committer.deliver(
            partial(
                _write_compacted, lines, sizes, file_bytes, F.col("place"), ["place"]
            ),
            paths,
        )
        log.info("rolled over %d files of %s in %s", len(paths), day, raw_folder)


def land_and_roll_over(
    records: DataFrame,
    raw_folder: str,
    options: StreamOptions,
    file_bytes: int = TARGET_FILE_BYTES,
    open_hours: int = 1,
) -> StreamingQuery:
    """Write the stream to the raw zone, compacting each hour once records have arrived in ``open_hours`` later hours."""
    latest_hour = ""

    def compact_after_batch(hours: set[str]) -> None:
        nonlocal latest_hour
        if hours - {latest_hour}:
            roll_over(records.sparkSession, raw_folder, file_bytes, open_hours)
            latest_hour = max(latest_hour, *hours)

    return land_records(records, raw_folder, options, file_bytes, compact_after_batch)


def load_raw_zone(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return one row per raw line with its ``arrival_hour``, ``compacted`` flag and, if ``accepted``, its parsed reading."""
    is_accepted = F.col("verdict") == ACCEPTED
    return decode_lines(read_lines(spark, raw_folder)).select(
        landing_hour("file_name").alias("arrival_hour"),
        is_compacted("file_name").alias("compacted"),
        is_accepted.alias("accepted"),
        *[
            F.when(
                is_accepted, F.col("event_time" if name == "timestamp" else name)
            ).alias(name)
            for name in READING.names
        ],
    )


def salvage_raw_files(lines: DataFrame, recovered_table: str) -> DataFrame:
    """Overwrite and return a table of the readings that line-by-line parsing rejects only because of their formatting."""
    table = Table(lines.sparkSession, recovered_table)
    table.replace(salvage_readings(lines).hint("rebalance"))
    return table.read()
