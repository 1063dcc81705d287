"""Compaction and version expiry that keep frequently rewritten tables fast and recoverable."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 32 * 2**20


def file_statistics(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Return one row with the current version's ``rows``, ``files``, ``bytes`` and ``files_needed`` at the target size."""
    file_stats = (
        table.read_settled()
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(F.count("*").alias("rows"))
    )
    partition_stats = file_stats.groupBy(
        F.regexp_replace("file_path", "/[^/]*$", "")
    ).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.ceil(F.sum("file_size") / target_bytes).alias("files_needed"),
    )
    return partition_stats.agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ("rows", "files", "bytes", "files_needed")
        ]
    )


def maintain_table(
    table: Table, keep_versions: int = 3, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact pending upserts into the affected daily partitions, then expire old versions.

    A table with no pending upserts is compacted if it has more than twice as many files as it needs. Returns the
    directories that are no longer referenced by any table.
    """
    if pending_upserts := table.unfolded_upserts():
        log.info("folding %d upserts into %s", pending_upserts, table.name)
        table.compact()
    elif (
        stats := file_statistics(table, target_bytes).first()
    ).files > 2 * stats.files_needed:
        log.info(
            "compacting %s: %d files where %d would do",
            table.name,
            stats.files,
            stats.files_needed,
        )
        table.compact(stats.files_needed)
    expired = table.expire(keep_versions)
    for folder in expired:
        log.info("%s is no longer in use", folder)
    return expired
