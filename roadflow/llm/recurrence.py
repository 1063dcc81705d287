"""Find the few records with duplicate hashes among the dozens generated per kilobyte of text.

As Spark rows, these records would cost far more to shuffle than to compute. They therefore stay packed in arrays: one
per text on disk, and one per task and hash range in the shuffle. Only duplicate candidates are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm import sieve
from roadflow.llm.arrays import (
    find_run_starts,
    counts_to_offsets,
    group_indices,
    pack_binary,
    unpack_binary,
)
from roadflow.llm.documents import Columns, map_texts
from roadflow.llm.staging import ScratchSpace

# Approximate number of hashes sorted at once, on both sides of the shuffle.
_HASHES_PER_BATCH = 1 << 20
_SQL_TYPES = {"int64": "long", "int32": "int"}


def _find_duplicate_hashes(packed_df: DataFrame, num_hashes: int) -> DataFrame:
    """Return each ``hash`` that occurs more than once in the ``hashes`` arrays, which hold ``num_hashes`` in total."""
    num_buckets = max(
        -(-num_hashes // _HASHES_PER_BATCH),
        packed_df.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(buffer))
        # Two copies are enough to detect a duplicate, so drop the rest to avoid skew from frequent hashes.
        hashes = np.delete(hashes, 2 + np.flatnonzero(hashes[2:] == hashes[:-2]))
        bucket = (
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).view(np.int64)
        starts = find_run_starts(bucket)
        return pa.record_batch(
            {
                "bucket": bucket[starts],
                "hashes": pack_binary(hashes, np.append(starts, len(hashes))),
            }
        )

    def bucket_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(unpack_binary(batch["hashes"], "uint64"))
            if sum(map(len, buffer)) >= _HASHES_PER_BATCH:
                yield bucket_hashes(buffer)
                buffer = []
        if buffer:
            yield bucket_hashes(buffer)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        hashes = np.sort(unpack_binary(bucket["hashes"], "int64"))
        duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
        return pa.table({"hash": duplicates[find_run_starts(duplicates)]})

    bucketed_df = packed_df.select("hashes").mapInArrow(
        bucket_partition, "bucket long, hashes binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "hash long"
    )


def find_duplicate_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Columns],
    fields: dict[str, str],
    keep_cols: Sequence[str],
    scratch: ScratchSpace,
    reads: Sequence[str] = (),
) -> DataFrame:
    """Stage in ``scratch`` all records with a duplicate hash, plus a few false positives, with their ``keep_cols``.

    ``extract_records`` converts a batch of texts into records in text order: ``of`` (the text's index) and the
    ``fields``, which map names to NumPy dtypes. The first field must be a well-mixed 64-bit hash. Records flagged as
    ``"recurs"`` count twice. Each batch holds the texts, ``keep_cols`` and any extra input columns listed in ``reads``.
    """
    keep_cols, hash_col = list(keep_cols), next(iter(fields))

    def pack_records(batch: pa.RecordBatch) -> Columns:
        records = extract_records(batch)
        offsets = counts_to_offsets(
            np.bincount(records["of"], minlength=batch.num_rows)
        )
        flagged = np.flatnonzero(records.get("recurs", []))
        arrays = {
            name: pack_binary(records[name].astype(dtype), offsets)
            for name, dtype in fields.items()
        }
        return arrays | {
            "again": pack_binary(
                records[hash_col][flagged], np.searchsorted(flagged, offsets)
            )
        }

    with ScratchSpace(df.sparkSession) as inner_scratch:
        packed_schema = ", ".join(f"{name} binary" for name in [*fields, "again"])
        packed_df = inner_scratch.table(
            map_texts(df, pack_records, packed_schema, keep_cols, reads)
        )
        hashes = packed_df.select(F.concat(hash_col, "again").alias("hashes"))
        num_bytes = hashes.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
        bloom_filter = sieve.build_bloom_filter(
            _find_duplicate_hashes(hashes, num_bytes // 8), "hash"
        )
        bloom_bc = df.sparkSession.sparkContext.broadcast(bloom_filter)

        def unpack_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = np.flatnonzero(
                    sieve.might_contain(
                        bloom_bc.value, unpack_binary(batch[hash_col], "uint64")
                    )
                )
                row_indices = group_indices(
                    pc.binary_length(batch[hash_col]).to_numpy() // 8
                )[matches]
                values = [
                    unpack_binary(batch[name], dtype)[matches]
                    for name, dtype in fields.items()
                ]
                yield pa.record_batch(
                    [*batch.select(keep_cols).take(row_indices).columns, *values],
                    names=[*keep_cols, *fields],
                )

        column_defs = [
            f"{name} {sql_type}" for name, sql_type in df.select(*keep_cols).dtypes
        ]
        column_defs += [f"{name} {_SQL_TYPES[dtype]}" for name, dtype in fields.items()]
        return scratch.table(
            packed_df.drop("again").mapInArrow(
                unpack_candidates, ", ".join(column_defs)
            )
        )
