"""Helpers for processing documents in batches and joining the results back while shuffling as little text as possible."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.llm import sieve
from roadflow.llm.arrays import find_run_starts
from roadflow.llm.staging import configure_session
from roadflow.llm.texts import TextBatch, split_batches

# Composite key that identifies a document even when ids are null or duplicated. Sorts by id, nulls last.
DOC_KEY = ["doc_no", "text_key"]
NULL_ID_SENTINEL = (1 << 63) - 1
_EXCERPT_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array]
Locator = Callable[
    [TextBatch, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def to_keyed_docs(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the ``DOC_KEY`` columns, the text as binary ``data``, and any ``extra_cols``."""
    configure_session(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)).alias("doc_no"),
        F.xxhash64(text).alias("text_key"),
        text.cast("binary").alias("data"),
        *extra_cols,
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    result_schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
    extra_input_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``batch_fn`` to small batches of ``data``, and return ``keep_cols`` followed by the ``result_schema`` columns.

    ``batch_fn`` returns either one value per input row, or any number of rows with their input row indices under ``"of"``.
    ``extra_input_cols`` are passed to it but not included in the output.
    """
    keep_cols = list(keep_cols)
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(result_schema)]
    )
    result_cols = schema.names[len(keep_cols) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            result = batch_fn(batch)
            passthrough = (
                batch.select(keep_cols).take(result["of"])
                if "of" in result
                else batch.select(keep_cols)
            )
            yield pa.record_batch(
                [*passthrough.columns, *(result[name] for name in result_cols)],
                names=keep_cols + result_cols,
            )

    return df.select(
        *dict.fromkeys([*keep_cols, *extra_input_cols, "data"])
    ).mapInArrow(process_batches, schema)


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings`` (at most one row per ``DOC_KEY``). A Bloom filter lets most unmatched rows skip the shuffle."""
    flagged_docs = sieve.with_bloom_flag(docs, findings, DOC_KEY, "found")
    joined = flagged_docs.filter("found").join(findings, DOC_KEY, "left")
    return joined.unionByName(
        flagged_docs.filter("not found"), allowMissingColumns=True
    ).drop("found")


def byte_ranges(
    texts: TextBatch, of: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert byte ranges within the texts indexed by ``of`` to offsets in the batch buffer."""
    return texts.offsets[of] + starts, texts.offsets[of] + ends


def with_excerpts(
    requests: DataFrame, docs: DataFrame, locator: Locator = byte_ranges
) -> DataFrame:
    """Add to each request the ``excerpt`` from ``start`` to ``end`` of its document, and the excerpt's byte ``offset``.

    Each text is shuffled once, regardless of its number of requests. The caller must bound that number by the text's
    length. Excerpts are emitted in batches of bounded size. Documents are deduplicated on ``DOC_KEY``.
    """
    fields = [name for name in requests.columns if name not in DOC_KEY]
    requests_by_doc = requests.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*fields)).alias("requests")
    )
    candidate_docs = sieve.apply_bloom_filter(
        docs.select(*DOC_KEY, "data"), requests, DOC_KEY
    ).dropDuplicates(DOC_KEY)
    schema = (
        requests.select(*DOC_KEY, *fields)
        .schema.add("offset", "long")
        .add("excerpt", "binary")
    )

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = TextBatch(batch["data"])
            text_indices = pc.list_parent_indices(batch["requests"]).to_numpy()
            flat_requests = batch["requests"].flatten()
            starts, ends = locator(
                texts,
                text_indices,
                flat_requests.field("start").to_numpy(),
                flat_requests.field("end").to_numpy(),
            )
            for chunk in np.split(
                np.arange(len(text_indices)),
                find_run_starts(np.cumsum(ends - starts) // _EXCERPT_BYTES)[1:],
            ):
                request_cols = (
                    *batch.select(DOC_KEY).take(text_indices[chunk]).columns,
                    *flat_requests.take(chunk).flatten(),
                )
                excerpt_cols = starts[chunk] - texts.offsets[
                    text_indices[chunk]
                ], texts.excerpts(starts[chunk], ends[chunk])
                yield pa.record_batch(
                    [*request_cols, *excerpt_cols], names=schema.names
                )

    return candidate_docs.join(requests_by_doc, DOC_KEY).mapInArrow(
        extract_excerpts, schema
    )


def merge_spans(spans: DataFrame, key_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into one sorted ``spans`` array per key."""
    sorted_spans = spans.groupBy(*key_cols).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts, ends = F.col("starts"), F.col("ends")
    bounds = sorted_spans.select(
        *key_cols,
        F.col("spans.start").alias("starts"),
        F.sort_array("spans.end").alias("ends"),
    )
    bounds = bounds.select(*key_cols, F.inline(F.array(F.struct(starts, ends))))
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return bounds.select(*key_cols, merged.alias("spans"))


def spans_or_empty(spans_col: str) -> Column:
    """Return ``spans_col`` with nulls replaced by an empty array."""
    return F.coalesce(
        spans_col, F.array().cast("array<struct<start: long, end: long>>")
    )


def total_span_length(spans_col: str) -> Column:
    """Sum the lengths of the spans in each row of ``spans_col``."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(data_col: str, spans_col: str) -> Column:
    """Remove the sorted, disjoint byte ranges in ``spans_col`` from ``data_col``. Only texts with spans are sent to Python."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and strip_spans(text, spans) for text, spans in pairs], pa.binary()
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again in a second worker.
    return F.coalesce(
        strip_spans_udf.asNondeterministic()(
            F.when(F.size(spans_col) > 0, F.col(data_col)), spans_col
        ),
        data_col,
    )
