"""Exact substring deduplication using bounded-size suffix arrays distributed across Spark tasks.

Every window of ``length`` bytes has an *anchor* (a minimizer): its leftmost shorter substring with the minimum
hash. Identical windows have the same anchor at the same offset. Texts are therefore split into *pieces*, runs of
windows that share an anchor, and a piece only needs to be compared with pieces that have the same anchor, aligned
on it. Identical pieces, identified by a 64-bit digest within their anchor, are shuffled once and inserted into the
suffix array twice. Pieces are packed into collections, whose Burrows-Wheeler transforms and longest common prefixes
(see ``bwt``) determine which spans are removed.

A frequent line can anchor arbitrarily many distinct pieces. These skewed groups are split again with longer anchors,
and finally by whole windows, which bounds the collection size without dropping any data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm import bwt
from roadflow.llm.arrays import (
    GOLDEN_RATIO_64,
    find_run_starts,
    mix64,
    counts_to_offsets,
    sliding_extrema,
)
from roadflow.llm.documents import (
    DOC_KEY,
    Columns,
    to_keyed_docs,
    merge_spans,
    spans_or_empty,
    total_span_length,
    with_excerpts,
    join_findings,
    remove_spans,
)
from roadflow.llm.recurrence import find_duplicate_records
from roadflow.llm.staging import ScratchSpace
from roadflow.llm.texts import TextBatch
from roadflow.session import materialize

# Anchor length as a fraction of the window length, for each successive splitting pass.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 1.0)
_PIECES_PER_COLLECTION = 1024
_PIECE_KEY = ["anchor", "digest"]
_PIECE_FIELDS = dict.fromkeys(_PIECE_KEY, "int64") | dict.fromkeys(
    ["start", "size", "indent", "times", "reach"], "int32"
)
_POSITION_MASK = np.uint64((1 << 32) - 1)


def _substring_hashes(texts: TextBatch, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at every position, starting from 8-byte loads and repeatedly doubling the width."""
    width = min(length, 8)
    hashes = mix64(
        texts.lanes[: max(len(texts.data) - width + 1, 0)] << np.uint64(64 - 8 * width)
    )
    multiplier = GOLDEN_RATIO_64
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
        width = width + step
        multiplier = np.uint64(int(multiplier) ** 2 % (1 << 64))
    return hashes


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, anchor_length: int
) -> Columns:
    """Split each text into pieces, each with the ``indent`` that aligns its anchor with all other anchors.

    Periodic text repeats a piece consecutively. These repeats are run-length encoded as a single record, where
    ``times`` is the occurrence count and ``reach`` is how far the run extends past the end of the first piece.
    """
    texts = TextBatch(batch["data"])
    hashes = _substring_hashes(texts, anchor_length)
    num_candidates = length - anchor_length + 1
    minimizers = sliding_extrema(
        hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
        num_candidates,
    )
    # Piece boundaries occur where the anchor changes and where a text's windows begin or end.
    text_starts = texts.offsets[:-1]
    window_limits = texts.offsets[:-1] + np.maximum(texts.lengths - length + 1, 0)
    bounds = np.sort(
        np.concatenate((find_run_starts(minimizers), text_starts, window_limits))
    )
    text_idx = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    is_valid = (bounds[:-1] < window_limits[text_idx]) & (bounds[:-1] < bounds[1:])
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid] + length - 1
    text_idx = text_idx[is_valid]

    anchor_positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    indents = num_candidates - 1 - (anchor_positions - starts)
    digests = (indents << 32 | ends - starts).view(np.uint64)
    for offset in range(0, length + num_candidates - 1, anchor_length):
        digests = (
            mix64(digests) + hashes[np.minimum(starts + offset, ends - anchor_length)]
        )
    run_starts = find_run_starts(digests, text_idx)
    run_lengths = np.diff(run_starts, append=len(text_idx))
    return {
        "of": text_idx[run_starts],
        "anchor": mix64(hashes[anchor_positions[run_starts]]).view(np.int64),
        "digest": digests[run_starts].view(np.int64),
        "start": (starts - text_starts[text_idx])[run_starts],
        "size": (ends - starts)[run_starts],
        "indent": indents[run_starts],
        "times": run_lengths,
        "reach": ends[run_starts + run_lengths - 1] - ends[run_starts],
        "recurs": (run_lengths > 1)
        | (batch["copies"].to_numpy()[text_idx[run_starts]] > 1),
    }


def _pack_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Pack anchor-sorted rows into collections of about ``_PIECES_PER_COLLECTION``, keeping anchor groups intact."""
    buffer = None
    for batch in batches:
        buffer = pa.concat_tables(
            ([] if buffer is None else [buffer]) + [pa.table(batch)]
        )
        while True:
            group_starts = find_run_starts(buffer["anchor"].to_numpy())
            split_idx = np.searchsorted(group_starts, _PIECES_PER_COLLECTION)
            if split_idx == len(group_starts):
                break
            yield buffer.slice(0, group_starts[split_idx])
            buffer = buffer.slice(group_starts[split_idx])
    if buffer is not None and buffer.num_rows:
        yield buffer


def _search_collections(pieces: DataFrame, length: int) -> DataFrame:
    """Find the spans of each piece covered by windows that also occur in another piece of its collection."""
    output_cols = [*_PIECE_KEY, "start", "end"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in _pack_collections(batches):
            entries = pa.concat_tables(
                (collection, collection.filter(collection["copies"].to_numpy() > 1))
            )
            strings = entries["excerpt"].to_pylist()
            data = np.frombuffer(b"".join(strings), np.uint8)
            offsets = counts_to_offsets(list(map(len, strings)))
            spans = np.stack(
                bwt.find_repeated_spans(
                    data, offsets, entries["indent"].to_numpy(), length
                )
            )
            piece_idx, starts, ends = spans[:, spans[0] < collection.num_rows]
            yield pa.record_batch(
                [
                    *(collection[name].to_numpy()[piece_idx] for name in _PIECE_KEY),
                    starts,
                    ends,
                ],
                names=output_cols,
            )

    partitioned = (
        pieces.select(*_PIECE_KEY, "indent", "copies", "excerpt")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def _find_duplicate_spans(
    strings: DataFrame,
    scratch: ScratchSpace,
    length: int,
    anchor_lengths: list[int],
    max_group_size: int,
) -> DataFrame:
    """Find the ``start`` and ``end`` of duplicate spans in ``strings``, where each row occurs ``copies`` times."""
    split_fn = partial(
        _split_into_pieces, length=length, anchor_length=anchor_lengths[0]
    )
    pieces = find_duplicate_records(
        strings, split_fn, _PIECE_FIELDS, [*DOC_KEY, "copies"], scratch
    )
    location = F.struct(
        *DOC_KEY, "start", (F.col("start") + F.col("size")).alias("end"), "indent"
    )
    copies = F.sum(F.col("copies") * F.col("times")).alias("copies")
    distinct_pieces = scratch.table(
        pieces.groupBy(*_PIECE_KEY).agg(copies, F.min(location).alias("place"))
    )

    groups = distinct_pieces.groupBy("anchor").agg(
        F.count("*").alias("pieces"), F.sum("copies").alias("entries")
    )
    is_skewed = (F.col("pieces") > max_group_size) & F.lit(len(anchor_lengths) > 1)
    groups = scratch.table(
        groups.filter("entries > 1").select("anchor", is_skewed.alias("crowded"))
    )
    requests = scratch.table(
        distinct_pieces.join(groups, "anchor").select(
            "place.*", *_PIECE_KEY, "copies", "crowded"
        )
    )
    candidates = scratch.table(
        with_excerpts(requests, strings).select(
            *_PIECE_KEY, "indent", "copies", "crowded", "excerpt"
        )
    )

    spans = _search_collections(candidates.filter("not crowded"), length)
    if not candidates.filter("crowded").isEmpty():
        skewed_pieces = (
            candidates.filter("crowded")
            .select(*_PIECE_KEY, "copies", "excerpt")
            .toDF(*DOC_KEY, "copies", "data")
        )
        spans = spans.unionAll(
            _find_duplicate_spans(
                skewed_pieces, scratch, length, anchor_lengths[1:], max_group_size
            )
        )

    joined = pieces.withColumnRenamed("start", "offset").join(spans, _PIECE_KEY)
    return joined.selectExpr(
        *DOC_KEY, "offset + start AS start", "offset + end + reach AS end"
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, max_group_size: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may overlap or occur within one
    document. All occurrences are removed, including the first. Returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans``, ``n_removed`` and the ``kept`` bytes, which may not be valid UTF-8.

    Null text is treated as empty. Each row is a separate document, so duplicate rows count as repeated text.
    ``max_group_size`` limits the number of pieces that must be compared in one task and does not affect the result.
    Empty input produces empty output. Texts are never truncated and need about 30 times their size in memory.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    keyed_docs = to_keyed_docs(docs)
    anchor_lengths = sorted(
        {max(round(ratio * length), 1) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        strings = keyed_docs.withColumn("copies", F.lit(1).cast("long"))
        spans = materialize(
            merge_spans(
                _find_duplicate_spans(
                    strings, scratch, length, anchor_lengths, max_group_size
                )
            )
        )
    docs_with_spans = join_findings(keyed_docs, spans).withColumns(
        {"spans": spans_or_empty("spans"), "data": F.coalesce("data", F.lit(b""))}
    )
    return docs_with_spans.select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        "spans",
        total_span_length("spans").alias("n_removed"),
        remove_spans("data", "spans").alias("kept"),
    )
