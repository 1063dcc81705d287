"""BM25 top-k search using MaxScore (Turtle and Flood, 1995), with term-pair upper bounds.

The index is partitioned by document into *segments* of bounded size, with one row per segment and term: the documents
containing the term, and its *impact* in each. MaxScore scans a query's posting lists in descending weight order until
the remaining lists cannot put an unseen document in the top k. It then only looks up candidates that can still qualify.

The usual upper bound for the remaining lists is the sum of their maximum impacts, which can be very loose. The index
therefore also intersects the lists of terms that co-occur in a query log and stores their joint maximum impacts. Each
query combines single-term and joint maxima into the tightest bound. Bounds only affect pruning, never the results.

Queries are joined to the index on the term in blocks, so there is no explicit collect or broadcast. Scores are integers
(k1 = 1.2, b = 0.25), so they do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    find_run_starts,
    counts_to_offsets,
    group_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from roadflow.llm.documents import to_keyed_docs, map_texts
from roadflow.llm.staging import ScratchSpace, configure_session
from roadflow.llm.texts import TextBatch, alphanumeric, release_memory, split_batches
from roadflow.session import materialize

# A segment is flushed when it reaches either limit. Segment-local document numbers must fit in 16 bits.
SEGMENT_BYTES = 8 << 20
SEGMENT_ROWS = 1 << 15
# Segments per shard and approximate terms per query block. A task searches one shard for one block.
SHARD_SEGMENTS = 8
BLOCK_TERMS = 1 << 15

# Terms are runs of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "segment long, term string, df long, numbers binary, impacts binary, doc_ids array<long>"
_PAIRS_SCHEMA = (
    "segment long, term string, partners array<struct<partner: string, maxima: binary>>"
)
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}
_IMPACT_BITS = 20
_POSTINGS_PER_BATCH = 1 << 16


class Postings(NamedTuple):
    """The posting list of one term in one segment."""

    term: str
    numbers: np.ndarray
    """Segment-local numbers of the documents containing the term, in ascending order."""
    impacts: np.ndarray
    greatest: int
    joint: Mapping[str, bytes]
    """Maps each partner term to the Pareto frontier of impact pairs in the intersection of the two lists."""


class SearchIndex(NamedTuple):
    """The tables that make up a search index."""

    postings: DataFrame
    pairs: DataFrame
    members: DataFrame
    """Maps each ``segment`` and ``number`` to its ``doc_id``."""


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    buffer, num_bytes, num_rows = [], 0, 0
    for batch in split_batches(batches):
        buffer.append(batch)
        num_bytes = num_bytes + batch.nbytes
        num_rows = num_rows + batch.num_rows
        if num_bytes >= segment_bytes or num_rows >= SEGMENT_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes, num_rows = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _invert_segment(
    docs: pa.Table, segment: int, total_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's posting list for each term, then a row with a null term that holds its sorted document ids."""
    docs = docs.sort_by("doc_id").combine_chunks()
    texts = TextBatch(docs["data"].chunk(0), lower=True)
    words = texts.words(alphanumeric)
    doc_lengths = words.counts[words.counts > 0]
    if not len(doc_lengths):
        return
    encoded = pack_binary(
        texts.data[alphanumeric(texts.data)],
        counts_to_offsets(words.ends - words.starts),
    ).dictionary_encode()
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 16 | group_indices(doc_lengths)
    )
    run_starts = find_run_starts(occurrences)
    term_freqs = np.diff(run_starts, append=len(occurrences))
    doc_numbers = occurrences[run_starts].astype(np.uint16)
    norms = np.array(
        [
            75 + 25 * length * total_docs // total_terms
            for length in doc_lengths.tolist()
        ]
    )
    impacts = (
        10**9 * term_freqs // (1000 * term_freqs + 12 * norms[doc_numbers])
    ).astype(np.int32)
    offsets = np.append(find_run_starts(occurrences[run_starts] >> 16), len(run_starts))
    posting_lists = pa.record_batch(
        {
            "segment": np.full(len(offsets) - 1, segment),
            "term": encoded.dictionary.view(pa.string()),
            "df": np.diff(offsets),
            "numbers": pack_binary(doc_numbers, offsets),
            "impacts": pack_binary(impacts, offsets),
            "doc_ids": pa.nulls(len(offsets) - 1, pa.list_(pa.int64())),
        }
    )
    yield posting_lists
    members = {
        "segment": segment,
        "doc_ids": docs["doc_id"].filter(words.counts > 0).to_pylist(),
    }
    yield pa.RecordBatch.from_pylist([members], posting_lists.schema)


def _build_posting_lists(docs: DataFrame, segment_bytes: int) -> DataFrame:
    texts = to_keyed_docs(docs).select("doc_id", "data")
    doc_lengths = map_texts(
        texts,
        lambda batch: {"n": TextBatch(batch["data"]).words(alphanumeric).counts},
        "n long",
    )
    total_docs, total_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, table in enumerate(
            _iter_segments(batches, segment_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _invert_segment(table, segment, total_docs, total_terms)
        release_memory()

    return texts.mapInArrow(invert_partition, _POSTINGS_SCHEMA)


def _assign_query_ids(queries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    distinct_queries = queries.select(
        "item_id", F.col("text").cast("string")
    ).distinct()
    return scratch.table(
        distinct_queries.withColumn("query", F.monotonically_increasing_id())
    )


def _fetch_query_postings(
    index: SearchIndex, queries: DataFrame, scratch: ScratchSpace, block_terms: int
) -> DataFrame:
    """Return each posting list once per query ``block`` that uses it, with (query, weight) structs in ``askers``."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    terms = F.regexp_extract_all(
        F.translate("text", alphabet.upper(), alphabet), F.lit(_TERM_PATTERN), 0
    )
    query_terms = scratch.table(
        queries.select("query", F.explode(terms).alias("term"))
        .groupBy("query", "term")
        .count()
    )
    doc_freqs = (
        index.postings.join(query_terms, "term", "semi")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    idf = F.floor(
        1000 * F.ln(F.lit(2.0 * index.members.count() + 2) / (2 * F.col("df") + 1))
    )
    weighted = (
        query_terms.join(doc_freqs, "term")
        .withColumn("weight", F.col("count") * idf)
        .filter("weight > 0")
    )
    block = F.pmod(
        F.xxhash64("query"), max(ceil(query_terms.count() / block_terms), 1)
    ).alias("block")
    blocks = weighted.groupBy(block, "term").agg(
        F.collect_list(F.struct("query", "weight")).alias("askers")
    )
    return index.postings.drop("df").join(scratch.table(blocks), "term")


def _sort_query_terms(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten term-sorted posting lists into query ids, weights and row indices, ordered by query and then weight."""
    query_weights = lists["askers"].combine_chunks()
    queries, weights = (field.to_numpy() for field in query_weights.flatten().flatten())
    order = np.lexsort((weights, queries))
    return (
        queries[order],
        weights[order],
        group_indices(query_weights.value_lengths().to_numpy())[order],
    )


def joint_maxima(
    doc_numbers: np.ndarray,
    impacts: np.ndarray,
    sizes: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
) -> pa.Array:
    """Intersect pairs of concatenated posting lists and return the Pareto frontier of each pair's impacts.

    For any weights of the two terms, the maximum weighted sum over the intersection lies on this frontier.
    """
    keys = group_indices(sizes) << 16 | doc_numbers
    offsets = counts_to_offsets(sizes)
    pair = group_indices(sizes[left_ids])
    left = concat_ranges(offsets[left_ids], sizes[left_ids])
    probe_keys = right_ids[pair] << 16 | doc_numbers[left]
    right = np.searchsorted(keys, probe_keys).clip(max=len(keys) - 1)
    matched = keys[right] == probe_keys
    # In descending order of left impact, keep entries whose right impact is a new running maximum for their pair.
    mask = (1 << _IMPACT_BITS) - 1
    pair = pair[matched]
    left = mask - impacts[left[matched]]
    right = mask - impacts[right[matched]]
    packed = np.sort((pair << _IMPACT_BITS | left) << _IMPACT_BITS | right)
    pair = packed >> 2 * _IMPACT_BITS
    left = ~packed >> _IMPACT_BITS & mask
    right = ~packed & mask
    frontier = find_run_starts(np.maximum.accumulate(pair << _IMPACT_BITS | right))
    maxima = np.column_stack((left[frontier], right[frontier])).astype(np.int32).ravel()
    return pack_binary(
        maxima,
        2 * counts_to_offsets(np.bincount(pair[frontier], minlength=len(left_ids))),
    )


def _build_term_pairs(lists: pa.Table) -> pa.Table:
    """Compute a segment's joint maxima for each term and the next lower-weight term in each of a block's queries."""
    lists = lists.sort_by("term")
    queries, _, rows = _sort_query_terms(lists)
    left_ids, right_ids = np.divmod(
        np.unique((rows[1:] * len(lists) + rows[:-1])[queries[1:] == queries[:-1]]),
        len(lists),
    )
    postings = unpack_binary(lists["numbers"], "uint16"), unpack_binary(
        lists["impacts"], "int32"
    )
    sizes = pc.binary_length(lists["numbers"]).to_numpy().astype(np.int64) // 2
    batches = np.split(
        np.arange(len(left_ids)),
        find_run_starts(np.cumsum(sizes[left_ids]) // _POSTINGS_PER_BATCH)[1:],
    )
    maxima = pa.concat_arrays(
        [
            joint_maxima(*postings, sizes, left_ids[batch], right_ids[batch])
            for batch in batches
        ]
    )
    left_terms = lists.select(["segment", "term"]).take(left_ids)
    return left_terms.append_column(
        "partner", lists["term"].take(right_ids)
    ).append_column("maxima", maxima)


def score_bounds(lists: Sequence[Postings], weights: Sequence[int]) -> list[int]:
    """Return score upper bounds for the first 0, 1, 2, ... lists, using the tightest cover by terms and term pairs."""
    bounds = [0]
    for i, (postings, weight) in enumerate(zip(lists, weights)):
        term_bound = weight * postings.greatest
        bounds.append(bounds[i] + term_bound)
        if i and (packed_maxima := postings.joint.get(lists[i - 1].term)) is not None:
            maxima, prev_weight = memoryview(packed_maxima).cast("i"), weights[i - 1]
            pair_scores = (
                weight * left + prev_weight * right
                for left, right in zip(maxima[::2], maxima[1::2])
            )
            bounds[-1] = min(
                bounds[-1],
                bounds[i - 1]
                + max(term_bound, prev_weight * lists[i - 1].greatest, *pair_scores),
            )
    return bounds


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def max_score_top_k(
    lists: Sequence[Postings], weights: Sequence[int], k: int, threshold: int = 1
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a segment's top ``k`` documents that reach ``threshold``, their scores, and the count of postings read."""
    bounds = score_bounds(lists, weights)
    remaining = len(lists)
    num_read = 0
    totals = np.zeros(
        max(int(postings.numbers[-1]) for postings in lists) + 1, np.int64
    )
    while bounds[remaining] >= threshold:
        remaining -= 1
        doc_numbers = lists[remaining].numbers
        totals[doc_numbers] = partial_scores = (
            totals[doc_numbers] + weights[remaining] * lists[remaining].impacts
        )
        threshold = max(threshold, _kth_largest(partial_scores, k))
        num_read = num_read + len(doc_numbers)
        if len(doc_numbers) < len(totals) // 8:
            threshold = max(threshold, _kth_largest(totals[totals >= threshold], k))
    candidates = np.flatnonzero(totals >= threshold - bounds[remaining])
    scores = totals[candidates]
    while remaining and len(candidates):
        remaining -= 1
        doc_numbers = lists[remaining].numbers
        positions = np.minimum(
            doc_numbers.searchsorted(candidates), len(doc_numbers) - 1
        )
        scores += (
            weights[remaining]
            * lists[remaining].impacts[positions]
            * (doc_numbers[positions] == candidates)
        )
        threshold = max(threshold, _kth_largest(scores, k))
        num_read = num_read + len(candidates)
        is_competitive = scores >= threshold - bounds[remaining]
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k], num_read


def _decode_postings(row: dict) -> Postings:
    doc_numbers = np.frombuffer(row["numbers"], np.uint16)
    impacts = np.frombuffer(row["impacts"], np.int32)
    pair_maxima = {entry["partner"]: entry["maxima"] for entry in row["partners"] or ()}
    return Postings(
        row["term"],
        doc_numbers.astype(np.intp),
        impacts.astype(np.int64),
        int(impacts.max()),
        pair_maxima,
    )


def _search_shard(shard: pa.Table, k: int) -> pa.Table:
    """Search a shard's segments in order, carrying each query's score threshold over to the next segment."""
    shard = shard.sort_by([("segment", "ascending"), ("term", "ascending")])
    segments, hits = shard["segment"].to_numpy(), {}
    empty_hits = np.empty((4, 0), np.int64)
    segment_starts = find_run_starts(segments)
    for start, size in zip(segment_starts, np.diff(segment_starts, append=len(shard))):
        rows = shard.slice(start, size)
        lists = [
            _decode_postings(row)
            for row in rows.select(
                ["term", "numbers", "impacts", "partners"]
            ).to_pylist()
        ]
        queries, weights, list_indices = _sort_query_terms(rows)
        query_starts = find_run_starts(queries)
        for lo, hi in zip(query_starts, [*query_starts[1:], len(queries)]):
            query = queries[lo]
            query_lists = [lists[i] for i in list_indices[lo:hi]]
            top_hits = hits.get(query, empty_hits)
            doc_numbers, scores, _ = max_score_top_k(
                query_lists,
                weights[lo:hi].tolist(),
                k,
                max(_kth_largest(top_hits[3], k), 1),
            )
            top_hits = np.hstack(
                (
                    top_hits,
                    np.broadcast_arrays(query, segments[start], doc_numbers, scores),
                )
            )
            hits[query] = top_hits[:, top_hits[3] >= _kth_largest(top_hits[3], k)]
    return pa.table(
        list(np.hstack([empty_hits, *hits.values()])),
        names=["query", "segment", "number", "score"],
    )


def _open_index_without_pairs(spark: SparkSession, folder: str) -> SearchIndex:
    lists = (
        configure_session(spark)
        .read.schema(_POSTINGS_SCHEMA)
        .parquet(f"{folder}/lists")
    )
    members = lists.select("segment", F.posexplode("doc_ids").alias("number", "doc_id"))
    return SearchIndex(
        lists.filter("term IS NOT NULL").drop("doc_ids"),
        spark.createDataFrame([], _PAIRS_SCHEMA),
        members,
    )


def open_index(spark: SparkSession, folder: str) -> SearchIndex:
    """Load the index that ``build_index`` wrote to ``folder``."""
    return _open_index_without_pairs(spark, folder)._replace(
        pairs=spark.read.schema(_PAIRS_SCHEMA).parquet(f"{folder}/pairs")
    )


def build_index(
    docs: DataFrame,
    query_log: DataFrame,
    folder: str,
    segment_bytes: int = SEGMENT_BYTES,
    block_terms: int = BLOCK_TERMS,
) -> SearchIndex:
    """Write a full inverted index of ``docs`` to a new shared ``folder``, with term-pair bounds for ``query_log``.

    The log has ``item_id`` and ``text`` columns. Other queries still get exact results, with fewer pairs for pruning.
    """
    spark = docs.sparkSession
    _build_posting_lists(docs, segment_bytes).write.options(**_PARQUET_OPTIONS).parquet(
        f"{folder}/lists"
    )
    with ScratchSpace(spark) as scratch:
        postings = _fetch_query_postings(
            _open_index_without_pairs(spark, folder),
            _assign_query_ids(query_log, scratch),
            scratch,
            block_terms,
        )
        schema = "segment long, term string, partner string, maxima binary"
        pairs = postings.groupBy("block", "segment").applyInArrow(
            _build_term_pairs, schema
        )
        partners = F.collect_list(F.struct("partner", "maxima")).alias("partners")
        distinct_pairs = pairs.repartition("segment", "term").dropDuplicates(
            ["segment", "term", "partner"]
        )
        distinct_pairs.groupBy("segment", "term").agg(partners).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{folder}/pairs")
    return open_index(spark, folder)


def search(
    index: SearchIndex, queries: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents scoring above 0.

    Repeated query terms count once per occurrence. Ties are broken by ascending id, nulls last. Queries are
    deduplicated on ``item_id`` and ``text``, and a query with no indexed terms returns no rows.
    """
    if k < 1:
        raise ValueError("at least one document must be asked for")
    with ScratchSpace(queries.sparkSession) as scratch:
        keyed_queries = _assign_query_ids(queries, scratch)
        postings = _fetch_query_postings(index, keyed_queries, scratch, block_terms)
        shard = F.expr(f"segment div {SHARD_SEGMENTS}")
        lists = postings.join(
            index.pairs.hint("merge"), ["segment", "term"], "left"
        ).withColumn("shard", shard)
        schema = "query long, segment long, number long, score long"
        hits = scratch.table(
            lists.groupBy("block", "shard").applyInArrow(
                lambda table: _search_shard(table, k), schema
            )
        )
        doc_hits = hits.hint("merge").join(index.members, ["segment", "number"])
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        top_k = (
            doc_hits.withColumn("rank", rank)
            .filter(F.col("rank") <= k)
            .join(keyed_queries.drop("text"), "query")
        )
        return materialize(top_k.select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run ``search`` over ``docs`` using a temporary index built for these queries.

    Only A to Z are lower-cased. Null, empty and wordless texts are excluded from corpus statistics and results; every
    other row is a document, including duplicates. Other columns are ignored, and the result is empty if either input
    is. Texts are never truncated, and indexing one takes about twenty times its size in memory.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        return search(build_index(docs, queries, scratch.new_folder()), queries, k)
