"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index is keyed
by byte position and value. Each posting list holds 1/256 of the corpus, so lists are intersected ``key_bytes``
at a time before candidate pairs are generated; no pair with enough matching bytes is missed.
Within a list, pairs with too few matching bytes are filtered out, and the rest are verified by their exact
Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm import sieve
from roadflow.llm.arrays import find_run_starts
from roadflow.llm.documents import (
    DOC_KEY,
    to_keyed_docs,
    map_texts,
    pack_row,
    join_findings,
)
from roadflow.operators.graph import connected_components
from roadflow.session import materialize

SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = 1 << 15
_POSTING_LIST_KEY = ["positions", "shared"]
_TILE_KEY = [*_POSTING_LIST_KEY, "low_block", "high_block"]


def _compute_simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, num_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : end + offset]
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]


def _build_postings(
    fingerprints: DataFrame, min_matches: int, key_bytes: int
) -> DataFrame:
    """Index each fingerprint under every set of positions that could be a pair's first ``key_bytes`` matching bytes."""
    key_bytes = min(key_bytes, min_matches)
    subsets = combinations(
        range(_FINGERPRINT_BYTES - min_matches + key_bytes), key_bytes
    )
    masks = np.array(
        [sum(0xFF << 8 * position for position in subset) for subset in subsets],
        np.uint64,
    )
    postings = fingerprints.select(
        "bits", F.explode(F.lit(masks.view(np.int64))).alias("positions")
    )
    return postings.withColumn("shared", F.col("bits").bitwiseAND(F.col("positions")))


def _build_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Drop singleton posting lists and split long ones into blocks. Each block pair forms one tile of bounded size."""
    sizes = materialize(
        postings.groupBy(*_POSTING_LIST_KEY).count().filter("count > 1")
    )
    num_blocks = F.ceil(F.col("count") / block_size)
    candidates = sieve.apply_bloom_filter(postings, sizes, _POSTING_LIST_KEY).join(
        sizes, _POSTING_LIST_KEY
    )
    tiles = candidates.select(
        *_POSTING_LIST_KEY,
        "bits",
        F.pmod(F.xxhash64("bits"), num_blocks).alias("block"),
        num_blocks.alias("blocks"),
    )
    tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    return tiles.select(
        *_POSTING_LIST_KEY, low.alias("low_block"), high.alias("high_block"), "bits"
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding fingerprints and the start offset of each tile."""
    buffer = np.empty((len(_TILE_KEY) + 1, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            (buffer, [batch[name].to_numpy() for name in (*_TILE_KEY, "bits")])
        )
        starts = find_run_starts(*buffer[:-1])
        if len(starts) > 1:
            yield buffer[-1, : starts[-1]], starts[:-1]
            buffer = buffer[:, starts[-1] :]
    if buffer.size:
        yield buffer[-1], np.zeros(1, np.int64)


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (disjoint := root[a] != root[b]).any():
        a, b = root[a[disjoint]], root[b[disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _find_spanning_edges(
    bits: np.ndarray, starts: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the pairs within ``max_distance`` in each tile, and return only the edges of their spanning forest."""
    fingerprints, node_ids = np.unique(bits, return_inverse=True)
    root = np.arange(len(fingerprints))
    ends = np.append(starts[1:], len(bits))
    tile_end = np.repeat(ends, ends - starts)
    left, offset = np.arange(len(bits)), 1
    while len(left := left[left + offset < tile_end[left]]):
        diff_bits = (bits[left] ^ bits[left + offset]).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        root = _union_components(root, node_ids[verified], node_ids[verified + offset])
        offset += 1
    non_root = root != np.arange(len(fingerprints))
    return fingerprints[root[non_root]], fingerprints[non_root]


def _to_hex(col_name: str) -> Column:
    return F.lower(F.lpad(F.hex(col_name), 16, "0"))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Return the hex ``fingerprint`` and ``component`` of each distinct 64-bit ``bits`` value with a near-duplicate."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("shared bytes are only guaranteed for distances from 0 to 7")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bits, starts in _iter_complete_tiles(batches):
            yield pa.record_batch(
                list(_find_spanning_edges(bits, starts, max_distance)), names=["a", "b"]
            )

    postings = _build_postings(
        fingerprints.select("bits").distinct(),
        _FINGERPRINT_BYTES - max_distance,
        key_bytes,
    )
    tiles = (
        _build_tiles(postings, block_size)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    edges = tiles.mapInArrow(find_edges, "a long, b long").select(
        _to_hex("a").alias("a"), _to_hex("b").alias("b")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, key_bytes: int
) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        return {
            "bits": np.array(
                [
                    _compute_simhash(text, shingle_words)
                    for text in batch["data"].to_pylist()
                ]
            )
        }

    fingerprints = materialize(
        map_texts(
            to_keyed_docs(docs), compute_fingerprints, "bits long", ["doc_id", *DOC_KEY]
        )
    )
    # Checkpoint before joins: Spark only splits a skewed join key if the other side is not an aggregate.
    components = materialize(
        cluster_fingerprints(fingerprints, max_distance, key_bytes)
    )
    clustered = fingerprints.withColumn("fingerprint", _to_hex("bits")).join(
        components, "fingerprint", "left"
    )
    return materialize(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, key_bytes: int = 3
) -> DataFrame:
    """Return ``doc_id``, its 16-digit hex ``fingerprint``, and ``component_id``, the minimum id in its component.

    A to Z are lower-cased and words are split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles, including repeats; a tie clears it. A text with
    fewer than ``shingle_words`` words is a single shingle. Null and wordless texts have fingerprint zero and
    are matched like any other. Fingerprints are connected if their Hamming distance is at most ``max_distance``.

    Rows are matched on text only, so two with the same id may be in different components. Null ids are ignored
    when taking the minimum; a component with only null ids has a null ``component_id``. Empty input gives an
    empty result, and texts are never truncated.

    ``key_bytes`` does not affect the result. A value of 4 doubles the index entries but makes posting lists 256
    times shorter, which pays off from about a billion distinct fingerprints.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, key_bytes)
    component_ids = materialize(
        clustered.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return clustered.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, key_bytes: int = 3
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to the single row with the minimum id, keeping all columns."""
    clustered = _assign_components(docs, shingle_words, max_distance, key_bytes)
    group_stats = clustered.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("rows")
    )
    members = clustered.join(materialize(group_stats.filter("rows > 1")), "component")
    keep_flags = materialize(
        members.select(
            *DOC_KEY, (F.struct(*DOC_KEY) == F.col("first")).alias("stays")
        ).distinct()
    )
    flagged_docs = join_findings(
        to_keyed_docs(docs, pack_row()).select(*DOC_KEY, "row"), keep_flags
    )
    representatives = (
        flagged_docs.filter("stays")
        .groupBy(*DOC_KEY)
        .agg(F.any_value("row").alias("row"))
    )
    return (
        flagged_docs.filter("stays is null")
        .select("row.*")
        .unionAll(representatives.select("row.*"))
    )
