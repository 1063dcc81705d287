"""Near-duplicate passage detection using compact windows (based on Peng, Wang and Deng, 2023).

Tokens are word shingles. For a given hash function, a node of a text's Cartesian tree is the min-hash of every
subsequence that contains it and stays within its subtree. One *compact window* therefore represents all those
subsequences, and a text has only about ``2n / width`` windows wide enough to contain a passage.

The windows of the ``agreeing`` hash functions in an LSH band are joined on their intervals. Each intersection is a
*cell*: a range of passages that share all those min-hashes. Cells are grouped by signature across the corpus, and
each is verified against the earliest in its group, which resolves most without enumerating pairs. Verification
checks every minimum-length passage, and every longer one that starts and ends with a shared shingle. Documents
with identical text are deduplicated first, and only the earliest is searched.

The earliest cell in a group may share only a common phrase with the others, masking exact duplicates among them.
Passages of duplicate cells that remain after verification are therefore regrouped by a hash of all their shingles.

Near-duplicates can be masked too, so a group that still has a fully uncovered passage is collapsed into
*equivalence classes* of identical cells. In a small group, that passage is compared with every earlier class. A
large group is split into sub-buckets by the windows of extra hash functions, using several independent
partitionings of increasing granularity. The passage is compared with the earliest class in each sub-bucket, and
with every earlier class in a small one. Classes that are never separated collide on all those hashes, and so are
nearly identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm import sieve
from roadflow.llm.arrays import (
    GOLDEN_RATIO_64,
    find_run_starts,
    coverage_depth,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    group_indices,
    find_previous_occurrences,
    range_minima,
    concat_ranges,
    runs,
)
from roadflow.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    Columns,
    to_keyed_docs,
    map_texts,
    merge_spans,
    spans_or_empty,
    total_span_length,
    pack_row,
    with_excerpts,
    join_findings,
    remove_spans,
)
from roadflow.llm.recurrence import find_duplicate_records
from roadflow.llm.staging import ScratchSpace
from roadflow.llm.texts import Spans, TextBatch, split_batches
from roadflow.session import materialize

_SOURCE_KEY = ["source_no", "source_key"]
_CELL_FIELDS = {
    "signature": "int64",
    "first": "int32",
    "count": "int32",
    "anchor": "int32",
    "band": "int32",
}
_PASSAGE_FIELDS = {
    "signature": "int64",
    "anchor": "int32",
    "start": "int32",
    "end": "int32",
}
# ``start`` and ``end`` are byte offsets; ``anchor`` and ``beyond`` are the corresponding word offsets.
_SPAN_COLUMNS = [*DOC_KEY, "source_no", "start", "end", "anchor", "beyond"]
# Groups with more classes than this are split into sub-buckets, using the partitioning and hash counts below.
_SMALL_GROUP_SIZE = 16
_NUM_PARTITIONINGS = 3
_EXTRA_HASH_COUNTS = (2, 4, 8, 16)
# A 512-bit sketch of the shingles in an equivalence class.
_SKETCH_COLUMNS = [f"bits_{i}" for i in range(8)]
# Multiplicative hash for 32-bit positions. The modular inverse recovers the original position.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


class PassageDedupConfig(NamedTuple):
    """Similarity thresholds and LSH parameters for passage deduplication.

    A pair with similarity ``s`` becomes a candidate with probability ``1 - (1 - s ** agreeing) ** bands``. With the
    defaults, recall is 98.3% for the shortest passages at the threshold, higher for longer ones, and 100% for
    exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    agreeing: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """Number of context words read on each side of a cell, since longer passages extend past its bounds."""
        return 2 * self.width


def compact_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    tie_breakers: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the Cartesian-tree nodes whose subtrees span at least ``width``, for each range of 32-bit ``hashes``.

    Returns ``left``, ``min_pos`` and ``right`` (exclusive) in text order. All trees are built together, level by
    level. ``tie_breakers`` can be reused across hash functions over the same ranges.
    """
    keys = (
        _tie_breakers(len(hashes), starts, ends)
        if tie_breakers is None
        else tie_breakers.copy()
    )
    keys[:-1] |= hashes.astype(np.uint64, copy=False) << np.uint64(32)
    left, right, origin = starts, ends, starts
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        left = left[is_wide]
        right = right[is_wide]
        origin = origin[is_wide]
        min_pos = origin + range_minima(keys, left, right).astype(
            np.uint32
        ) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        levels.append(np.stack((left, min_pos, right)))
        left = np.column_stack((left, min_pos + 1)).ravel()
        right = np.column_stack((min_pos, right)).ravel()
        origin = np.repeat(origin, 2)
    nodes = np.hstack(levels)
    return tuple(nodes[:, np.argsort(nodes[1])])


def _tie_breakers(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the positions within each range to break ties, which keeps the trees of repetitive texts shallow."""
    keys = np.zeros(size + 1, np.uint64)
    keys[concat_ranges(starts, ends - starts)] = concat_ranges(0, ends - starts).astype(
        np.uint32
    ) * np.uint32(_HASH_MULTIPLIER)
    return keys


def _hash_shingles(
    texts: TextBatch, rule: PassageDedupConfig
) -> tuple[Spans, np.ndarray]:
    words = texts.words()
    return words, hash_ngrams(
        texts.hashes(words.starts, words.ends), rule.shingle_words
    )


def _generate_seeds(offset: int, count: int) -> np.ndarray:
    return mix64(
        np.arange(offset + 1, offset + count + 1, dtype=np.uint64)
    ) | np.uint64(1)


def _build_cartesian_trees(
    words: Spans, shingles: np.ndarray, seeds: np.ndarray, rule: PassageDedupConfig
) -> Iterator[list[tuple]]:
    """For each row of ``seeds``, yield each seed's windows as (first passage start, min-hash position) arrays."""
    is_long = words.counts >= rule.min_words
    starts = words.offsets[:-1][is_long]
    ends = words.offsets[1:][is_long] - rule.shingle_words + 1
    tie_breakers = _tie_breakers(len(shingles), starts, ends)
    for seed_row in seeds:
        trees = (
            compact_windows(
                shingles * seed >> np.uint64(32), starts, ends, rule.width, tie_breakers
            )
            for seed in seed_row
        )
        yield [
            (np.maximum(left, min_pos - rule.width + 1), min_pos)
            for left, min_pos, _ in trees
        ]


def _intersect_windows(
    trees: list[tuple], shingles: np.ndarray, salt: np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first passage start, signature and first min-hash position of each window intersection."""
    # Each tree's windows partition the passage starts, so an intersection begins wherever any window does.
    starts = np.sort(np.concatenate([window_starts for window_starts, _ in trees]))
    starts = starts[find_run_starts(starts)]
    min_positions = [
        min_pos[np.searchsorted(window_starts, starts, "right") - 1]
        for window_starts, min_pos in trees
    ]
    signature = np.full(len(starts), salt)
    for min_pos in min_positions:
        signature = mix64(signature * GOLDEN_RATIO_64 + shingles[min_pos])
    return starts, signature, min_positions[0]


def _compute_band_cells(column: pa.Array, rule: PassageDedupConfig) -> Columns:
    """Compute each band's cells: the ``signature``, the range of passage starts, and the offset of the first min-hash."""
    words, shingles = _hash_shingles(TextBatch(column, lower=True), rule)
    seeds = _generate_seeds(0, rule.bands * rule.agreeing).reshape(
        rule.bands, rule.agreeing
    )
    bands = []
    for band_idx, trees in enumerate(
        _build_cartesian_trees(words, shingles, seeds, rule)
    ):
        starts, signature, anchor = _intersect_windows(
            trees, shingles, seeds[band_idx, 0]
        )
        row_idx = np.searchsorted(words.offsets, starts, "right") - 1
        run_starts = find_run_starts(signature, row_idx)
        starts = starts[run_starts]
        row_idx = row_idx[run_starts]
        anchor = anchor[run_starts]
        ends = np.minimum(
            np.append(starts[1:], len(shingles)),
            words.offsets[row_idx + 1] - rule.min_words + 1,
        )
        position_fields = (
            starts - words.offsets[row_idx],
            ends - starts,
            anchor - starts,
        )
        bands.append(
            (
                row_idx,
                signature[run_starts].view(np.int64),
                *position_fields,
                np.full(len(row_idx), band_idx),
            )
        )
    stacked = np.hstack([np.stack(band) for band in bands])
    cells = dict(
        zip(("of", *_CELL_FIELDS), stacked[:, np.argsort(stacked[0], kind="stable")])
    )
    # A phrase repeated back to back produces one long cell, which may contain both a passage and its duplicate.
    return cells | {"recurs": cells["count"] > rule.min_words}


def _group_by_signature(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep records with a duplicate ``signature``, adding ``records`` (group size) and ``source`` (earliest occurrence)."""
    earliest = F.min(F.struct(*DOC_KEY, "anchor")).alias("source")
    groups = records.groupBy("signature").agg(earliest, F.count("*").alias("records"))
    return records.join(scratch.table(groups.filter("records > 1")), "signature")


def _select_later_occurrences(
    records: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Keep records that follow their ``source``, adding its key and the ``shift`` from their anchor to the source's."""
    source_cols = {
        source_col: F.col(f"source.{doc_col}")
        for doc_col, source_col in zip(DOC_KEY, _SOURCE_KEY)
    }
    shift = F.col("source.anchor") - F.col("anchor")
    with_source = records.withColumns({**source_cols, "shift": shift})
    doc_key = F.struct(*DOC_KEY)
    source_key = F.struct(*_SOURCE_KEY)
    return with_source.filter(
        (doc_key > source_key)
        | (doc_key == source_key) & (F.col("shift") <= -rule.min_words)
    )


def _build_candidates(
    later_occurrences: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Build the word ranges to verify, each with the source document that may contain it at an offset of ``shift`` words."""
    start = F.min("first")
    end = F.max(F.col("first") + F.col("count")) + rule.min_words
    # A longer match tolerates more differing words, so the margin grows with its length.
    margin = rule.margin + F.ceil((end - start) * (1 / rule.similarity - 1))
    bounds = F.greatest(start - margin, F.lit(0)).alias("start"), (end + margin).alias(
        "end"
    )
    return later_occurrences.groupBy(*DOC_KEY, *_SOURCE_KEY, "shift").agg(*bounds)


def _locate_word_ranges(
    texts: TextBatch, of: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to byte ranges, clipped to the end of the text. ``of`` holds each range's row index."""
    words = texts.words()
    start_word, end_word = (
        words.offsets[of] + np.minimum(bound, words.counts[of])
        for bound in (starts, ends)
    )
    byte_starts = np.where(
        start_word < end_word, np.append(words.starts, 0)[start_word], texts.offsets[of]
    )
    return byte_starts, np.where(
        start_word < end_word, np.append(words.ends, 0)[end_word - 1], byte_starts
    )


def _count_distinct_in_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the sliding window of size ``width`` starting at each position."""
    positions = np.arange(len(tokens))
    return coverage_depth(
        len(tokens),
        np.maximum(find_previous_occurrences(tokens), positions - width) + 1,
        positions + 1,
    )


def _max_similar_extent(
    unmatched_counts: np.ndarray, of: np.ndarray, rule: PassageDedupConfig
) -> np.ndarray:
    """For each shared shingle, find the last shared shingle at which a similar passage starting there could end.

    ``unmatched_counts`` is the running count of unmatched shingles before each one. Passages never cross the
    groups given by ``of``.
    """
    gain = 1 - rule.similarity
    score = (
        np.arange(len(of)) * gain
        - unmatched_counts * rule.similarity
        - of * (len(of) + 2.0)
    )
    return (
        len(of)
        - 1
        - np.searchsorted(np.maximum.accumulate(score[::-1]), score - gain - 1e-3)
    )


def _align_shingles(
    target: np.ndarray,
    source: np.ndarray,
    aligned: np.ndarray,
    max_positions: np.ndarray,
) -> np.ndarray:
    """Return each ``target`` shingle's matching ``source`` index nearest to ``aligned``, up to ``max_positions``, or -1."""
    match_idx = np.full(len(target), -1)
    if not len(source):
        return match_idx
    aligned = aligned.clip(0, len(source) - 1)
    is_aligned = (source[aligned] == target) & (aligned <= max_positions)
    match_idx[is_aligned] = aligned[is_aligned]
    remaining = np.flatnonzero(~is_aligned)
    target = target[remaining]
    aligned = aligned[remaining]
    max_positions = max_positions[remaining]
    position_mask = np.uint64((1 << len(source).bit_length()) - 1)
    sorted_keys = np.sort(
        source & ~position_mask | np.arange(len(source), dtype=np.uint64)
    )
    insert_idx = np.searchsorted(
        sorted_keys, target & ~position_mask | aligned.astype(np.uint64)
    )
    neighbors = (
        sorted_keys.take(np.stack((insert_idx - 1, insert_idx)), mode="clip")
        & position_mask
    ).view(np.int64)
    is_match = (source[neighbors] == target) & (neighbors <= max_positions)
    nearest = np.where(is_match, np.abs(neighbors - aligned), len(source)).argmin(0)
    match_idx[remaining] = np.where(
        is_match.any(0), neighbors[nearest, np.arange(len(remaining))], -1
    )
    return match_idx


def _find_similar_windows(
    target: np.ndarray, source: np.ndarray, counts: np.ndarray, rule: PassageDedupConfig
) -> np.ndarray:
    """Find the starts of similar minimum-length passages in aligned excerpts of ``counts`` shingles each.

    The exact Jaccard similarity of each aligned pair is computed from sliding-window counts of distinct
    shingles in the target, in the source, and in the two interleaved.
    """
    union_size = _count_distinct_in_windows(
        np.column_stack((target, source)).ravel(), 2 * rule.width
    )[::2]
    intersection_size = (
        _count_distinct_in_windows(target, rule.width)
        + _count_distinct_in_windows(source, rule.width)
        - union_size
    )
    starts = concat_ranges(
        counts_to_offsets(counts)[:-1], np.maximum(counts - rule.width + 1, 0)
    )
    return starts[intersection_size[starts] / union_size[starts] >= rule.similarity]


def _find_longest_similar_end(
    target: np.ndarray,
    source: np.ndarray,
    matches: list,
    max_source_end: int,
    rule: PassageDedupConfig,
) -> int:
    """Return the end of the longest similar passage from the first of the ``matches`` to any of them, or 0 if none.

    A match is a pair of equal ranges in ``target`` and ``source``. The source passage must end by ``max_source_end``.
    """
    start, _, first_low, first_high = matches[0]
    # Fast path: in a near-exact copy the full extent is similar, which takes only a few sorts to check.
    end = matches[-1][1]
    low = min(matches[-1][2], first_low)
    high = max(matches[-1][3], first_high)
    passages = target[start:end], source[low:high]
    sizes = [
        len(find_run_starts(np.sort(shingles)))
        for shingles in (*passages, np.concatenate(passages))
    ]
    is_similar = (sizes[0] + sizes[1] - sizes[2]) / sizes[2] >= rule.similarity
    if is_similar and min(map(len, passages)) >= rule.width and high <= max_source_end:
        return end
    best_end = 0
    target_pos = start
    source_start = first_low
    source_pos = first_low
    target_set = set()
    source_set = set()
    union = set()
    for _, end, low, high in matches:
        low = min(low, first_low)
        high = max(high, first_high)
        if min(end - start, high - low) < rule.width or high > max_source_end:
            continue
        if low != source_start or high < source_pos:
            source_set = set()
            union = set(target_set)
            source_start = low
            source_pos = low
        for shingle_set, shingles in (
            (target_set, target[target_pos:end].tolist()),
            (source_set, source[source_pos:high].tolist()),
        ):
            shingle_set.update(shingles)
            union.update(shingles)
        target_pos, source_pos = end, high
        if (len(target_set) + len(source_set) - len(union)) / len(
            union
        ) >= rule.similarity:
            best_end = end
    return best_end


def _extend_passages(
    target: np.ndarray,
    source: np.ndarray,
    of: np.ndarray,
    match_idx: np.ndarray,
    max_positions: np.ndarray,
    covered: np.ndarray,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Return the first and last shingle indices of similar passages of any length that are not fully ``covered``.

    Extending a passage along a match never lowers its similarity, so only passages made of whole matches are checked.
    """
    shared = np.flatnonzero(match_idx >= 0)
    ranks = np.arange(len(shared))
    run_starts = find_run_starts(shared - ranks, match_idx[shared] - ranks, of[shared])
    starts = shared[run_starts]
    lengths = np.diff(run_starts, append=len(shared))
    matches = np.column_stack(
        (starts, starts + lengths, match_idx[starts], match_idx[starts] + lengths)
    )
    unmatched_counts = np.cumsum(
        (match_idx < 0) & (find_previous_occurrences(target) < 0)
    )[shared]
    last_runs = (
        np.searchsorted(
            run_starts,
            _max_similar_extent(unmatched_counts, of[shared], rule)[run_starts],
            "right",
        )
        - 1
    )
    ends = matches[last_runs, 1]
    uncovered_counts = counts_to_offsets(~covered)
    passages, max_end = [], 0
    for run_idx in np.flatnonzero(
        (ends - starts >= rule.width)
        & (uncovered_counts[ends] > uncovered_counts[starts])
    ):
        if ends[run_idx] > max_end:
            candidate_matches = matches[run_idx : last_runs[run_idx] + 1].tolist()
            end = _find_longest_similar_end(
                target,
                source,
                candidate_matches,
                max_positions[starts[run_idx]] + rule.width,
                rule,
            )
            if end > max_end:
                passages.append((starts[run_idx], end - 1))
                max_end = end
    return np.array(passages, np.int64).reshape(-1, 2).T


def _find_match_bounds(
    target: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first and last word in each range that matches the source at the same or an adjacent position."""
    positions = concat_ranges(starts, counts)
    range_idx = group_indices(counts)
    neighbors = (concat_ranges(0, counts) + np.array([[-1], [0], [1]])).clip(
        0, counts[range_idx] - 1
    )
    is_match = (source[source_starts[range_idx] + neighbors] == target[positions]).any(
        0
    )
    first, last = starts + counts, starts - 1
    np.minimum.at(first, range_idx[is_match], positions[is_match])
    np.maximum.at(last, range_idx[is_match], positions[is_match])
    return first, last


def _verify_batch(batch: pa.RecordBatch, rule: PassageDedupConfig) -> Columns:
    """Return the spans of each candidate's excerpt that are covered by near-duplicate passages."""
    texts = TextBatch(batch["excerpt"], lower=True)
    source_texts = TextBatch(batch["source_excerpt"], lower=True)
    words = texts.words()
    source_words = source_texts.words()
    word_hashes = texts.hashes(words.starts, words.ends), source_texts.hashes(
        source_words.starts, source_words.ends
    )
    target, source = (hash_ngrams(hashes, rule.shingle_words) for hashes in word_hashes)
    counts, source_counts = (
        np.maximum(side.counts - rule.shingle_words + 1, 0)
        for side in (words, source_words)
    )
    row_idx = group_indices(counts)
    word_idx = words.windows(rule.shingle_words)
    source_word_idx = source_words.windows(rule.shingle_words)
    salt = mix64(np.arange(batch.num_rows, dtype=np.uint64))
    target = target[word_idx] + salt[row_idx]
    source = source[source_word_idx] + salt.repeat(source_counts)

    skipped = batch["skipped"].to_numpy()
    aligned = concat_ranges(counts_to_offsets(source_counts)[:-1] + skipped, counts)
    max_positions = aligned + batch["leeway"].to_numpy()[row_idx]
    match_idx = _align_shingles(target, source, aligned, max_positions)
    overlap_starts = np.maximum(-skipped, 0)
    overlap_lengths = np.maximum(
        np.minimum(counts, source_counts - skipped) - overlap_starts, 0
    )
    positions = concat_ranges(
        counts_to_offsets(counts)[:-1] + overlap_starts, overlap_lengths
    )
    similar_starts = positions[
        _find_similar_windows(
            target[positions], source[aligned[positions]], overlap_lengths, rule
        )
    ]

    # Pad each candidate by one position so that runs from adjacent candidates do not merge.
    padded_starts = similar_starts + row_idx[similar_starts]
    starts, ends = runs(
        coverage_depth(
            len(target) + len(counts), padded_starts, padded_starts + rule.width
        )
        > 0
    )
    shared = np.flatnonzero(match_idx >= 0)
    padded_shared = shared + row_idx[shared]
    first = shared[np.searchsorted(padded_shared, starts)]
    last = shared[np.searchsorted(padded_shared, ends) - 1]
    is_long = last - first + 1 >= rule.width

    # An edit near a boundary leaves no shared shingle there. If the passage is then too short, fall back to word matching.
    trailing_words = rule.shingle_words - 1
    short_starts = (starts - row_idx[first])[~is_long]
    low, high = _find_match_bounds(
        *word_hashes,
        word_idx[short_starts],
        source_word_idx[aligned[short_starts]],
        (ends - starts)[~is_long] + trailing_words,
    )
    fallback_bounds = np.stack((low, high))[:, high - low + 1 >= rule.min_words]

    first, last = first[is_long], last[is_long]
    covered = coverage_depth(len(target), first, last + 1) > 0
    first, last = np.hstack(
        (
            [first, last],
            _extend_passages(
                target, source, row_idx, match_idx, max_positions, covered, rule
            ),
        )
    )
    first, last = np.hstack(
        ([word_idx[first], word_idx[last] + trailing_words], fallback_bounds)
    )
    row_idx = np.searchsorted(words.offsets, first, "right") - 1
    byte_offset = (batch["offset"].to_numpy() - texts.offsets[:-1])[row_idx]
    word_offset = (batch["start"].to_numpy() - words.offsets[:-1])[row_idx]
    byte_bounds = {
        "start": words.starts[first] + byte_offset,
        "end": words.ends[last] + byte_offset,
    }
    return {
        "of": row_idx,
        **byte_bounds,
        "anchor": first + word_offset,
        "beyond": last + 1 + word_offset,
    }


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the verified byte spans. Source ranges are rounded so that documents duplicating them can share a fetch."""
    low = F.col("start") + F.col("shift")
    high = F.col("end") + F.col("shift")
    step = F.pow(2, F.floor(F.log2(high - low)) - 1).cast("long")
    bounds = (
        F.greatest(F.floor(low / step), F.lit(0)) * step,
        F.ceil(high / step) * step,
    )
    source_range = dict(zip(("source_start", "source_end"), bounds))
    # Maximum offset of a source match past its aligned position. Within one text, it must end before the passage starts.
    max_offset = F.when(
        F.struct(*DOC_KEY) == F.struct(*_SOURCE_KEY), -F.col("shift") - rule.min_words
    ).otherwise(1 << 40)
    targets = with_excerpts(candidates, docs, _locate_word_ranges).withColumns(
        source_range
    )
    alignment_cols = (low - F.col("source_start")).alias("skipped"), max_offset.alias(
        "leeway"
    )
    targets = targets.select(
        *DOC_KEY,
        *_SOURCE_KEY,
        *source_range,
        "start",
        "offset",
        "excerpt",
        *alignment_cols,
    )
    source_requests = (
        candidates.withColumns(source_range)
        .select(*_SOURCE_KEY, *source_range)
        .distinct()
        .toDF(*DOC_KEY, "start", "end")
    )
    sources = with_excerpts(source_requests, docs, _locate_word_ranges).select(
        *DOC_KEY, "start", "end", "excerpt"
    )
    sources = sources.toDF(*_SOURCE_KEY, *source_range, "source_excerpt")

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "source_excerpt"):
            spans = _verify_batch(batch, rule)
            keys = batch.select(_SPAN_COLUMNS[:3]).take(spans["of"])
            yield pa.record_batch(
                [*keys.columns, *(spans[name] for name in _SPAN_COLUMNS[3:])],
                names=_SPAN_COLUMNS,
            )

    pairs = targets.join(sources, [*_SOURCE_KEY, *source_range])
    return pairs.mapInArrow(
        verify_partition, ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    )


def _hash_uncovered_passages(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> Columns:
    """Hash all shingles of each passage in a text's ``cells`` that is not contained in any of its ``spans``."""
    words, shingles = _hash_shingles(
        texts := TextBatch(batch["data"], lower=True), rule
    )
    cells = batch["cells"].flatten()
    row_idx = pc.list_parent_indices(batch["cells"]).to_numpy()
    counts = cells.field("count").to_numpy()
    starts = concat_ranges(
        words.offsets[row_idx] + cells.field("first").to_numpy(), counts
    )
    row_idx = np.repeat(row_idx, counts)

    spans = batch["spans"].flatten()
    text_offsets = texts.offsets[pc.list_parent_indices(batch["spans"]).to_numpy()]
    span_idx = np.searchsorted(
        text_offsets + spans.field("start").to_numpy(), words.starts[starts], "right"
    )
    is_uncovered = (
        np.append(0, text_offsets + spans.field("end").to_numpy())[span_idx]
        < words.ends[starts + rule.min_words - 1]
    )
    starts = starts[is_uncovered]
    row_idx = row_idx[is_uncovered]

    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
    return {
        "of": row_idx,
        "signature": mix64(prefix_sums[starts + rule.width] - prefix_sums[starts]).view(
            np.int64
        ),
        "anchor": starts - words.offsets[row_idx],
        "start": words.starts[starts] - texts.offsets[row_idx],
        "end": words.ends[starts + rule.min_words - 1] - texts.offsets[row_idx],
    }


def _join_texts_with_cells(
    docs: DataFrame, cells: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    cells_by_doc = scratch.table(
        cells.groupBy(*DOC_KEY).agg(
            F.collect_set(F.struct("first", "count")).alias("cells")
        )
    )
    return (
        sieve.apply_bloom_filter(docs.select(*DOC_KEY, "data"), cells_by_doc, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .join(cells_by_doc, DOC_KEY)
    )


def _with_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    return df.join(merge_spans(spans), DOC_KEY, "left").withColumn(
        "spans", spans_or_empty("spans")
    )


def _find_missed_exact_duplicates(
    docs: DataFrame,
    cells: DataFrame,
    spans: DataFrame,
    scratch: ScratchSpace,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Return the byte spans of later exact duplicates among the passages in ``cells`` that ``spans`` do not cover."""
    docs_with_cells = _with_spans(_join_texts_with_cells(docs, cells, scratch), spans)
    hash_passages = partial(_hash_uncovered_passages, rule=rule)
    uncovered = find_duplicate_records(
        docs_with_cells,
        hash_passages,
        _PASSAGE_FIELDS,
        DOC_KEY,
        scratch,
        reads=["cells", "spans"],
    )
    duplicates = _select_later_occurrences(
        _group_by_signature(uncovered, scratch), rule
    )
    # Passages that start less than one passage length apart overlap, so they merge into one span.
    overlapping = duplicates.groupBy(
        *DOC_KEY, "source_no", F.expr(f"anchor div {rule.min_words}").alias("stretch")
    )
    bounds = (
        F.min("start"),
        F.max("end"),
        F.min("anchor"),
        F.max("anchor") + rule.min_words,
    )
    return overlapping.agg(*bounds).drop("stretch").toDF(*_SPAN_COLUMNS)


def _find_unresolved_cells(
    cells: DataFrame, spans: DataFrame, scratch: ScratchSpace, rule: PassageDedupConfig
) -> DataFrame:
    """Return all cells of the groups that contain an unresolved cell.

    A cell is unresolved (flagged as ``standing``) if it is not its group's earliest and has a passage that
    overlaps no span.
    """
    # In a group of two, the only pair has already been compared.
    grouped = cells.filter("records > 2")
    expanded_spans = spans.select(
        *DOC_KEY,
        (F.col("anchor") - rule.min_words + 1).alias("start"),
        F.col("beyond").alias("end"),
    )
    start = F.col("first")
    end = F.col("first") + F.col("count")
    is_covered = F.exists(
        "spans", lambda span: (span["start"] <= start) & (span["end"] >= end)
    )
    is_unresolved = ~is_covered & (F.struct(*DOC_KEY, "anchor") != F.col("source"))
    bounds = start.alias("start"), (end + rule.min_words - 1).alias("end")
    flagged = _with_spans(grouped, expanded_spans).select(
        "signature", *DOC_KEY, "anchor", *bounds, is_unresolved.alias("standing")
    )
    flagged = scratch.table(flagged)
    unresolved_signatures = scratch.table(
        flagged.filter("standing").select("signature").distinct()
    )
    return scratch.table(flagged.join(unresolved_signatures, "signature"))


def _compute_sketches(batch: pa.RecordBatch, rule: PassageDedupConfig) -> Columns:
    """Compute each class's shingle bitmap, and ``at_least``: how many bits a class with a similar passage must share."""
    words, shingles = _hash_shingles(TextBatch(batch["data"], lower=True), rule)
    shingle_starts = words.windows(rule.shingle_words)
    passage_starts = words.windows(rule.min_words)
    bit_idx = shingles % np.uint64(64 * len(_SKETCH_COLUMNS))
    bitmap = np.zeros((batch.num_rows, 64 * len(_SKETCH_COLUMNS)), bool)
    bitmap[words.texts[shingle_starts], bit_idx[shingle_starts]] = True
    distinct_counts = _count_distinct_in_windows(mix64(bit_idx), rule.width)[
        passage_starts
    ]
    min_distinct = np.minimum.reduceat(
        distinct_counts, counts_to_offsets(words.counts - rule.min_words + 1)[:-1]
    )
    sketches = dict(zip(_SKETCH_COLUMNS, np.packbits(bitmap, axis=1).view(np.int64).T))
    return sketches | {
        "at_least": min_distinct - int((1 - rule.similarity) * rule.width)
    }


def _build_equivalence_classes(
    docs: DataFrame, cells: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Deduplicate cells by signature and text, keeping the earliest with its ``member`` id, ``data`` and sketch."""
    excerpts = with_excerpts(cells, docs, _locate_word_ranges).withColumnRenamed(
        "excerpt", "data"
    )
    earliest = F.min(
        F.struct(*DOC_KEY, "anchor", "start", "end", "standing", "data")
    ).alias("cell")
    classes = excerpts.groupBy(
        "signature", F.xxhash64("signature", "data").alias("member")
    ).agg(earliest)
    classes = classes.select("signature", "member", "cell.*")
    sketch_schema = ", ".join(f"{name} long" for name in [*_SKETCH_COLUMNS, "at_least"])
    return map_texts(
        classes, partial(_compute_sketches, rule=rule), sketch_schema, classes.columns
    )


def _compute_subbucket_signatures(
    batch: pa.RecordBatch, rule: PassageDedupConfig
) -> Columns:
    """Compute sub-bucket signatures for the passages of each class, using the extra hash functions."""
    words, shingles = _hash_shingles(TextBatch(batch["data"], lower=True), rule)
    seeds = _generate_seeds(
        rule.bands * rule.agreeing, _NUM_PARTITIONINGS * _EXTRA_HASH_COUNTS[-1]
    ).reshape(_NUM_PARTITIONINGS, -1)
    partitionings = zip(
        _build_cartesian_trees(words, shingles, seeds, rule), seeds[:, 0]
    )
    cells = [
        _intersect_windows(trees[:count], shingles, salt)[:2]
        for trees, salt in partitionings
        for count in _EXTRA_HASH_COUNTS
    ]
    starts, signature = map(np.concatenate, zip(*cells))
    order = np.argsort(starts, kind="stable")
    row_idx = words.texts[starts[order]]
    return {
        "of": row_idx,
        "part": mix64(
            signature[order] + batch["signature"].to_numpy().view(np.uint64)[row_idx]
        ).view(np.int64),
    }


def _generate_candidate_pairs(
    classes: DataFrame, scratch: ScratchSpace, rule: PassageDedupConfig
) -> DataFrame:
    """Pair each unresolved class (``member``) with a bounded number of earlier classes (``partner``) in its buckets."""
    columns = [*DOC_KEY, "anchor", "member", "standing"]
    large_groups = scratch.table(
        classes.groupBy("signature").count().filter(F.col("count") > _SMALL_GROUP_SIZE)
    )
    buckets = classes.select(*columns, F.col("signature").alias("part"))
    if not large_groups.isEmpty():
        classes_to_split = classes.join(large_groups, "signature", "semi")
        compute_signatures = partial(_compute_subbucket_signatures, rule=rule)
        buckets = buckets.unionAll(
            find_duplicate_records(
                classes_to_split,
                compute_signatures,
                {"part": "int64"},
                columns,
                scratch,
                ["signature"],
            )
        )
    sort_key = F.struct(*DOC_KEY, "anchor", "member")
    aggregations = (
        F.count("*").alias("size"),
        F.min(sort_key).alias("other"),
        F.bool_or("standing").alias("asked"),
    )
    bucket_stats = scratch.table(
        buckets.groupBy("part")
        .agg(*aggregations)
        .filter("size > 1 AND asked")
        .drop("asked")
    )
    is_small = F.col("size") <= _SMALL_GROUP_SIZE
    small_bucket_members = buckets.join(
        bucket_stats.filter(is_small), "part", "semi"
    ).select("part", sort_key.alias("other"))
    pairs = buckets.filter("standing").join(
        small_bucket_members.unionAll(bucket_stats.filter(~is_small).drop("size")),
        "part",
    )
    return (
        pairs.filter(F.col("other") < sort_key)
        .select("member", F.col("other.member").alias("partner"))
        .distinct()
    )


def _find_missed_candidates(
    docs: DataFrame, cells: DataFrame, scratch: ScratchSpace, rule: PassageDedupConfig
) -> DataFrame:
    """Build candidates from unresolved ``cells`` that share a bucket and enough sketch bits to contain similar passages."""
    classes = scratch.table(_build_equivalence_classes(docs, cells, rule))
    sources = classes.select(
        F.col("member").alias("partner"),
        F.struct(*DOC_KEY, "anchor", *_SKETCH_COLUMNS).alias("source"),
    )
    pairs = _generate_candidate_pairs(classes, scratch, rule).join(sources, "partner")
    range_cols = {
        "first": F.col("start"),
        "count": F.col("end") - F.col("start") - rule.min_words + 1,
    }
    unresolved = (
        classes.filter("standing").withColumns(range_cols).join(pairs, "member")
    )
    shared_bits = reduce(
        Column.__add__,
        (
            F.bit_count(F.col(name).bitwiseAND(F.col(f"source.{name}")))
            for name in _SKETCH_COLUMNS
        ),
    )
    return _build_candidates(
        _select_later_occurrences(unresolved, rule).filter(
            shared_bits >= F.col("at_least")
        ),
        rule,
    )


def _find_duplicate_documents(
    docs: DataFrame, scratch: ScratchSpace, rule: PassageDedupConfig
) -> DataFrame:
    """Return a span over all words of each exact duplicate of an earlier document. Only the earliest needs searching."""

    def compute_full_spans(batch: pa.RecordBatch) -> Columns:
        words = (texts := TextBatch(batch["data"])).words()
        row_idx = np.flatnonzero(words.counts >= rule.min_words)
        start, end = (
            words.starts[words.offsets[row_idx]],
            words.ends[words.offsets[row_idx + 1] - 1],
        ) - texts.offsets[row_idx]
        return {
            "of": row_idx,
            "start": start,
            "end": end,
            "beyond": words.counts[row_idx],
        }

    keys = scratch.table(docs.select(*DOC_KEY))
    groups = keys.groupBy("text_key").agg(
        F.min("doc_no").alias("source_no"), F.max("doc_no").alias("last_no")
    )
    members = keys.join(scratch.table(groups.filter("source_no < last_no")), "text_key")
    duplicates = scratch.table(members.filter("doc_no > source_no"))
    spans = map_texts(
        sieve.apply_bloom_filter(docs, duplicates, DOC_KEY),
        compute_full_spans,
        "start long, end long, beyond long",
        DOC_KEY,
    ).distinct()
    return (
        spans.join(duplicates.distinct(), DOC_KEY)
        .withColumn("anchor", F.lit(0))
        .select(*_SPAN_COLUMNS)
    )


def _find_duplicate_spans(docs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    if rule.width < 1 or not 0 < rule.similarity <= 1:
        raise ValueError(
            "a passage must hold a shingle, and the similarity must be above 0 and at most 1"
        )
    keyed_docs = to_keyed_docs(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        duplicate_docs = scratch.table(
            _find_duplicate_documents(keyed_docs, scratch, rule)
        )
        originals = join_findings(
            keyed_docs, duplicate_docs.select(*DOC_KEY, "source_no")
        ).filter("source_no IS NULL")
        duplicate_cells = find_duplicate_records(
            originals,
            lambda batch: _compute_band_cells(batch["data"], rule),
            _CELL_FIELDS,
            DOC_KEY,
            scratch,
        )
        cells = duplicate_cells.withColumn("anchor", F.col("first") + F.col("anchor"))
        grouped = scratch.table(_group_by_signature(cells, scratch))
        candidates = scratch.table(
            _build_candidates(_select_later_occurrences(grouped, rule), rule)
        )
        verified = scratch.table(_verify_candidates(keyed_docs, candidates, rule))
        # Exact duplicates share their signature in every band, so one band is enough to find them all.
        recurring = grouped.select(*cells.columns).unionAll(
            cells.filter(F.col("count") > rule.min_words)
        )
        recurring = recurring.filter("band = 0")
        spans = verified.unionAll(
            scratch.table(
                _find_missed_exact_duplicates(
                    keyed_docs, recurring, verified, scratch, rule
                )
            )
        )
        if not (
            unresolved := _find_unresolved_cells(grouped, spans, scratch, rule)
        ).isEmpty():
            if not (
                candidates := scratch.table(
                    _find_missed_candidates(keyed_docs, unresolved, scratch, rule)
                )
            ).isEmpty():
                spans = spans.unionAll(
                    scratch.table(_verify_candidates(keyed_docs, candidates, rule))
                )
        spans, source_id = spans.unionAll(duplicate_docs), F.when(
            F.col("source_no") != NULL_ID_SENTINEL, F.col("source_no")
        )
        sources = spans.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set(source_id)).alias("source_ids")
        )
        return materialize(merge_spans(spans).join(sources, DOC_KEY))


def deduplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove near-duplicate passages from each text, keeping the earliest occurrence.

    Words are split on ASCII whitespace, with A to Z lowercased. A passage is earlier if its document has the
    smaller id (null ids sort last, and texts that share an id are ordered by a hash), or if it ends before the
    other starts in the same text. A removed span has at least ``rule.min_words`` words, begins and ends with
    words that match the source, and is covered by passages with a similarity of at least ``rule.similarity``.
    No passage remains verbatim in two documents. See ``PassageDedupConfig`` for near-duplicate recall.

    Returns ``doc_id``, the remaining ``text``, the removed byte ``spans``, ``n_removed`` (bytes removed) and the
    ``source_ids`` of the documents they duplicate. Null, empty and short texts are returned unchanged. Rows with
    the same id and text are treated as one document and all get the same result. Empty input gives empty output.
    Each text is searched in full regardless of length, and needs about thirty times its size in memory.
    """
    docs_with_spans = join_findings(
        to_keyed_docs(docs), _find_duplicate_spans(docs, rule)
    ).withColumn("spans", spans_or_empty("spans"))
    return docs_with_spans.select(
        "doc_id",
        remove_spans("data", "spans").cast("string").alias("text"),
        "spans",
        total_span_length("spans").alias("n_removed"),
        F.coalesce("source_ids", F.array().cast("array<long>")).alias("source_ids"),
    )


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_passages``, keeping all columns. Drop rows whose words were all removed."""
    keyed_docs = to_keyed_docs(docs, pack_row()).withColumn(
        "row", F.col("row").withField("text", F.lit(None).cast("string"))
    )
    docs_with_spans = join_findings(keyed_docs, _find_duplicate_spans(docs, rule))
    deduplicated = docs_with_spans.select(
        "row", "spans", remove_spans("data", "spans").cast("string").alias("text")
    )
    remaining = deduplicated.filter(
        F.col("spans").isNull() | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
