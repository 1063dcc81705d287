"""Find spelling variants at edit distance 1 using a dictionary of trie node pairs.

Every prefix of a word is a node in the vocabulary's trie, and every suffix is a node in the trie of reversed words.
A word with one code point removed can thus be encoded as a pair of node ids (after Belazzougui, 2009). Words that give
the same pair differ by a substitution, and a word that splits exactly into that pair differs by a deletion. No hashing
is involved, so neighbours are exact, and the cost per word is linear in its length.

Each pair is shared by at most one word per letter of the alphabet, so there are no hot keys. Neighbours are counted per
pair rather than enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    group_indices,
    concat_ranges,
)
from roadflow.llm.staging import ScratchSpace, configure_session
from roadflow.session import materialize

# Approximate code points per range partition. Partition-local node ids encode their range above the low _NODE_BITS bits.
RANGE_POINTS = 1 << 20
_NODE_BITS = 36
_PAIR_KEY = ["prefix", "suffix"]


def trie_paths(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trie node id for each code point of the sorted ``words``, and the offsets of each word's path.

    Nodes are numbered in level order from 1, and the root is 0.
    """
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    offsets = counts_to_offsets(lengths)
    word_indices = group_indices(lengths)
    depths = concat_ranges(0, lengths)
    prev_lengths = np.append(0, lengths[:-1])[word_indices]
    mismatches = counts_to_offsets(
        (depths >= prev_lengths)
        | (code_points != code_points[np.arange(len(code_points)) - prev_lengths])
    )
    # Each word shares the previous word's path up to their first mismatch, and creates new nodes from there.
    is_new_node = mismatches[1:] > mismatches[offsets[word_indices]]
    level_order = np.argsort(depths, kind="stable")
    nodes = np.empty(len(code_points), np.int64)
    nodes[level_order] = np.cumsum(is_new_node[level_order])
    return nodes, offsets


def _with_trie_path(
    words: DataFrame, spelling: Column, output_col: str, num_partitions: int
) -> DataFrame:
    """Add ``output_col``: the trie path of each word's ``spelling``, from the root to the last possibly shared node.

    Words are range-partitioned. Any node spanning several partitions lies on the path of some partition's first word,
    so those boundary words get their node ids up front, and each partition assigns its remaining ids independently.
    """
    partitioned = words.withColumn("spelling", spelling).repartitionByRange(
        num_partitions, "spelling"
    )
    with_range_id = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    first_words = (
        with_range_id.groupBy("range")
        .agg(F.min("spelling").alias("spelling"))
        .toArrow()
        .sort_by("range")
    )
    boundaries = first_words["spelling"].combine_chunks()
    boundaries_bc = words.sparkSession.sparkContext.broadcast(
        (first_words["range"].to_numpy(), boundaries, *trie_paths(boundaries))
    )
    columns = words.columns

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (nonempty_batches := list(filter(len, batches))):
            return
        table = pa.Table.from_batches(nonempty_batches).sort_by("spelling")
        range_ids, boundaries, boundary_nodes, boundary_offsets = boundaries_bc.value
        range_index = int(np.searchsorted(range_ids, table["range"][0].as_py()))
        bounds = (
            boundaries[range_index : range_index + 1],
            boundaries[range_index + 1 : range_index + 2],
        )
        nodes, offsets = trie_paths(
            pa.concat_arrays([bounds[0], *table["spelling"].chunks, bounds[1]])
        )
        start = offsets[1]
        end = offsets[table.num_rows + 1]
        global_ids = np.arange(nodes.max() + 1) + (range_index + 1 << _NODE_BITS)
        local_boundary_nodes = np.concatenate((nodes[:start], nodes[end:]))
        global_ids[local_boundary_nodes] = boundary_nodes[
            boundary_offsets[range_index] :
        ][: len(local_boundary_nodes)]

        is_shared = np.bincount(nodes)[nodes[start:end]] > 1
        path_offsets = counts_to_offsets(is_shared)[
            offsets[1 : table.num_rows + 2] - start
        ]
        paths = to_list_array(
            np.diff(path_offsets) + 1,
            np.insert(global_ids[nodes[start:end][is_shared]], path_offsets[:-1], 0),
        )
        yield from table.select(columns).append_column(output_col, paths).to_batches()

    return with_range_id.mapInArrow(
        assign_node_ids,
        words.withColumn(output_col, F.lit(None).cast("array<long>")).schema,
    )


def _build_prefix_suffix_pairs(paths: DataFrame, gap: int) -> DataFrame:
    """Return each word's ``prefix`` and ``suffix`` nodes around ``gap`` code points, per ``at`` where both exist."""
    remaining = F.col("length") - gap
    first = F.greatest(remaining - F.size("backward") + 1, F.lit(0))
    last = F.least(F.size("forward") - 1, remaining)
    positions = paths.filter(first <= last).withColumn(
        "at", F.explode(F.sequence(first, last))
    )
    return positions.withColumns(
        {
            "prefix": F.get("forward", "at"),
            "suffix": F.get("backward", remaining - F.col("at")),
        }
    )


def _aggregate_neighbours(
    words: DataFrame, num_partitions: int, scratch: ScratchSpace
) -> DataFrame:
    """For each ``rank`` with neighbours, return their count ``n_near`` and the lowest rank ``best`` (maybe its own)."""
    forward = scratch.table(
        _with_trie_path(
            words.select("rank", "word"), F.col("word"), "forward", num_partitions
        )
    )
    letters = F.split("word", "")
    paths = _with_trie_path(
        forward, F.reverse("word"), "backward", num_partitions
    ).withColumn("length", F.char_length("word"))
    paths = scratch.table(paths).withColumn("letters", letters)

    # Deleting either of two identical adjacent letters gives the same word, so count only the first.
    is_repeat = F.get("letters", "at").eqNullSafe(F.get("letters", F.col("at") - 1))
    deletions = _build_prefix_suffix_pairs(paths, 1).select(
        *_PAIR_KEY, "rank", is_repeat.alias("doubled")
    )
    splits = _build_prefix_suffix_pairs(paths, 0).select(
        *_PAIR_KEY, F.col("rank").alias("shorter")
    )
    pair_window = Window.partitionBy(*_PAIR_KEY)
    matches = deletions.join(splits.hint("merge"), _PAIR_KEY, "left").select(
        "rank",
        F.when(~F.col("doubled"), F.col("shorter")).alias("shorter"),
        (F.count("*").over(pair_window) - 1).alias("replacements"),
        F.min("rank").over(pair_window).alias("best"),
    )
    symmetric_matches = matches.selectExpr(
        "stack(2, rank, replacements + int(shorter IS NOT NULL), least(best, shorter), shorter, 1L, rank)"
        " AS (rank, n_near, best)"
    )
    neighbours = symmetric_matches.filter("rank IS NOT NULL AND n_near > 0")
    return neighbours.groupBy("rank").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(
    forms: DataFrame, max_depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping: each join doubles the hops followed."""
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(max_depth - 1, 0).bit_length()):
        joined = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = scratch.table(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
    return roots


def word_occurrences(
    docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ", min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lower-casing A to Z.

    Texts are never truncated, null texts produce no words, and duplicate rows are counted separately.
    """
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    occurrences = docs.select("doc_id", F.explode(tokens).alias("word"))
    return occurrences.withColumn(
        "word", F.translate("word", alphabet.upper(), alphabet)
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: float = 10
) -> DataFrame:
    """Map each rare spelling in the ``word`` column to a much more frequent one at edit distance 1.

    The vocabulary is the words with at least ``min_length`` code points and ``min_count`` occurrences. Each is returned
    with its count ``n`` and ``n_near``, the number of words one insertion, deletion or substitution away. Its ``form``
    is the most frequent of those (ties broken by code point order) if that count, ``form_n``, is at least ``ratio``
    times ``n``; otherwise both are null. The ``root`` is the end of the chain of forms and identifies the group.

    Null and empty words and other columns are ignored. Words may be of any length. Empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so the ratio must be above 1"
        )
    spark = configure_session(occurrences.sparkSession)
    long_words = occurrences.select("word").filter(
        F.char_length("word") >= max(min_length, 1)
    )
    with ScratchSpace(spark) as scratch:
        word_counts = scratch.table(
            long_words.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count)
        )
        num_code_points, max_count = word_counts.agg(
            F.sum(F.char_length("word")), F.max("n")
        ).first()
        num_partitions = max(
            ceil((num_code_points or 0) / RANGE_POINTS),
            spark.sparkContext.defaultParallelism,
        )
        # Rank words so that the lowest rank among any candidates is the preferred form.
        words = scratch.table(
            word_counts.orderBy(F.desc("n"), "word").withColumn(
                "rank", F.monotonically_increasing_id()
            )
        )

        with_neighbours = words.join(
            _aggregate_neighbours(words, num_partitions, scratch), "rank", "left"
        )
        candidates = words.selectExpr(
            "rank AS form_rank", "word AS form", "n AS form_n"
        )
        candidates = candidates.filter(F.col("form_n") >= ratio * min_count)
        join_condition = (F.col("best") == F.col("form_rank")) & (
            F.col("form_n") >= ratio * F.col("n")
        )
        forms = with_neighbours.join(candidates, join_condition, "left").fillna(
            {"n_near": 0}
        )
        forms = scratch.table(forms.select("word", "form", "n", "n_near", "form_n"))
        with_roots = forms.join(
            _resolve_roots(forms, ceil(log(max_count or 1, ratio)), scratch),
            "word",
            "left",
        )
        root = F.coalesce("root", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )
