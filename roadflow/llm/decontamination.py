"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``window`` words, the word k-gram with the minimum hash is selected as a fingerprint.
Two texts that share a window select the same k-gram, so a join on fingerprints has no false negatives.
Each fingerprint stores its surrounding words, which are used to expand a match to full windows.
Documents are joined with the benchmark's distinct fingerprints and windows rather than with individual items, so a
phrase common to many documents and many items produces only a few rows per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm import sieve
from roadflow.llm.arrays import to_list_array, hash_ngrams, sliding_extrema
from roadflow.llm.documents import (
    DOC_KEY,
    Columns,
    to_keyed_docs,
    map_texts,
    merge_spans,
    spans_or_empty,
    total_span_length,
    pack_row,
    join_findings,
)
from roadflow.llm.staging import configure_session
from roadflow.llm.texts import TextBatch, alphanumeric
from roadflow.session import materialize

_FINGERPRINT_FIELDS = ["fingerprint", "window", "position", "behind", "ahead"]
_FINGERPRINTS_SCHEMA = "array<struct<fingerprint: long, window: long, position: long, behind: array<long>, ahead: array<long>>>"
# Placeholder for word positions beyond either end of a text.
_PADDING_HASH = 0
# Join key for a window: one of its fingerprints and a hash of all its words.
_PASSAGE_KEY = ["fingerprint", "passage"]

FingerprintFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class _Winnower:
    """Tokenizes a batch of texts and selects fingerprints for one window length at a time."""

    def __init__(self, column: pa.Array, ngram_size: int):
        texts = TextBatch(column, lower=True)
        self.words = texts.words(alphanumeric)
        self.hashes = texts.hashes(self.words.starts, self.words.ends)
        self.gram_words = ngram_size

    def least_grams(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the k-grams with the minimum hash in any window, including ties."""
        length = min(self.gram_words, window)
        ngrams_per_window = window - length + 1
        starts = self.words.windows(window)
        ngram_hashes = hash_ngrams(self.hashes, length)
        minima = np.zeros(len(ngram_hashes) + ngrams_per_window - 1, np.uint64)
        minima[starts + ngrams_per_window - 1] = sliding_extrema(
            ngram_hashes, ngrams_per_window
        )[starts]
        positions = np.flatnonzero(
            sliding_extrema(minima, ngrams_per_window, np.maximum) == ngram_hashes
        )
        return positions, ngram_hashes[positions] ^ np.uint64(window)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.words.offsets, positions, "right") - 1

    def lists(
        self, window_sizes: Iterable[int], predicate: FingerprintFilter
    ) -> pa.Array:
        """Return each text's fingerprints that satisfy ``predicate``, with the hashes of their surrounding words."""
        index_chunks, fingerprint_chunks = [], []
        for window in window_sizes:
            positions, hashes = self.least_grams(window)
            selected = predicate(window, positions, hashes)
            positions = positions[selected]
            hashes = hashes[selected].view(np.int64)
            text_indices = self.text_of(positions)
            left_context = self._around(
                positions,
                text_indices,
                -np.arange(1, window - min(self.gram_words, window) + 1),
            )
            right_context = self._around(positions, text_indices, np.arange(window))
            fields = [
                hashes,
                np.full(len(text_indices), window),
                positions - self.words.offsets[text_indices],
                left_context,
                right_context,
            ]
            index_chunks.append(text_indices)
            fingerprint_chunks.append(
                pa.StructArray.from_arrays(fields, _FINGERPRINT_FIELDS)
            )
        text_indices = np.concatenate(index_chunks)
        fingerprints = pa.concat_arrays(fingerprint_chunks).take(
            np.argsort(text_indices, kind="stable")
        )
        return to_list_array(
            np.bincount(text_indices, minlength=len(self.words.counts)), fingerprints
        )

    def _around(
        self,
        positions: np.ndarray,
        text_indices: np.ndarray,
        relative_offsets: np.ndarray,
    ) -> pa.Array:
        word_indices = positions[:, None] + relative_offsets
        in_bounds = (word_indices >= self.words.offsets[text_indices, None]) & (
            word_indices < self.words.offsets[text_indices + 1, None]
        )
        context = np.where(
            in_bounds,
            self.hashes.view(np.int64).take(word_indices, mode="clip"),
            _PADDING_HASH,
        )
        return to_list_array(
            np.full(len(positions), len(relative_offsets)), context.ravel()
        )


def _expand_to_windows(fingerprints: DataFrame, *keep_cols: str) -> DataFrame:
    """Expand each fingerprint to all full windows that contain it, with ``keep_cols`` and the ``start`` word index."""
    shifted = fingerprints.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("behind")))
    )
    slice_start = F.size("behind") - F.col("shift") + 1
    words = F.slice(
        F.concat(F.reverse("behind"), "ahead"), slice_start, F.size("ahead")
    )
    start = (F.col("position") - F.col("shift")).alias("start")
    full_windows = shifted.filter(~F.array_contains(words, _PADDING_HASH))
    return full_windows.select(
        *keep_cols, "fingerprint", F.xxhash64(words).alias("passage"), "window", start
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the windows around the benchmark's fingerprints. Items shorter than ``window`` use their own length."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        winnower = _Winnower(batch["data"], ngram_size)
        item_window_sizes = np.minimum(winnower.words.counts, window)
        window_sizes = {window, *item_window_sizes[item_window_sizes > 0].tolist()}
        return {
            "prints": winnower.lists(
                window_sizes,
                lambda size, positions, _: item_window_sizes[
                    winnower.text_of(positions)
                ]
                == size,
            )
        }

    configure_session(benchmark.sparkSession)
    items = benchmark.select(
        "item_id", F.col("text").cast("string").cast("binary").alias("data")
    )
    fingerprints = map_texts(
        items, fingerprint_batch, f"prints {_FINGERPRINTS_SCHEMA}", ["item_id"]
    ).select("item_id", F.inline("prints"))
    return materialize(
        _expand_to_windows(fingerprints, "item_id").drop("start").distinct()
    )


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Deduplicate windows and add ``holders``, a 128-bit digest of the set of items that contain each window."""
    digest_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("low", "high")
    ]
    return materialize(
        item_windows.groupBy(*_PASSAGE_KEY, "window").agg(
            F.struct(*digest_halves).alias("holders")
        )
    )


def _collect_item_ids(hits: DataFrame, item_set_members: DataFrame) -> DataFrame:
    """Collect sorted ``item_ids`` for each document with hits. Documents that match the same item sets share one list."""
    doc_item_sets = hits.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("holders")).alias("met")
    )
    doc_item_sets = materialize(
        doc_item_sets.withColumn("list_key", F.sha2(F.to_json("met"), 256))
    )
    matched_items = (
        doc_item_sets.select("list_key", F.explode("met").alias("holders"))
        .distinct()
        .join(item_set_members, "holders")
    )
    item_lists = materialize(
        matched_items.groupBy("list_key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
    )
    return doc_item_sets.join(item_lists, "list_key").select(*DOC_KEY, "item_ids")


def _scan_documents(
    docs: DataFrame, benchmark_windows: DataFrame, window: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts and hits: the word span and ``holders`` of every match with ``benchmark_windows``."""
    keyed_docs = to_keyed_docs(docs)
    fingerprints = materialize(
        benchmark_windows.select("fingerprint", "window").distinct()
    )
    # Safe for any benchmark size: there are at most ``window`` lengths to collect, and the Bloom filter has a fixed size.
    window_sizes = sorted(
        {
            window,
            *(row.window for row in fingerprints.select("window").distinct().collect()),
        }
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        sieve.build_bloom_filter(fingerprints, "fingerprint")
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        winnower = _Winnower(batch["data"], ngram_size)
        candidates = winnower.lists(
            window_sizes,
            lambda _window, _positions, hashes: sieve.might_contain(
                bloom_filter.value, hashes
            ),
        )
        return {"n_words": winnower.words.counts, "prints": candidates}

    scanned = materialize(
        map_texts(
            keyed_docs,
            fingerprint_batch,
            f"n_words long, prints {_FINGERPRINTS_SCHEMA}",
            ["doc_id", *DOC_KEY],
        )
    )
    matches = scanned.select(*DOC_KEY, F.inline("prints")).join(
        fingerprints, ["fingerprint", "window"]
    )
    hits = _expand_to_windows(matches, *DOC_KEY).join(
        benchmark_windows, [*_PASSAGE_KEY, "window"]
    )
    return scanned.drop("prints"), hits.select(
        *DOC_KEY, "holders", "start", F.expr("start + window").alias("end")
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Find every passage that a document shares with the ``text`` of a ``benchmark`` item.

    ASCII letters are lowercased; words are runs of ASCII letters, digits and non-ASCII characters. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter and has at least one word. The result
    has ``doc_id``, ``n_words``, ``spans`` (the maximal half-open word ranges covered by matching windows),
    ``n_hit`` (their total length) and ``item_ids`` (sorted). ``ngram_size`` only trades off the number of fingerprints
    against false positives in the join, and never changes the result.

    Null texts have no words. Duplicate ``item_id`` values are listed once; items with a null id produce hits but are
    not listed. An empty benchmark produces no hits, and empty ``docs`` produces no rows. Texts are never
    truncated, and each needs about 30 times its size in memory.
    """
    item_windows = _build_benchmark_windows(benchmark, window, ngram_size)
    benchmark_windows = _deduplicate_windows(item_windows)
    word_counts, hits = _scan_documents(docs, benchmark_windows, window, ngram_size)
    hits = materialize(hits)
    doc_items = _collect_item_ids(
        hits,
        item_windows.join(benchmark_windows, _PASSAGE_KEY)
        .select("holders", "item_id")
        .distinct(),
    )
    overlaps = word_counts.join(
        merge_spans(hits).join(doc_items, DOC_KEY), DOC_KEY, "left"
    ).withColumn("spans", spans_or_empty("spans"))
    item_ids = F.coalesce(
        "item_ids", F.array().cast(doc_items.schema["item_ids"].dataType)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "spans",
        total_span_length("spans").alias("n_hit"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return the rows for which ``find_benchmark_overlap`` finds no hits, preserving all columns."""
    _, hits = _scan_documents(
        docs,
        _deduplicate_windows(_build_benchmark_windows(benchmark, window, ngram_size)),
        window,
        ngram_size,
    )
    contaminated = materialize(
        hits.select(*DOC_KEY, F.lit(True).alias("hit")).distinct()
    )
    flagged_docs = join_findings(
        to_keyed_docs(docs, pack_row()).select(*DOC_KEY, "row"), contaminated
    )
    return flagged_docs.filter("hit is null").select("row.*")
