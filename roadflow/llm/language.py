"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import find_run_starts, counts_to_offsets, segment_sums
from roadflow.llm.documents import Columns, map_texts
from roadflow.llm.staging import configure_session
from roadflow.llm.texts import split_batches

UNDETERMINED = "und"
# Each language stores ``BUCKETS`` float32 values, so this caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
BUCKETS = 1 << _BUCKET_BITS

_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGES_PER_TASK = 32
_CHARS_PER_BATCH = 1 << 18


class LanguageModel(NamedTuple):
    """Sorted ``languages``, their log priors, and a language-by-bucket matrix of log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "data"
    )


def _iter_ngram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram in the lowercased, space-padded texts, in chunks."""
    texts = [f" {text} " for text in pc.utf8_lower(column).to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    row_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in texts]
    )
    for start in range(0, len(code_points), _CHARS_PER_BATCH):
        chunk, chunk_rows = (
            values[start : start + _CHARS_PER_BATCH + _MAX_NGRAM_LENGTH - 1]
            for values in (code_points, row_idx)
        )
        hashes = np.ones(min(len(chunk), _CHARS_PER_BATCH), np.uint32)
        for step in range(_MAX_NGRAM_LENGTH):
            count = max(min(len(hashes), len(chunk) - step), 0)
            hashes = (
                hashes[:count]
                ^ (hashes[:count] >> np.uint32(15))
                ^ chunk[step : step + count]
            ) * _HASH_MULTIPLIER
            same_row = chunk_rows[:count] == chunk_rows[step : step + count]
            yield chunk_rows[:count][same_row], hashes[same_row] >> np.uint32(
                32 - _BUCKET_BITS
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, so only non-empty buckets are shuffled."""
    counts_by_language: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(BUCKETS, np.int64)
    )

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(nonzero), language),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    for batch in split_batches(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            for _, buckets in _iter_ngram_buckets(
                batch["data"].filter(pc.equal(batch["language"], language))
            ):
                np.add.at(counts_by_language[language], buckets, 1)
            if len(counts_by_language) > _LANGUAGES_PER_TASK:
                yield from flush()
    yield from flush()


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the n-gram counts of every document labeled with a ``lang``, without sampling or truncation.

    Rows with a null ``lang`` or null text are ignored, and duplicate rows are counted each time. Raises
    ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    configure_session(docs.sparkSession)
    labeled_df = docs.filter("lang is not null and text is not null").select(
        F.col("lang").cast("string"), _valid_text()
    )
    label_counts = sorted(
        labeled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = [row.lang for row in label_counts]
    counts = np.full((len(languages), BUCKETS), smoothing)
    if languages:
        indexed_df = labeled_df.select(
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
            "data",
        )
        partial_counts = indexed_df.mapInArrow(
            _count_ngrams, "language long, bucket long, n long"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] += totals[
            "n"
        ].to_numpy()
    doc_counts = np.array([row["count"] for row in label_counts], float)
    log_probabilities = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _log_likelihoods(column: pa.Array, log_prob_matrix: np.ndarray) -> np.ndarray:
    """Multiply the batch's sparse bucket-count matrix by the dense log-probability matrix."""
    totals = np.zeros((len(log_prob_matrix), len(column)))
    for row_idx, buckets in _iter_ngram_buckets(column):
        packed_keys = np.sort(row_idx << np.uint32(_BUCKET_BITS) | buckets)
        run_starts = find_run_starts(packed_keys)
        counts = np.diff(run_starts, append=len(packed_keys)).astype(np.float32)
        packed_keys = packed_keys[run_starts]
        row_offsets = counts_to_offsets(
            np.bincount(packed_keys >> np.uint32(_BUCKET_BITS), minlength=len(column))
        )
        buckets = (packed_keys & np.uint32(BUCKETS - 1)).astype(np.intp)
        for total, log_probabilities in zip(totals, log_prob_matrix):
            total += segment_sums(
                log_probabilities.take(buckets) * counts, row_offsets, np.float64
            )
    return totals


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language as ``lang_pred``, and its posterior probability as ``score``.

    The prediction is ``UNDETERMINED`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the language that sorts first. Each input row produces one output row, including
    duplicates and null ids, and empty input produces empty output. Texts are never truncated, and each needs
    about ten times its size in memory.
    """
    broadcast_log_probs = configure_session(docs.sparkSession).sparkContext.broadcast(
        model.log_probabilities
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors

    def predict(batch: pa.RecordBatch) -> Columns:
        label_idx = np.full(batch.num_rows, -1)
        score = np.zeros(batch.num_rows)
        has_letter = pc.match_substring_regex(batch["data"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        if len(log_priors):
            log_joint = (
                _log_likelihoods(batch["data"], broadcast_log_probs.value)
                + log_priors[:, None]
            )
            label_idx = np.where(has_letter, log_joint.argmax(0), -1)
            score = has_letter / np.exp(log_joint - log_joint.max(0)).sum(0)
        return {"lang_pred": pa.array(labels[label_idx], pa.string()), "score": score}

    texts_df = docs.select(F.col("doc_id").cast("long"), _valid_text())
    return map_texts(texts_df, predict, "lang_pred string, score double")
