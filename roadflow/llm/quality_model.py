"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into chunks that overlap by the kernel width minus one byte, so every convolution window falls
within a chunk. Each filter is max-pooled over the chunk, and a hidden layer produces a chunk embedding. The
embeddings are then max- and mean-pooled over the text and mapped to a single probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    find_run_starts,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    sigmoid,
)
from roadflow.llm.documents import Columns, to_keyed_docs, map_texts
from roadflow.llm.staging import configure_session
from roadflow.llm.texts import TextBatch
from roadflow.llm.training import Adam, consistent_labels, sample_ids, join_texts

_KERNEL_WIDTH = 3
_NUM_FILTERS = 32
_HIDDEN_SIZE = 16
_STRIDE = 64
_CHUNKS_PER_BATCH = 512
_BATCH_SIZE = 24
_LEARNING_RATE = 0.02


class QualityModel(NamedTuple):
    """Network weights. ``filters[j, b]`` holds each filter's weight for byte ``b`` at kernel offset ``j``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _split_into_chunks(
    texts: TextBatch, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of the texts at ``indices``, one per column, and the chunk count of each text.

    The last chunk is aligned to the end of its text. Texts shorter than a chunk are padded with line feeds.
    """
    chunk_size = _STRIDE + _KERNEL_WIDTH - 1
    lengths = texts.lengths[indices]
    counts = np.maximum(-(-(lengths - _KERNEL_WIDTH + 1) // _STRIDE), 1)
    text_idx = group_indices(counts)
    starts = (
        np.minimum(
            _STRIDE * concat_ranges(0, counts),
            np.maximum(lengths - chunk_size, 0)[text_idx],
        )
        + texts.offsets[indices][text_idx]
    )
    ends = (texts.offsets[indices] + lengths)[text_idx]
    chunks = np.empty((chunk_size, len(text_idx)), np.uint8)
    for offset, row in enumerate(chunks):
        row[:] = texts.data[np.minimum(starts + offset, ends)]
    return chunks, counts


def _convolve(
    filters: np.ndarray, chunks: np.ndarray, locate: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each filter's max activation per chunk and, if ``locate`` is set, its position for backpropagation."""
    pooled = np.full((chunks.shape[1], _NUM_FILTERS), -np.inf, np.float32)
    argmax = np.zeros(pooled.shape, np.uint8) if locate else None
    for batch_start in range(0, len(pooled), _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        data = chunks[:, batch].astype(np.intp)
        for position in range(_STRIDE):
            activation = filters[0].take(data[position], 0)
            for offset in range(1, _KERNEL_WIDTH):
                activation += filters[offset].take(data[position + offset], 0)
            if locate:
                np.maximum(
                    argmax[batch],
                    (activation > pooled[batch]) * np.uint8(position),
                    out=argmax[batch],
                )
            np.maximum(pooled[batch], activation, out=pooled[batch])
    return pooled, argmax


def _forward_head(
    model: QualityModel, pooled: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations of each chunk, and the pooled features and logit of each text."""
    hidden = np.tanh((pooled[:, None] @ model.hidden)[:, 0] + model.hidden_bias)
    starts = counts_to_offsets(counts)[:-1]
    features = np.hstack(
        (
            np.maximum.reduceat(hidden, starts),
            np.add.reduceat(hidden, starts) / counts[:, None],
        )
    )
    return hidden, features, (features * model.output).sum(1) + model.output_bias


def _compute_gradients(
    model: QualityModel, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss, in the order of the model's fields."""
    pooled, argmax = _convolve(model.filters, chunks, locate=True)
    hidden, features, logits = _forward_head(model, pooled, counts)
    text_idx = group_indices(counts)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_max, d_mean = np.hsplit(np.outer(d_logits, model.output), 2)
    is_max = hidden == features[text_idx, :_HIDDEN_SIZE]
    tie_counts = np.add.reduceat(is_max, find_run_starts(text_idx), dtype=np.int64)
    d_hidden = (
        is_max * (d_max / tie_counts)[text_idx] + (d_mean / counts[:, None])[text_idx]
    )
    d_linear = d_hidden * (1 - hidden**2)
    d_pooled = (d_linear @ model.hidden.T).ravel()

    d_filters = np.empty_like(model.filters)
    for offset in range(_KERNEL_WIDTH):
        input_bytes = chunks[argmax + offset, np.arange(len(text_idx))[:, None]].astype(
            np.intp
        )
        flat_indices = (input_bytes * _NUM_FILTERS + np.arange(_NUM_FILTERS)).ravel()
        d_filters[offset] = np.bincount(
            flat_indices, d_pooled, 256 * _NUM_FILTERS
        ).reshape(256, _NUM_FILTERS)
    return [
        d_filters,
        pooled.T @ d_linear,
        d_linear.sum(0),
        d_logits @ features,
        d_logits.sum(keepdims=True),
    ]


def fit_network(
    column: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> QualityModel:
    """Fit the network with mini-batch Adam. If either class is missing, the model predicts the smoothed label mean."""
    rng = np.random.default_rng(seed)
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(
        rng.normal(0, 0.1, (_KERNEL_WIDTH, 256, _NUM_FILTERS)).astype(np.float32),
        rng.normal(0, 0.1, (_NUM_FILTERS, _HIDDEN_SIZE)),
        np.zeros(_HIDDEN_SIZE),
        np.zeros(2 * _HIDDEN_SIZE),
        np.array([np.log(prior / (1 - prior))]),
    )
    if len(np.unique(labels)) < 2:
        return model
    texts = TextBatch(column)
    optimiser = Adam(list(model))
    for step in range(steps):
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        optimiser.step(
            _compute_gradients(
                model, *_split_into_chunks(texts, indices), labels[indices]
            ),
            _LEARNING_RATE * (1 - step / steps),
        )
    return model


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the ``quality`` column of ``labels`` (1 good, 0 bad), joined on ``doc_id``.

    Training samples at most ``max_documents`` untruncated texts and keeps those that fit within a total of
    ``max_bytes``. Null and conflicting labels are excluded.
    """
    configure_session(docs.sparkSession)
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    sizes = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(size).alias("size")
    )
    sampled_rows, remaining_bytes = [], max_bytes
    for row in sample_ids(
        sizes.join(consistent_labels(labels, "quality"), "doc_id"), max_documents, seed
    ).collect():
        if row.size <= remaining_bytes:
            sampled_rows.append((row.doc_id, row.label))
            remaining_bytes -= row.size
    ids = pa.table(
        {
            "doc_id": [row[0] for row in sampled_rows],
            "label": [row[1] for row in sampled_rows],
        }
    )
    ids = ids.cast(pa.schema({"doc_id": pa.int64(), "label": pa.int64()}))
    sample = join_texts(docs, docs.sparkSession.createDataFrame(ids)).toArrow()
    sample = sample.take(pc.sort_indices(sample["doc_id"]))
    return fit_network(
        sample["data"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each row. Empty input returns no rows.

    Null text is scored as empty. Duplicate rows and null ids are scored normally. Texts are never truncated.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        chunks, counts = _split_into_chunks(
            TextBatch(batch["data"]), np.arange(batch.num_rows)
        )
        return {
            "score": sigmoid(
                _forward_head(
                    model, _convolve(model.filters, chunks, locate=False)[0], counts
                )[2]
            )
        }

    return map_texts(to_keyed_docs(docs), score_batch, "score double")
