"""Shared classifier training utilities: label cleaning, bounded document sampling and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and IDs with conflicting labels."""
    parsed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels = parsed_labels.filter("doc_id is not null and label in (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    return label_ranges.filter("label = greatest").drop("greatest")


def sample_ids(ids: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` of the given distinct IDs by hash, so the result is independent of partitioning."""
    return ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)


def join_texts(docs: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Join a bounded sample of IDs to their full texts as ``data``, keeping one text if an ID is duplicated."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    sampled_texts = texts.join(F.broadcast(sampled_ids), "doc_id")
    return sampled_texts.groupBy(*sampled_ids.columns).agg(
        F.min("text").cast("binary").alias("data")
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a list of parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to every parameter array."""
        self._steps += 1
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**self._steps))
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8)
            )
