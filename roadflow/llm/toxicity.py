"""Toxicity scoring with positive-unlabeled (PU) learning from confirmed toxic documents and unlabeled text.

A known fraction of the unlabeled text, the class ``prior``, is toxic, so the loss on clean text can be estimated as
the loss on unlabeled text minus the toxic contribution. A flexible model can overfit and drive that estimate below
zero. The non-negative risk estimator of Kiryo et al. (2017) takes a gradient ascent step whenever that happens.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    to_list_array,
    find_run_starts,
    mix64,
    group_indices,
    sigmoid,
)
from roadflow.llm.documents import Columns, to_keyed_docs, map_texts
from roadflow.llm.staging import ScratchSpace, configure_session
from roadflow.llm.texts import TextBatch, alphanumeric
from roadflow.llm.training import Adam, sample_ids, join_texts

# Word prefixes of this many bytes are used as terms alongside whole words, so inflected forms share a feature.
_STEM_BYTES = 6
# Feature hashing bounds the model size. Only weights that can be nonzero are stored.
_HASH_BUCKETS = 1 << 24
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_REGULARIZATION = 1e-4
# Fraction of term occurrences dropped per step, so a toxic term counts without relying on co-occurring terms.
_DROPOUT = 0.25
# Minimum likelihood-ratio statistic for selecting a term, equivalent to three standard deviations.
_SIGNIFICANCE_THRESHOLD = 9


class ToxicityModel(NamedTuple):
    """A linear classifier over term presence features. ``terms`` holds the sorted term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word and stem occurrence."""
    texts = TextBatch(column, lower=True)
    words = texts.words(alphanumeric)
    has_stem = words.ends - words.starts >= _STEM_BYTES
    stems = mix64(
        texts.hashes(words.starts[has_stem], words.starts[has_stem] + _STEM_BYTES)
    )
    text_idx = words.texts
    hashes = np.concatenate((texts.hashes(words.starts, words.ends), stems))
    return np.concatenate((text_idx, text_idx[has_stem])), hashes & np.uint64(
        _HASH_BUCKETS - 1
    )


def _extract_presence_features(
    column: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, vocabulary index) pairs for the terms present, sorted by text index."""
    text_idx, terms = _hash_terms(column)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[terms.astype(np.uint16)])
    term_idx = np.searchsorted(vocabulary, terms[candidates]).clip(
        max=len(vocabulary) - 1
    )
    in_vocab = vocabulary[term_idx] == terms[candidates]
    return np.divmod(
        np.unique(
            text_idx[candidates[in_vocab]] * len(vocabulary) + term_idx[in_vocab]
        ),
        max(len(vocabulary), 1),
    )


def _select_vocabulary(
    sample: DataFrame, num_toxic: int, num_unlabeled: int
) -> np.ndarray:
    """Select terms that pass a G-test and are at least three times as frequent in toxic as in unlabeled documents."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        text_idx, terms = _hash_terms(batch["data"])
        order = np.lexsort((text_idx, terms))
        first_occurrences = order[find_run_starts(terms[order], text_idx[order])]
        unique_terms, term_idx = np.unique(
            terms[first_occurrences], return_inverse=True
        )
        is_positive = batch["confirmed"].to_numpy(zero_copy_only=False)[
            text_idx[first_occurrences]
        ]
        counts = [
            np.bincount(term_idx[mask], minlength=len(unique_terms))
            for mask in (is_positive, ~is_positive)
        ]
        return {
            "of": np.zeros(len(unique_terms), int),
            "term": unique_terms.view(np.int64),
            "p": counts[0],
            "u": counts[1],
        }

    partial_counts = map_texts(
        sample, count_doc_frequencies, "term long, p long, u long", ["confirmed"]
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("p").alias("p"), F.sum("u").alias("u")
    )
    p = F.col("p")
    u = F.col("u")
    toxic_fraction = num_toxic / (num_toxic + num_unlabeled)
    llr_terms = [
        F.coalesce(n * F.ln(n / ((p + u) * fraction)), F.lit(0.0))
        for n, fraction in ((p, toxic_fraction), (u, 1 - toxic_fraction))
    ]
    g_statistic = 2 * (llr_terms[0] + llr_terms[1])
    selected = totals.filter(
        (p >= 2)
        & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
        & (p / num_toxic >= 3 * u / num_unlabeled)
    )
    return np.sort(selected.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def fit_non_negative(
    row_idx: np.ndarray,
    term_idx: np.ndarray,
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize the non-negative PU risk with the sigmoid loss.

    Example ``row_idx[i]`` contains term ``term_idx[i]``. The risk is ``prior * E_p[l(g)] + max(0, E_u[l(-g)] - prior *
    E_p[l(-g)])``. Weights are constrained to be non-negative, so long clean passages cannot offset a toxic sentence.
    """
    toxic_coeffs = prior * is_positive / is_positive.sum()
    clean_coeffs = ~is_positive / (~is_positive).sum() - toxic_coeffs
    weights = np.zeros(num_features)
    bias = np.array([np.log(prior / (1 - prior))])
    optimizer = Adam([weights, bias])
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        keep_mask = rng.random(len(row_idx)) >= _DROPOUT
        scores = sigmoid(
            np.bincount(row_idx, weights[term_idx] * keep_mask, len(is_positive)) + bias
        )
        # Inference uses all terms, so check the non-negativity constraint without dropout.
        clean_risk = clean_coeffs @ sigmoid(
            np.bincount(row_idx, weights[term_idx], len(is_positive)) + bias
        )
        score_grad = clean_coeffs - toxic_coeffs if clean_risk >= 0 else -clean_coeffs
        logit_grad = score_grad * scores * (1 - scores)
        weight_grad = (
            np.bincount(term_idx, logit_grad[row_idx] * keep_mask, num_features)
            + _REGULARIZATION * prior * weights
        )
        optimizer.step([weight_grad, logit_grad.sum(keepdims=True)], _LEARNING_RATE)
        weights.clip(min=0, out=weights)
    return weights, float(bias[0])


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabeled: int = 20_000,
) -> ToxicityModel:
    """Train a model using the documents in ``toxic_ids`` as positives and all ``docs`` as unlabeled examples.

    ``prior`` is the fraction of ``docs`` that are toxic. Training samples at most ``max_toxic`` positive and
    ``max_unlabeled`` unlabeled full texts. Only presence features for significant terms are collected to the driver.
    Null IDs are never sampled. With no examples, or a prior of 0 or 1, every text scores approximately the prior.
    """
    spark = configure_session(docs.sparkSession)
    clipped_prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    constant_model = ToxicityModel(
        np.zeros(0, np.uint64), np.zeros(0), np.log(clipped_prior / (1 - clipped_prior))
    )
    ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    positive_ids = sample_ids(
        ids.join(toxic_ids.select("doc_id"), "doc_id", "semi"), max_toxic, 1
    )
    sampled_ids = positive_ids.withColumn("confirmed", F.lit(True)).unionAll(
        sample_ids(ids, max_unlabeled, 2).withColumn("confirmed", F.lit(False))
    )
    with ScratchSpace(spark) as scratch:
        sample = scratch.table(join_texts(docs, sampled_ids))
        class_counts = dict(sample.groupBy("confirmed").count().collect())
        if len(class_counts) < 2 or prior != clipped_prior:
            return constant_model
        vocabulary = _select_vocabulary(sample, class_counts[True], class_counts[False])

        def extract_features(batch: pa.RecordBatch) -> Columns:
            text_idx, term_idx = _extract_presence_features(batch["data"], vocabulary)
            return {
                "terms": to_list_array(
                    np.bincount(text_idx, minlength=batch.num_rows),
                    term_idx.astype(np.int32),
                )
            }

        examples = map_texts(
            sample, extract_features, "terms array<int>", ["doc_id", "confirmed"]
        ).toArrow()
    examples = examples.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
    term_lists = examples["terms"].combine_chunks()
    row_idx = group_indices(term_lists.value_lengths().to_numpy())
    is_positive = examples["confirmed"].to_numpy()
    weights, bias = fit_non_negative(
        row_idx, term_lists.flatten().to_numpy(), is_positive, len(vocabulary), prior
    )
    return ToxicityModel(vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for every row, including duplicates and null IDs.

    Null or empty text gets the minimum score. Empty input produces empty output. Texts are never truncated and need
    about 10 times their size in memory.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        text_idx, term_idx = _extract_presence_features(batch["data"], model.terms)
        return {
            "score": sigmoid(
                np.bincount(text_idx, model.weights[term_idx], batch.num_rows)
                + model.bias
            )
        }

    return map_texts(to_keyed_docs(docs), score_batch, "score double")
