"""Predefined corpus queries. Each takes ``(spark, data_folder)`` and runs one operator over a full table.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. The classifiers
hold out one fold of the documents, assigned by the CRC-32 of the id, so ``held_out`` rows give an unbiased evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (
    decontamination,
    language,
    passages,
    pieces,
    quality_model,
    quality_rules,
    ranked_search,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
)
from roadflow.llm.staging import configure_session
from roadflow.llm.training import consistent_labels
from roadflow.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
DECISION_THRESHOLD = 0.7

# Brute-force DuckDB equivalent of ``benchmark_search`` that scores every document.
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS stored, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark),
terms AS (
    SELECT stored, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
counts AS (SELECT stored, id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT id, count(*) AS n FROM terms WHERE stored GROUP BY id),
norms AS (SELECT id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts WHERE stored GROUP BY term),
scores AS (
    SELECT item.id AS item_id, doc.id AS doc_id,
        sum(item.tf * w * (1000000000 * doc.tf // (1000 * doc.tf + 12 * m)))::BIGINT AS score
    FROM counts item JOIN counts doc USING (term) JOIN weights USING (term) JOIN norms ON norms.id = doc.id
    WHERE doc.stored AND NOT item.stored GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_folder``."""
    return configure_session(spark).read.parquet(
        f"{str(data_folder).rstrip('/')}/{name}.parquet"
    )


def resolve_piece_model_path(model_dir: str | None = None) -> Path:
    """Return the path to the SentencePiece model, raising an error if it does not exist."""
    if not (model_dir := model_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name the folder that holds {PIECE_MODEL_FILE}, or set the variable TOKENIZER_DIR"
        )
    return Path(model_dir, PIECE_MODEL_FILE).resolve(strict=True)


def load_piece_model(
    spark: SparkSession, model_dir: str | None = None
) -> pieces.PieceModel:
    """Load and broadcast the SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return pieces.broadcast_model(
        spark, resolve_piece_model_path(model_dir).read_bytes()
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the minimum id in its cluster (Hamming distance <= 4)."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_folder, "documents"), shingle_words=4, max_distance=4
    )


def url_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's trust and distrust scores."""
    return url_filter.classify_urls(read_table(spark, data_folder, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_benchmark_overlap(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repetition_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = quality_rules.evaluate_repetition(
        read_table(spark, data_folder, "documents")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def deduplicated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of an earlier passage from each document."""
    return passages.deduplicate_passages(read_table(spark, data_folder, "documents"))


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each document's toxicity. Labels supply only the positive examples and the class prior, not negatives."""
    docs = read_table(spark, data_folder, "documents")
    held_out = _in_fold(3, 1)
    labels = consistent_labels(
        read_table(spark, data_folder, "labels").filter(~held_out), "toxic"
    )
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    model = toxicity.train_toxicity(
        docs.filter(~held_out), labels.filter("label = 1"), prior
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def language_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language with a count-based model trained on four of five folds."""
    docs = read_table(spark, data_folder, "documents")
    held_out = _in_fold(5, 0)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a network trained on labels from three of four folds."""
    docs = read_table(spark, data_folder, "documents")
    held_out = _in_fold(4, 2)
    model = quality_model.train_quality(
        docs, read_table(spark, data_folder, "labels").filter(~held_out)
    )
    return _select_predictions(quality_model.score_quality(docs, model), held_out)


def piece_tokens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether decoding them restores its text."""
    return pieces.encode_with_roundtrip_check(
        read_table(spark, data_folder, "documents"), load_piece_model(spark)
    )


def repeated_byte_removal(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the bytes removed from each document as duplicate 200-byte substrings, and hash the remaining text."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_folder, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_folder, name) for name in ("documents", "benchmark")
    )
    return ranked_search.rank_documents(docs, benchmark, k=20)
