"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last preserve the ``documents`` schema. The first stage drops null, empty
and very short texts, and the second drops duplicate rows. Every stage handles texts of any length without
truncation, passes through extra columns of any name, and returns an empty result for empty input.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import decontamination, passages, pieces, quality_rules, simhash
from roadflow.llm.queries import load_piece_model, resolve_piece_model_path, read_table
from roadflow.session import shared_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive. Documents exactly at a threshold are kept."""
    return quality_rules.drop_repetitive(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster connected by a SimHash Hamming distance of at most four."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate passages, drop documents left empty, and recompute ``n_chars``.

    The occurrence in the document with the lowest id is kept. Null and short texts pass through unchanged.
    """
    deduped_df = passages.remove_duplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to the original text."""
    return pieces.encode_with_roundtrip_check(docs, load_piece_model(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes Parquet to a new shared directory that the next stage reads."""
    # Fail fast if the tokenizer is missing, rather than after four stages.
    resolve_piece_model_path()
    docs = read_table(spark, sf_dir, "documents")
    run_dir = f"{shared_folder(spark)}/corpus-pipeline-{uuid4().hex}"
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs
