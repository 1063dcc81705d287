"""Tests for the predefined queries and the corpus pipeline, using generated and small handwritten tables."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadflow.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, make_documents_df, random_text


@pytest.mark.parametrize(
    "query, label, folds, fold, least",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.9),
        (queries.quality_scores, "quality", 4, 2, 0.93),
    ],
)
def test_held_out_accuracy(spark, medium, query, label, folds, fold, least):
    rows = (
        query(spark, medium)
        .join(queries.read_table(spark, medium, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= least


def test_held_out_language_accuracy(spark, medium):
    predictions_df = queries.language_predictions(spark, medium).filter("held_out")
    joined_df = predictions_df.join(
        queries.read_table(spark, medium, "documents"), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        >= 0.95
    )


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    docs = make_documents_df(spark, doc_rows).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_contamination_and_byte_removal_digests(spark, tmp_path):
    shared_text = "".join(f"{i:03}" for i in range(70))
    data_dir = write_tables(
        spark,
        tmp_path,
        [(1, f"a b {shared_text}!"), (2, shared_text), (3, None)],
        [(9, "a"), (10, "B")],
    )
    empty_digest = sha256().hexdigest()
    expected_hits = [
        (1, 3, 2, 2, sha256(b"10,9").hexdigest(), True),
        (2, 1, 0, 0, empty_digest, False),
        (3, 0, 0, 0, empty_digest, False),
    ]
    assert as_multiset(queries.benchmark_contamination(spark, data_dir)) == as_multiset(
        expected_hits
    )
    expected_removals = [
        (1, 215, 210, 1, sha256(b"a b !").hexdigest()),
        (2, 210, 210, 1, empty_digest),
        (3, 0, 0, 0, empty_digest),
    ]
    assert as_multiset(queries.repeated_byte_removal(spark, data_dir)) == as_multiset(
        expected_removals
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rows = [
        (1, random_text(1, 200)),
        (6, random_text(6, 120_000)),
        (2, "again and " * 100),
        (3, random_text(1, 200).replace("k", "K")),
        (4, f"{random_text(4, 300)} {random_text(1, 80)}"),
        (5, f"{random_text(5, 100)} {random_text(50, 12)}"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, random_text(50, 20))])
    docs = input_df = queries.read_table(spark, data_dir, "documents")
    edge_case_ids = [6, 9006, 9007, 9007, None, -5]
    expected_ids_by_stage = [
        [1, 3, 4, 5, 9006, *edge_case_ids],
        [1, 4, 5, *edge_case_ids],
        [1, 4, 5, *edge_case_ids],
        [1, 4, *edge_case_ids],
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
        assert as_multiset(docs.select("doc_id")) == as_multiset((i,) for i in ids)
    assert docs.filter("doc_id = 4").select("text", "n_chars").first() == (
        random_text(4, 300) + " ",
        len(random_text(4, 300)) + 1,
    )
    assert as_multiset(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "lossless")
    ) == as_multiset((i, True) for i in expected_ids_by_stage[-1])


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_pipeline_fails_fast_without_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "nowhere")
