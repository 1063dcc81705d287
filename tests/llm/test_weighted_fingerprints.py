import random
from collections import Counter
from math import exp, sqrt

import pytest
from pyspark.sql import functions as F

from roadflow.llm.weighted_fingerprints import (
    fingerprint_texts,
    fingerprint_weights,
    gamma_quantile,
    estimate_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents_df,
    random_text,
    words,
)

WEIGHTS_SCHEMA = "doc_id long, term string, weight double"


def generalised_jaccard(left, right):
    pairs = [(left.get(term, 0), right.get(term, 0)) for term in {*left, *right}]
    return sum(map(min, pairs)) / sum(map(max, pairs))


def similarity_to_first(fingerprints_df):
    reference = fingerprints_df.where("doc_id = 0").first().fingerprint
    return dict(
        fingerprints_df.withColumn("first", F.lit(reference))
        .select("doc_id", estimate_similarity("fingerprint", "first"))
        .collect()
    )


@pytest.mark.parametrize("above", [1e-16, 1e-3, 0.5, 0.9999])
def test_gamma_quantiles(above):
    value = gamma_quantile(above)
    assert (1 + value) * exp(-value) == pytest.approx(above, rel=1e-8)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng, samples = random.Random(1), 8192
    base_weights = {f"term{i}": exp(rng.uniform(-4, 4)) for i in range(60)}
    weighted_sets = [
        base_weights,
        {term: 3 * weight for term, weight in base_weights.items()},
        {
            term: weight * exp(rng.uniform(-1, 1))
            for term, weight in base_weights.items()
        },
        {term: weight for term, weight in base_weights.items() if weight < 15},
        dict.fromkeys(base_weights, 1.0),
        base_weights | {f"light{i}": 0.1 for i in range(2000)},
        {"other": 5.0},
    ]
    weights_df = spark.createDataFrame(
        [
            (i, *entry)
            for i, weights in enumerate(weighted_sets)
            for entry in weights.items()
        ],
        WEIGHTS_SCHEMA,
    )
    for i, rate in similarity_to_first(
        fingerprint_weights(weights_df, samples=samples).cache()
    ).items():
        expected = generalised_jaccard(base_weights, weighted_sets[i])
        assert rate == pytest.approx(
            expected, abs=3.5 * sqrt(expected * (1 - expected) / samples) + 2 / samples
        ), i


def test_text_fingerprint_is_weighted_by_term_frequency(spark):
    tokens_by_doc = {
        1: words(1, 300) * 2 + words(2, 40),
        2: ["one"],
        3: words(3, 60_000) + ["last"] * 30_000,
    }
    term_counts = [
        (i, term, float(count))
        for i, tokens in tokens_by_doc.items()
        for term, count in Counter(tokens).items()
    ]
    docs = make_documents_df(
        spark, [(i, ",\n".join(tokens).upper()) for i, tokens in tokens_by_doc.items()]
    )
    assert as_multiset(fingerprint_texts(docs)) == as_multiset(
        fingerprint_weights(spark.createDataFrame(term_counts, WEIGHTS_SCHEMA))
    )


def test_edge_case_rows_get_fingerprints_that_depend_only_on_text(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, random_text(9006, 70))])
    result = fingerprint_texts(docs, ["doc_id", "text", "copies"], samples=13).collect()
    assert as_multiset(row[:3] for row in result) == as_multiset(
        docs.select("doc_id", "text", "copies")
    )
    assert len({(row.text, row.fingerprint) for row in result}) == len(
        {row.text for row in result}
    )
    assert all(len(row.fingerprint) == 52 for row in result)
    assert all(
        (row.fingerprint == "0" * 52) == (not (row.text or "").strip())
        for row in result
    )
    assert fingerprint_texts(make_documents_df(spark, [])).collect() == []


def test_ignores_invalid_weights_and_uses_max_weight_for_duplicate_terms(spark):
    invalid_entries = [
        ("b", None),
        ("c", 0.0),
        ("d", -1.0),
        ("e", float("nan")),
        ("f", float("inf")),
        (None, 1.0),
    ]
    rows = [
        (0, "a", 2.0),
        (1, "a", 2.0),
        (1, "a", 0.5),
        *((i, *entry) for i in (1, None) for entry in invalid_entries),
    ]
    assert similarity_to_first(
        fingerprint_weights(spark.createDataFrame(rows, WEIGHTS_SCHEMA))
    ) == {0: 1.0, 1: 1.0, None: 0.0}


def test_physical_plan_has_no_python_udfs(spark, small):
    fingerprints_df = fingerprint_texts(
        spark.read.parquet(f"{small}/documents.parquet")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))
