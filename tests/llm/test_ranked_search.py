import random
import re
from collections import Counter
from math import floor, log

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.ranked_search import (
    Postings,
    build_index,
    joint_maxima,
    max_score_top_k,
    open_index,
    rank_documents,
    score_bounds,
    search,
)
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, make_documents_df, random_text

IMPACTS = st.dictionaries(st.integers(0, 30), st.integers(0, 9), min_size=1)


def terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(rows, query_rows, k):
    docs = [(doc_id, counts) for doc_id, text in rows if (counts := terms(text))]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    for item_id, text in set(query_rows):
        weights = {
            t: n * floor(1000 * log((2 * len(docs) + 2) / (2 * doc_freq[t] + 1)))
            for t, n in terms(text).items()
        }
        scored = []
        for doc_id, tf in docs:
            length_norm = 75 + 25 * tf.total() * len(docs) // total_terms
            scored.append(
                (
                    sum(
                        w * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
                        for t, w in weights.items()
                    ),
                    doc_id,
                )
            )
        top_k = sorted(scored, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))[
            :k
        ]
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        )


def items(spark, rows):
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "item_id", "data": "query"}
    )


def posting_lists(impacts, paired=True):
    """Build a posting list for each {doc number: impact} mapping.

    If `paired` is set, each list includes its joint maxima with the previous list.
    """
    arrays = [np.array(sorted(doc_impacts.items())).T for doc_impacts in impacts]
    pair_indices = np.arange(1, len(arrays))
    maxima = joint_maxima(
        *np.hstack(arrays),
        np.array(list(map(len, impacts))),
        pair_indices,
        pair_indices - 1,
    ).to_pylist()
    pair_maxima = [
        {str(i - 1): maxima[i - 1]} if i and paired else {} for i in range(len(arrays))
    ]
    return [
        Postings(str(i), *pair, int(pair[1].max()), pair_maxima[i])
        for i, pair in enumerate(arrays)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(IMPACTS, st.integers(1, 5)), min_size=1),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_score_bounds_hold_and_pruning_preserves_top_k(query_terms, k, threshold):
    impacts, weights = zip(*query_terms)
    postings = posting_lists(impacts)
    totals = Counter()
    for i, bound in enumerate(score_bounds(postings, weights)[1:]):
        totals.update(
            {
                doc_number: weights[i] * impact
                for doc_number, impact in impacts[i].items()
            }
        )
        assert bound == max(totals.values()) if i < 2 else bound >= max(totals.values())
    expected = sorted(
        (-score, doc_number)
        for doc_number, score in totals.items()
        if score >= threshold
    )[:k]
    doc_numbers, scores, _ = max_score_top_k(postings, weights, k, threshold)
    assert list(zip(-scores, doc_numbers)) == expected


def test_pairwise_bounds_prune_more_than_single_term_bounds():
    impacts = [
        dict.fromkeys(range(0, 1000, 2), 6),
        dict.fromkeys(range(1, 1000, 2), 6),
        {1000: 10},
    ]
    single, paired = (
        max_score_top_k(posting_lists(impacts, use_pairs), [1, 1, 1], 1)
        for use_pairs in (False, True)
    )
    assert single[:2] == paired[:2] == ([1000], [10])
    assert single[2] > 500 and paired[2] == 3


def test_persisted_index_matches_brute_force_for_logged_and_unseen_queries(
    spark, tmp_path
):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]

    def make_zipf_text(max_words):
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / (i + 1) for i in range(300)],
                k=rng.randint(1, max_words),
            )
        )

    rows = [(i, make_zipf_text(80)) for i in range(3000)] + [
        (i, "w299 w298 w1") for i in range(3000, 4500)
    ]
    query_rows = [(i, make_zipf_text(15)) for i in range(40)] + [(40, "W299,w298")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 150)
    try:
        index = build_index(
            make_documents_df(spark, rows),
            items(spark, query_rows[:20]),
            str(tmp_path),
            1,
            block_terms=50,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert index.pairs.select("segment").distinct().count() > 20
    result_df = search(
        open_index(spark, str(tmp_path)), items(spark, query_rows), k=5, block_terms=100
    )
    assert as_multiset(result_df) == as_multiset(
        brute_force_search(rows, query_rows, 5)
    )


def test_handles_edge_case_documents_and_queries_and_long_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(1, 150_000) + " needle"),
        (None, random_text(9006, 70)),
    ]
    query_rows = [
        *EDGE_CASE_ROWS,
        (1, "NEEDLE needle unknown"),
        (2, "École"),
        (3, random_text(9006, 2000)),
    ]
    assert as_multiset(
        rank_documents(make_documents_df(spark, rows), items(spark, query_rows), 4)
    ) == as_multiset(brute_force_search(rows, query_rows, 4))


def test_empty_tables(spark):
    assert (
        rank_documents(make_documents_df(spark, []), items(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        rank_documents(make_documents_df(spark, [(1, "a")]), items(spark, [])).collect()
        == []
    )


def test_benchmark_search_matches_reference_sql(spark, medium):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{medium}/{name}.parquet").create_view(name)
    assert as_multiset(queries.benchmark_search(spark, medium)) == as_multiset(
        conn.sql(queries.BENCHMARK_SEARCH_SQL).fetchall()
    )
