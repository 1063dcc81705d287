import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm.spelling import group_variants, trie_paths, word_occurrences
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, make_documents_df


def one_edit_apart(left, right):
    left, right = sorted((left, right), key=len)
    if left == right or len(right) - len(left) > 1:
        return False
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return left[mismatch_idx + (len(left) == len(right)) :] == right[mismatch_idx + 1 :]


def brute_force_variants(occurrences, min_length, min_count, ratio):
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if w and len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def run_group_variants(spark, occurrences, *args):
    occurrences_df = spark.createDataFrame(
        [(word, 0, 0) for word in occurrences], "word string, n int, rank int"
    )
    return as_multiset(group_variants(occurrences_df, *args))


@given(st.lists(st.text("abé\U0001f600", min_size=1, max_size=5), max_size=12))
def test_trie_nodes_map_one_to_one_to_prefixes(words):
    nodes, _ = trie_paths(pa.array(sorted(words), pa.string()))
    prefixes = [word[: i + 1] for word in sorted(words) for i in range(len(word))]
    assert (
        len(set(nodes))
        == len(set(prefixes))
        == len(set(zip(nodes, prefixes, strict=True)))
        and 0 not in nodes
    )


def test_dense_vocabulary_across_many_ranges_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("roadflow.llm.spelling.RANGE_POINTS", 150)
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices("aé￮\U0001f600", [5, 2, 1, 1], k=rng.randint(0, 7)))
        for _ in range(9000)
    ]
    assert run_group_variants(
        spark, [*random_words, None, None], 1, 2, 1.5
    ) == as_multiset(brute_force_variants(random_words, 1, 2, 1.5))


def test_handles_transitive_variants_ties_and_long_words(spark):
    long_word = "ab" * 50_000
    counts = {
        "traffic": 200,
        "trafficc": 20,
        "trafficcc": 2,
        "trafic": 50,
        "traffik": 21,
        "traffix": 1,
    }
    counts |= {
        "camerab": 20,
        "cameraa": 20,
        "cameraz": 2,
        long_word: 20,
        long_word[:777] + long_word[778:]: 2,
    }
    assert run_group_variants(spark, list(Counter(counts).elements())) == as_multiset(
        [
            ("traffic", None, "traffic", 200, 2, None),
            ("trafficc", "traffic", "traffic", 20, 2, 200),
            ("trafficcc", "trafficc", "traffic", 2, 1, 20),
            ("traffik", None, "traffik", 21, 1, None),
            ("cameraa", None, "cameraa", 20, 2, None),
            ("camerab", None, "camerab", 20, 2, None),
            ("cameraz", "cameraa", "cameraa", 2, 2, 20),
            (long_word, None, long_word, 20, 1, None),
            (long_word[:777] + long_word[778:], long_word, long_word, 2, 1, 20),
        ]
    )


def test_extracts_words_from_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS[:5], (None, "A-bC9dd"), (None, "A-bC9dd")]
    expected = [
        (9004, "one"),
        (9005, "École"),
        (9005, "école"),
        *[(None, "bc"), (None, "dd")] * 2,
    ]
    assert as_multiset(
        word_occurrences(make_documents_df(spark, rows), min_length=2)
    ) == as_multiset(expected)


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert not run_group_variants(spark, [])
    with pytest.raises(ValueError, match="above 1"):
        run_group_variants(spark, [], 7, 2, 1)
