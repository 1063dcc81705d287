import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from roadflow.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents_df,
    random_text,
    words,
)


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(values, max_distance=4):
    clusters = {value: {value} for value in values}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= max_distance and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def make_corpus():
    original = words(1, 400)
    edited = [
        (10 + i, " ".join([*original[: 9 * i], "changed", *original[9 * i + 1 :]]))
        for i in range(40)
    ]
    return [
        (1, " ".join(original)),
        (2, "\n".join(original).replace("k", "K")),
        (3, "a b c d e"),
        *edited,
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("key_bytes", [3, 4])
def test_groups_match_all_pairs_comparison(spark, key_bytes):
    rows = [*make_corpus(), (5, random_text(5, 40_000))]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = components(value for _, value in fingerprints)
    min_doc_ids = {
        value: min(
            (i for i, other in fingerprints if other in members and i is not None),
            default=None,
        )
        for value, members in clusters.items()
    }
    expected = as_multiset(
        (doc_id, f"{value:016x}", min_doc_ids[value]) for doc_id, value in fingerprints
    )
    assert (
        as_multiset(
            near_duplicate_groups(make_documents_df(spark, rows), key_bytes=key_bytes)
        )
        == expected
    )


@pytest.mark.parametrize(
    "distance, key_bytes, block_size", [(4, 3, 512), (4, 1, 16), (6, 3, 64)]
)
def test_clustering_handles_transitive_matches_and_large_buckets(
    spark, distance, key_bytes, block_size
):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in values], "bits long"
    )
    clusters = {
        value: members
        for value, members in components(values, distance).items()
        if len(members) > 1
    }
    expected = as_multiset(
        (f"{value:016x}", f"{min(members):016x}") for value, members in clusters.items()
    )
    assert (
        as_multiset(
            cluster_fingerprints(fingerprints_df, distance, key_bytes, block_size)
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs = make_documents_df(spark, make_corpus())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    clusters = components(fingerprint(text) for _, text in make_corpus())
    assert sorted(
        min(clusters[fingerprint(row.text)]) for row in deduped_df.collect()
    ) == sorted(set(map(min, clusters.values())))
    assert {1, 9001, 9006} <= {row.doc_id for row in deduped_df.collect()}


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
