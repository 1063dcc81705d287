import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import bwt
from roadflow.llm.arrays import counts_to_offsets
from roadflow.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents_df,
    random_text,
    flags_to_spans,
)

STRING = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=9).map(bytes)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 9), STRING), min_size=1, max_size=12),
    st.sampled_from([1, 2, 3, 7]),
)
def test_the_transform_equals_sorting_the_suffixes_of_all_strings_together(
    placed, size
):
    indents, strings = zip(*placed)
    rows = [
        [0] * indent + [b + 1 for b in text] + [0] * (-(indent + len(text)) % size)
        for indent, text in placed
    ]
    columns = [
        range(indent // size, len(row) // size + 1)
        for indent, row in zip(indents, rows)
    ]
    suffixes = sorted(
        (row[column * size :], i, column)
        for i, row in enumerate(rows)
        for column in columns[i]
    )
    data = np.frombuffer(b"".join(strings), np.uint8)
    found = bwt.collection_transform(
        data, counts_to_offsets(list(map(len, strings))), np.array(indents), size
    )

    assert list(zip(found.strings, found.columns)) == [
        (i, column) for _, i, column in suffixes
    ]
    shared = [
        [*commonprefix([one[0], other[0]]), 0].index(0)
        for one, other in zip(suffixes, suffixes[1:])
    ]
    assert found.prefixes.tolist() == [0, *shared]
    before = [rows[i][: column * size][-size:][::-1] for _, i, column in suffixes]
    assert found.symbols.tolist() == [
        sum(d << at * bwt.DIGIT_BITS for at, d in enumerate(digits))
        for digits in before
    ]


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        yield doc_id, len(text), flags_to_spans(gone), sum(gone), bytes(
            b for b, out in zip(text, gone) if not out
        )


def test_removal_equals_counting_every_window(spark):
    shared = "".join(random.Random(1).choices("abcdefgh ", k=900))
    sizes = enumerate([900, 199, 200, 201])
    rows = [
        (
            n,
            f"{random_text(n, 40)}{n}{shared[n : n + size]}{n}{random_text(-n - 99, n)}",
        )
        for n, size in sizes
    ]
    rows += [
        (10, "z" * 200),
        (11, "y" * 201),
        (12, "ab" * 2000),
        (13, random_text(13, 50) * 2),
        (14, "é" * 100 + "à"),
    ]
    rows += [
        (15, "é" * 100 + "è"),
        (16, random_text(16, 90_000) + shared[400:700]),
        *EDGE_CASE_ROWS,
    ]
    assert as_multiset(
        remove_repeated_bytes(make_documents_df(spark, rows))
    ) == as_multiset(brute_force_dedup(rows, 200))


@pytest.mark.parametrize("length, max_group", [(12, 4096), (16, 3)])
def test_crowded_groups_are_cut_again_without_loss(spark, length, max_group):
    chance = random.Random(length)
    rows = [
        (i, "".join(chance.choices("ab", k=chance.randint(0, 90)))) for i in range(150)
    ]
    rows += rows[:3]
    assert as_multiset(
        remove_repeated_bytes(make_documents_df(spark, rows), length, max_group)
    ) == as_multiset(brute_force_dedup(rows, length))


def test_no_documents(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_nothing_is_removed_unless_the_common_prefixes_say_so(spark, monkeypatch):
    def sharing_nothing(*collection):
        found = transform(*collection)
        return found._replace(prefixes=found.prefixes * 0)

    # Tasks receive it with the library's own functions.
    transform, sharing_nothing.__module__ = bwt.collection_transform, bwt.__name__
    monkeypatch.setattr(bwt, "collection_transform", sharing_nothing)
    rows = [
        (1, random_text(1, 200)),
        (2, random_text(1, 200)),
        (3, "x" + random_text(1, 100)),
        (4, "z" * 900),
    ]
    assert [
        row.n_removed
        for row in remove_repeated_bytes(make_documents_df(spark, rows)).collect()
    ] == [0] * 4
