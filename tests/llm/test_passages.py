import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadflow.llm.passages import (
    compact_windows,
    remove_duplicate_passages,
    deduplicate_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents_df,
    random_text,
    words,
)


@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(1, 8))
def test_each_subsequence_of_at_least_width_maps_to_one_window_with_same_minimum(
    values, width
):
    windows = list(
        zip(
            *compact_windows(
                np.array(values), np.array([0]), np.array([len(values)]), width
            )
        )
    )
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            min_indices = [
                min_idx
                for left, min_idx, right in windows
                if left <= start <= min_idx < end <= right
            ]
            assert [values[min_idx] for min_idx in min_indices] == [
                min(values[start:end])
            ]


def run_passage_dedup(spark, rows, partitions=3):
    return {
        row.doc_id: row
        for row in deduplicate_passages(
            make_documents_df(spark, rows, partitions)
        ).collect()
    }


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    passage = words(0, 300)
    edited = [f"edit{i}" if i % 60 == 30 else word for i, word in enumerate(passage)]
    inserted = [*passage[:150], "extra", *passage[150:]]
    rewritten = [f"edit{i}" if i % 12 == 6 else word for i, word in enumerate(passage)]
    variants = {
        1: passage,
        2: passage,
        3: edited,
        4: inserted,
        5: passage[7:57],
        6: passage[7:56],
        7: rewritten,
    }
    variants[8] = [word.replace("k", "K") + "\n" for word in passage[:-1]] + passage[
        -1:
    ]
    rows = [
        (i, " ".join([random_text(i, 80), *variant, random_text(-i - 100, 30)]))
        for i, variant in variants.items()
    ]
    result = run_passage_dedup(spark, rows)
    for doc_id, text in rows:
        deduped_text = f"{random_text(doc_id, 80)}  {random_text(-doc_id - 100, 30)}"
        assert result[doc_id].text == (
            text if doc_id in (1, 6, 7) else deduped_text
        ), doc_id
        assert result[doc_id].n_removed == len(text.encode()) - len(
            result[doc_id].text.encode()
        )
        assert result[doc_id].source_ids[:1] == ([] if doc_id in (1, 6, 7) else [1])
        assert all(source < doc_id for source in result[doc_id].source_ids)


def test_deduplicates_frequent_and_long_passages(spark):
    rows = [
        (i, f"{random_text(i, i % 70)} before{i} {random_text(-1000, 51)} after{i}")
        for i in range(1, 300)
    ]
    long_text = random_text(7000, 100_000)
    rows += [
        (400, long_text),
        (401, f"first words {long_text}"),
        (402, f"{random_text(7001, 60)} pause {random_text(7001, 60)}"),
    ]
    result = run_passage_dedup(spark, rows, 7)
    assert [i for i in range(1, 300) if random_text(-1000, 51) in result[i].text] == [1]
    assert all(
        result[i].text == f"{random_text(i, i % 70)} before{i}  after{i}"
        for i in range(2, 300)
    )
    assert (result[400].text, result[401].text, result[402].text) == (
        long_text,
        "first words ",
        f"{random_text(7001, 60)} pause ",
    )


def test_edge_case_rows_are_unchanged(spark):
    assert as_multiset(
        deduplicate_passages(make_documents_df(spark, EDGE_CASE_ROWS)).select(
            "doc_id", "text"
        )
    ) == as_multiset(EDGE_CASE_ROWS)


def test_consecutive_repeats_are_kept_up_to_one_passage_length(spark):
    line = random_text(1, 20) + "\n"
    result = run_passage_dedup(
        spark, [(1, "again " * 5000), (2, line * 100), (3, "once " * 99)]
    )
    assert [result[i].text for i in (1, 2, 3)] == [
        "again " * 50 + " ",
        line * 3 + "\n",
        "once " * 99,
    ]


def test_stage_preserves_columns_and_drops_emptied_rows(spark):
    docs = make_documents_df(
        spark,
        [
            (1, random_text(1, 60)),
            (2, random_text(1, 60)),
            (None, random_text(1, 60) + " own"),
            (4, None),
            (5, ""),
        ],
    )
    expected = make_documents_df(
        spark, [(1, random_text(1, 60)), (None, " own"), (4, None), (5, "")]
    )
    assert as_multiset(remove_duplicate_passages(docs)) == as_multiset(expected)


def test_empty_input(spark):
    assert deduplicate_passages(make_documents_df(spark, [])).collect() == []


def make_passage_with_collisions(seed):
    """Return a passage and two texts that each contain 40 of its words.

    The overlap is enough to cause MinHash collisions but stays below the similarity threshold.
    """
    passage = words(seed, 51)
    colliding_texts = [
        " ".join(
            [
                random_text(seed + 1 + offset, 60),
                *passage[offset : offset + 40],
                random_text(seed + 20 + offset, 60),
            ]
        )
        for offset in (0, 11)
    ]
    return " ".join(passage), colliding_texts


def test_removes_exact_duplicate_despite_signature_collisions(spark):
    rows, expected = [], {}
    for seed in range(100, 6100, 100):
        passage, colliding_texts = make_passage_with_collisions(seed)
        rows += [
            (seed, colliding_texts[0]),
            (seed + 1, colliding_texts[1]),
            (seed + 2, f"one {passage} end"),
            (seed + 3, f"two {passage}"),
        ]
        expected |= dict(rows[-4:-1]) | {seed + 3: "two "}
    assert {
        doc_id: row.text for doc_id, row in run_passage_dedup(spark, rows).items()
    } == expected


def test_removes_entire_repeated_word_run_from_later_documents(spark):
    lengths = {1: 55, 2: 900, 3: 300}
    rows = [
        (i, f"{random_text(i, 20)} {'again ' * length}{random_text(-i - 9, 20)}")
        for i, length in lengths.items()
    ]
    result = run_passage_dedup(spark, rows)
    assert [result[i].text.count("again") for i in (1, 2, 3)] == [55, 0, 0]


def test_no_cross_document_duplicates_remain_in_repetitive_corpus(spark):
    rng = random.Random(0)
    phrases = [random_text(seed, rng.randint(8, 30)) for seed in range(6)]
    rows = [(i, " ".join(rng.choices(phrases, k=7))) for i in range(150)]
    result = run_passage_dedup(spark, rows)
    doc_id_by_passage = {}
    for doc_id, text in rows:
        data = text.encode()
        bounds = [
            0,
            *(bound for span in result[doc_id].spans for bound in span),
            len(data),
        ]
        for retained_words in (
            data[start:end].split() for start, end in zip(bounds[::2], bounds[1::2])
        ):
            for offset in range(len(retained_words) - 49):
                assert (
                    doc_id_by_passage.setdefault(
                        tuple(retained_words[offset : offset + 50]), doc_id
                    )
                    == doc_id
                )
    assert doc_id_by_passage


def test_removes_long_near_duplicate_when_no_min_length_window_is_similar(spark):
    rows, expected = [], {}
    for seed, (length, n_dropped) in enumerate(
        [(60, 2), (76, 2), (90, 2), (90, 0), (90, 3)], 1
    ):
        passage = words(seed, length)
        midpoint = length // 2 - 1
        edited = [
            *passage[:midpoint],
            "first",
            "second",
            *passage[midpoint + n_dropped :],
        ]
        prefix = random_text(seed + 100, 470)
        suffix = random_text(seed + 200, 30)
        rows += [
            (seed, " ".join(passage)),
            (seed + 10, " ".join([prefix, *edited, suffix])),
        ]
        expected |= {seed: " ".join(passage), seed + 10: f"{prefix}  {suffix}"}
    # Changing eight words lowers the similarity to 74 / 98, so the copy is retained.
    passage = words(20, 90)
    rows += [
        (20, " ".join(passage)),
        (21, " ".join([*passage[:41], *words(21, 8), *passage[49:]])),
    ]
    assert {
        doc_id: row.text for doc_id, row in run_passage_dedup(spark, rows).items()
    } == expected | dict(rows[-2:])


def test_removes_long_near_duplicate_within_same_document(spark):
    passage = words(3, 90)
    retained_text = " ".join([random_text(1, 30), *passage, "pause"])
    text = " ".join(
        [retained_text, *passage[:44], "first", "second", *passage[46:], "end"]
    )
    assert run_passage_dedup(spark, [(1, text)])[1].text == f"{retained_text}  end"


def test_removes_near_duplicate_despite_signature_and_shingle_collisions(spark):
    rows, expected = [], {}
    for seed in range(100, 4100, 100):
        passage = words(seed, 56)
        # Each earlier document is below the similarity threshold, but together they contain every shingle.
        for offset in range(0, 13, 2):
            parts = [
                random_text(seed + 1 + offset, 60),
                *passage[offset : offset + 44],
                random_text(seed + 20 + offset, 60),
            ]
            rows.append((seed + offset, " ".join(parts)))
        rows.append((seed + 20, " ".join(["one", *passage, "end"])))
        rows.append(
            (seed + 21, " ".join(["two", *passage[:28], "edit", *passage[29:]]))
        )
        expected |= dict(rows[-9:-1]) | {seed + 21: "two "}
    assert {
        doc_id: row.text for doc_id, row in run_passage_dedup(spark, rows).items()
    } == expected


def test_removes_near_duplicate_just_above_min_length_with_edit_near_boundary(spark):
    rows = []
    for seed in range(1, 101):
        passage = words(seed, 52)
        edit_idx = (3, 48, 1, 50)[seed % 4]
        rows += [
            (seed, " ".join(passage)),
            (
                seed + 1000,
                " ".join(
                    ["own", *passage[:edit_idx], "edit", *passage[edit_idx + 1 :]]
                ),
            ),
        ]
    result = run_passage_dedup(spark, rows)
    assert all(result[seed].n_removed == 0 for seed in range(1, 101))
    assert (
        sum(len(result[seed + 1000].text.split()) <= 3 for seed in range(1, 101)) >= 98
    )
