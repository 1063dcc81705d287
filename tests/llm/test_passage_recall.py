"""Word-level recall of near-duplicate passage removal, measured against an all-pairs search."""

import random
import re
from collections import defaultdict
from itertools import chain

import pytest

from roadflow.llm.passages import deduplicate_passages
from tests.llm.corpus import make_documents_df, words


def replace_words(passage, positions):
    return [
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(passage)
    ]


def edits_near_the_ends(chance, fresh):
    for _ in range(120):
        passage = fresh(chance.randint(50, 60))
        positions = {
            chance.choice([chance.randint(1, 6), len(passage) - chance.randint(2, 7)])
        }
        yield from (
            fresh(20) + middle + fresh(20)
            for middle in (passage, replace_words(passage, positions))
        )


def remainders_beside_cuts(chance, fresh):
    common_prefix = fresh(70)
    for _ in range(100):
        passage = common_prefix + fresh(chance.randint(5, 45))
        yield from (
            fresh(10) + middle + fresh(10)
            for middle in (passage, replace_words(passage, {chance.randint(60, 80)}))
        )


def long_matches(chance, fresh):
    for _ in range(25):
        passage = fresh(400)
        yield from (
            passage,
            fresh(30)
            + replace_words(
                passage, set(chance.sample(range(400), chance.randint(4, 14)))
            ),
        )


def template_text(chance, fresh):
    lines = [fresh(chance.randint(9, 16)) for _ in range(14)]
    texts = [list(chain(*chance.sample(lines, 8))) for _ in range(250)]
    yield from texts
    for text in chance.sample(texts, 80):
        yield fresh(10) + replace_words(text[10:75], {chance.randint(20, 45)}) + fresh(
            10
        )


def a_frequent_line_in_rare_surroundings(chance, fresh):
    line = fresh(36)
    texts = [fresh(30) + line + fresh(30) for _ in range(300)]
    yield from texts
    for text in chance.sample(texts, 100):
        yield fresh(10) + replace_words(text[18:78], {chance.randint(15, 45)}) + fresh(
            10
        )


SCENARIOS = [
    edits_near_the_ends,
    remainders_beside_cuts,
    long_matches,
    template_text,
    a_frequent_line_in_rare_surroundings,
]


def repeated_words(texts):
    """Yield, for each text, the positions of the words in near-duplicate passages.

    Such a passage has at least 50 words and matches one in an earlier text: the first and last
    words are the same, and the Jaccard similarity of their shingles is at least 0.8.
    """
    shingles = [
        [tuple(text[pos : pos + 5]) for pos in range(len(text) - 4)] for text in texts
    ]
    inverted_index = defaultdict(list)
    for doc_id, (text, doc_shingles) in enumerate(zip(texts, shingles)):
        matches, covered = defaultdict(list), set()
        for pos, shingle in enumerate(doc_shingles):
            for source_id, source_pos in inverted_index[shingle]:
                matches[source_id, source_pos - pos].append(pos)
        for source_id, offset in (
            alignment for alignment, positions in matches.items() if len(positions) > 34
        ):
            source, source_shingles = texts[source_id], shingles[source_id]
            for start in (
                pos
                for pos in range(max(-offset, 0), len(doc_shingles))
                if [text[pos]] == source[pos + offset :][:1]
            ):
                doc_set = set()
                source_set = set()
                union = set()
                match_end = start
                for end, (doc_shingle, source_shingle) in enumerate(
                    zip(doc_shingles[start:], source_shingles[start + offset :]),
                    start + 5,
                ):
                    doc_set.add(doc_shingle), source_set.add(
                        source_shingle
                    ), union.update((doc_shingle, source_shingle))
                    intersection_size = len(doc_set) + len(source_set) - len(union)
                    if (
                        end - start >= 50
                        and doc_shingle[-1] == source_shingle[-1]
                        and intersection_size >= 0.8 * len(union)
                    ):
                        match_end = end
                covered.update(range(start, match_end))
                if match_end >= matches[source_id, offset][-1] + 5:
                    break
        for pos, shingle in enumerate(doc_shingles):
            inverted_index[shingle].append((doc_id, pos))
        yield covered


@pytest.fixture(scope="module")
def corpora(spark):
    """Map each scenario to its texts and the positions of the words removed from each text."""
    rng = random.Random(0)
    scenario_texts = [
        list(scenario(rng, lambda count: words(rng.getrandbits(40), count)))
        for scenario in SCENARIOS
    ]
    text_by_id = {
        1000 * n + i: " ".join(text)
        for n, texts in enumerate(scenario_texts)
        for i, text in enumerate(texts)
    }
    spans = dict(
        deduplicate_passages(make_documents_df(spark, list(text_by_id.items())))
        .select("doc_id", "spans")
        .collect()
    )

    def get_removed_positions(doc_id):
        word_offsets = [
            word.start() for word in re.finditer(rb"\S+", text_by_id[doc_id].encode())
        ]
        return {
            pos
            for pos, offset in enumerate(word_offsets)
            for span in spans[doc_id]
            if span.start <= offset < span.end
        }

    return {
        SCENARIOS[n]: (
            texts,
            [get_removed_positions(1000 * n + i) for i in range(len(texts))],
        )
        for n, texts in enumerate(scenario_texts)
    }


@pytest.mark.parametrize("kind", SCENARIOS)
def test_duplicate_word_recall_is_at_least_90_percent(corpora, kind):
    texts, removed_positions = corpora[kind]
    expected_positions = list(repeated_words(texts))
    if kind is remainders_beside_cuts:
        expected_positions = [
            {pos for pos in expected if pos >= 80} for expected in expected_positions
        ]
    true_positives = sum(
        len(expected & removed)
        for expected, removed in zip(expected_positions, removed_positions)
    )
    total = sum(map(len, expected_positions))
    assert total > 1000 and true_positives >= 0.9 * total
