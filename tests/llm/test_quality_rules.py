import random
from collections import Counter

from roadflow.llm.quality_rules import (
    MAX_NGRAM_COVERAGE,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    make_documents_df,
    random_text,
    words,
)

COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
]
COLUMNS += [f"dup_{n}gram_chars" for n in MAX_NGRAM_COVERAGE]


def split(text):
    return [word.decode() for word in text.encode().split()]


def expected_metrics(text):
    tokens, lines = split(text), text.split("\n")
    duplicate_lines = [
        line for i, line in enumerate(lines) if split(line) and line in lines[:i]
    ]
    trigram_counts = Counter(zip(tokens, tokens[1:], tokens[2:]))
    repeated_indices = {
        i + j
        for i in range(len(tokens) - 2)
        if trigram_counts[tuple(tokens[i : i + 3])] > 1
        for j in range(3)
    }
    coverage = []
    for n in MAX_NGRAM_COVERAGE:
        seen, covered = set(), set()
        for i in range(len(tokens) - n + 1):
            if tuple(tokens[i : i + n]) in seen:
                covered.update(range(i, i + n))
            seen.add(tuple(tokens[i : i + n]))
        coverage.append(sum(len(tokens[i]) for i in covered))
    dup_line_chars = sum(len(word) for line in duplicate_lines for word in split(line))
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(duplicate_lines),
        len(repeated_indices),
        dup_line_chars,
        *coverage,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "b ",
        "A ",
        "é#",
        "\n",
        "\n",
        "\r\n",
        "averyveryverylongword ",
        "averyveryverylongworD ",
        "<|>\t",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 300)))) for i in range(60)]
    rows += [
        *EDGE_CASE_ROWS,
        (100, random_text(1, 60_000) + " " + random_text(1, 30_000)),
    ]
    metrics_df = evaluate_repetition(make_documents_df(spark, rows)).select(
        "doc_id", *COLUMNS
    )
    assert as_multiset(metrics_df) == as_multiset(
        (doc_id, *expected_metrics(text or "")) for doc_id, text in rows
    )


def test_quality_flags_at_threshold_boundaries(spark):
    line = random_text(3, 4)
    rows = [
        (1, random_text(1, 49)),
        (2, random_text(1, 50)),
        (3, " ".join([*words(1, 25), *words(2, 50), *words(1, 25)])),
        (4, " ".join([*words(1, 26), *words(2, 50), *words(1, 26)])),
        (5, "\n".join(f"{random_text(i, 6)}\n{line}" for i in range(10, 22))),
        (6, " ".join([*words(1, 12), *words(2, 400), *words(1, 12)])),
        (7, None),
    ]
    flags = {
        row.doc_id: (row.base_failed, row.kept)
        for row in evaluate_repetition(make_documents_df(spark, rows)).collect()
    }
    base_failed = (True, False)
    rejected = (False, False)
    accepted = (False, True)
    assert flags == {
        1: base_failed,
        2: accepted,
        3: rejected,
        4: base_failed,
        5: rejected,
        6: accepted,
        7: base_failed,
    }


def test_filter_leaves_retained_rows_unchanged(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert as_multiset(drop_repetitive(docs)) == as_multiset(
        docs.filter("length(text) > 100")
    )


def test_empty_input(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []
