"""Quality rules: how much of a text lies inside its own repeated lines and word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.arrays import (
    GOLDEN_RATIO_64,
    coverage_depth,
    mix64,
    count_occurrences,
    counts_to_offsets,
    find_previous_occurrences,
    segment_sums,
)
from roadflow.llm.documents import Columns, to_keyed_docs, pack_row
from roadflow.llm.texts import Spans, TextBatch, not_space, split_batches

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50

# The greatest share of a text's word characters that may lie in later copies of a line or of an
# n-gram, by n. The values are those of Rae et al., "Scaling Language Models" (2021), table A1.
MAX_LINE_COVERAGE = 0.20
MAX_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_REPEAT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


def _find_repeated_ngrams(
    words: Spans, hashes: np.ndarray, lengths: list[int]
) -> Iterator[tuple]:
    """For each length in ascending order: the first words of the n-grams that recur in their text, and their hashes.

    The hash of an n-gram rolls on from that of the one a word shorter. Only n-grams whose beginning
    recurs can recur themselves, so the longer lengths look at few positions.
    """
    starts = words.windows(_REPEAT_WINDOW)
    texts = words.texts[starts]
    limits = words.offsets[1:][texts]
    rolled = mix64(texts.astype(np.uint64))
    for length in range(1, lengths[-1] + 1):
        if length > _REPEAT_WINDOW:
            fits = starts + length <= limits
            starts = starts[fits]
            limits = limits[fits]
            rolled = rolled[fits]
        rolled = rolled * GOLDEN_RATIO_64 + hashes[starts + length - 1]
        if length in lengths:
            recurs = count_occurrences(rolled) > 1
            starts = starts[recurs]
            limits = limits[recurs]
            rolled = rolled[recurs]
            yield length, starts, rolled


def _compute_text_metrics(column: pa.Array, gram_lengths: list[int]) -> Columns:
    texts = TextBatch(column)
    words, lines = texts.words(), texts.lines()
    # Every code point has exactly one byte that is no continuation byte.
    chars_before = counts_to_offsets(
        not_space(texts.data) & (texts.data & 0xC0 != 0x80)
    )
    word_chars = chars_before[words.ends] - chars_before[words.starts]
    line_chars = chars_before[lines.ends] - chars_before[lines.starts]
    line_hashes = texts.hashes(lines.starts, lines.ends) + mix64(
        lines.texts.astype(np.uint64)
    )
    repeats_a_line = (find_previous_occurrences(line_hashes) >= 0) & (line_chars > 0)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    found = {
        "n_words": words.counts,
        "word_chars": np.diff(chars_before[texts.offsets]),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), texts.offsets)),
        "n_dup_lines": segment_sums(repeats_a_line, lines.offsets),
        "dup_line_chars": segment_sums(line_chars * repeats_a_line, lines.offsets),
    }

    hashes = texts.hashes(words.starts, words.ends)
    for length, starts, rolled in _find_repeated_ngrams(
        words, hashes, sorted({_REPEAT_WINDOW, *gram_lengths})
    ):
        if length == _REPEAT_WINDOW:
            found["n_repeat_words"] = segment_sums(
                coverage_depth(len(hashes), starts, starts + length) > 0, words.offsets
            )
        later = starts[find_previous_occurrences(rolled) >= 0]
        covered = coverage_depth(len(hashes), later, later + length) > 0
        found[f"dup_{length}gram_chars"] = segment_sums(
            word_chars * covered, words.offsets
        )
    return found


def _evaluate_rules(
    rows: DataFrame,
    carried: str,
    max_line_coverage: float,
    max_gram_coverage: dict[int, float],
) -> DataFrame:
    lengths = sorted(max_gram_coverage)
    if lengths and lengths[0] < _REPEAT_WINDOW:
        raise ValueError(f"n-grams must have at least {_REPEAT_WINDOW} words")
    limits = {"dup_line_chars": max_line_coverage} | {
        f"dup_{n}gram_chars": max_gram_coverage[n] for n in lengths
    }
    names = list(dict.fromkeys([*_COUNT_COLUMNS, *limits]))

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in names)}>")
    def measured(column: pa.Array) -> pa.Array:
        parts = [
            _compute_text_metrics(batch["data"], lengths)
            for batch in split_batches([pa.record_batch({"data": column})])
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate([part[name] for part in parts]) for name in names], names
        )

    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * n_words
    )
    kept = ~failed
    for name, limit in limits.items():
        kept &= F.col(name) <= limit * F.col("word_chars")

    # As a nondeterministic function it is evaluated once, and not again inside a filter on its result.
    counts = rows.select(carried, measured.asNondeterministic()("data").alias("counts"))
    return counts.select(carried, "counts.*").withColumns(
        {"base_failed": failed, "kept": kept}
    )


def evaluate_repetition(
    docs: DataFrame,
    max_line_coverage: float = MAX_LINE_COVERAGE,
    max_gram_coverage: dict[int, float] = MAX_NGRAM_COVERAGE,
) -> DataFrame:
    """Measure the repetition within each whole text, and say whether to keep it. Nothing is shuffled.

    Words are separated by ASCII white space, and case matters. Beside ``doc_id`` the result has:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``SYMBOLS``);
    - ``n_dup_lines``: lines with a word that equal an earlier line, and ``dup_line_chars``, their word characters;
    - ``n_repeat_words``: words in three-word windows that occur twice or more, the first time included;
    - ``dup_<n>gram_chars``: word characters in n-grams that occurred earlier, for each n (3 or more) with a limit;
    - ``base_failed``: the text has under ``MIN_WORDS`` words, or over half of them are repeat words;
    - ``kept``: it did not fail, and no coverage is above its limit.

    A null or empty text has zero counts and fails. Every row is judged alone, so repeated rows and null
    ids need no rule, and no rows give no rows. A text of any length is measured whole, and needs about thirty times
    its size in memory.
    """
    return _evaluate_rules(
        to_keyed_docs(docs), "doc_id", max_line_coverage, max_gram_coverage
    )


def drop_repetitive(
    docs: DataFrame,
    max_line_coverage: float = MAX_LINE_COVERAGE,
    max_gram_coverage: dict[int, float] = MAX_NGRAM_COVERAGE,
) -> DataFrame:
    """The rows that ``judge_repetition`` keeps, with all their columns."""
    judged = _evaluate_rules(
        to_keyed_docs(docs, pack_row()), "row", max_line_coverage, max_gram_coverage
    )
    return judged.filter("kept").select("row.*")
