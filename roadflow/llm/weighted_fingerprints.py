"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only Spark SQL functions.

For each sample and term, ``r`` and ``c`` are drawn from Gamma(2, 1) and ``beta`` from Uniform(0, 1), seeded by the term
and sample index. The term's weight is quantized to ``t = floor(ln(weight) / r + beta)``, and its hash value is ``ln(c)
- r * (t - beta + 1)``. The sample is the (term, ``t``) pair with the minimum hash value. Two weighted sets produce the
same sample with probability equal to their generalized Jaccard similarity: the sum of the element-wise minimum weights
divided by the sum of the maximum weights.

Term counts are computed within each row and the minima are aggregated map-side, so only the minima are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cache
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import configure

NUM_SAMPLES = 64

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
# Each sample is encoded as this many hex digits of its hash, giving a collision probability of 1 in 65,536.
_DIGITS = 4
_NUM_QUANTILES = 1 << 12
# Number of samples computed per row, limited to keep the generated code small enough to compile.
_LANES = 8


def gamma_quantile(tail_prob: float) -> float:
    """Return the value that Gamma(2, 1) exceeds with probability ``tail_prob``, by Newton's method from the mode."""
    value, step = 1.0, 1.0
    while abs(step) > 1e-10:
        value += (step := (1 + value - tail_prob * exp(value)) / value)
    return value


@cache
def _quantile_tables() -> dict[str, str]:
    """Build JSON lookup tables that map uniform draws to ``ln(c)`` and ``r`` faster than computing logarithms.

    The upper tail of ``r`` determines the samples for long texts, so its table is indexed by the fourth root of the
    tail probability.
    """
    midpoints = [(bucket + 0.5) / _NUM_QUANTILES for bucket in range(_NUM_QUANTILES)]
    return {
        "log_c": json.dumps(
            [round(log(gamma_quantile(midpoint)), 6) for midpoint in midpoints]
        ),
        "r": json.dumps(
            [round(gamma_quantile(midpoint**4), 6) for midpoint in midpoints]
        ),
    }


def _encode_term_hash(lane: int) -> Column:
    """Encode a term's weighted hash value in fixed point, with a hash of the (term, ``t``) pair in the low digits.

    One 64-bit hash supplies all three random draws: 40 bits for ``r``, and 12 each for ``c`` and ``beta``.
    """
    bits = f"xxhash64(term ^ (first_sample | {lane}L))"
    r = f"get(r, int(sqrt(sqrt(shiftrightunsigned({bits}, 24) * {_NUM_QUANTILES**4 / 2**40}D))))"
    log_c = f"get(log_c, int({bits} & {_NUM_QUANTILES - 1}L))"
    beta = f"(((shiftright({bits}, 12) & {2**12 - 1}L) + 0.5D) * {2.0**-12}D)"
    t = f"rint(log_weight / {r} + {beta} - 0.5D)"
    hash_value = f"rint(({log_c} - {r} * ({t} - {beta} + 1D)) * {2.0**26}D)"
    return F.expr(
        f"{hash_value} * {16**_DIGITS}D + (xxhash64({bits} ^ floor({t})) & {16**_DIGITS - 1}L)"
    )


def _compute_fingerprints(
    terms: DataFrame, keys: Sequence[str], samples: int
) -> DataFrame:
    """Compute the ``fingerprint`` and total ``copies`` per key from rows of a 64-bit ``term`` and its ``log_weight``."""
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    lane_cols = [f"lane_{lane}" for lane in range(min(samples, _LANES))]
    # Wrap each lookup table in explode() so it appears in the query plan once instead of being inlined at every use.
    for name, table in _quantile_tables().items():
        terms = terms.withColumn(
            name, F.explode(F.array(F.from_json(F.lit(table), "array<double>")))
        )
    exploded_terms = terms.withColumn(
        "first_sample", F.explode(F.expr(f"sequence(0L, {samples - 1}L, {_LANES}L)"))
    )
    min_hash_aggs = (
        F.min(_encode_term_hash(lane)).alias(name)
        for lane, name in enumerate(lane_cols)
    )
    min_hashes = exploded_terms.groupBy(*keys, "first_sample").agg(
        F.sum("copies").alias("copies"), *min_hash_aggs
    )
    hex_exprs = (
        f"lpad(hex(coalesce(floor({name}), 0L) & {16**_DIGITS - 1}L), {_DIGITS}, '0')"
        for name in lane_cols
    )
    parts = F.sort_array(
        F.collect_list(
            F.struct("first_sample", F.concat(*map(F.expr, hex_exprs)).alias("digits"))
        )
    )
    fingerprint = F.lower(
        F.left(F.array_join(parts["digits"], ""), F.lit(samples * _DIGITS))
    )
    return min_hashes.groupBy(*keys).agg(
        fingerprint.alias("fingerprint"), F.max("copies").cast("int").alias("copies")
    )


def fingerprint_weights(
    weights: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute one ``fingerprint`` per key from rows of a ``term`` and its ``weight``, such as TF-IDF.

    Duplicate terms use their maximum weight. Null terms and weights that are not positive and finite are ignored,
    and a key with no valid terms gets an all-zero fingerprint. Null keys are kept. Empty input produces empty output.
    """
    weight = F.col("weight").cast("double")
    is_valid = F.col("term").isNotNull() & (weight < float("inf"))
    terms = weights.select(
        F.struct(*keys).alias("key"),
        F.xxhash64("term").alias("term"),
        F.when(is_valid, F.ln(weight)).alias("log_weight"),
    )
    return _compute_fingerprints(
        terms.withColumn("copies", F.lit(0)), ["key"], samples
    ).select("key.*", "fingerprint")


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its lowercased words, weighted by term frequency.

    Identical texts have identical fingerprints across tables. Texts that are null, empty or contain no words get an
    all-zero fingerprint. Duplicate rows and null keys are kept, other columns are ignored, and empty input produces
    empty output. Ties between weighted hash values are broken by the smaller (term, ``t``) hash. Texts are never
    truncated and need about 20 times their size in memory.
    """
    configure(docs.sparkSession)
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashes = F.transform(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    key_cols = [F.col(name).alias(alias) for name, alias in zip(keys, key_aliases)]
    # Wrap each array in explode() so the optimizer cannot inline and recompute it at every reference.
    hashed_words = docs.select(
        *key_cols,
        F.xxhash64(text).alias("text_key"),
        F.explode(F.array(hashes)).alias("words"),
    )
    sorted_words = hashed_words.withColumn(
        "words", F.explode(F.array(F.sort_array("words")))
    )

    # Identical words are adjacent after sorting, so each count is the difference between consecutive run ends.
    run_ends = F.expr(
        "array_remove(transform(words, (word, at) -> if(word <=> get(words, at + 1), 0, at + 1)), 0)"
    )
    runs = sorted_words.withColumn("ends", F.explode(F.array(run_ends))).select(
        "*", F.posexplode_outer("ends")
    )
    terms = runs.selectExpr(
        *key_aliases,
        "text_key",
        "int(coalesce(pos, 0) = 0) AS copies",
        "coalesce(get(words, col - 1), 0L) AS term",
        "ln(col - coalesce(get(ends, pos - 1), 0)) AS log_weight",
    )
    fingerprints = _compute_fingerprints(terms, [*key_aliases, "text_key"], samples)
    return fingerprints.select(
        *key_aliases, F.explode(F.array_repeat("fingerprint", "copies"))
    ).toDF(*keys, "fingerprint")


def estimate_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching samples in two fingerprint columns, or null if either is null.

    This estimates their generalized Jaccard similarity ``s``, with a variance of ``s * (1 - s) / samples``.
    """
    starts = F.sequence(F.lit(1), F.length(left_col), F.lit(_DIGITS))
    left, right = (F.col(name).cast("binary") for name in (left_col, right_col))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _DIGITS) == F.substring(right, pos, _DIGITS),
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.size(matches) / F.size(starts)
    )
