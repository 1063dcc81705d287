"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi nu re so ti va ze bo da fu gé hö ja".split()

# Column names that the operators use internally, added to their input to test for name collisions.
CONFLICTING_COLUMNS = (
    "data",
    "row",
    "doc_no",
    "text_key",
    "spans",
    "found",
    "score",
    "start",
    "fingerprint",
    "copies",
)


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to form repeated phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "ÉCOLE école x \x00 \U0001f600 a\x1cb"),
    (9006, random_text(9006, 70)),
    (9006, random_text(9006, 70)),
    (9007, random_text(9007, 70)),
    (9007, random_text(9008, 70)),
    (None, random_text(9009, 70)),
    (None, None),
    (-5, random_text(9010, 70)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns that collide with internal names."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def as_multiset(rows) -> Counter:
    """Return the rows as a multiset of tuples, converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` span of each maximal run of true flags."""
    edges = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return list(zip(edges[::2], edges[1::2]))
