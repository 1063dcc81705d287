"""Exact percentiles, without collecting or sorting all of a group's values in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.joins import join_on_key


def histogram(df: DataFrame, group_keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value's occurrences per group as ``seen``. Output size scales with cardinality, not row count."""
    return df.groupBy(*group_keys, value_col).agg(F.count("*").alias("seen"))


def percentiles_from_histogram(
    counts: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Compute each group's ``readings`` count and ``p<percent>`` percentiles from a ``histogram``.

    Uses the nearest-rank method: a percentile is the smallest observed value with at least that share
    of the group at or below it. Counts per integer bin locate it first, so only the values in that
    bin are sorted. ``group_keys`` may be a subset of the histogram's keys.
    """

    def reaches_rank(count: Column, percent: int) -> Column:
        return count * 100 >= F.col("readings") * percent

    binned = counts.withColumn("bin", F.floor(value_col))
    group_window = Window.partitionBy(*group_keys)
    bin_counts = (
        binned.groupBy(*group_keys, "bin")
        .agg(F.sum("seen").alias("in_bin"))
        .withColumn("readings", F.sum("in_bin").over(group_window))
        .withColumn(
            "below", F.sum("in_bin").over(group_window.orderBy("bin")) - F.col("in_bin")
        )
    )
    below = F.col("below")
    cumulative = F.col("below") + F.col("in_bin")
    has_percentile = F.array_contains(
        F.array(
            *[~reaches_rank(below, p) & reaches_rank(cumulative, p) for p in percents]
        ),
        True,
    )
    at_or_below = below + F.sum("seen").over(
        Window.partitionBy(*group_keys, "bin").orderBy(value_col)
    )
    return (
        join_on_key(binned, bin_counts.filter(has_percentile), [*group_keys, "bin"])
        .withColumn("at_or_below", at_or_below)
        .groupBy(*group_keys, "readings")
        .agg(
            *[
                F.min(
                    F.when(reaches_rank(F.col("at_or_below"), p), F.col(value_col))
                ).alias(f"p{p}")
                for p in percents
            ]
        )
    )
