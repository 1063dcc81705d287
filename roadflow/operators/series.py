"""Skew-tolerant helpers for ordered operations on time series.

A window partitioned only by camera or zone sends all rows of a hot key to one task. These helpers
partition by key and time block, split skewed blocks into parts, and then merge results across the boundaries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadflow.functions.columns import ColumnOrName, is_true
from roadflow.functions.times import floor_micros, to_micros, micros_between
from roadflow.operators.joins import join_on_key
from roadflow.session import materialize, shuffle_partitions

Totals = Mapping[str, Callable[[str], Column]]

_NO_MARGIN = timedelta(0)

# A block with more rows than this is skewed, and is split into parts of about this size.
PART_ROWS = 250_000
# Sentinel for the maximum block size when it is only known that no block is skewed.
NO_SKEW = 0
# A row with more copies than this is treated as hot.
HOT_ROW_COPIES = 1_000
# Unskewed blocks overflow these hash buckets only once a shuffle partition has this many times PART_ROWS rows.
_COUNTERS_PER_PARTITION = 128
# Number of blocks that may be scanned for runs as one part, provided they are not skewed when combined.
_BLOCKS_PER_PART = 4

UNTIL, BEFORE, AFTER = "until", "before", "after"


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a column over the rows ``UNTIL``, ``BEFORE`` or ``AFTER`` the current one.

    Rows with an equal position are included only by ``UNTIL``.
    """

    aggregate: Callable[[ColumnOrName], Column]
    column: str
    side: str

    def over(
        self, column: str, keys: Sequence[str], position: str, side: str
    ) -> Column:
        """Aggregate ``column`` over the given ``side``. Window frames only expand, so each row is added once."""
        window = Window.partitionBy(*keys).orderBy(
            F.desc(position) if side == AFTER else F.asc(position)
        )
        return self.aggregate(column).over(
            window.rangeBetween(Window.unboundedPreceding, 0 if side == UNTIL else -1)
        )

    def combine(self, partial: str, other: str) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return F.coalesce(F.col(partial) + F.col(other), partial, other)
        return (F.least if self.aggregate is F.min else F.greatest)(partial, other)


def split_skewed_blocks(
    rows: DataFrame,
    block: Sequence[ColumnOrName],
    aggregates: Totals,
    threshold_ratio: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``block`` is small enough to sort in one task and those in skewed blocks.

    Only skewed blocks can hold too many duplicates for one task, so only they are pre-aggregated: rows that differ only
    in the ``aggregates`` columns are merged and checkpointed. A block is skewed above ``threshold_ratio * PART_ROWS``.

    Counting per block would shuffle nearly as many rows as the input has. Blocks are instead counted by hash bucket,
    and the oversized bucket ids are collected. A hash collision may thus classify an entire unskewed block as skewed.
    """
    num_buckets = math.ceil(
        _COUNTERS_PER_PARTITION / threshold_ratio
    ) * shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*block), F.lit(num_buckets))
    counts = rows.groupBy(bucket).count()
    hot_buckets = [
        bucket_id
        for bucket_id, _ in counts.filter(
            F.col("count") > threshold_ratio * PART_ROWS
        ).collect()
    ]
    skewed = rows.filter(bucket.isin(hot_buckets))
    aggregated = skewed.groupBy(*rows.drop(*aggregates).columns).agg(
        *[agg(n).alias(n) for n, agg in aggregates.items()]
    )
    # With no hot buckets the filter is always false, and Spark prunes the aggregation from the plan.
    return rows.filter(~bucket.isin(hot_buckets)), (
        materialize(aggregated) if hot_buckets else aggregated
    )


def first_per_position(rows: DataFrame, position: str, window: WindowSpec) -> DataFrame:
    """Deduplicate by ``position``, keeping the first row in ``window``, whose ordering must start with that column.

    Unlike an aggregate, this shares its shuffle and sort with subsequent windows that use the same ordering.
    """
    is_duplicate = (F.row_number().over(window) > 1) & F.lag(position).over(
        window
    ).eqNullSafe(F.col(position))
    return (
        rows.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def with_skew_splits(rows: DataFrame, block: Sequence[str], position: str) -> DataFrame:
    """Add ``part``: the start of the row's ``position`` range in a skewed ``block``, or null in an unskewed one.

    A skewed block is split into equal-width ranges from its first row to its last; larger blocks get more ranges.
    """
    block_stats = (
        F.count("*").alias("part_count"),
        F.min(position).alias("part_from"),
        F.max(position).alias("part_to"),
    )
    skewed = (
        rows.groupBy(*block).agg(*block_stats).filter(F.col("part_count") > PART_ROWS)
    )
    length = F.ceil(
        (F.col("part_to") - F.col("part_from") + 1)
        / F.ceil(F.col("part_count") / PART_ROWS)
    )
    splits = skewed.select(*block, "part_from", length.alias("part_length"))
    part = F.col(position) - (F.col(position) - F.col("part_from")) % F.col(
        "part_length"
    )
    return (
        join_on_key(rows, splits, block, "left")
        .withColumn("part", part)
        .drop("part_from", "part_length")
    )


def with_running(
    rows: DataFrame,
    block: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    max_block_rows: float = math.inf,
) -> DataFrame:
    """Add running ``aggregates`` within each ``block``, ordered by the integer column ``position``.

    Each part of a skewed block runs in its own task, seeded with the aggregate of the preceding or following parts.
    If no block is skewed, adaptive execution eliminates both joins. A caller that knows an upper bound on the block
    size can pass ``max_block_rows`` to skip skew detection.
    """
    if max_block_rows <= PART_ROWS:
        return rows.withColumns(
            {
                name: agg.over(agg.column, block, position, agg.side)
                for name, agg in aggregates.items()
            }
        )
    parts = with_skew_splits(rows, block, position)
    part_key = [*block, "part"]
    part_aggs = [
        agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items()
    ]
    carry_aggs = [
        agg.over(name, block, "part", AFTER if agg.side == AFTER else BEFORE).alias(
            f"{name}_carried"
        )
        for name, agg in aggregates.items()
    ]
    carry_over = (
        parts.filter(F.col("part").isNotNull())
        .groupBy(*part_key)
        .agg(*part_aggs)
        .select(*part_key, *carry_aggs)
    )
    partials = parts.withColumns(
        {
            name: agg.over(agg.column, part_key, position, agg.side)
            for name, agg in aggregates.items()
        }
    )
    joined = join_on_key(partials, carry_over, part_key, "left")
    return joined.select(
        *rows.columns,
        *[
            agg.combine(name, f"{name}_carried").alias(name)
            for name, agg in aggregates.items()
        ],
    )


def assign_time_blocks(
    rows: DataFrame,
    time: str,
    length: timedelta,
    before: timedelta = _NO_MARGIN,
    after: timedelta = _NO_MARGIN,
) -> DataFrame:
    """Assign rows to time blocks that overlap by the given margins.

    Adds ``block``, the block's start in epoch microseconds, and ``own``, which is false for rows
    replicated into a margin. A window partitioned by ``block`` gives every ``own`` row a lookback of
    ``before`` and a lookahead of ``after``; filter on ``own`` afterwards.
    """
    micros = F.unix_micros(time)
    first = floor_micros(micros - to_micros(after), length)
    last = floor_micros(micros + to_micros(before), length)
    blocks = rows.withColumn(
        "block", F.explode(F.sequence(first, last, F.lit(to_micros(length))))
    )
    return blocks.withColumn("own", F.col("block") == floor_micros(micros, length))


def repeat_rows(rows: DataFrame, times: str, max_copies: float = math.inf) -> DataFrame:
    """Repeat each row by the count in column ``times``; ``max_copies`` is a known upper bound on that count.

    Rows are exploded without a shuffle. Only a hot row with n copies is repartitioned, in batches of sqrt(n).
    """

    def explode_copies(df: DataFrame) -> DataFrame:
        return df.withColumn(
            times, F.explode(F.array_repeat(F.lit(True), F.col(times).cast("int")))
        ).drop(times)

    if max_copies <= HOT_ROW_COPIES:
        return explode_copies(rows)
    rows = materialize(rows)
    is_hot = F.col(times) > HOT_ROW_COPIES
    batches = rows.filter(is_hot).withColumn("lot", F.ceil(F.sqrt(times)))
    batches = batches.withColumn(
        times, F.explode(F.sequence(times, F.lit(1), -F.col("lot")))
    )
    # Batches are small until exploded, so set the partition count to stop adaptive execution from coalescing them.
    repartitioned = batches.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *rows.columns
    )
    return explode_copies(
        rows.filter(~is_hot).unionAll(
            repartitioned.withColumn(times, F.least(times, "lot")).drop("lot")
        )
    )


def lag_by_interval(
    value: ColumnOrName, keys: Sequence[str], time: ColumnOrName, offset: timedelta
) -> Column:
    """Return a window expression for the value exactly ``offset`` earlier, or null if there is no such row.

    Intended for series that are already aggregated to one row per key and period.
    """
    bound = -to_micros(offset)
    return F.max(value).over(
        Window.partitionBy(*keys)
        .orderBy(F.unix_micros(time))
        .rangeBetween(bound, bound)
    )


def consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    block: timedelta,
    *,
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
    totals: Totals | None = None,
    min_length: int = 1,
    unique: bool = True,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows per key into one row (gaps and islands).

    A run continues while the ``same`` columns keep their values and rows are at most ``max_gap``
    apart. ``totals`` maps columns to aggregates that can be reapplied to partial results, such as
    ``sum`` and ``max``. The result has the keys, the ``same`` columns, ``first_time``, ``last_time``,
    ``length`` and the totals.

    ``rows`` must be unique by key and time, unless ``unique`` is false. In that case they are deduplicated,
    keeping the greatest row by the ``same`` columns and then the ``totals`` columns.

    Runs are first found within time blocks, or within the parts of skewed blocks. Only the first and last
    run of each can cross a boundary, so merging them shuffles at most two rows per key and part.
    """
    value_columns = [*same, *(totals or {})]
    totals = {
        "first_time": F.min,
        "last_time": F.max,
        "length": F.sum,
        **(totals or {}),
    }

    def merge_runs(
        partial_runs: DataFrame, may_continue: Column, aggregates: Totals
    ) -> DataFrame:
        """Within each key and ``part``, merge every partial run into the previous one if it continues it."""
        window = Window.partitionBy(*keys, "part").orderBy("first_time")
        previous_end = F.lag("last_time").over(window)
        continues = may_continue & previous_end.isNotNull()
        for name in same:
            continues &= F.lag(name).over(window).eqNullSafe(F.col(name))
        if max_gap is not None:
            continues &= micros_between(previous_end, "first_time") <= to_micros(
                max_gap
            )
        flagged = partial_runs.withColumns(
            {
                "starts_run": (~is_true(continues)).cast("long"),
                "opens_part": previous_end.isNull(),
                "closes_part": F.lead("first_time").over(window).isNull(),
            }
        )
        numbered = flagged.withColumns(
            {
                "run": F.sum("starts_run").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "is_whole_run": is_true(
                    (F.col("starts_run") == 1)
                    & (F.lead("starts_run").over(window) == 1)
                ),
            }
        )
        # The aggregate holds every run in memory, so first drop partial runs that cannot reach min_length.
        filtered = numbered.filter(
            ~F.col("is_whole_run")
            | F.col("opens_part")
            | (F.col("length") >= min_length)
        )
        return filtered.groupBy(*keys, "part", "run", *same).agg(
            *[agg(n).alias(n) for n, agg in aggregates.items()]
        )

    def find_runs_by_part(parts: DataFrame) -> DataFrame:
        single_row_run = {
            "first_time": F.col(time),
            "last_time": F.col(time),
            "length": F.lit(1).cast("long"),
        }
        boundary_aggs = {"opens_part": F.bool_or, "closes_part": F.bool_or}
        return merge_runs(
            parts.withColumns(single_row_run), F.lit(True), {**totals, **boundary_aggs}
        )

    def find_runs_by_block(unique_rows: DataFrame) -> DataFrame:
        blocks = unique_rows.withColumns(
            {
                "at": F.unix_micros(time),
                "block": floor_micros(F.unix_micros(time), block),
            }
        )
        return find_runs_by_part(
            with_skew_splits(blocks, [*keys, "block"], "at").withColumn(
                "part", F.coalesce("part", "block")
            )
        )

    if unique:
        block_runs = find_runs_by_block(rows)
    else:
        # An unskewed block group is one part: it has only two boundaries, and one sort both deduplicates and finds runs.
        block_group = floor_micros(F.unix_micros(time), _BLOCKS_PER_PART * block)
        packed = rows.select(*keys, time, F.struct(*value_columns).alias("values"))
        unskewed, skewed = (
            df.select(*keys, time, "values.*")
            for df in split_skewed_blocks(
                packed, [*keys, block_group], {"values": F.max}
            )
        )
        dedup_window = Window.partitionBy(*keys, "part").orderBy(
            time, *map(F.desc, value_columns)
        )
        unskewed = first_per_position(
            unskewed.withColumn("part", block_group), time, dedup_window
        )
        block_runs = find_runs_by_part(unskewed).unionByName(find_runs_by_block(skewed))
    at_boundary = F.col("opens_part") | F.col("closes_part")
    # A key's boundary runs share the null partition; every other run is complete and gets its own.
    candidates = block_runs.filter(
        at_boundary | (F.col("length") >= min_length)
    ).withColumns(
        {
            "part": F.when(~at_boundary, F.col("first_time")),
            "opens_block": F.col("opens_part"),
        }
    )
    runs = merge_runs(candidates, F.col("opens_block"), totals)
    return runs.filter(F.col("length") >= min_length).select(*keys, *same, *totals)


def _with_range_id(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``order_by`` into partitions of similar size, and add the partition id as ``range``."""
    return materialize(
        materialize(rows)
        .repartitionByRange(*order_by)
        .withColumn("range", F.spark_partition_id())
    )


def _lookup_by_range(numbers: Sequence[int | None]) -> Column:
    return F.from_json(F.lit(json.dumps(numbers)), "array<bigint>")[F.col("range")]


def with_global_index(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the zero-based global row index by ``order_by``. Collects one count per range to the driver."""
    partitioned = _with_range_id(rows, order_by)
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    position = (
        _lookup_by_range(offsets)
        + F.row_number().over(Window.partitionBy("range").orderBy(*order_by))
        - 1
    )
    return (
        partitioned.repartitionById(len(offsets), "range")
        .withColumn(name, position)
        .drop("range")
    )


def with_preceding_max(
    rows: DataFrame, order_by: Sequence[str], time: str, name: str
) -> DataFrame:
    """Add ``name``: the maximum ``time`` over all preceding rows of the table, ordered by ``order_by``.

    Rows are split into ranges of similar size. Each range computes its own running maximum, seeded
    with the maximum of the preceding ranges; only one value per range is collected to the driver.
    """
    partitioned = _with_range_id(rows, order_by)
    range_max = dict(
        partitioned.groupBy("range").agg(F.max(F.unix_micros(time))).collect()
    )
    prefix_max: list[int | None] = [None]
    for index in range(max(range_max, default=0)):
        prefix_max.append(
            max(
                (
                    value
                    for value in (prefix_max[-1], range_max.get(index))
                    if value is not None
                ),
                default=None,
            )
        )
    initial_max = F.timestamp_micros(_lookup_by_range(prefix_max))
    preceding = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Hash partitioning the range ids would put several ranges into some tasks and none into others.
    one_range_per_task = partitioned.repartitionById(len(prefix_max), "range")
    return one_range_per_task.withColumn(
        name, F.greatest(initial_max, F.max(time).over(preceding))
    ).drop("range")
