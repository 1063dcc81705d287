"""Backfill the live KPIs from a backlog, in fixed-size batches that each commit and log their progress.

Sources deliver a backlog in their own order, by file or by shard. Records are therefore decoded once up front, and
their measures appended to a queue under the checkpoint folder. Batch boundaries are then computed from arrival times
and record IDs alone and persisted, so that each batch reads only its own range of the queue.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.levels import has_flag
from roadflow.functions.times import KPI_WINDOW, to_micros
from roadflow.operators.feed import (
    CLOCK_TOLERANCE,
    decode_keyed_records,
    is_early,
    is_late,
)
from roadflow.operators.kpis import (
    TOTAL_COLUMNS,
    flag_critical,
    kpis_from_totals,
    mean_congestion,
    rollup_total_aggs,
    window_totals,
)
from roadflow.operators.series import with_global_index
from roadflow.schemas import ZONE_WINDOW
from roadflow.session import cached, materialize
from roadflow.sources.records import read_parquet_stream
from roadflow.sources.tables import Layout, Table, create_log_row
from roadflow.streaming.runner import (
    StreamOptions,
    compact_when_due,
    for_each_batch,
    query_id,
    start,
    await_queries,
)

_COUNT_COLUMNS = (
    "batch_no",
    "records",
    "used_readings",
    "waiting",
    "touched_windows",
    "total_windows",
    "critical_windows",
)
_BATCH_LOG_LAYOUT = Layout(("batch_no",))


def _queue_entries(records_df: DataFrame) -> DataFrame:
    """Build queue entries: ingestion time (``intake``), arrival sort key, and ``reading`` (null if early or late)."""
    reading = F.struct(
        "zone", "event_time", "vehicle_count", "avg_speed", "congestion_index"
    )
    return decode_keyed_records(records_df).select(
        F.unix_micros(F.current_timestamp()).alias("intake"),
        F.unix_micros("arrival_time").alias("arrival"),
        "record_id",
        F.when(~is_early() & ~is_late(), reading).alias("reading"),
    )


def _plan_batches(
    entries_df: DataFrame, batch_size: int, last_batch_no: int
) -> DataFrame:
    """Split entries into batches numbered after ``last_batch_no``, each bounded by its ``first`` and ``last`` record."""
    sort_key = F.struct("arrival", "record_id")
    indexed_df = with_global_index(entries_df, ["arrival", "record_id"], "position")
    return indexed_df.groupBy(
        F.expr(f"{last_batch_no + 1} + position div {batch_size}").alias("batch_no")
    ).agg(
        F.count("*").alias("records"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.collect_set("intake").alias("intakes"),
    )


def _is_in_batch(batch: Row) -> Column:
    """Return whether a queue entry is in ``batch``. Simple comparisons let pushdown skip other files and row groups."""
    arrival = F.col("arrival")
    record_id = F.col("record_id")
    return (
        F.col("intake").isin(batch.intakes)
        & arrival.between(batch.first.arrival, batch.last.arrival)
        & ((arrival > batch.first.arrival) | (record_id >= batch.first.record_id))
        & ((arrival < batch.last.arrival) | (record_id <= batch.last.record_id))
    )


def _aggregate_entries(entries_df: DataFrame) -> DataFrame:
    return window_totals(entries_df.filter("reading IS NOT NULL").select("reading.*"))


def _compute_kpi_updates(
    kpis: Table, queue_df: DataFrame, batch: Row
) -> tuple[DataFrame, Row]:
    """Return the KPI rows updated by a batch and the resulting deltas in the table's counts."""
    margin = to_micros(CLOCK_TOLERANCE + KPI_WINDOW)
    bounds = (
        F.timestamp_micros(F.lit(ts))
        for ts in (batch.first.arrival - margin, batch.last.arrival + margin)
    )
    with cached(_aggregate_entries(queue_df.filter(_is_in_batch(batch)))) as totals_df:
        existing_df = kpis.read_partitions_of(totals_df).filter(
            F.col("window_start").between(*bounds)
        )
        union_df = totals_df.select(
            *ZONE_WINDOW, *TOTAL_COLUMNS, F.col("readings").alias("used")
        ).unionByName(
            existing_df.select(
                *ZONE_WINDOW, *TOTAL_COLUMNS, has_flag().alias("was_critical")
            ),
            allowMissingColumns=True,
        )
        tracking_aggs = (F.max(name).alias(name) for name in ("used", "was_critical"))
        updates_df = materialize(
            union_df.groupBy(*ZONE_WINDOW)
            .agg(*rollup_total_aggs(), *tracking_aggs)
            .filter("used > 0")
        )
    deltas_df = flag_critical(
        updates_df.withColumn("rolling_congestion_index", mean_congestion())
    ).agg(
        F.coalesce(F.sum("used"), F.lit(0)).alias("readings"),
        F.count("*").alias("touched"),
        F.count_if(F.col("was_critical").isNull()).alias("windows"),
        (F.count_if(has_flag()) - F.count_if("was_critical")).alias("critical"),
    )
    return kpis_from_totals(updates_df, keep_totals=True), deltas_df.first()


def process_backlog(
    records_df: DataFrame,
    kpi_table: str,
    log_table: str,
    options: StreamOptions,
    batch_size: int,
) -> StreamingQuery:
    """Merge the backlog into a KPI table in batches of ``batch_size`` records, logging each batch to ``log_table``.

    Batches follow arrival order, regardless of how the source batches its data. Readings timestamped over four hours
    from their arrival are ignored. The log counts the ``records`` processed, the ``used_readings``, the records still
    ``waiting``, the ``touched_windows``, and the table's ``total_windows`` and ``critical_windows``.

    Returns once the backlog is queued; the query terminates when the queue is drained. A later call first resumes
    the stored plan after the batch recorded in the table's mark, then plans any records that have arrived since.
    """
    if batch_size < 1:
        raise ValueError("a batch must take at least one record")
    spark = records_df.sparkSession
    queue_path = f"{options.checkpoint}/queue"
    entries_df = _queue_entries(records_df)
    ingest_options = StreamOptions(f"{options.checkpoint}/intake")
    await_queries(
        start(
            entries_df,
            lambda writer: writer.format("parquet").options(path=queue_path),
            ingest_options,
        )
    )
    queue_df = spark.read.schema(entries_df.schema).parquet(queue_path)

    kpis = Table(spark, kpi_table, options.partitioning("window_start", ZONE_WINDOW))
    batch_log = Table(spark, log_table, _BATCH_LOG_LAYOUT)
    plan = Table(spark, f"{log_table}_plan", _BATCH_LOG_LAYOUT)
    if not kpis.exists():
        batch_log.replace(
            create_log_row(spark, dict.fromkeys(_COUNT_COLUMNS, 0)).limit(0)
        )
        kpis.replace(
            kpis_from_totals(_aggregate_entries(queue_df.limit(0)), keep_totals=True)
        )

    def process_micro_batch(pending_df: DataFrame, epoch_id: int) -> None:
        stream_id = query_id(pending_df)
        owner_id, last_batch_no, n_windows, n_critical = json.loads(
            kpis.mark() or "null"
        ) or (stream_id, 0, 0, 0)
        if owner_id != stream_id:
            raise RuntimeError(f"{kpis.name} was filled from another checkpoint")
        if plan.mark() != f"{stream_id}/{epoch_id}":
            plan.upsert(
                _plan_batches(pending_df, batch_size, last_batch_no),
                mark=f"{stream_id}/{epoch_id}",
            )
        batches = sorted(
            plan.read().filter(F.col("batch_no") > last_batch_no).collect()
        )
        n_pending = sum(batch.records for batch in batches)
        for batch in batches:
            updates_df, delta = _compute_kpi_updates(kpis, queue_df, batch)
            n_pending = n_pending - batch.records
            n_windows = n_windows + delta.windows
            n_critical = n_critical + delta.critical
            counts = (
                batch.batch_no,
                batch.records,
                delta.readings,
                n_pending,
                delta.touched,
                n_windows,
                n_critical,
            )
            # Write the log first: if the batch fails after this point, the retry upserts the same row.
            batch_log.upsert(create_log_row(spark, dict(zip(_COUNT_COLUMNS, counts))))
            kpis.upsert(
                updates_df,
                mark=json.dumps([stream_id, batch.batch_no, n_windows, n_critical]),
            )
            for table in (batch_log, kpis):
                compact_when_due(table, options)

    unplanned_df = read_parquet_stream(spark, queue_path, entries_df.schema).drop(
        "reading"
    )
    return for_each_batch(
        unplanned_df, process_micro_batch, StreamOptions(f"{options.checkpoint}/work")
    )
