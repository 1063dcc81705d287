"""Helpers for starting streaming queries and writing their micro-batches to tables exactly once.

State is kept in one of two places. When timestamps are reliable, because the broker set them or they
were validated against broker time, Spark's RocksDB store holds the open windows and a watermark evicts them.
When every reading must count however late or early it is, a watermark is unsafe: one camera clock
set to 2036 would close every window. In that case the target table itself holds the running totals.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.functions.times import HOUR, format_interval
from roadflow.operators.joins import join_on_key
from roadflow.operators.kpis import rollup_totals
from roadflow.session import cached
from roadflow.sources.tables import Layout, Table, by_day

log = logging.getLogger(__name__)

# Defaults that the session can override: keep state in bounded off-heap memory and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    ``checkpoint`` is a directory on shared storage, unique to the query. With an ``interval`` the query triggers
    at that interval until it is stopped; without one it processes the available data and terminates.
    ``shard_lag`` is how far one shard may lag behind another, in arrival time. A batch looks up
    stored totals in the partitions that it touches, so large feeds should use ``by_hour`` as their ``partitioning``.

    A running query is the only writer of its table, so it also handles maintenance: after ``compact_every`` upserts
    it compacts the affected partitions, and retains ``keep_versions`` compacted versions for rollback.
    """

    checkpoint: str
    interval: timedelta | None = None
    shard_lag: timedelta = HOUR
    partitioning: Callable[[str, Sequence[str]], Layout] = by_day
    compact_every: int = 50
    keep_versions: int = 3

    def for_output(self, name: str) -> StreamOptions:
        """Return the options for one query of a multi-query job, since each needs its own checkpoint."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start(
    df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    options: StreamOptions,
) -> StreamingQuery:
    """Start writing ``df`` with its checkpoint, trigger and state store; ``configure_sink`` sets the destination."""
    for key, value in STATE_SETTINGS.items():
        if df.sparkSession.conf.get(key, None) is None:
            df.sparkSession.conf.set(key, value)
    trigger = (
        {"processingTime": format_interval(options.interval)}
        if options.interval
        else {"availableNow": True}
    )
    return (
        configure_sink(df.writeStream)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def compact_when_due(table: Table, options: StreamOptions) -> None:
    """Compact and expire versions between batches when due. Partitions without upserts are not read or counted."""
    if table.unfolded_upserts() >= options.compact_every:
        table.compact()
        for folder in table.expire(options.keep_versions):
            log.info("%s is no longer in use", folder)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    The batch is rebound to the caller's session, because the stream's session has adaptive query execution
    disabled and cannot split skewed joins and writes. The output of a stateful stream, in
    ``update`` or ``complete`` mode, is computed in full and only once, as its state store requires.
    """
    spark = df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        view = f"batch_{uuid4().hex}"
        batch.createGlobalTempView(view)
        try:
            rebound_batch = spark.table(f"global_temp.{view}")
            if output_mode == "append":
                handler(rebound_batch, batch_id)
                return
            with cached(rebound_batch):
                # Process the first batch even if it is empty, so that the output gets created.
                if rebound_batch.count() or batch_id == 0:
                    handler(rebound_batch, batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view)

    return start(
        df,
        lambda writer: writer.outputMode(output_mode).foreachBatch(process_batch),
        options,
    )


def upsert_into(
    table: Table,
    changes: DataFrame,
    options: StreamOptions,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``. Changed rows replace stored ones, so replays are idempotent."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(finalize(batch) if finalize else batch)
        compact_when_due(table, options)

    return for_each_batch(changes, upsert_batch, options, "update")


def query_id(batch: DataFrame) -> str:
    """Return the query ID, which is stable for the life of the checkpoint. Only valid inside a batch handler."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def merge_exactly_once(
    table: Table,
    df: DataFrame,
    merge_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``merge_batch`` for each batch not yet committed to ``table``, with the commit marker it must store.

    The query fails if the table and checkpoint do not match, since that would drop or duplicate input.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = query_id(batch)
        stored_marker = table.mark()
        commit_marker = f"{stream_id}/{batch_id}"
        if stored_marker == commit_marker:
            return
        is_next_batch = (
            stored_marker == f"{stream_id}/{batch_id - 1}"
            if batch_id
            else not table.exists()
        )
        if not is_next_batch:
            raise RuntimeError(
                f"batch {commit_marker} does not follow {stored_marker}, the last one in {table.name}"
            )
        merge_batch(batch, commit_marker)
        compact_when_due(table, options)

    return for_each_batch(df, process_batch, options)


def accumulate_into(
    table: Table,
    readings: DataFrame,
    compute_totals: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
    options: StreamOptions,
) -> StreamingQuery:
    """Add each batch's totals to those in ``table``; ``finalize`` adds the derived columns to changed rows."""
    key_columns = list(table.layout.key)

    def merge_batch(batch: DataFrame, commit_marker: str) -> None:
        if not table.exists():
            table.replace(finalize(compute_totals(batch)), commit_marker)
            return
        with cached(compute_totals(batch)) as batch_totals:
            stored = join_on_key(
                table.read_partitions_of(batch_totals),
                batch_totals.select(*key_columns),
                key_columns,
                "left_semi",
            )
            table.upsert(
                finalize(
                    rollup_totals(
                        stored.select(*batch_totals.columns).unionByName(batch_totals),
                        key_columns,
                    )
                ),
                mark=commit_marker,
            )

    return merge_exactly_once(table, readings, merge_batch, options)
