"""Versioned catalog tables on plain Parquet, with safe replace and upsert operations.

Overwriting a Parquet table in place loses the data if the job fails midway. Instead, every write is a *run* that
appends its rows under a new ``run_no``. Readers query a view that filters on the committed run numbers and returns
the latest row per key. Failed runs are never added to the filter, and a rollback removes a run number from it.

Runs never modify each other's files. Compaction is also a run, which rewrites the partitions affected by upserts.
A table supports one writer at a time. Catalogs with their own table format handle replace and merge natively.
"""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REPLACE = "replace"
UPSERT = "upsert"
COMPACTION = "compaction"

# Each committed run is stored in a view property as JSON, hex-encoded because Spark redacts values containing "url".
_RUN_PROPERTY = "roadflow.run."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Run(NamedTuple):
    """Metadata for one committed write. ``number`` is its start time in epoch microseconds."""

    number: int
    kind: str
    store: int
    """Number of the replace run that created the backing table. Each replace creates one to allow schema changes."""
    key: Sequence[str]
    partitioned_by: Sequence[str]
    mark: str | None
    rewrote: Sequence[str] | None = None
    """Values of the first partition column that a compaction rewrote, or ``None`` if it rewrote the whole table."""


@dataclass(frozen=True)
class Layout:
    """A table's primary key columns and its partition columns, the latter defined as SQL expressions.

    A key must always stay in the same partition.
    """

    key: Sequence[str] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)


def by_day(time: str, key: Sequence[str] = ()) -> Layout:
    """Return a layout partitioned by the UTC day of ``time``."""
    return Layout(key, {"event_day": f"to_date({time})"})


def by_hour(time: str, key: Sequence[str] = ()) -> Layout:
    """Return a layout partitioned by the UTC hour of ``time``, for when daily partitions are too large for lookups."""
    return Layout(key, {"event_hour": f"date_format({time}, 'yyyy-MM-dd-HH')"})


def hash_layout(key: str, num_buckets: int = 8) -> Layout:
    """Return a layout with a fixed number of hash partitions, for tables with one current row per ``key``."""
    return Layout((key,), {"bucket": f"pmod(hash({key}), {num_buckets})"})


def sql_text(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_log_row(spark: SparkSession, values: Mapping[str, int | str]) -> DataFrame:
    """Create a single-row DataFrame for a log table, casting integers to ``long``."""
    literals = (
        F.lit(value).cast("long" if isinstance(value, int) else "string")
        for value in values.values()
    )
    return spark.range(0, 1, 1, 1).select(*literals).toDF(*values)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table or view. Errors are logged and re-raised."""
    try:
        spark.catalog.refreshTable(name)
        return spark.table(name)
    except Exception:
        log.exception("cannot read table %s", name)
        raise


def _next_run_number(runs: Sequence[Run]) -> int:
    """Return a number above all committed runs. Using the clock avoids reusing that of a failed or rolled-back run."""
    return max(time.time_ns() // 1000, runs[-1].number + 1 if runs else 0)


def _pending(runs: Sequence[Run]) -> list[int]:
    """Return the run numbers of the upserts since the last replace or compaction."""
    last_base_index = max(i for i, run in enumerate(runs) if run.kind != UPSERT)
    return [run.number for run in runs[last_base_index + 1 :]]


def _base_runs(runs: Sequence[Run]) -> dict[int, set[str]]:
    """Map each replace or compaction run that still holds base rows to its partitions superseded by later runs."""
    base_runs, rewritten = {}, set()
    for run in (run for run in reversed(runs) if run.kind != UPSERT):
        if run.rewrote is None:
            return base_runs | {run.number: rewritten}
        if not rewritten.issuperset(run.rewrote):
            base_runs[run.number] = rewritten.intersection(run.rewrote)
        rewritten.update(run.rewrote)
    return base_runs


def _partition_predicate(run: Run, values: Collection[str]) -> str:
    if not values:
        return "false"
    in_list = ", ".join(map(sql_text, sorted(values)))
    return f"coalesce(string({sql_name(run.partitioned_by[0])}), '{_NULL_PARTITION}') IN ({in_list})"


def _base_runs_predicate(runs: Sequence[Run]) -> str:
    base_runs = _base_runs(runs).items()
    exclusions = [
        f" AND NOT (run_no = {n} AND {_partition_predicate(runs[-1], values)})"
        for n, values in base_runs
        if values
    ]
    return f"run_no IN ({', '.join(str(run_no) for run_no, _ in base_runs)}){''.join(exclusions)}"


class Table:
    """A table named ``table`` or ``database.table``; ``catalog.database.table`` takes no marks and keeps no history."""

    def __init__(self, spark: SparkSession, name: str, layout: Layout | None = None):
        name = name.removeprefix("spark_catalog.")
        if "." not in name:
            name = f"{spark.catalog.currentDatabase()}.{name}"
        self._in_other_catalog = name.count(".") > 1
        self.spark = spark
        self.name = name if self._in_other_catalog else name.lower()
        self.layout = layout or Layout()
        self._database, _, self._short_name = self.name.rpartition(".")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def runs(self) -> list[Run]:
        """Return the committed, unexpired runs, oldest first. Empty for tables not versioned by this library."""
        if self._in_other_catalog or not self.exists():
            return []
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return sorted(
            Run(*json.loads(bytes.fromhex(value)))
            for key, value in properties
            if key.startswith(_RUN_PROPERTY)
        )

    def history(self) -> list[Run]:
        """Return the retained versions, newest first. Every replace and compaction starts a new version."""
        return [run for run in reversed(self.runs()) if run.kind != UPSERT]

    def mark(self) -> str | None:
        """Return the latest progress mark stored by a write. Replacing the table discards earlier marks."""
        return runs[-1].mark if (runs := self._own_runs()) else None

    def unfolded_upserts(self) -> int:
        """Return the number of uncompacted upserts that must be merged on read."""
        return len(_pending(runs)) if (runs := self.runs()) else 0

    def read(self) -> DataFrame:
        """Read the current rows, dropping the partition columns that the view exposes for partition pruning."""
        runs = self.runs()
        return (
            self._rows(runs).drop(*runs[-1].partitioned_by)
            if runs
            else read_table(self.spark, self.name)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions (days, hours or buckets) that the rows of ``df`` belong to."""
        runs = self._written_runs()
        partition_expr = next(iter(self.layout.partitions.values()))
        partitions = (
            df.selectExpr(f"coalesce(string({partition_expr}), '{_NULL_PARTITION}')")
            .distinct()
            .collect()
        )
        existing_df = self._rows(runs).filter(
            _partition_predicate(runs[-1], [value for (value,) in partitions])
        )
        return existing_df.drop(*runs[-1].partitioned_by)

    def read_settled(self) -> DataFrame:
        """Read the base rows, ignoring uncompacted upserts, directly from files so ``_metadata`` can be selected."""
        runs = self._written_runs()
        return read_table(self.spark, self._store(runs[-1].store)).filter(
            _base_runs_predicate(runs)
        )

    def replace(self, df: DataFrame, mark: str | None = None) -> None:
        """Create or fully replace the table. Readers see the old rows until the write is committed.

        ``mark`` identifies the input processed so far and is stored with the run.
        """
        if self._in_other_catalog and mark is None:
            df.writeTo(self.name).createOrReplace()
            return
        runs = self._own_runs()
        df = self._with_partitions(df)
        run_no = _next_run_number(runs)
        run = Run(
            run_no,
            REPLACE,
            run_no,
            list(self.layout.key),
            list(self.layout.partitions),
            mark,
        )
        # Set the overwrite mode as a table option so that it applies regardless of the session config.
        self.spark.sql(
            f"CREATE TABLE {self._store(run_no)} ({df.schema.toNullable().toDDL()}, run_no bigint) USING parquet"
            f" PARTITIONED BY ({', '.join(map(sql_name, ['run_no', *run.partitioned_by]))})"
            f" OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {sql_text(self._folder(run_no))}"
        )
        self._append(df, run, runs)

    def upsert(
        self,
        updates_df: DataFrame,
        removed: DataFrame | None = None,
        mark: str | None = None,
    ) -> None:
        """Upsert ``updates_df`` by key, and delete the keys in ``removed`` that are not also being upserted.

        Only these rows are written, and no others are read. Both inputs may be derived from the table itself.
        """
        if not self.layout.key:
            raise ValueError(f"an upsert into {self.name} needs a layout with a key")
        if not self.exists():
            self.replace(updates_df, mark)
            return
        df = updates_df.withColumn("run_removes", F.lit(False))
        if removed is not None:
            df = df.unionByName(
                removed.withColumn("run_removes", F.lit(True)), allowMissingColumns=True
            )
        if self._in_other_catalog and mark is None:
            self._merge(df, updates_df.columns)
            return
        *_, last = runs = self._own_runs()
        run = Run(
            _next_run_number(runs),
            UPSERT,
            last.store,
            list(self.layout.key),
            last.partitioned_by,
            mark or last.mark,
        )
        self._append(self._with_partitions(df), run, runs)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` in place. Use only for data that a rerun can reproduce."""
        if not self.layout.partitions or self.layout.key:
            raise ValueError(
                f"overwriting partitions of {self.name} needs a layout with partitions and without a key"
            )
        if runs := self._own_runs():
            self._insert(self._with_partitions(df), runs[-1], "OVERWRITE")
        else:
            self.replace(df)

    def compact(self, files: int | None = None) -> None:
        """Compact partitions with pending upserts or, if ``files`` is set, the whole table into about that many files."""
        *_, last = runs = self._written_runs()
        if not (upserts := _pending(runs)) and not files:
            return
        df, affected = self._rows(runs), None
        if last.partitioned_by and not files:
            affected = sorted(
                {
                    values[0]
                    for run_no, *values in self._partitions(last.store)
                    if int(run_no) in upserts
                }
            )
            df = df.filter(_partition_predicate(last, affected))
        sort_cols = list(
            dict.fromkeys([*last.partitioned_by, *(last.key or df.columns)])
        )
        balanced_df = (
            df.repartitionByRange(files, *sort_cols)
            if files
            else df.hint("rebalance", *last.partitioned_by)
        )
        run = last._replace(
            number=_next_run_number(runs), kind=COMPACTION, rewrote=affected
        )
        self._append(
            balanced_df.sortWithinPartitions(*sort_cols).withColumn(
                "run_removes", F.lit(False)
            ),
            run,
            runs,
        )

    def roll_back(self) -> None:
        """Roll back the last replace or upsert. Compactions change no rows, so they do not count as a step."""
        runs = self._written_runs()
        if not (
            rollback_index := max(
                (i for i, run in enumerate(runs) if run.kind != COMPACTION), default=0
            )
        ):
            raise ValueError(f"{self.name} has no earlier version")
        self._switch_to(runs[:rollback_index], runs)

    def expire(self, keep: int) -> list[str]:
        """Drop the backing tables and partitions not needed by the latest ``keep`` versions, and return their folders.

        No files are deleted, as a long-running query may still be reading them. Leave that to storage retention rules.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        runs = self._written_runs()
        cutoff = runs.index(self.history()[:keep][-1]) + 1
        required_runs = _base_runs(runs[:cutoff]) | {
            run.number: set() for run in runs[cutoff:]
        }
        self._switch_to(
            retained_runs := [run for run in runs if run.number in required_runs], runs
        )

        partition_cols = {
            run.store: ["run_no", *run.partitioned_by] for run in retained_runs
        }
        expired_folders = []
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._database} LIKE '{self._short_name}__v*'"
        ).collect()
        matches = (
            re.fullmatch(re.escape(self._short_name) + r"__v(\d{16})", row.tableName)
            for row in tables
        )
        for store_id in sorted(int(match[1]) for match in matches if match):
            if store_id not in partition_cols:
                self.spark.sql(f"DROP TABLE {self._store(store_id)}")
                expired_folders.append(self._folder(store_id))
                continue
            for values in sorted(self._partitions(store_id)):
                run_no, spec = int(values[0]), list(
                    zip(partition_cols[store_id], values)
                )
                if run_no not in required_runs or required_runs[run_no].intersection(
                    values[1:2]
                ):
                    spec_sql = ", ".join(
                        f"{sql_name(name)} = {sql_text(value)}" for name, value in spec
                    )
                    self.spark.sql(
                        f"ALTER TABLE {self._store(store_id)} DROP PARTITION ({spec_sql})"
                    )
                    expired_folders.append(
                        "/".join([self._folder(store_id), *map("=".join, spec)])
                    )
        return expired_folders

    def _select(self, runs: Sequence[Run]) -> str:
        backing_table = self._store(runs[-1].store)
        columns = [
            name
            for name in self.spark.table(backing_table).columns
            if name not in ("run_no", "run_removes")
        ]
        select_sql = f"SELECT {', '.join(map(sql_name, columns))} FROM"
        base_sql = f"{select_sql} (SELECT * FROM {backing_table} WHERE {_base_runs_predicate(runs)}) AS settled"
        if not (upserts := _pending(runs)):
            return base_sql
        # Include the partition columns in the key so that partition filters are also pushed down to the upserts.
        key_cols = [
            sql_name(name) for name in (*runs[-1].key, *runs[-1].partitioned_by)
        ]
        upserts_sql = (
            f"{backing_table} WHERE run_no IN ({', '.join(map(str, upserts))})"
        )
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY run_no DESC, run_removes) AS run_rank"
        return (
            f"{base_sql} LEFT ANTI JOIN (SELECT * FROM {upserts_sql}) AS upserted"
            f" ON {' AND '.join(f'settled.{name} <=> upserted.{name}' for name in key_cols)}"
            f" UNION ALL {select_sql} (SELECT *, {rank_sql} FROM {upserts_sql}) WHERE run_rank = 1 AND NOT run_removes"
        )

    def _rows(self, runs: Sequence[Run]) -> DataFrame:
        self.spark.catalog.refreshTable(self._store(runs[-1].store))
        return self.spark.sql(self._select(runs))

    def _insert(self, df: DataFrame, run: Run, mode: str) -> None:
        backing_table = self._store(run.store)
        partition_spec = ", ".join(
            [f"run_no = {run.number}", *map(sql_name, run.partitioned_by)]
        )
        df = df.select(
            *(
                sql_name(name)
                for name in self.spark.table(backing_table).columns
                if name != "run_no"
            )
        )
        self.spark.sql(
            f"INSERT {mode} {backing_table} PARTITION ({partition_spec}) SELECT * FROM {{rows}}",
            rows=df,
        )

    def _append(self, df: DataFrame, run: Run, prev_runs: list[Run]) -> None:
        self._insert(df, run, "INTO")
        self._switch_to([*prev_runs, run], prev_runs)
        log.info("%s: finished %s %d", self.name, run.kind, run.number)

    def _switch_to(self, runs: list[Run], prev_runs: list[Run]) -> None:
        """Point the view at ``runs``, then update its properties. A job that fails in between reruns from the properties."""
        added = [
            f"'{_RUN_PROPERTY}{run.number}' = '{json.dumps(run).encode().hex()}'"
            for run in runs[len(prev_runs) :]
        ]
        removed = [
            f"'{_RUN_PROPERTY}{run.number}'" for run in prev_runs if run not in runs
        ]
        if not prev_runs:
            self.spark.sql(
                f"CREATE VIEW {self.name} TBLPROPERTIES ({added[0]}) AS {self._select(runs)}"
            )
        elif added or removed:
            self.spark.sql(f"ALTER VIEW {self.name} AS {self._select(runs)}")
            alter_clause = f"{'SET' if added else 'UNSET'} TBLPROPERTIES ({', '.join(added or removed)})"
            self.spark.sql(f"ALTER VIEW {self.name} {alter_clause}")

    def _merge(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Delegate an upsert to the catalog's native ``MERGE INTO``."""
        dedup_window = Window.partitionBy(*self.layout.key).orderBy("run_removes")
        source_df = (
            df.withColumn("rank", F.row_number().over(dedup_window))
            .filter("rank = 1")
            .alias("source")
        )
        key_matches = [
            F.col(f"source.{name}").eqNullSafe(F.col(f"{self.name}.{name}"))
            for name in self.layout.key
        ]
        assignments = {name: F.col(f"source.{name}") for name in columns}
        is_delete = F.col("source.run_removes")
        merge = (
            source_df.mergeInto(self.name, reduce(Column.__and__, key_matches))
            .whenMatched(is_delete)
            .delete()
        )
        merge.whenMatched().update(assignments).whenNotMatched(~is_delete).insert(
            assignments
        ).merge()

    def _own_runs(self) -> list[Run]:
        if self._in_other_catalog:
            raise ValueError(
                f"{self.name} is not in the session's catalog, so it takes no marks and no overwrites"
            )
        return self._written_runs() if self.exists() else []

    def _written_runs(self) -> list[Run]:
        if runs := self.runs():
            return runs
        raise ValueError(
            f"{self.name} was not written by this library and is left alone"
        )

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance on them to avoid small files."""
        if "run_removes" not in df.columns:
            df = df.withColumn("run_removes", F.lit(False))
        partition_cols = {
            name: F.expr(expr) for name, expr in self.layout.partitions.items()
        }
        return (
            df.withColumns(partition_cols).hint("rebalance", *partition_cols)
            if partition_cols
            else df
        )

    def _partitions(self, store_id: int) -> list[tuple[str, ...]]:
        """List a backing table's partitions from the catalog as ``(run_no, *partition_values)`` tuples."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self._store(store_id)}"
        ).collect()
        return [
            tuple(unquote(part.partition("=")[2]) for part in path.split("/"))
            for (path,) in partitions
        ]

    def _store(self, store_id: int) -> str:
        return f"{self.name}__v{store_id}"

    def _folder(self, store_id: int) -> str:
        return f"{self.spark.catalog.getDatabase(self._database).locationUri}/{self._short_name}/v{store_id}"
