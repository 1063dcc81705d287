"""JDBC access to the relational database that serves the KPI table.

Spark's JDBC writer commits per task, so an interrupted job could leave a partial table and a retried
task could write duplicates. Executors therefore load a staging table, its row count is verified, and
the serving table is then updated in a single transaction. The SQL supports PostgreSQL and Derby.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadflow.schemas import KPI
from roadflow.session import is_local_mode
from roadflow.sources.folders import Location

log = logging.getLogger(__name__)

_LOAD_ATTEMPTS = 3

# Derby cannot compare CLOB values, so use its maximum-length VARCHAR.
_DERBY_TEXT = "VARCHAR(32672)"

# Derby does not support NaN or infinity. The largest-magnitude doubles are used as sentinels and rejected as input.
_NON_FINITE_SENTINELS = (
    (math.inf, sys.float_info.max),
    (-math.inf, -sys.float_info.max),
    (math.nan, math.nextafter(sys.float_info.max, 0)),
)


def _day_range_predicate(days: Collection[date]) -> str:
    """Build an index-friendly ``window_start`` predicate: one range per run of consecutive days, plus nulls."""
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
        )
    ]
    ranges = (
        f"\"window_start\" BETWEEN '{run[0][1]} 00:00:00' AND '{run[-1][1]} 23:59:59.999999'"
        for run in runs
    )
    return " OR ".join([*ranges, '"window_start" IS NULL'])


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties`` holds the user, password and any other JDBC options.

    ``connections`` limits the number of tasks that access the database concurrently.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read_kpis(
        self, spark: SparkSession, table: str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read a serving table, optionally filtered to UTC ``days``, splitting windows evenly across connections."""
        predicates = self._window_ranges(
            spark, table, "1 = 1" if days is None else _day_range_predicate(days)
        )
        rows = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )
        return self._swap_stand_ins(
            rows, [(sentinel, value) for value, sentinel in _NON_FINITE_SENTINELS]
        ).select(*KPI.names)

    def replace(self, rows: DataFrame, table: str) -> None:
        """Atomically create or replace ``table`` with ``rows``. Readers see the old rows until the swap commits."""
        spark = rows.sparkSession
        staging_table = f"{table}_staging"
        self._load(rows, staging_table)
        rename_prefix = (
            f"RENAME TABLE {staging_table} TO"
            if self._is_derby
            else f"ALTER TABLE {staging_table} RENAME TO"
        )
        drop_ddl = [f"DROP TABLE {table}"] if self.has_table(spark, table) else []
        name = table.rpartition(".")[2]
        # Range reads and sync deletes both look up rows by window_start.
        index_ddl = (
            [f'CREATE INDEX {name}_windows ON {table} ("window_start")']
            if "window_start" in rows.columns
            else []
        )
        self._transaction(spark, [*drop_ddl, f"{rename_prefix} {name}", *index_ddl])

    def apply_changes(self, changes: DataFrame, table: str) -> None:
        """Atomically delete the rows of updated or deleted keys and insert those whose ``action`` is not ``delete``."""
        upserts_table = f"{table}_new_rows"
        delete_keys_table = f"{table}_old_keys"
        self._load(
            changes.filter(F.col("action") != "delete").select(*KPI.names),
            upserts_table,
        )
        delete_keys = changes.filter(F.col("action") != "insert").select(
            "window_start",
            F.coalesce("zone", F.lit("")).alias("zone"),
            F.col("zone").isNull().cast("int").alias("no_zone"),
        )
        self._load(
            delete_keys,
            delete_keys_table,
            **(
                {"createTableColumnTypes": f"zone {_DERBY_TEXT}"}
                if self._is_derby
                else {}
            ),
        )

        columns = ", ".join(f'"{name}"' for name in KPI.names)
        zone_expr = (
            f'CAST({table}."zone" AS {_DERBY_TEXT})'
            if self._is_derby
            else f'{table}."zone"'
        )
        key_subquery = f'SELECT 1 FROM {delete_keys_table} k WHERE k."window_start" = {table}."window_start"'
        # Derby ignores trailing spaces in string comparisons, so compare lengths too.
        zone_condition = f'k."no_zone" = 0 AND k."zone" = {zone_expr} AND LENGTH(k."zone") = LENGTH({zone_expr})'
        # Index zone only on Derby, because other databases limit index key length.
        index_columns = '"window_start", "zone"' if self._is_derby else '"window_start"'
        self._transaction(
            changes.sparkSession,
            [
                f'CREATE INDEX {delete_keys_table.rpartition(".")[2]}_index ON {delete_keys_table} ({index_columns})',
                f"DELETE FROM {table} WHERE EXISTS ({key_subquery} AND {zone_condition})",
                f'DELETE FROM {table} WHERE "zone" IS NULL AND EXISTS ({key_subquery} AND k."no_zone" = 1)',
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {upserts_table}",
                f"DROP TABLE {upserts_table}",
                f"DROP TABLE {delete_keys_table}",
            ],
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether ``table`` exists."""
        with self._connection(spark) as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                # SQLSTATE class 42 covers references to undefined objects.
                if not (error.java_exception.getSQLState() or "").startswith("42"):
                    raise
                return False
        return True

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _options(self, **overrides: str) -> dict[str, str]:
        defaults = {
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.batch_size),
        }
        if self._is_derby:
            # Derby stores Spark strings as CLOBs, which it cannot compare.
            defaults["pushDownPredicate"] = "false"
        return {**defaults, **self.properties, **overrides}

    def _window_ranges(
        self, spark: SparkSession, table: str, filter_sql: str
    ) -> list[str]:
        """Build JDBC partition predicates from window quantiles. A 1970 outlier would skew fixed-width ranges."""
        windows_subquery = (
            f'(SELECT DISTINCT "window_start" FROM {table} WHERE {filter_sql}) windows'
        )
        probabilities = [index / self.connections for index in range(self.connections)]
        quantiles = F.percentile_approx("window_start", probabilities).cast(
            "array<string>"
        )
        range_starts = (
            spark.read.jdbc(self.url, windows_subquery, properties=self._options())
            .select(quantiles)
            .first()[0]
            or []
        )
        boundaries = sorted(set(range_starts[1:]))
        lower_bounds = [
            "1 = 1",
            *[f"\"window_start\" >= '{boundary}'" for boundary in boundaries],
        ]
        upper_bounds = [
            *[f"\"window_start\" < '{boundary}'" for boundary in boundaries],
            "1 = 1",
        ]
        first, *rest = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        return [
            f"({filter_sql}) AND ({predicate})"
            for predicate in (f'{first} OR "window_start" IS NULL', *rest)
        ]

    def _swap_stand_ins(
        self, rows: DataFrame, replacements: Sequence[tuple[float, float]]
    ) -> DataFrame:
        if not self._is_derby:
            return rows
        column_exprs = {}
        for name in [f.name for f in rows.schema if f.dataType == DoubleType()]:
            column_exprs[name] = F.col(name)
            for old, new in replacements:
                column_exprs[name] = F.when(F.col(name) == old, new).otherwise(
                    column_exprs[name]
                )
            has_collision = F.col(name).isin([new for _, new in replacements])
            collision_error = F.raise_error(
                f"{name} has a value that stands for NaN or infinity in this database"
            )
            column_exprs[name] = F.when(has_collision, collision_error).otherwise(
                column_exprs[name]
            )
        return rows.withColumns(column_exprs)

    def _load(self, rows: DataFrame, table: str, **options: str) -> None:
        """Overwrite a staging table with ``rows``, retrying on a row count mismatch such as a task committing twice."""
        expected_count = rows.count()
        num_partitions = min(
            self.connections, max(1, math.ceil(expected_count / self.batch_size))
        )
        encoded_rows = self._swap_stand_ins(rows, _NON_FINITE_SENTINELS).repartition(
            num_partitions
        )
        for _ in range(_LOAD_ATTEMPTS):
            encoded_rows.write.jdbc(
                self.url, table, "overwrite", self._options(**options)
            )
            loaded_count = self._count(rows.sparkSession, table)
            if loaded_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d; loading it again",
                table,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(f"could not load exactly {expected_count} rows into {table}")

    def _count(self, spark: SparkSession, table: str) -> int:
        with self._connection(spark) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def _transaction(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        """Open a JDBC connection from the driver JVM. Uncommitted changes are rolled back on exit."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def embedded_database(spark: SparkSession, folder: str) -> Database:
    """Return an embedded Derby database in a local folder. It needs no server, but only works in local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; give the JDBC URL of a database server"
        )
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    # Derby interprets a name starting with "//" as a server address.
    path = Location(spark, folder).path if folder.startswith("file:") else folder
    return Database(f"jdbc:derby:{path};create=true")
