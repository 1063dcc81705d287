"""Row- and column-level security views that restrict each reader group to its permitted zones and columns.

Spark does not enforce permissions. In the catalog that does, grant each group access to its
views only, not to the underlying tables.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.sources.tables import sql_name, sql_text


@dataclass(frozen=True)
class ReaderGroup:
    """Access policy for one group: the allowed ``columns`` per source, and either all zones or only granted ones.

    Unlisted sources and columns added later are denied by default.
    ``name`` prefixes the group's view names. ``grantee`` is its name in the grants table, if different.
    """

    name: str
    columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    all_zones: bool = False
    grantee: str | None = None


def load_reader_groups(
    zone_grants: DataFrame, column_grants: DataFrame, sources: Mapping[str, str]
) -> list[ReaderGroup]:
    """Load the groups with at least one column grant, collecting one row per group to the driver.

    Group, table and column names match exactly, without wildcards; grants on unknown names have no effect.
    View names derive from the group name, with a hash suffix to prevent collisions between similar names.
    """
    spark = zone_grants.sparkSession
    source_columns = {
        source: spark.table(table).columns for source, table in sources.items()
    }
    zone_access = zone_grants.groupBy("reader_group").agg(
        F.bool_or("all_zones").alias("all_zones")
    )
    table_column = F.struct("table_name", "column_name")
    column_access = column_grants.groupBy("reader_group").agg(
        F.collect_set(table_column).alias("on")
    )
    groups = []
    for row in column_access.join(zone_access, "reader_group", "left").collect():
        name_parts = re.findall("[a-z0-9]+", row.reader_group.lower()[:40])
        name = "_".join(
            ["group", *name_parts, sha256(row.reader_group.encode()).hexdigest()[:8]]
        )
        columns = {
            source: [c for c in names if (source, c) in row.on]
            for source, names in source_columns.items()
        }
        groups.append(ReaderGroup(name, columns, bool(row.all_zones), row.reader_group))
    return groups


def create_governed_views(
    spark: SparkSession,
    database: str,
    sources: Mapping[str, str],
    grants_table: str,
    groups: Sequence[ReaderGroup],
) -> dict[tuple[str, str], str]:
    """Create or replace a ``<group>__<source>`` view for each source that a group may read.

    ``sources`` maps aliases to catalog tables with a ``zone`` column. ``grants_table`` has one row per
    ``reader_group`` and ``zone``, and zones match with null-safe equality. Views read it at query time,
    so grant changes apply immediately. Views that these groups may no longer read are dropped.
    Returns the view names keyed by (group, source).
    """
    views = {}
    for group in groups:
        if not re.fullmatch(r"[a-z][a-z0-9]*(_[a-z0-9]+)*", group.name):
            raise ValueError(f"{group.name!r} is not a valid group name")
        if unknown_sources := set(group.columns) - set(sources):
            raise ValueError(
                f"{group.name} is given unknown sources: {sorted(unknown_sources)}"
            )
        grantee = sql_text(group.name if group.grantee is None else group.grantee)
        grant_query = f"SELECT 1 FROM {grants_table} AS g WHERE g.reader_group = {grantee} AND g.zone <=> shown.zone"
        for source, table in sources.items():
            view = f"{database}.{group.name}__{source}"
            if not group.columns.get(source):
                spark.sql(f"DROP VIEW IF EXISTS {view}")
                continue
            columns = ", ".join(map(sql_name, group.columns[source]))
            row_filter = "" if group.all_zones else f" WHERE EXISTS ({grant_query})"
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table} AS shown{row_filter}"
            )
            views[group.name, source] = view
    return views
