"""Tests that tables remain consistent when a write fails or is interrupted."""

import random
import re

import pytest
from pyspark.sql import functions as F

from roadflow.functions.times import DAY, KPI_WINDOW
from roadflow.jobs.kpi_table import BY_WINDOW_DAY, read_kpis
from roadflow.jobs.maintenance import file_statistics, maintain_table
from roadflow.schemas import ZONE_WINDOW
from roadflow.sources.database import embedded_database
from roadflow.sources.tables import Layout, Table
from tests.compare import assert_rows
from tests.datasets import NOON, make_kpi, make_kpi_df

EXISTING_KPIS = [make_kpi(NOON, zone=None), make_kpi(NOON), make_kpi(NOON + DAY)]
UPSERT_KPIS = [make_kpi(NOON, 0.9, zone=None), make_kpi(NOON + 2 * DAY, 0.9)]
EXPECTED_MERGED_KPIS = [*UPSERT_KPIS, *EXISTING_KPIS[1:]]


class SimulatedFailure(Exception):
    pass


def inject_task_failure(df):
    return df.withColumn(
        "avg_speed",
        F.when(F.rand() < 2, F.raise_error("lost the input")).otherwise(1.0),
    )


@pytest.fixture
def table(spark, work):
    kpi_table = Table(spark, work.table("kpis"), BY_WINDOW_DAY)
    kpi_table.replace(make_kpi_df(spark, EXISTING_KPIS))
    return kpi_table


def test_failed_replace_or_upsert_preserves_existing_rows(spark, table):
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="lost the input"):
            write(inject_task_failure(make_kpi_df(spark, UPSERT_KPIS)))
        assert_rows(table.read(), EXISTING_KPIS)


def test_upsert_matches_null_keys_and_preserves_existing_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(make_kpi_df(spark, UPSERT_KPIS))
    assert_rows(table.read(), EXPECTED_MERGED_KPIS)
    assert files_before and files_before <= set(table.read().inputFiles())


def test_upsert_can_empty_and_repopulate_partition(spark, table):
    table.upsert(make_kpi_df(spark, []), removed=make_kpi_df(spark, EXISTING_KPIS[2:]))
    assert_rows(table.read(), EXISTING_KPIS[:2])
    table.upsert(make_kpi_df(spark, [make_kpi(NOON + DAY + KPI_WINDOW)]))
    assert_rows(table.read(), [*EXISTING_KPIS[:2], make_kpi(NOON + DAY + KPI_WINDOW)])


def test_uncommitted_upsert_is_never_visible(spark, table, monkeypatch):
    def fail_commit(*_):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "_switch_to", fail_commit)
        table.upsert(make_kpi_df(spark, UPSERT_KPIS), mark="second")
    assert_rows(table.read(), EXISTING_KPIS)

    new_kpi = make_kpi(NOON + 3 * DAY)
    Table(spark, table.name, BY_WINDOW_DAY).upsert(make_kpi_df(spark, [new_kpi]))
    assert_rows(table.read(), [*EXISTING_KPIS, new_kpi])
    assert table.mark() is None


def test_upsert_writes_only_changed_rows_regardless_of_partition_size(spark, work):
    table = Table(spark, work.table("kpis"), BY_WINDOW_DAY)
    table.replace(
        make_kpi_df(spark, [make_kpi(NOON, zone=f"zone {n}") for n in range(500)])
    )
    files_before = set(table.read().inputFiles())
    table.upsert(make_kpi_df(spark, [make_kpi(NOON, 0.9, zone="zone 7")]))
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - files_before).count() == 1
    )
    assert table.read().count() == 500


@pytest.mark.parametrize("compact_after", [None, "good", "bad"])
def test_rollback_reverts_only_latest_upsert(spark, table, compact_after):
    for mark, rows in (
        ("good", UPSERT_KPIS),
        ("bad", [make_kpi(NOON, 77.0), make_kpi(NOON + 9 * DAY)]),
    ):
        table.upsert(make_kpi_df(spark, rows), mark=mark)
        if compact_after == mark:
            table.compact()
    Table(spark, table.name).roll_back()
    assert_rows(table.read(), EXPECTED_MERGED_KPIS)
    assert table.mark() == "good"
    table.roll_back()
    assert_rows(table.read(), EXISTING_KPIS)


def get_files_by_day(table):
    return {
        re.search("event_day=([^/]*)", path)[1]: path
        for path in table.read().inputFiles()
    }


def test_compaction_rewrites_only_partitions_with_upserts(spark, table):
    files_before = get_files_by_day(table)
    for row in UPSERT_KPIS:
        table.upsert(make_kpi_df(spark, [row]), mark="kept")
    assert table.unfolded_upserts() == 2
    expired_paths = maintain_table(Table(spark, table.name), keep_versions=1)
    files_after = get_files_by_day(table)
    assert (table.unfolded_upserts(), table.mark()) == (0, "kept")
    assert (
        files_after["2025-03-18"] == files_before["2025-03-18"]
        and files_after["2025-03-17"] != files_before["2025-03-17"]
    )
    assert len(expired_paths) == 3 and files_before["2025-03-17"].rpartition("/")[
        0
    ].endswith(expired_paths[0].removeprefix("file:"))
    assert_rows(spark.table(table.name).drop("event_day"), EXPECTED_MERGED_KPIS)
    with pytest.raises(ValueError, match="no earlier version"):
        table.roll_back()


def test_interleaved_writes_compactions_expiries_and_rollbacks_match_reference_model(
    spark, work
):
    rng = random.Random(5)
    table = Table(spark, work.table("hourly_tokens"), BY_WINDOW_DAY)
    snapshots = [{}]
    table.replace(make_kpi_df(spark, []))
    keys = [
        (zone, start)
        for zone in ("Ring", None)
        for start in (NOON, NOON + DAY, NOON + 2 * DAY, None)
    ]
    for step, operation in enumerate("u u c u r c e u c b u u b c e r c e".split()):
        rows = {
            key: (key[0], float(step), 1, 0.5, "NORMAL", key[1], None)
            for key in rng.sample(keys, 3)
        }
        if operation == "u":
            table.upsert(make_kpi_df(spark, rows.values()))
            snapshots.append(snapshots[-1] | rows)
        elif operation == "r":
            table.upsert(
                make_kpi_df(spark, []), removed=make_kpi_df(spark, rows.values())
            )
            snapshots.append(
                {key: row for key, row in snapshots[-1].items() if key not in rows}
            )
        elif operation == "b":
            table.roll_back()
            snapshots.pop()
        else:
            table.compact() if operation == "c" else table.expire(keep=1)
        assert_rows(read_kpis(spark, table.name), snapshots[-1].values())


def test_unpartitioned_table_supports_upserts(spark, work):
    table = Table(spark, work.table("flat"), Layout(ZONE_WINDOW))
    table.upsert(make_kpi_df(spark, EXISTING_KPIS))
    table.upsert(make_kpi_df(spark, UPSERT_KPIS))
    assert_rows(table.read(), EXPECTED_MERGED_KPIS)


def test_upsert_and_partition_overwrite_require_layout(spark, table):
    table_without_layout = Table(spark, table.name)
    for write in (
        table_without_layout.upsert,
        table_without_layout.overwrite_partitions,
    ):
        with pytest.raises(ValueError, match="needs a layout"):
            write(make_kpi_df(spark, UPSERT_KPIS))
    assert_rows(table.read(), EXISTING_KPIS)


def test_rollback_skips_already_reverted_versions(spark, table):
    for rows in (UPSERT_KPIS, []):
        table.replace(make_kpi_df(spark, rows))
        assert_rows(table.read(), rows)
        table.roll_back()
        assert_rows(table.read(), EXISTING_KPIS)
    with pytest.raises(ValueError, match="no earlier version"):
        table.roll_back()


def test_maintenance_compacts_and_expires_versions_without_deleting_files(spark, work):
    rows = [make_kpi(NOON + n * KPI_WINDOW) for n in range(40)]
    table = Table(spark, work.table("kpis"))
    table.replace(make_kpi_df(spark, rows[:1]))
    table.replace(make_kpi_df(spark, rows).repartition(10), mark="kept")
    assert file_statistics(table).first().files == 10

    expired_paths = maintain_table(table, keep_versions=2)
    assert file_statistics(table).select("rows", "files").first() == (40, 1)
    assert_rows(table.read(), rows)
    assert table.mark() == "kept" and len(table.history()) == 2
    assert [spark.read.parquet(path).count() for path in expired_paths] == [1]
    assert maintain_table(table, keep_versions=2) == []


def test_expiry_preserves_current_version_and_similarly_named_tables(spark, work):
    mixed_case_table = Table(spark, work.table("Kpis"))
    same_prefix_table = Table(spark, work.table("kpis__vehicles"))
    for table in (mixed_case_table, mixed_case_table, same_prefix_table):
        table.replace(make_kpi_df(spark, EXISTING_KPIS))
    assert len(mixed_case_table.expire(keep=1)) == 1
    assert_rows(mixed_case_table.read(), EXISTING_KPIS)
    assert_rows(same_prefix_table.read(), EXISTING_KPIS)


def test_compaction_preserves_partitioning(spark, table):
    Table(spark, table.name).compact(files=2)
    table.upsert(make_kpi_df(spark, UPSERT_KPIS))
    assert_rows(table.read(), EXPECTED_MERGED_KPIS)


def test_replace_rejects_table_not_created_by_roadflow(spark, work):
    make_kpi_df(spark, EXISTING_KPIS).write.saveAsTable(work.table("theirs"))
    with pytest.raises(ValueError, match="left alone"):
        Table(spark, work.table("theirs")).replace(make_kpi_df(spark, UPSERT_KPIS))
    assert_rows(spark.table(work.table("theirs")), EXISTING_KPIS)


def test_writes_are_delegated_to_non_session_catalog(spark, work):
    spark.conf.set(
        "spark.sql.catalog.other",
        "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
    )
    spark.conf.set(
        "spark.sql.catalog.other.url",
        embedded_database(spark, work.folder("other")).url,
    )
    table = Table(spark, "other.APP.kpis", BY_WINDOW_DAY)
    for rows in (EXISTING_KPIS, UPSERT_KPIS):
        table.replace(make_kpi_df(spark, rows))
        assert_rows(table.read(), rows)
    # The MERGE is issued but fails because the JDBC catalog does not support row-level operations.
    with pytest.raises(Exception, match="MERGE INTO"):
        table.upsert(make_kpi_df(spark, EXISTING_KPIS))
    with pytest.raises(ValueError, match="takes no marks"):
        table.upsert(make_kpi_df(spark, EXISTING_KPIS), mark="first")
