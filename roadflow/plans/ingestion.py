"""Plans that ingest stream records, raw files and camera CSVs into clean tables, and audit the ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.columns import is_true
from roadflow.jobs import ingest, raw_zone
from roadflow.operators import feed, readings
from roadflow.sources.dataset import Dataset, Workspace
from roadflow.sources.tables import Table, by_day


def parse_event_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each reading's timestamp into ``event_time``, which is null if parsing fails."""
    return readings.with_finite_measures(
        readings.parse_event_time(Dataset(spark, data_folder).read("readings"))
    )


def raw_json_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the raw JSON Lines files into a typed table, quarantining invalid lines."""
    workspace = Workspace(spark)
    raw_folder = Dataset(spark, data_folder).unpack("raw_lines", workspace)
    return ingest.load_raw_files(
        spark,
        raw_folder,
        workspace.table("readings"),
        workspace.table("rejected_lines"),
    )


def raw_catalog_register(spark: SparkSession, data_folder: str) -> DataFrame:
    """Crawl the raw files, register a table over them, and return the discovered fields."""
    workspace = Workspace(spark)
    raw_folder = Dataset(spark, data_folder).unpack("raw_lines", workspace)
    return ingest.crawl_raw_files(spark, raw_folder, workspace.table("raw_readings"))


def raw_readings_salvage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Recover readings that were concatenated or split across lines during delivery."""
    return raw_zone.salvage_raw_files(
        Dataset(spark, data_folder).read("raw_lines"),
        Workspace(spark).table("salvaged"),
    )


def raw_zone_compact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compact each hour's raw files, dropping duplicate deliveries, and read back the result."""
    workspace = Workspace(spark)
    lines = Dataset(spark, data_folder).read("raw_lines")
    raw_zone.compact_raw_files(
        lines, workspace.folder("compacted"), workspace.table("file_copies")
    )
    return raw_zone.read_compacted(spark, workspace.folder("compacted"))


def camera_metadata_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate the camera CSVs and store one row per camera."""
    workspace = Workspace(spark)
    csv_lines = Dataset(spark, data_folder).read("camera_csv_lines")
    return ingest.load_cameras(
        csv_lines, workspace.table("cameras"), workspace.table("rejected_lines")
    )


def camera_metadata_merge(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the camera CSVs into a copy of the registry, and return it with each camera's change type."""
    dataset = Dataset(spark, data_folder)
    workspace = Workspace(spark)
    Table(spark, workspace.table("cameras"), ingest.BY_CAMERA).replace(
        dataset.read("cameras")
    )
    return ingest.merge_cameras(
        dataset.read("camera_csv_lines"),
        workspace.table("cameras"),
        workspace.table("rejected_lines"),
    )


def readings_curate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Store valid readings partitioned by day, quarantine the rest, and return all with their validation results."""
    workspace = Workspace(spark)
    raw_readings = Dataset(spark, data_folder).read("readings")
    return ingest.curate_readings(
        raw_readings, workspace.table("curated"), workspace.table("quarantine")
    )


def readings_repair(spark: SparkSession, data_folder: str) -> DataFrame:
    """Normalize the readings' camera IDs and zones against the registry, then store and return the result."""
    dataset = Dataset(spark, data_folder)
    workspace = Workspace(spark)
    source_tables = (
        dataset.register(name, workspace) for name in ("readings", "cameras")
    )
    return ingest.repair_raw_table(spark, *source_tables, workspace.table("repaired"))


def readings_deduplicate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate readings by camera and event time, then store and return the result."""
    table = Table(
        spark, Workspace(spark).table("unique_readings"), by_day("event_time")
    )
    table.replace(readings.deduplicate(Dataset(spark, data_folder).timed_readings()))
    return table.read()


def classify_status(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive each reading's status from its congestion, alongside the device-reported status."""
    return readings.classify_status(Dataset(spark, data_folder).read("readings"))


def enrich_with_cameras(spark: SparkSession, data_folder: str) -> DataFrame:
    """Enrich each reading with its camera's registered zone, location and installation year."""
    dataset = Dataset(spark, data_folder)
    return readings.enrich_with_cameras(
        dataset.read("readings"), dataset.read("cameras")
    )


def keyed_record_encode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode readings as keyed records for the broker, reporting those without a valid key in a table."""
    raw_readings = Dataset(spark, data_folder).read("readings")
    return ingest.prepare_replay(
        raw_readings, Workspace(spark).table("unkeyed_readings")
    )


def keyed_record_decode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Decode stream records into typed readings, flagging malformed records and partition key mismatches."""
    return feed.decode_keyed_records(
        Dataset(spark, data_folder).read("stream_records")
    ).select(
        "record_id",
        "well_formed",
        "camera_id",
        "event_time",
        "zone",
        "vehicle_count",
        "avg_speed",
        "congestion_index",
        "status",
        is_true(F.col("camera_id") == F.col("partition_key")).alias("key_matches"),
    )


def ingest_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count accepted and rejected lines per raw file, by rejection reason."""
    return feed.ingest_audit(Dataset(spark, data_folder).read("raw_lines"))


def delivery_reconciliation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconcile stream records with the raw files to find missing, duplicated or corrupted lines."""
    dataset = Dataset(spark, data_folder)
    return feed.reconcile_delivery(
        dataset.read("stream_records"), dataset.read("raw_lines")
    )


def arrival_lateness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the readings and windows that each candidate watermark would miss."""
    return feed.arrival_lateness(Dataset(spark, data_folder).read("stream_records"))
