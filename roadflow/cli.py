"""Command-line interface: ``python -m roadflow <command>``, with tables, folders and connections as options.

Each command is a function below. Its parameters become CLI options and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadflow import plans
from roadflow.functions.levels import ALERT_THRESHOLD
from roadflow.jobs import ingest, maintenance, raw_zone, reporting, run_gate, serving
from roadflow.jobs.chain import ChainSettings, run_chain
from roadflow.jobs.governance import ReaderGroup, create_governed_views
from roadflow.jobs.kpi_table import (
    KpiRefresh,
    backfill_kpis,
    export_alerts,
    read_kpis,
    read_raw_readings,
    rebuild_kpis,
)
from roadflow.models.hour_ahead import train_congestion_model
from roadflow.operators.feed import readings_from_lines, readings_from_records
from roadflow.operators.forecasts import hourly_history
from roadflow.schemas import STREAM_RECORD
from roadflow.session import open_session
from roadflow.sources.database import Database
from roadflow.sources.exports import write_report
from roadflow.sources.files import (
    TARGET_FILE_BYTES,
    read_numbered_lines,
    read_raw_files,
    read_lines_stream,
)
from roadflow.sources.folders import Location
from roadflow.sources.records import BATCH_BYTES, send_records, read_records_stream
from roadflow.sources.tables import Table, read_table
from roadflow.streaming import backlog, jams, monitoring
from roadflow.streaming import kpis as live
from roadflow.streaming.landing import land_records, register_landed_readings
from roadflow.streaming.runner import StreamOptions, await_queries

# Read credentials from the environment to keep them out of process lists and shell history.
_CREDENTIAL_VARIABLES = {
    "user": "ROADFLOW_JDBC_USER",
    "password": "ROADFLOW_JDBC_PASSWORD",
}

_OPTION_HELP = {
    "source": "the record stream: a folder of Parquet files, or kafka://SERVERS/TOPIC",
    "target": "kafka://SERVERS/TOPIC, or a new folder for Parquet files",
    "checkpoint": "a shared folder that only this stream uses",
    "interval_seconds": "keep running and buffer this long between batches; 0 catches up and ends",
    "batch_megabytes": "how much input one batch takes at most; the rest waits for the next",
    "file_megabytes": "about how large a file gets at most",
    "roll_over": "also compact each hour in place as soon as it is finished",
    "open_hours": "how many of the latest hours are left as they landed",
    "allowed_share": "the share of impossible rows above which a run is held back",
    "policy_file": 'JSON: {"sources": {NAME: TABLE}, "groups": [{"name", "columns": {NAME: [...]}, "all_zones"}]}',
    "lateness_minutes": "how far event time may be from arrival time",
    "jdbc_url": f"the serving database; log in with {' and '.join(_CREDENTIAL_VARIABLES.values())}",
    "checksum_table": "where to note each day as it was served, so that the next run reads only changed days",
    "connections": "how many tasks may talk to the database at once",
    "output": "a folder to save the result in as CSV; without one, the first rows are shown",
    "start_from": "a raw table to begin both tables anew from",
    "day": "merge just this arrival day, such as 2025-03-17",
    "test_from": "the first day that is held out for testing, such as 2025-03-13",
    "model_folder": "where the model is stored; training needs a new folder",
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _database(url: str, connections: int) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return Database(url, credentials, connections)


def _build_stream_options(checkpoint: str, interval_seconds: float) -> StreamOptions:
    return StreamOptions(checkpoint, timedelta(seconds=interval_seconds) or None)


def _write_or_show(df: DataFrame, output: str) -> None:
    if output:
        write_report(df, output)
    else:
        df.show(50, truncate=False)


@_command
def replay(
    spark: SparkSession, raw_table: str, target: str, unkeyed_table: str
) -> None:
    """Replay a table's readings to the broker, keyed by camera, and report readings without a key."""
    send_records(
        ingest.prepare_replay(ingest.read_readings(spark, raw_table), unkeyed_table),
        target,
    )


@_command
def land(
    spark: SparkSession,
    source: str,
    raw_folder: str,
    checkpoint: str,
    file_megabytes: int = TARGET_FILE_BYTES >> 20,
    roll_over: bool = False,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Land the record stream as raw JSON-lines files partitioned by hour."""
    records = read_records_stream(spark, source, batch_megabytes << 20)
    job = raw_zone.land_and_roll_over if roll_over else land_records
    await_queries(
        job(
            records,
            raw_folder,
            _build_stream_options(checkpoint, interval_seconds),
            file_megabytes << 20,
        )
    )


@_command
def roll_over(
    spark: SparkSession,
    raw_folder: str,
    file_megabytes: int = TARGET_FILE_BYTES >> 20,
    open_hours: int = 1,
) -> None:
    """Compact the closed hourly partitions of a landing folder in place while ingestion continues."""
    raw_zone.roll_over(spark, raw_folder, file_megabytes << 20, open_hours)


@_command
def register(spark: SparkSession, raw_folder: str, raw_table: str) -> None:
    """Register the readings in a landing folder as the raw table."""
    register_landed_readings(spark, raw_folder, raw_table)


@_command
def crawl(
    spark: SparkSession, raw_folder: str, raw_table: str, output: str = ""
) -> None:
    """Infer the schema of arbitrary JSON-lines files and register a table over them."""
    _write_or_show(ingest.crawl_raw_files(spark, raw_folder, raw_table), output)


@_command
def load(
    spark: SparkSession, raw_folder: str, readings_table: str, quarantine_table: str
) -> None:
    """Load JSON-lines files into a typed table and quarantine malformed lines."""
    ingest.load_raw_files(spark, raw_folder, readings_table, quarantine_table)


@_command
def salvage(spark: SparkSession, raw_folder: str, salvaged_table: str) -> None:
    """Recover readings from concatenated or multiline records in JSON-lines files."""
    raw_zone.salvage_raw_files(read_raw_files(spark, raw_folder), salvaged_table)


@_command
def compact_raw(
    spark: SparkSession,
    raw_folder: str,
    target_folder: str,
    copies_table: str,
    file_megabytes: int = TARGET_FILE_BYTES >> 20,
) -> None:
    """Compact small raw files into larger ones and record duplicate file deliveries."""
    if f"{Location(spark, target_folder)}/".startswith(
        f"{Location(spark, raw_folder)}/"
    ):
        raise ValueError(
            "the target must lie outside the raw folder; roll-over compacts a landing folder in place"
        )
    raw_zone.compact_raw_files(
        read_raw_files(spark, raw_folder),
        target_folder,
        copies_table,
        file_megabytes << 20,
    )


@_command
def curate(
    spark: SparkSession, raw_table: str, curated_table: str, quarantine_table: str
) -> None:
    """Write valid readings partitioned by day and quarantine the rest."""
    ingest.curate_readings(
        ingest.read_readings(spark, raw_table), curated_table, quarantine_table
    )


@_command
def repair(
    spark: SparkSession, raw_table: str, camera_table: str, repaired_table: str
) -> None:
    """Normalize camera ids and zones and fill missing zones from the camera registry, then write the readings."""
    ingest.repair_raw_table(spark, raw_table, camera_table, repaired_table)


@_command
def cameras(
    spark: SparkSession,
    sheet_folder: str,
    camera_table: str,
    quarantine_table: str,
    merge: bool = False,
) -> None:
    """Overwrite the camera registry from CSV files, or merge them into it."""
    job = ingest.merge_cameras if merge else ingest.load_cameras
    job(read_numbered_lines(spark, sheet_folder), camera_table, quarantine_table)


@_command
def rebuild(
    spark: SparkSession,
    raw_table: str,
    kpi_table: str,
    alert_folder: str,
    hourly_table: str = "",
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Rebuild the KPI table from all raw readings and export its alerts."""
    rebuild_kpis(
        spark, raw_table, kpi_table, alert_folder, hourly_table or None, threshold
    )


@_command
def alerts(spark: SparkSession, kpi_table: str, alert_folder: str) -> None:
    """Re-export the KPI table's critical windows, e.g. after a backfill, refresh or rollback."""
    export_alerts(spark, kpi_table, alert_folder)


@_command
def backfill(spark: SparkSession, raw_table: str, kpi_table: str) -> None:
    """Recompute and upsert the windows covered by the raw readings, preserving older history."""
    backfill_kpis(read_raw_readings(spark, raw_table), kpi_table)


@_command
def refresh(
    spark: SparkSession,
    record_folder: str,
    kpi_table: str,
    ledger_table: str,
    start_from: str = "",
    day: str = "",
) -> None:
    """Merge the stream records that have arrived since the last refresh into the KPI table."""
    job = KpiRefresh(spark, kpi_table, ledger_table)
    records = spark.read.schema(STREAM_RECORD).parquet(record_folder)
    if start_from:
        job.start_from(read_raw_readings(spark, start_from))
    if day:
        job.merge_day(records, date.fromisoformat(day))
    else:
        job.catch_up(records)


@_command
def gate(
    spark: SparkSession,
    runs_table: str,
    kpi_table: str,
    log_table: str,
    held_table: str,
    allowed_share: float = run_gate.MAX_INVALID_RATIO,
) -> None:
    """Upsert each new run into the KPI table or quarantine the entire run, and log the changes."""
    run_gate.gate_runs(
        read_table(spark, runs_table), kpi_table, log_table, held_table, allowed_share
    )


@_command
def publish(
    spark: SparkSession,
    kpi_table: str,
    jdbc_url: str,
    target_table: str,
    connections: int = 8,
) -> None:
    """Overwrite the serving table with the KPI table."""
    serving.publish_kpis(
        spark, kpi_table, _database(jdbc_url, connections), target_table
    )


@_command
def sync(
    spark: SparkSession,
    kpi_table: str,
    jdbc_url: str,
    target_table: str,
    checksum_table: str = "",
    connections: int = 8,
) -> None:
    """Sync the KPI table to the serving table, applying only the differences."""
    if checksum_table:
        serving.sync_changed_days(
            spark,
            kpi_table,
            _database(jdbc_url, connections),
            target_table,
            checksum_table,
        )
    else:
        serving.sync_kpis(
            spark, kpi_table, _database(jdbc_url, connections), target_table
        )


@_command
def reports(spark: SparkSession, kpi_table: str, report_folder: str) -> None:
    """Save the four standard reports as CSV."""
    reporting.save_reports(spark, kpi_table, report_folder)


@_command
def sql(
    spark: SparkSession, raw_table: str, kpi_table: str, file: str, output: str = ""
) -> None:
    """Run a SQL statement from a file against traffic_readings, traffic_live, traffic_alerts and traffic_data."""
    stmt = Path(file).read_text()
    _write_or_show(
        reporting.run_sql(
            read_raw_readings(spark, raw_table), read_kpis(spark, kpi_table), stmt
        ),
        output,
    )


@_command
def chain(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    raw_folder: str,
    raw_table: str,
    kpi_table: str,
    alert_folder: str,
    jdbc_url: str,
    target_table: str,
    report_folder: str,
    connections: int = 8,
) -> None:
    """Run the end-to-end pipeline: land, register, rebuild, publish and report."""
    database = _database(jdbc_url, connections)
    settings = ChainSettings(
        checkpoint,
        raw_folder,
        raw_table,
        kpi_table,
        alert_folder,
        database,
        target_table,
        report_folder,
    )
    run_chain(read_records_stream(spark, source), settings)


@_command
def live_kpis(
    spark: SparkSession,
    source: str,
    kpi_table: str,
    set_aside_folder: str,
    checkpoint: str,
    lateness_minutes: float = 240,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Incrementally update the KPI table from the record stream."""
    options = _build_stream_options(checkpoint, interval_seconds)
    lateness = timedelta(minutes=lateness_minutes)
    records = read_records_stream(spark, source, batch_megabytes << 20)
    await_queries(
        live.keep_zone_kpis(records, kpi_table, set_aside_folder, options, lateness)
    )


@_command
def catch_up(
    spark: SparkSession,
    source: str,
    kpi_table: str,
    log_table: str,
    checkpoint: str,
    batch_records: int = 10_000_000,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Process a backlog of records into a KPI table in bounded batches, logging progress per batch."""
    records = read_records_stream(spark, source, batch_megabytes << 20)
    options = StreamOptions(checkpoint)
    await_queries(
        backlog.process_backlog(records, kpi_table, log_table, options, batch_records)
    )


@_command
def live_alerts(
    spark: SparkSession,
    source: str,
    alert_folder: str,
    checkpoint: str,
    lateness_minutes: float = 240,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Append a final alert for every critical window once it has closed."""
    options = _build_stream_options(checkpoint, interval_seconds)
    lateness = timedelta(minutes=lateness_minutes)
    records = read_records_stream(spark, source, batch_megabytes << 20)
    await_queries(live.emit_critical_alerts(records, alert_folder, options, lateness))


@_command
def live_hourly(
    spark: SparkSession,
    raw_folder: str,
    hourly_table: str,
    checkpoint: str,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Incrementally update hourly congestion from raw files as they land."""
    readings = readings_from_lines(
        read_lines_stream(spark, raw_folder, batch_bytes=batch_megabytes << 20)
    )
    await_queries(
        live.keep_hourly_congestion(
            readings, hourly_table, _build_stream_options(checkpoint, interval_seconds)
        )
    )


@_command
def live_monitor(
    spark: SparkSession,
    source: str,
    camera_table: str,
    database: str,
    checkpoint: str,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Stream updates to feed_metrics, camera_state and silent_cameras in a catalog database."""
    records = read_records_stream(spark, source, batch_megabytes << 20)
    registry = read_table(spark, camera_table)
    options = _build_stream_options(checkpoint, interval_seconds)
    await_queries(
        monitoring.maintain_feed_metrics(
            records, f"{database}.feed_metrics", options.for_output("metrics")
        ),
        monitoring.maintain_camera_state(
            records, registry, f"{database}.camera_state", options.for_output("state")
        ),
        monitoring.maintain_silent_cameras(
            records,
            registry,
            f"{database}.silent_cameras",
            options.for_output("silent"),
        ),
    )


@_command
def live_jams(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint: str,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Stream updates to sliding_congestion, congestion_sessions and critical_readings in a catalog database."""
    readings = readings_from_records(
        read_records_stream(spark, source, batch_megabytes << 20)
    )
    options = _build_stream_options(checkpoint, interval_seconds)
    await_queries(
        live.keep_sliding_congestion(
            readings, f"{database}.sliding_congestion", options.for_output("sliding")
        ),
        jams.maintain_congestion_sessions(
            readings, f"{database}.congestion_sessions", options.for_output("sessions")
        ),
        jams.maintain_confirmed_jams(
            readings, f"{database}.critical_readings", options.for_output("confirmed")
        ),
    )


@_command
def train(
    spark: SparkSession, raw_table: str, test_from: str, model_folder: str
) -> None:
    """Train, evaluate and save the hour-ahead congestion model."""
    hourly = hourly_history(read_raw_readings(spark, raw_table))
    train_congestion_model(
        hourly, datetime.fromisoformat(test_from).replace(tzinfo=UTC), model_folder
    )


@_command
def live_forecasts(
    spark: SparkSession,
    source: str,
    model_folder: str,
    forecast_table: str,
    checkpoint: str,
    interval_seconds: float = 0,
    batch_megabytes: int = BATCH_BYTES >> 20,
) -> None:
    """Incrementally update each zone's hour-ahead forecast using a saved model."""
    readings = readings_from_records(
        read_records_stream(spark, source, batch_megabytes << 20)
    )
    options = _build_stream_options(checkpoint, interval_seconds)
    await_queries(live.keep_forecasts(readings, model_folder, forecast_table, options))


@_command
def maintain(spark: SparkSession, table: str, keep_versions: int = 3) -> None:
    """Compact a table if needed, expire its old versions, and print their folders."""
    for folder in maintenance.maintain_table(Table(spark, table), keep_versions):
        print(folder)


@_command
def history(spark: SparkSession, table: str) -> None:
    """Print the timestamp, operation type and progress marker of each retained run of a table."""
    for run in Table(spark, table).runs():
        print(
            datetime.fromtimestamp(run.number // 10**6, UTC).isoformat(),
            run.kind,
            run.mark or "",
        )


@_command
def roll_back(spark: SparkSession, table: str) -> None:
    """Roll back a table's most recent overwrite or upsert."""
    Table(spark, table).roll_back()


@_command
def govern(
    spark: SparkSession, policy_file: str, grants_table: str, database: str
) -> None:
    """Create views that restrict each reader group to its permitted zones and columns."""
    policy = json.loads(Path(policy_file).read_text())
    groups = [ReaderGroup(**group) for group in policy["groups"]]
    for view in create_governed_views(
        spark, database, policy["sources"], grants_table, groups
    ).values():
        print(view)


@_command
def query(spark: SparkSession, name: str, data_folder: str, output: str = "") -> None:
    """Run a predefined query on a dataset folder."""
    _write_or_show(plans.available()[name](spark, data_folder), output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road-sensor analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[1:]:
            kwargs = {"help": _OPTION_HELP.get(parameter.name)}
            if parameter.annotation is bool:
                kwargs["action"] = "store_true"
            elif parameter.default is parameter.empty:
                kwargs.update(type=parameter.annotation, required=True)
            else:
                kwargs.update(type=parameter.annotation, default=parameter.default)
            if function is query and parameter.name == "name":
                kwargs.update(
                    choices=sorted(plans.available()),
                    metavar="NAME",
                    help="one of: %(choices)s",
                )
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    conf_args = options.pop("conf")
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("roadflow").setLevel(logging.INFO)
        # Use the Hive catalog so tables outlive the process; the default catalog is in-memory.
        catalog_conf = (
            {} if command == "query" else {"spark.sql.catalogImplementation": "hive"}
        )
        user_conf = dict(pair.split("=", 1) for pair in conf_args)
        spark = open_session(
            f"roadflow {command}", master, {**catalog_conf, **user_conf}
        )
    _COMMANDS[command](spark, **options)
