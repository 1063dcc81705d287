"""Access to a dataset: a folder containing the platform's tables, each a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.operators.readings import with_valid_event_time
from roadflow.session import configure, shared_folder
from roadflow.sources.database import Database, embedded_database
from roadflow.sources.files import unpack_lines
from roadflow.sources.records import read_parquet_stream
from roadflow.sources.tables import sql_text

TABLES = {
    "readings": schemas.READING,
    "stream_records": schemas.STREAM_RECORD,
    "raw_lines": schemas.FILE_LINE,
    "cameras": schemas.CAMERA,
    "camera_csv_lines": schemas.FILE_LINE,
    "stored_kpis": schemas.KPI,
    "served_kpis": schemas.KPI,
    "kpi_runs": schemas.KPI_RUN,
    "reader_zones": schemas.ZONE_GRANT,
    "reader_columns": schemas.COLUMN_GRANT,
}

# Spark config prefix for the serving database's connection settings: url, user, password and so on.
SERVING_CONFIG_PREFIX = "spark.roadflow.serving."


class Dataset:
    """Read-only access to the tables in a dataset folder, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLES`` as a batch DataFrame."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def timed_readings(self) -> DataFrame:
        """Return the readings that have a valid timestamp, parsed into ``event_time``."""
        return with_valid_event_time(self.read("readings"))

    def stream(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLES`` as a streaming DataFrame."""
        # The file stream source rejects a single-file path, but accepts a glob that matches one file.
        return read_parquet_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", TABLES[name]
        )

    def register(self, name: str, workspace: Workspace) -> str:
        """Register a table listed in ``TABLES`` in the workspace database, and return its qualified name."""
        table = workspace.table(name)
        self.spark.catalog.createTable(
            table, f"{self.folder}/{name}.parquet", "parquet", TABLES[name]
        )
        return table

    def unpack(self, name: str, workspace: Workspace) -> str:
        """Reconstruct text files in the workspace from a table of file lines, and return the output folder."""
        unpack_lines(self.read(name), workspace.folder(name))
        return workspace.folder(name)


class Workspace:
    """An isolated catalog database and folder in the cluster's shared storage, for the outputs of one run."""

    def __init__(self, spark: SparkSession):
        self.spark = configure(spark)
        self.database = f"roadflow_{uuid4().hex[:12]}"
        self.root = f"{shared_folder(spark)}/{self.database}"
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION {sql_text(self.folder('tables'))}"
        )

    def folder(self, name: str) -> str:
        """Return the path of a folder in the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace."""
        return f"{self.database}.{name}"

    def serving(self) -> tuple[Database, str]:
        """Return the configured serving database (embedded Derby by default) and a table name for this run."""
        settings = {
            key.removeprefix(SERVING_CONFIG_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(SERVING_CONFIG_PREFIX)
        }
        url = settings.pop("url", None)
        database = (
            Database(url, settings)
            if url
            else embedded_database(self.spark, self.folder("serving"))
        )
        return database, f"{self.database}_kpis"
