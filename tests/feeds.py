"""Synthetic streaming sources that tests populate one batch at a time."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from roadflow.schemas import STREAM_RECORD
from roadflow.sources.dataset import Workspace
from roadflow.sources.records import read_parquet_stream
from roadflow.streaming.runner import StreamOptions
from tests.datasets import as_arrow, make_payload


class Feed:
    """A file-based streaming source with one Parquet file per micro-batch."""

    def __init__(self, workspace: Workspace, schema=STREAM_RECORD):
        self.work, self.schema = workspace, schema
        self.folder = Path(workspace.folder("feed"))
        self.folder.mkdir(parents=True)
        self.options = StreamOptions(workspace.folder("checkpoint"))

    def add(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(
            as_arrow(self.schema, rows) if isinstance(rows, list) else rows, path
        )
        os.utime(path, (1e9 + file_index, 1e9 + file_index))

    def stream(self) -> DataFrame:
        return read_parquet_stream(
            self.work.spark, str(self.folder), self.schema, files_per_batch=1
        )

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in Path(self.options.checkpoint).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)


def records(*rows) -> list[tuple]:
    return [
        (random.getrandbits(60), "shard", row[0], arrival, make_payload(row))
        for arrival, row in rows
    ]
