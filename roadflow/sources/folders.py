"""Commit staged files to a folder with concurrent readers, on any file system that Spark can write to.

Tasks never write directly to the target. They write to a sibling folder, ``_<name>.work``, and the files are then moved
in. Superseded files are moved to ``replaced`` in the work folder and remain until storage retention rules delete them.

On HDFS a move is a constant-time rename. On an object store it is a copy, so readers may see a partial move.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from copy import copy
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Location:
    """A file or folder path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(str(path)).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(self._new_path(str(path)))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(self._new_path(f"{self}/{name}"))

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def path(self) -> str:
        """The absolute path within its file system."""
        return self._path.toUri().getPath()

    def beside(self, name: str) -> Location:
        """Return the sibling location called ``name``."""
        if self._path.isRoot():
            raise ValueError(
                f"there is no room to work beside {self}; name a folder below it"
            )
        return self._at(self._new_path(self._path.getParent(), f"./{name}"))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def make(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def entries(self) -> list[Location]:
        """List this folder's contents, or return an empty list if it does not exist."""
        return (
            [
                self._at(status.getPath())
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching the glob ``pattern``, keyed by relative path."""
        root = str(self)
        escaped_root = "".join(
            f"\\{char}" if char in "\\{}[]*?" else char for char in root
        )
        statuses = (
            self._system.globStatus(self._new_path(f"{escaped_root}/{pattern}")) or ()
        )
        return {
            status.getPath().toString()[len(root) + 1 :]: status.getLen()
            for status in statuses
        }

    def move_to(self, target: Location) -> None:
        """Move this path to ``target``, merging into existing folders without overwriting existing files."""
        if not target.exists():
            self._system.mkdirs(target._path.getParent())
            if not self._system.rename(self._path, target._path):
                raise OSError(f"cannot move {self} to {target}")
        elif self._system.isDirectory(self._path):
            for entry in self.entries():
                entry.move_to(target / entry.name)

    def write(self, text: str) -> None:
        """Create a small text file."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _discard(self) -> None:
        self._system.delete(self._path, True)

    def _at(self, path) -> Location:
        location = copy(self)
        location._path = path
        return location


def _unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid4().hex[:8]}"


class FolderCommitter:
    """Commits one job's output to a folder or subfolder. Different jobs may use their own committers concurrently.

    Output is fully staged, committed by a single move into ``pending``, and only then applied to the target.
    An interrupted job has therefore either changed nothing or left a pending commit that ``resume`` can complete.
    """

    def __init__(self, folder: Location, job_name: str, subfolder: str = ""):
        self.target = folder / subfolder
        self._work = folder.beside(f"_{folder.name}.work") / subfolder
        self._staging, self._pending, self._done = (
            self._work / job_name / step for step in ("staging", "pending", "done")
        )
        self._receipt: Location | None = None

    def replace(self, write_fn: Callable[[Location], None]) -> None:
        """Replace the entire target with the output staged by ``write_fn``. On failure, the target is preserved."""
        staging_dir = self._stage(write_fn)
        backup_dir = self._work / "replaced" / _unique_name()
        try:
            if self.target.exists():
                self.target.move_to(backup_dir)
                log.info("the earlier content of %s is in %s", self.target, backup_dir)
            (staging_dir / "files").move_to(self.target)
        except BaseException:
            if backup_dir.exists():
                backup_dir.move_to(self.target)
            raise
        finally:
            staging_dir._discard()

    def deliver(
        self,
        write_fn: Callable[[Location], None],
        replaces: Sequence[str] = (),
        name: str | None = None,
    ) -> None:
        """Commit the output staged by ``write_fn`` to the target, and move out the files listed in ``replaces``.

        Reusing the last commit's ``name`` is idempotent: it only completes that commit, even if its files were replaced.
        """
        self.resume()
        if name and (self._done / name).exists():
            return
        name = name or _unique_name()
        staging_dir = self._stage(write_fn)
        (staging_dir / "replaces.json").write(json.dumps(list(replaces)))
        staging_dir.move_to(self._pending / name)
        self.resume()
        if self._receipt:
            self._receipt._discard()
        self._receipt = self._done / name

    def resume(self) -> None:
        """Apply any pending commits to the target."""
        for commit_dir in self._pending.entries():
            for path in json.loads((commit_dir / "replaces.json").read()):
                if (self.target / path).exists():
                    (self.target / path).move_to(
                        self._work / "replaced" / commit_dir.name / path
                    )
            for entry in (commit_dir / "files").entries():
                if entry.name != "_SUCCESS":
                    entry.move_to(self.target / entry.name)
            commit_dir.move_to(self._done / commit_dir.name)

    def _stage(self, write_fn: Callable[[Location], None]) -> Location:
        staging_dir = self._staging / _unique_name()
        try:
            write_fn(staging_dir / "files")
        except BaseException:
            staging_dir._discard()
            raise
        return staging_dir
