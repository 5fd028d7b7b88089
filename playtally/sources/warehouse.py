"""Stored tables that readers never see half written.

Each write of a table goes to a new version folder ``<root>/<table>/v=<run>``
and Spark's commit marks it complete with ``_SUCCESS`` at the very end.  A
reader takes the newest complete version, so a table is replaced whole: a
failed or stopped run leaves an incomplete folder that no reader picks, and
a rerun simply commits a newer version.  Run ids sort by time.

Old versions are kept; their retention belongs to the storage's lifecycle
rules, not to this library. Only working copies go again, at the end of the run
that wrote them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def holds(self, path: str) -> bool:
        """Whether there is a file or folder at ``path``."""
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def count_files(self, pattern: str) -> int:
        """How many files there are at or below the paths that ``pattern`` matches."""
        fs, p = self._fs_path(pattern)
        return sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(p) or [])

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, run_id: str, part: str | None = None) -> str:
        """Commit ``df`` as a new version of table ``name``, in one folder per value of ``part``; returns its folder."""
        path = f"{self.table_dir(name)}/v={run_id}"
        df.write.mode("errorifexists").parquet(path, partitionBy=part)
        self._written.add(path)
        return path

    def show_newest(self, names: Iterable[str]) -> None:
        """Make the newest complete version of each table readable in SQL under the table's own name.

        Each name is a catalog view, replaced in one step; with a shared catalog
        every session sees it. Names belong to the session's current database.
        """
        for name in names:
            path = self.latest(name)
            if path is not None:
                self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path.replace('`', '``')}`")

    def drop_own(self, path: str) -> None:
        """Remove a version that this very store object wrote, once nothing reads it any more."""
        self._written.remove(path)
        fs, folder = self._fs_path(path)
        fs.delete(folder, True)

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        fs, p = self._fs_path(self.table_dir(name))
        if not fs.exists(p):
            return []
        done = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(child.suffix("/" + SUCCESS_MARKER)):
                    done.append(child.toString())
        return sorted(done, key=lambda s: s.rsplit("/v=", 1)[1])

    def latest(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no complete version of table {name} under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None
