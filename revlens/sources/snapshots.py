"""Versioned Parquet tables: write a whole new snapshot, then switch readers to it.

Plain Parquet has no MERGE and no transactions, so a table is a folder of immutable
snapshots plus a small `versions` log. A new snapshot is written completely first; only
then is one row appended to the log. Readers take the highest logged version, so they
see either the old or the new snapshot, never a half-written one, and a snapshot that
is still being read is never overwritten. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from revlens.sources.tables import read_if_present
from revlens.sources.workspace import attempt_id

_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("note", StringType(), True),
        StructField("committed_at", TimestampNTZType(), True),
    ]
)


class VersionedTable:
    """A table kept as immutable snapshots under `root`."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """`new=True` declares a table folder created by the caller in this run, so the
        empty log is not probed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/versions"
        # (version, path, note) of the current snapshot as this writer last saw it; the
        # log is read once, then kept up to date by this writer's own commits.
        self._head: tuple[int, str, str | None] | None = None
        self._loaded = new

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark.read.schema(_LOG_SCHEMA), self.log_path)

    def current_version(self) -> int | None:
        head = self.current()
        return None if head is None else head[0]

    def snapshot_path(self, version: int) -> str:
        """A new folder for one attempt at writing `version`; attempts never share one."""
        return f"{self.root}/snapshots/v{version:010d}-{attempt_id()}"

    def current(self, refresh: bool = False):
        """(version, path, note) of the current snapshot, or None."""
        if self._loaded and not refresh:
            return self._head
        log = self._log()
        row = None if log is None else log.orderBy(F.col("version").desc()).select("version", "path", "note").first()
        self._head = None if row is None else (int(row["version"]), row["path"], row["note"])
        self._loaded = True
        return self._head

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The current snapshot, or None when nothing was published yet."""
        cur = self.current()
        if cur is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(cur[1])

    def _append_log(self, version: int, path: str, note: str | None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(version, path, note, now)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        self._head = (version, path, note)
        self._loaded = True

    def register(self, path: str, note: str | None = None) -> int:
        """Adopt an existing, complete table as the first snapshot, without copying it."""
        current = self.current_version()
        if current is not None:
            return current
        self._append_log(0, path, note)
        return 0

    def publish(self, df: DataFrame, version: int | None = None, note: str | None = None) -> int:
        """Write `df` as a new snapshot and make it current; returns its version.

        Every attempt writes its own folder, so a retry after a crash mid-write neither
        touches the current snapshot nor the leftovers of the failed attempt.
        """
        current = self.current_version()
        if version is None:
            version = 1 if current is None else current + 1
        if current is not None and version <= current:
            raise ValueError(f"version {version} is not newer than current {current}")
        path = self.snapshot_path(version)
        df.write.parquet(path)
        self._append_log(version, path, note)
        return version
