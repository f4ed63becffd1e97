"""Hadoop file system utilities and an append-only journal built on them."""

import json
from bisect import bisect_left
from collections.abc import Iterable
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_created_dirs: ContextVar[set[str] | None] = ContextVar("created", default=None)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published to the same path."""


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a fully written temporary file to ``path``, which must not already exist."""
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise ConcurrentWriteError(
                f"could not publish {path}; is another run writing to it?"
            )

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)


class Journal:
    """A directory of JSON records with sequence numbers starting at 1. Each write is atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder

    def _record_path(self, seq_num: int) -> str:
        return f"{self._folder}/{seq_num:010d}.json"

    def _is_free(self, seq_num: int) -> bool:
        return not self._files.exists(self._record_path(seq_num))

    def last_number(self) -> int:
        """Return the latest sequence number, or 0. Uses binary search, as the directory may be huge."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )

    def read(self, seq_num: int) -> dict:
        """Read a record. Sequence number 0 is the initial state and returns an empty dict."""
        return (
            json.loads(self._files.read_text(self._record_path(seq_num)))
            if seq_num
            else {}
        )

    def write(self, seq_num: int, record: dict) -> None:
        """Append a record, raising ``ConcurrentWriteError`` if ``seq_num`` already exists."""
        temp_path = f"{self._folder}/_draft-{uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(record))
        self._files.publish(temp_path, self._record_path(seq_num))


class WriteTracker:
    """Context manager that tracks directories created by ``write_parquet``. A run may delete only these."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def __enter__(self) -> Self:
        self._token = _created_dirs.set(self._folders)
        return self

    def __exit__(self, *exc_info) -> None:
        _created_dirs.reset(self._token)

    def discard(self, paths: Iterable[str]) -> None:
        """Delete any of the qualified ``paths`` that are tracked directories or their partitions."""
        for path in paths:
            if path in self._folders or path.rpartition("/")[0] in self._folders:
                HadoopFileSystem(self._spark, path).remove(path)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write zstd-compressed Parquet with microsecond timestamps, whose statistics enable data skipping."""
    df.sparkSession.conf.set(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    df.write.parquet(path, mode=mode, partitionBy=partition_by, compression="zstd")
    if mode == "errorifexists" and (tracked_dirs := _created_dirs.get()) is not None:
        tracked_dirs.add(HadoopFileSystem(df.sparkSession, path).qualified(path))
