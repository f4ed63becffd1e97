"""Raw zone storage: all extracted rows, as Parquet under ``<table>/dt=<run date>/batch=<n>-<attempt>``.

A table's batches are numbered from 1 across all run dates. Each batch attempt writes directly to its
own directory, then commits by adding an empty marker file. Readers see only committed directories, so
no renames are needed and partial writes are never read, even on object stores.
A redacted batch is committed the same way, with ``.<revision>.<attempt>`` appended to its name, and
readers use the latest committed revision.
"""

import re
from collections.abc import Mapping
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.redaction import Redaction
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem, write_parquet

MARKER = "_LANDED"

_REVISION_PATTERN = re.compile(r"(.+)\.(\d+)\.[0-9a-f]+")


class RawZone:
    """Reads and writes raw zone batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self._root = root

    def attempt_folder(self, table: str, run_date: date, batch: int) -> str:
        """Return a unique directory path for a batch write attempt."""
        return f"{self._root}/{table}/dt={run_date}/batch={batch}-{uuid4().hex}"

    def land(self, df: DataFrame, table: str, run_date: date, batch: int) -> DataFrame:
        """Write and commit ``df`` as the given batch, and return it read back from storage."""
        folder = self.attempt_folder(table, run_date, batch)
        self._write_marked(df, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def redact(self, table: str, redaction: Redaction) -> None:
        """Write a new revision of each batch affected by ``redaction``."""

        def write_revision(folder: str) -> None:
            original_folder, revision = _parse_revision(folder)
            redacted_df = redaction.applied(self.spark.read.parquet(folder))
            self._write_marked(
                redacted_df, f"{original_folder}.{revision + 1}.{uuid4().hex}"
            )

        folders = {
            folder.rpartition("/batch=")[2]: folder for folder in self._landed(table)
        }
        affected_df = (
            redaction.affected(self._scan(table, list(folders.values())))
            .select("batch")
            .distinct()
        )
        run_concurrently(
            self.spark,
            [
                partial(write_revision, folders[name])
                for (name,) in affected_df.collect()
            ],
        )

    def unused_folders(self, table: str) -> list[str]:
        """List uncommitted attempts and superseded revisions for a retention policy to expire."""
        folders = self._files.matching(f"{self._root}/{table}/dt=*/batch=*")
        return sorted(set(folders).difference(self._landed(table)))

    def run_date_of(self, table: str, batch: int) -> date | None:
        """Return a batch's run date, or None if it has not been committed."""
        folders = self._landed(table, batch=batch)
        return (
            date.fromisoformat(folders[0].split("/")[-2].removeprefix("dt="))
            if folders
            else None
        )

    def has_table(self, table: str) -> bool:
        return bool(self._landed(table))

    def has_day(self, table: str, run_date: date) -> bool:
        return bool(self._landed(table, run_date))

    def read_batches(self, table: str, run_dates: Mapping[int, date]) -> DataFrame:
        """Read the batches in ``run_dates``, which maps batch numbers to run dates."""
        folders = [
            folder
            for batch, day in run_dates.items()
            for folder in self._landed(table, day, batch)
        ]
        return self._read(table, folders).drop("dt")

    def read_day(self, table: str, run_date: date) -> DataFrame:
        """Read the committed rows for one run date without listing other partitions."""
        return self._read(table, self._landed(table, run_date)).drop("dt")

    def read_all(self, table: str) -> DataFrame:
        """Read all committed rows, with the run date in the ``dt`` column."""
        return self._read(table, self._landed(table))

    def _landed(
        self, table: str, run_date: date | str = "*", batch: int | str = "*"
    ) -> list[str]:
        markers = self._files.matching(
            f"{self._root}/{table}/dt={run_date}/batch={batch}-*/{MARKER}"
        )
        committed = sorted(
            (marker.removesuffix(f"/{MARKER}") for marker in markers),
            key=_parse_revision,
        )
        return list(
            {_parse_revision(folder)[0]: folder for folder in committed}.values()
        )

    def _write_marked(self, df: DataFrame, folder: str) -> None:
        write_parquet(df, folder)
        self._files.write_text(f"{folder}/{MARKER}", "")

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self._root}/{table}")
        return reader.parquet(*folders, mergeSchema=True)

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        return self._scan(table, folders).drop("batch")


def _parse_revision(folder: str) -> tuple[str, int]:
    """Parse a batch path into its original directory and revision number (0 for the original)."""
    match = _REVISION_PATTERN.fullmatch(folder)
    return (match[1], int(match[2])) if match else (folder, 0)
