"""Incremental ingestion from operational tables into the raw zone, and then into stage tables.

Under the lake's root, ``raw/`` stores every extracted row, ``cursors/`` one record per extraction,
and ``stage/`` every record version exactly once, except those covered by a marker in ``deletions/``.
Each step is safe to retry after an interruption: the cursor advances only after the rows have landed,
and a stage table records its last loaded batch in the same commit as the rows.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_micros, parse_instant
from tallyhouse.operators.merge import append_missing, upsert_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Journal
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.raw_zone import RawZone
from tallyhouse.sources.schemas import (
    DELETION_MARKERS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    get_operational_table,
)
from tallyhouse.sources.table import Table

# Takes a table name and cursor, and returns at least the rows changed since that cursor.
SourceReader = Callable[[str, datetime | None], DataFrame]

SUMMARY_SCHEMA = (
    "table_name string, rows_read bigint, rows_staged bigint, stage_rows bigint, "
    "next_cursor timestamp"
)


class ExtractionResult(NamedTuple):
    """Metadata for a landed batch, including the cursor for the next extraction."""

    batch: int
    run_date: date
    rows_landed: int
    next_cursor: datetime | None


class StageLoadResult(NamedTuple):
    """Row counts for a load: raw rows read, rows appended, and the resulting stage table size."""

    rows_read: int
    rows_staged: int
    stage_rows: int


def create_dataframe_reader(dataframes: Mapping[str, DataFrame]) -> SourceReader:
    """Create a source reader that looks up DataFrames by table name."""
    return lambda table, cursor: dataframes[table]


def create_parquet_reader(spark: SparkSession, data_dir: str) -> SourceReader:
    """Create a source reader for the ``<table>.parquet`` files or directories in ``data_dir``."""
    return lambda table, cursor: get_operational_table(table).read_checked(
        spark, data_dir
    )


class DataLake:
    """The raw zone, cursors and stage tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawZone(spark, f"{root}/raw")

    def stage(self, table: str) -> Table:
        """Return the stage table for an operational table. Only transactions need partitioning."""
        source = get_operational_table(table)
        time_column = source.change_time if source is TRANSACTIONS else None
        return Table(self.spark, f"{self.root}/stage/{table}", time_column)

    def deletions(self, table: str) -> Table:
        """Return the table holding the latest deletion time of each record deleted at the source."""
        return Table(
            self.spark, f"{self.root}/deletions/{get_operational_table(table).name}"
        )

    def stage_tables(self) -> dict[str, DataFrame]:
        """Read all five stage tables, keyed by table name."""
        return {
            table.name: self.stage(table.name).read() for table in OPERATIONAL_TABLES
        }

    @contextmanager
    def newly_staged(self, consumer: str) -> Iterator[dict[str, DataFrame]]:
        """Yield each table's rows staged since ``consumer`` last completed this block successfully.

        Unlike a change-time cursor, this picks up late-arriving versions staged by a repair or a
        stream, and it avoids listing previously consumed files.
        """
        progress = Journal(self.spark, f"{self.root}/consumers/{consumer}")
        last_run = progress.last_number()
        consumed_versions = progress.read(last_run)
        stages = {table.name: self.stage(table.name) for table in OPERATIONAL_TABLES}
        latest_versions = {
            name: stage.version().number for name, stage in stages.items()
        }
        yield {
            name: (
                self.without_deleted(name, stage.added_since(consumed_versions[name]))
                if last_run
                else stage.read()
            )
            for name, stage in stages.items()
        }
        progress.write(last_run + 1, latest_versions)

    def cursor(self, table: str) -> datetime | None:
        """Return the cursor for the table's next extraction, or None before the first one."""
        batch = self._cursors(table).last_number()
        return self._extraction(table, batch).next_cursor if batch else None

    def extract(
        self,
        table: str,
        reader: SourceReader,
        run_date: date,
        since: str | datetime | None = None,
    ) -> ExtractionResult:
        """Land the rows changed since the stored cursor (or ``since``, if given) and advance the cursor.

        If an earlier attempt landed its rows but was interrupted before storing the cursor, it is
        resumed from its files rather than landed again.
        """
        source = get_operational_table(table)
        batch = self._cursors(table).last_number() + 1
        cursor = self.cursor(table) if since is None else parse_instant(since)
        if interrupted_run_date := self.raw.run_date_of(table, batch):
            landed_df = self.raw.read_batches(table, {batch: interrupted_run_date})
            resumed = self._store_cursor(
                table, batch, interrupted_run_date, landed_df, cursor
            )
            return (
                resumed
                if interrupted_run_date == run_date
                else self.extract(table, reader, run_date, since)
            )
        changes_df = source.changed_since(source.conform(reader(table, cursor)), cursor)
        landed_df = self.raw.land(changes_df, table, run_date, batch)
        return self._store_cursor(table, batch, run_date, landed_df, cursor)

    def load_new_batches(self, table: str) -> StageLoadResult:
        """Stage the batches extracted since the last incremental load, regardless of run date."""
        last_loaded_batch = self.stage(table).version().notes.get("batch", 0)
        latest_batch = self._cursors(table).last_number()
        pending = [
            self._extraction(table, batch)
            for batch in range(last_loaded_batch + 1, latest_batch + 1)
        ]
        non_empty_batches = {
            result.batch: result.run_date for result in pending if result.rows_landed
        }
        rows = (
            self.raw.read_batches(table, non_empty_batches)
            if non_empty_batches
            else self._no_rows(table)
        )
        return self._load(
            table,
            rows,
            sum(result.rows_landed for result in pending),
            batch=latest_batch,
        )

    def load_day(self, table: str, run_date: date) -> StageLoadResult:
        """Stage any rows landed on ``run_date`` that are missing from the stage table."""
        rows = self.landed_on(table, run_date)
        return self._load(table, rows, rows.count())

    def landed_on(self, table: str, run_date: date) -> DataFrame:
        """Read the raw rows for ``run_date``, if any, conformed to the table's schema."""
        source = get_operational_table(table)
        has_rows = self.raw.has_day(table, run_date)
        return (
            source.conform(self.raw.read_day(table, run_date))
            if has_rows
            else self._no_rows(table)
        )

    def stage_rows(self, table: str, rows: DataFrame, **notes) -> None:
        """Append the versions missing from the stage table, excluding deleted ones."""
        source = get_operational_table(table)
        active_df = self.without_deleted(table, source.conform(rows))
        append_missing(self.stage(table), active_df, source.version, **notes)

    def delete(self, table: str, markers_df: DataFrame) -> None:
        """Upsert the table's deletion markers and delete the staged versions they cover."""
        source = get_operational_table(table)
        stage = self.stage(table)
        table_markers_df = DELETION_MARKERS.conform(markers_df).filter(
            F.col("table_name") == table
        )
        valid_markers_df = table_markers_df.select(source.key, "deleted_at").dropna()
        upsert_latest(
            self.deletions(table), valid_markers_df, [source.key], ["deleted_at"]
        )
        stage.delete(self.deleted_among(table, stage.read()), source.version)

    def deleted_among(self, table: str, rows: DataFrame) -> DataFrame:
        """Return the versions of deleted keys whose change time is null or at or before the deletion."""
        return self._against_deletions(table, rows, "left_semi")

    def without_deleted(self, table: str, rows: DataFrame) -> DataFrame:
        """Filter out the versions covered by a deletion marker."""
        return (
            self._against_deletions(table, rows, "left_anti")
            if self.deletions(table).exists()
            else rows
        )

    def ingest(
        self, reader: SourceReader | None, run_date: date, extract: bool = True
    ) -> DataFrame:
        """Run one ingestion cycle: extract all five tables, then stage them.

        With ``extract=False``, sources and cursors are untouched and the stage tables are
        repaired from the run date's raw files. Returns one row of counts per table.
        """
        names = [table.name for table in OPERATIONAL_TABLES]
        if extract:
            run_concurrently(
                self.spark,
                [partial(self.extract, name, reader, run_date) for name in names],
            )
        load = (
            self.load_new_batches
            if extract
            else partial(self.load_day, run_date=run_date)
        )
        load_results = run_concurrently(
            self.spark, [partial(load, name) for name in names]
        )
        summary = [
            (name, *counts, self.cursor(name))
            for name, counts in zip(names, load_results)
        ]
        return create_local_df(self.spark, summary, SUMMARY_SCHEMA)

    def _cursors(self, table: str) -> Journal:
        return Journal(self.spark, f"{self.root}/cursors/{table}")

    def _extraction(self, table: str, batch: int) -> ExtractionResult:
        record = self._cursors(table).read(batch)
        cursor = record["next_cursor"] and parse_instant(record["next_cursor"])
        return ExtractionResult(
            batch, date.fromisoformat(record["run_date"]), record["rows"], cursor
        )

    def _store_cursor(
        self,
        table: str,
        batch: int,
        run_date: date,
        landed_df: DataFrame,
        previous_cursor: datetime | None,
    ) -> ExtractionResult:
        # Derive the cursor from the landed rows. Re-querying the source would skip rows added since extraction.
        latest_change = F.unix_micros(F.max(get_operational_table(table).change_time))
        row_count, latest_micros = landed_df.agg(F.count("*"), latest_change).first()
        cursor = from_micros(latest_micros) or previous_cursor
        record = {
            "run_date": str(run_date),
            "rows": row_count,
            "next_cursor": cursor and str(cursor),
        }
        self._cursors(table).write(batch, record)
        return ExtractionResult(batch, run_date, row_count, cursor)

    def _no_rows(self, table: str) -> DataFrame:
        return create_local_df(self.spark, [], get_operational_table(table).schema)

    def _load(
        self, table: str, rows: DataFrame, rows_read: int, **notes
    ) -> StageLoadResult:
        stage = self.stage(table)
        written_before = stage.version().rows_written
        self.stage_rows(table, rows, **notes)
        return StageLoadResult(
            rows_read, stage.version().rows_written - written_before, stage.count()
        )

    def _against_deletions(self, table: str, rows: DataFrame, how: str) -> DataFrame:
        key, change_time = map(F.col, get_operational_table(table).version)
        deletions_df = self.deletions(table).read().toDF("_deleted_key", "_deleted_at")
        is_deleted = change_time.isNull() | (change_time <= F.col("_deleted_at"))
        return rows.join(deletions_df, (key == F.col("_deleted_key")) & is_deleted, how)
