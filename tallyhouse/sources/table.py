"""A versioned Parquet table with atomic appends and upserts.

Plain Parquet has no ``MERGE``, and overwriting a folder deletes it before the new rows are written.
Instead, every write goes to a new folder under ``data/`` and is then committed by a small manifest in
``_versions/`` that lists the table's partitions. An interrupted job leaves the previous version
current, and no files are ever deleted. Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.lookup import null_safe_semi_join
from tallyhouse.operators.pruning import Footprint, key_range_filter
from tallyhouse.operators.redaction import Redaction
from tallyhouse.sources.files import HadoopFileSystem, Journal, write_parquet

WRITE_ID = "write_id"
MONTH = "time_month"

# Compact small partitions periodically, or a stream would accumulate one folder per micro-batch.
VERSIONS_PER_TIDYING = 16
SMALL_PARTITION_ROWS = 1_000_000

# A write is compacted with later updates once its row count is at most this multiple of their total.
MERGE_RATIO = 4

# Width of the zero-padded version number that prefixes each write ID.
_VERSION_DIGITS = 10


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot; version 0 is the state before the first write.

    ``partitions`` maps folders under ``data/`` to row counts, and ``added`` lists those added by this
    version. The ``keys`` values in the ``pending`` folders act as equality deletes on earlier writes.
    ``rows_written`` is the cumulative count of rows added, including updates, and ``cursor`` is their
    maximum change time in microseconds. ``notes`` is metadata committed atomically with the rows.
    Data added before version ``redacted`` may contain values that must not be read again.
    """

    number: int = 0
    schema: dict | None = None
    partitions: dict[str, int] = field(default_factory=dict)
    added: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    pending: list[str] = field(default_factory=list)
    rows_written: int = 0
    cursor: int | None = None
    redacted: int = 0
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at ``path``.

    Without a ``time_column``, updates are merge-on-read: only new rows are written, and readers filter out
    superseded rows until compaction. Write cost depends on batch size, regardless of key distribution.

    With a ``time_column``, writes are partitioned by month and updates are copy-on-write: partitions
    containing a replaced row are rewritten. This suits large tables where changes mostly affect recent data.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str | None = None):
        self.spark = spark
        self.path = path
        self.time_column = time_column
        self._data = f"{path}/data"
        self._journal = Journal(spark, f"{path}/_versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the metadata for version ``number``, defaulting to the current version."""
        return TableVersion(
            **self._journal.read(
                self._journal.last_number() if number is None else number
            )
        )

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def count(self, version_number: int | None = None) -> int:
        """Return the row count, as of ``version_number`` if given."""
        version = self.version(version_number)
        return (
            self._live(version).count()
            if version.pending
            else sum(version.partitions.values())
        )

    def read(self, months: Iterable[date | str | None] | None = None) -> DataFrame:
        """Read all rows, or only ``months``, given as month start dates or None for rows with a null time."""
        df = self._live(self.version())
        if months is not None:
            month_values = {month and str(month) for month in months}
            null_month_filter = F.isnull(MONTH) & F.lit(None in month_values)
            df = df.filter(
                F.col(MONTH).cast("string").isin(sorted(month_values - {None}))
                | null_month_filter
            )
        return df.drop(WRITE_ID, MONTH)

    def read_matching(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        version_number: int | None = None,
    ) -> DataFrame:
        """Read the rows whose ``keys`` appear in ``batch_df``, as of ``version_number`` if given.

        A range filter on the first key is pushed down to the scan, and Spark broadcasts the keys of a
        small batch. Returns all rows if ``batch_df`` is a streaming DataFrame.
        """
        version = replace(self.version(version_number), schema=self.version().schema)
        df = self._live(version).drop(WRITE_ID, MONTH)
        if batch_df.isStreaming:
            return df
        return null_safe_semi_join(
            df.filter(key_range_filter(df, batch_df, keys[0])),
            batch_df.select(*keys).distinct(),
            keys,
        )

    def read_near(
        self,
        batch_df: DataFrame,
        margin: timedelta = timedelta(0),
        time: str | None = None,
    ) -> DataFrame:
        """Return a pruned scan including every row whose ``time`` is within ``margin`` of one in ``batch_df``."""
        time = time or self.time_column
        footprint = Footprint.of(batch_df, time, margin)
        return self.read(footprint.months if time == self.time_column else None).filter(
            footprint.holds(time)
        )

    def added_since(self, version_number: int) -> DataFrame:
        """Return the rows written after ``version_number``, for incremental consumers.

        A consumer that had not caught up when the table was redacted receives the full table again.
        """
        current = self.version()
        later_versions = [
            self.version(number)
            for number in range(version_number + 1, current.number + 1)
        ]
        if any(
            version.added
            for version in later_versions
            if version.number < current.redacted
        ):
            return self.read()
        return self._scan(
            current, [path for version in later_versions for path in version.added]
        ).drop(WRITE_ID, MONTH)

    def replace(self, rows: DataFrame, **commit_kwargs) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        Like the other writes, accepts notes as keyword arguments and a ``cursor_column`` to advance the cursor.
        """
        empty_version = _evolve_schema(
            TableVersion(self._journal.last_number()), rows.schema
        )
        return self._commit(
            empty_version,
            self._write(empty_version, self._clustered(rows)),
            **commit_kwargs,
        )

    def append(self, rows: DataFrame, **commit_kwargs) -> DataFrame:
        """Append ``rows`` without a shuffle and return the written rows. New columns are null in older rows."""
        base = _evolve_schema(self.version(), rows.schema)
        return self._commit(base, self._write(base, rows), **commit_kwargs)

    def swap(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        obsolete: DataFrame | None = None,
        **commit_kwargs,
    ) -> DataFrame:
        """Upsert ``rows`` on ``keys`` using null-safe equality, and return the written rows.

        If ``obsolete`` is given, its keys determine which existing rows are deleted instead.
        """
        base = self.version()
        if base.pending and base.keys != list(keys):
            base = self._publish(replace(self._folded(base), added=[]))
        base = replace(_evolve_schema(base, rows.schema), keys=list(keys))
        delete_keys_folder = folder = self._write(base, self._clustered(rows))
        if base.partitions and obsolete is not None:
            delete_keys_folder = self._new_folder(base)
            write_parquet(
                obsolete.to(rows.select(*keys).schema.toNullable()),
                f"{self._data}/{delete_keys_folder}",
            )
        if base.partitions:
            base = replace(base, pending=[*base.pending, delete_keys_folder])
        return self._commit(
            self._folded(base) if self.time_column else base, folder, **commit_kwargs
        )

    def delete(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Delete the existing rows that match ``rows`` on ``keys``."""
        self.swap(self.read().limit(0), keys, obsolete=rows)

    def redact(self, redaction: Redaction) -> None:
        """Rewrite any partitions affected by ``redaction``, preserving the cursor and notes."""
        if not self.exists():
            return
        base = self._folded(self.version())
        if affected_paths := self._partitions_of(redaction.affected(self._live(base))):
            base = self._merged(base, affected_paths, redaction, recluster=False)
        self._publish(replace(base, added=[], redacted=base.number + 1))

    def compact(self) -> None:
        """Apply pending deletes to the affected partitions and merge small partitions."""
        base = self.version()
        if (compacted := self._tidied(self._folded(base))) != base:
            self._publish(replace(compacted, added=[]))

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the current version, for a retention policy to expire."""
        version = self.version()
        fs = HadoopFileSystem(self.spark, self.path)
        used = {*version.partitions, *version.pending}
        partly_used = {path.split("/")[0] for path in used} - used
        month_folders = [
            path
            for folder in partly_used
            for path in fs.matching(f"{self._data}/{folder}/{MONTH}=*")
        ]
        folders = [*fs.matching(f"{self._data}/{WRITE_ID}=*"), *month_folders]
        return [
            path
            for path in folders
            if path[path.rindex(f"{WRITE_ID}=") :] not in used | partly_used
        ]

    def _scan(self, version: TableVersion, paths: Iterable[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(version.schema).add(WRITE_ID, StringType())
        if self.time_column:
            schema.add(MONTH, DateType())
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{path}" for path in paths))

    def _against_pending(
        self, version: TableVersion, rows: DataFrame, how: str
    ) -> DataFrame:
        """Semi-join or anti-join scanned rows against the pending delete keys from later writes."""
        deletes_df = self._scan(version, version.pending).select(
            F.struct(*version.keys, WRITE_ID).alias("_later")
        )
        key_conditions = [
            F.col(key).eqNullSafe(F.col("_later")[key]) for key in version.keys
        ]
        is_older = F.substring(WRITE_ID, 1, _VERSION_DIGITS) < F.substring(
            F.col("_later")[WRITE_ID], 1, _VERSION_DIGITS
        )
        return rows.join(deletes_df, [*key_conditions, is_older], how)

    def _live(
        self, version: TableVersion, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        df = self._scan(
            version, version.partitions if partitions is None else partitions
        )
        return (
            self._against_pending(version, df, "left_anti") if version.pending else df
        )

    def _partition(self) -> Column:
        """Build an expression for a scanned row's partition path, relative to ``data/``."""
        write_folder = F.concat(F.lit(f"{WRITE_ID}="), WRITE_ID)
        month = F.coalesce(
            F.col(MONTH).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")
        )
        return (
            F.concat(write_folder, F.lit(f"/{MONTH}="), month)
            if self.time_column
            else write_folder
        )

    def _partitions_of(self, scanned_df: DataFrame) -> set[str]:
        return {
            path
            for (path,) in scanned_df.select(self._partition()).distinct().collect()
        }

    def _day(self, rows: DataFrame) -> Column:
        is_date = isinstance(rows.schema[self.time_column].dataType, DateType)
        return F.col(self.time_column) if is_date else utc_date(self.time_column)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        if not self.time_column:
            return rows
        return (
            rows.withColumn("_day", self._day(rows))
            .hint("rebalance", "_day")
            .drop("_day")
        )

    def _new_folder(self, base: TableVersion) -> str:
        return f"{WRITE_ID}={base.number + 1:0{_VERSION_DIGITS}d}-{uuid4().hex}"

    def _write(self, base: TableVersion, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, sorted within files to enable data skipping for range filters."""
        folder = self._new_folder(base)
        if self.time_column:
            rows = rows.withColumn(MONTH, F.trunc(self._day(rows), "month"))
        sort_columns = [MONTH, self.time_column] if self.time_column else base.keys
        rows = rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        write_parquet(
            rows, f"{self._data}/{folder}", MONTH if self.time_column else None
        )
        return folder

    def _measure(
        self, base: TableVersion, folder: str, time: str | None = None
    ) -> tuple[dict, list[int]]:
        """Collect the row count and maximum ``time`` of each partition in ``folder``."""
        max_time = F.unix_micros(F.max(time)) if time else F.lit(None)
        stats = (
            self._scan(base, [folder])
            .groupBy(self._partition())
            .agg(F.count("*"), max_time)
            .collect()
        )
        return {path: count for path, count, _ in stats}, [
            micros for *_, micros in stats if micros is not None
        ]

    def _merged(
        self,
        base: TableVersion,
        partitions: Collection[str],
        redaction: Redaction | None = None,
        recluster: bool = True,
    ) -> TableVersion:
        """Rewrite the live rows of ``partitions`` into a new folder and return the updated metadata.

        Stored rows are already partitioned by month, so a delete-only rewrite can skip ``recluster``.
        """
        df = self._live(base, partitions).drop(WRITE_ID, MONTH)
        df = redaction.applied(df) if redaction else df
        if not self.time_column:
            df = (
                df.repartitionByRange(*base.keys) if base.keys else df.hint("rebalance")
            )
        elif recluster:
            df = self._clustered(df)
        new_partitions, _ = self._measure(base, self._write(base, df))
        unchanged_partitions = {
            path: count
            for path, count in base.partitions.items()
            if path not in partitions
        }
        return replace(base, partitions=unchanged_partitions | new_partitions)

    def _folded(self, base: TableVersion) -> TableVersion:
        """Apply pending deletes by rewriting the affected partitions, and return the updated metadata."""
        if not base.pending:
            return base
        df = self._scan(base, base.partitions)
        in_range_df = df.filter(
            key_range_filter(df, self._scan(base, base.pending), base.keys[0])
        )
        affected_paths = self._partitions_of(
            self._against_pending(base, in_range_df, "left_semi")
        )
        return replace(
            (
                self._merged(base, affected_paths, recluster=False)
                if affected_paths
                else base
            ),
            pending=[],
        )

    def _tidied(self, base: TableVersion) -> TableVersion:
        """Incrementally compact ``base`` into fewer folders, at a cost proportional to recent writes."""
        if not base.pending:
            small_paths = [
                path
                for path, count in base.partitions.items()
                if count < SMALL_PARTITION_ROWS
            ]
            return (
                self._merged(base, small_paths)
                if len(set(map(_parse_version_number, small_paths))) > 1
                else base
            )
        paths, row_counts = zip(*sorted(base.partitions.items()))
        candidate_starts = (
            i
            for i, count in enumerate(row_counts)
            if count <= MERGE_RATIO * sum(row_counts[i + 1 :])
        )
        if (start := next(candidate_starts, None)) is None:
            return self._folded(base)
        merged = self._merged(base, paths[start:])
        if not start:
            return replace(merged, pending=[])
        recent_pending = [
            path
            for path in base.pending
            if _parse_version_number(path) > _parse_version_number(paths[start - 1])
        ]
        folder = self._new_folder(base)
        write_parquet(
            self._scan(base, recent_pending).select(*base.keys).distinct(),
            f"{self._data}/{folder}",
        )
        return replace(
            merged,
            pending=[*sorted(set(base.pending).difference(recent_pending)), folder],
        )

    def _commit(
        self, base: TableVersion, folder: str, cursor_column: str | None = None, **notes
    ) -> DataFrame:
        new_partitions, max_times = self._measure(base, folder, cursor_column)
        committed = self._publish(
            replace(
                base,
                partitions=base.partitions | new_partitions,
                added=list(new_partitions),
                pending=[
                    path for path in base.pending if new_partitions or path != folder
                ],
                rows_written=base.rows_written + sum(new_partitions.values()),
                cursor=max(
                    max_times if base.cursor is None else [base.cursor, *max_times],
                    default=None,
                ),
                notes=base.notes | notes,
            )
        )
        if committed.number % VERSIONS_PER_TIDYING == 0:
            self._publish(replace(self._tidied(committed), added=[]))
        return self._scan(base, [folder]).drop(WRITE_ID, MONTH)

    def _publish(self, version: TableVersion) -> TableVersion:
        next_version = replace(version, number=version.number + 1)
        self._journal.write(next_version.number, asdict(next_version))
        return next_version


def _parse_version_number(path: str) -> int:
    return int(path.removeprefix(f"{WRITE_ID}=")[:_VERSION_DIGITS])


def _evolve_schema(version: TableVersion, incoming_schema: StructType) -> TableVersion:
    """Return ``version`` with any new columns added to its schema. Raise ``ValueError`` on a type change."""
    columns = (
        {col.name: col for col in StructType.fromJson(version.schema)}
        if version.schema
        else {}
    )
    for column in incoming_schema:
        expected_type = columns.setdefault(column.name, column).dataType.simpleString()
        if column.dataType.simpleString() != expected_type:
            raise ValueError(
                f"cannot store {column.simpleString()} in a column of type {expected_type}"
            )
    return replace(version, schema=StructType(list(columns.values())).jsonValue())
