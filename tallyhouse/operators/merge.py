"""Idempotent operations for merging a batch into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.latest import (
    get_rows_to_upsert,
    latest_of_mostly_unique,
    latest_per_key,
)
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table


class DuplicateKeyError(ValueError):
    """Raised when a batch of updates contains duplicate keys."""


def newer_than_target(
    source: DataFrame, target: DataFrame, watermark_col: str
) -> DataFrame:
    """Return source rows strictly above the target's maximum ``watermark_col``.

    The maximum is added as ``target_max``. If it is null, this is an initial load and all rows are returned.
    """
    [watermark] = target.agg(F.max(watermark_col)).toArrow().column(0).to_pylist()
    target_max = F.lit(watermark).cast(target.schema[watermark_col].dataType)
    newer_df = (
        source
        if watermark is None
        else source.filter(F.col(watermark_col) > target_max)
    )
    return newer_df.withColumn("target_max", target_max)


def _deduplicate_initial_load(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Time-partitioned tables hold events, which have few duplicates."""
    return (latest_of_mostly_unique if table.time_column else latest_per_key)(
        rows, keys, order
    )


def get_newer_records(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, unless the stored row is at least as recent."""
    if not table.exists():
        return _deduplicate_initial_load(table, rows, keys, order)
    return get_rows_to_upsert(rows, table.read_matching(rows, keys), keys, order)


def append_missing(
    table: Table, rows: DataFrame, keys: Sequence[str], **notes
) -> DataFrame:
    """Append and return the deduplicated rows whose ``keys`` are not in the table (null-safe).

    If the keys include a timestamp, only stored rows in the batch's time range are read.
    """
    if not table.exists():
        return table.append(
            _deduplicate_initial_load(table, rows, keys, order=keys), **notes
        )
    timestamp_keys = [
        name
        for name, data_type in rows.dtypes
        if name in keys and data_type == "timestamp"
    ]
    existing_df = (
        table.read_near(rows, time=timestamp_keys[0])
        if timestamp_keys
        else table.read_matching(rows, keys)
    )
    return table.append(get_rows_to_upsert(rows, existing_df, keys), **notes)


def upsert_latest(
    table: Table, rows: DataFrame, keys: Sequence[str], order: Sequence[str], **notes
) -> DataFrame:
    """Upsert so the table keeps the latest row per key by ``order``; return the upserted rows."""
    return table.swap(get_newer_records(table, rows, keys, order), keys, **notes)


@temporary_pins()
def upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows that match ``updates`` on ``keys``, insert new rows, and leave the rest unchanged.

    Raises ``DuplicateKeyError`` without modifying the table if ``updates`` contains duplicate keys.
    """
    updates = checkpoint_df(updates)
    key_counts = updates.groupBy(*keys).agg(F.count("*").alias("_rows"))
    if duplicate_key := key_counts.filter("_rows > 1").select(*keys).first():
        raise DuplicateKeyError(
            f"the updates hold {duplicate_key.asDict()} more than once"
        )
    return table.swap(updates, keys)
