"""Compaction of an append-only stage table to the latest row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import OperationalTable


def compute_version_statistics(df: DataFrame, source: OperationalTable) -> DataFrame:
    """Return the row count, distinct version count and first ingestion time for each key."""
    return (
        df.groupBy(*source.version)
        .agg(F.count("*").alias("_copies"))
        .groupBy(source.key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min(source.change_time).alias("first_ingested"),
        )
    )


def compact_versions(df: DataFrame, source: OperationalTable) -> DataFrame:
    """Return each record's latest version, followed by the ``compute_version_statistics`` columns.

    Both sides have one row per key and are already partitioned by it, so the join adds no shuffle.
    """
    return source.current(df).join(compute_version_statistics(df, source), source.key)
