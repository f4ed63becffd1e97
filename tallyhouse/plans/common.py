"""Shared helpers for named queries: default timestamps, output directories and point-in-time filters."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.features.catalog import ADJUSTED_RATES
from tallyhouse.features.store import FeatureStore
from tallyhouse.sources.schemas import (
    DRIVER_STATS,
    OperationalTable,
    Source,
    get_operational_table,
    read_tables,
)
from tallyhouse.sources.scratch import new_scratch_path

# Queries that replay an incremental job end the initial load here and run the final load at LOAD_TIME.
CUTOVER = datetime(2025, 6, 1, tzinfo=UTC)
LOAD_TIME = datetime(2025, 8, 1, tzinfo=UTC)

# End of the transaction history, used as the as-of time for feature serving and exposure reports.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

REQUEST_FIELDS = tuple(ADJUSTED_RATES.request_fields)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def open_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    sources: Sequence[Source] = (DRIVER_STATS,),
) -> FeatureStore:
    """Open a feature store over ``sources`` in ``data_dir``, by default the hourly driver statistics."""
    return FeatureStore(
        spark,
        resolve_output_dir(spark, output_dir),
        read_tables(spark, data_dir, sources),
    )


def select_request_columns(requests: DataFrame) -> DataFrame:
    """Select the columns needed for feature serving: request ID, entity key and request fields."""
    return requests.select("request_id", "driver_id", *REQUEST_FIELDS)


def filter_before(
    source: OperationalTable, df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return rows changed strictly before ``cutoff``. Rows with a null change time are always included."""
    change_time = F.col(source.change_time)
    return df.filter(change_time.isNull() | (change_time < cutoff))


def filter_as_of(
    source: OperationalTable, df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return rows changed at or before ``cutoff``. Rows with a null change time are always included."""
    change_time = F.col(source.change_time)
    return df.filter(change_time.isNull() | (change_time <= cutoff))


def filter_tables_before(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> dict[str, DataFrame]:
    """Apply ``filter_before`` to each of the given operational tables."""
    return {
        name: filter_before(get_operational_table(name), df, cutoff)
        for name, df in tables.items()
    }
