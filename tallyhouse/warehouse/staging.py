"""Staging views that conform stage tables to the names and types used by downstream models."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FRAUD_LABELS,
    IP_ADDRESSES,
    MERCHANTS,
    TRANSACTIONS,
)

STAGING_VIEWS = {
    "stg_transactions": TRANSACTIONS,
    "stg_customers": CUSTOMERS,
    "stg_accounts": ACCOUNTS,
    "stg_merchants": MERCHANTS,
    "stg_ip_intel": IP_ADDRESSES,
}


def create_staging_view(name: str, stage_df: DataFrame) -> DataFrame:
    """Register a stage table as the temp view ``name``, without filtering rows, and return it.

    Transactions keep only their schema columns; master tables keep any extra columns.
    """
    source = STAGING_VIEWS[name]
    view_df = source.conform(stage_df)
    if source is TRANSACTIONS:
        view_df = view_df.select(*source.columns)
    view_df.createOrReplaceTempView(name)
    return view_df


def create_staging_views(stage_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the staging view for each given stage table."""
    return {
        name: create_staging_view(name, stage_tables[source.name])
        for name, source in STAGING_VIEWS.items()
        if source.name in stage_tables
    }


def current_labels(labels_df: DataFrame) -> DataFrame:
    """Return the most recently flagged label per transaction, breaking ties by the other columns in order."""
    key = "transaction_id"
    timestamp_column = "flagged_timestamp"
    tiebreakers = [
        name
        for name in FRAUD_LABELS.columns
        if name in set(labels_df.columns) - {key, timestamp_column}
    ]
    return latest_per_key(
        labels_df.filter(F.col(key).isNotNull()),
        [key],
        [timestamp_column, *tiebreakers],
    )


def current_verdicts(
    labels_df: DataFrame, known_before: datetime | None = None
) -> DataFrame:
    """Return the latest ``is_fraud`` per transaction, using only labels before ``known_before`` if given."""
    if known_before is not None:
        labels_df = labels_df.filter(F.col("flagged_timestamp") < known_before)
    fraud_flags_df = labels_df.select("transaction_id", "is_fraud", "flagged_timestamp")
    return current_labels(fraud_flags_df).drop("flagged_timestamp")
