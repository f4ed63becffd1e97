"""Queries that build and maintain individual dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import merge
from tallyhouse.plans.common import (
    CUTOVER,
    filter_as_of,
    filter_before,
    resolve_output_dir,
)
from tallyhouse.sources.schemas import ACCOUNTS, IP_ADDRESSES, TRANSACTIONS
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.conformed import (
    CHANNEL,
    DEVICE,
    LOCATION,
    PAYMENT_METHOD,
    ConformedDimension,
    extend_dimensions,
)
from tallyhouse.warehouse.entities import (
    ACCOUNT,
    CUSTOMER,
    IP_ADDRESS,
    MERCHANT,
    EntityDimension,
)
from tallyhouse.warehouse.history import DimensionHistory


def _rebuild_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: ConformedDimension,
    output_dir: str | None,
) -> DataFrame:
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    return dimension.rebuild(
        Table(spark, resolve_output_dir(spark, output_dir)), transactions
    )


def dim_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the channel dimension from current transactions, with sequential surrogate keys."""
    return _rebuild_dimension(spark, data_dir, CHANNEL, output_dir)


def dim_payment_method(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the payment method dimension from current transactions, with sequential surrogate keys."""
    return _rebuild_dimension(spark, data_dir, PAYMENT_METHOD, output_dir)


def dim_device(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the device dimension (device and user agent pairs), with sequential surrogate keys."""
    return _rebuild_dimension(spark, data_dir, DEVICE, output_dir)


def dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the location dimension (customer country, state and city), with sequential surrogate keys."""
    return _rebuild_dimension(spark, data_dir, LOCATION, output_dir)


def dim_device_stable_keys(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the device dimension twice with stable surrogate keys; ``load_no`` is the load that added each row."""
    table = Table(spark, resolve_output_dir(spark, output_dir))
    transaction_versions = TRANSACTIONS.read(spark, data_dir)
    for batch_df in (
        filter_before(TRANSACTIONS, transaction_versions, cutover),
        transaction_versions,
    ):
        extend_dimensions({DEVICE: table}, TRANSACTIONS.current(batch_df))
    is_second_load = F.col(DEVICE.key) > table.count(1)
    return table.read().withColumn("load_no", is_second_load.cast("bigint") + 1)


def _upsert_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: EntityDimension,
    output_dir: str | None,
) -> DataFrame:
    table = Table(spark, resolve_output_dir(spark, output_dir))
    dimension.load(table, dimension.source.read(spark, data_dir))
    return dimension.read(table)


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's current profile."""
    return _upsert_dimension(spark, data_dir, CUSTOMER, output_dir)


def dim_account(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each account's current owner, status and limit."""
    return _upsert_dimension(spark, data_dir, ACCOUNT, output_dir)


def dim_merchant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each merchant's current category, country and risk."""
    return _upsert_dimension(spark, data_dir, MERCHANT, output_dir)


def dim_ip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each IP address's current ratings."""
    return _upsert_dimension(spark, data_dir, IP_ADDRESS, output_dir)


def newer_than_target(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the IP ratings above the high watermark of a target table last loaded at the cutover."""
    ratings = IP_ADDRESSES.read(spark, data_dir)
    change_time_col = IP_ADDRESSES.change_time
    target = Table(spark, resolve_output_dir(spark, output_dir))
    target.replace(ratings.filter(F.col(change_time_col) <= cutover))
    return merge.newer_than_target(ratings, target.read(), change_time_col)


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert accounts changed since the cutover into the earlier snapshot and report each row's ``outcome``."""
    accounts = ACCOUNTS.read(spark, data_dir)
    key = ACCOUNTS.key
    table = Table(spark, resolve_output_dir(spark, output_dir))
    initial_df = table.replace(
        ACCOUNTS.current(filter_before(ACCOUNTS, accounts, cutover))
    )
    updates = merge.upsert(
        table, ACCOUNTS.current(ACCOUNTS.changed_since(accounts, cutover)), [key]
    )
    joined_df = updates.join(
        initial_df.select(key, F.lit("replaced").alias("outcome")), key, "left"
    )
    outcomes = joined_df.select(key, "outcome").fillna({"outcome": "inserted"})
    return table.read().join(outcomes, key, "left").fillna({"outcome": "kept"})


def _history(
    spark: SparkSession,
    data_dir: str,
    dimension: EntityDimension,
    output_dir: str | None,
) -> DataFrame:
    history = DimensionHistory(spark, resolve_output_dir(spark, output_dir), dimension)
    history.apply(dimension.source.read(spark, data_dir))
    return history.read()


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's profile."""
    return _history(spark, data_dir, CUSTOMER, output_dir)


def merchant_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each merchant's category, country and risk."""
    return _history(spark, data_dir, MERCHANT, output_dir)


def ip_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each IP address's ratings."""
    return _history(spark, data_dir, IP_ADDRESS, output_dir)


def account_history_incremental(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the SCD Type 2 account history as of the cutover, then apply later changes incrementally."""
    accounts = ACCOUNTS.read(spark, data_dir)
    history = DimensionHistory(spark, resolve_output_dir(spark, output_dir), ACCOUNT)
    history.apply(filter_as_of(ACCOUNTS, accounts, cutover))
    history.apply(accounts.filter(F.col(ACCOUNTS.change_time) > cutover))
    return history.read()
