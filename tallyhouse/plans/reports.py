"""Queries that report on spend, traffic and losses."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.common import AS_OF, resolve_output_dir
from tallyhouse.reports import losses, periods, spend
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FRAUD_LABELS,
    IP_ADDRESSES,
    MERCHANTS,
    TRANSACTIONS,
)
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.entities import DEFAULT_EFFECTIVE_FROM, CUSTOMER, MERCHANT
from tallyhouse.warehouse.staging import current_labels, current_verdicts


def daily_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts and spend by booking date and channel."""
    return spend.daily_spend_by_channel(TRANSACTIONS.read_current(spark, data_dir))


def quarter_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, customers and declines by 15-minute bucket, for weekdays and weekends."""
    return spend.quarter_hour_traffic(TRANSACTIONS.read_current(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and customer counts by month, segment and merchant category, with subtotals."""
    return spend.spend_rollup(
        TRANSACTIONS.read_current(spark, data_dir),
        CUSTOMER.current(CUSTOMERS.read(spark, data_dir)),
        MERCHANT.current(MERCHANTS.read(spark, data_dir)),
    )


def top_merchants_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top merchants by turnover in each registration country."""
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    return spend.top_merchants_by_country(
        transactions, MERCHANTS.read_current(spark, data_dir), top
    )


def approx_active_customers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's trailing 30-day distinct customers for every day it has transactions."""
    return spend.active_customers(TRANSACTIONS.read_current(spark, data_dir), days=30)


def holder_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate each customer's limits, balances and trailing 30-day spend across all their accounts."""
    accounts = ACCOUNTS.read_current(spark, data_dir)
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    return spend.holder_exposure(
        accounts, transactions, as_of - timedelta(days=30), as_of
    )


def fraud_rate_by_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by channel, payment method, identity check, merchant risk and IP ratings."""
    return losses.fraud_rate_by_risk_factor(
        TRANSACTIONS.read_current(spark, data_dir),
        current_verdicts(FRAUD_LABELS.read(spark, data_dir)),
        CUSTOMERS.read_current(spark, data_dir),
        MERCHANTS.read_current(spark, data_dir),
        IP_ADDRESSES.read_current(spark, data_dir),
    )


def fraud_loss_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly fraud losses, recoveries and handling times by fraud type."""
    labels = current_labels(FRAUD_LABELS.read(spark, data_dir))
    return losses.fraud_loss_and_recovery(
        labels, TRANSACTIONS.read_current(spark, data_dir)
    )


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's fraud was labelled within a week, a month and a quarter."""
    labels = FRAUD_LABELS.read(spark, data_dir)
    return losses.label_maturity(TRANSACTIONS.read_current(spark, data_dir), labels)


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each merchant's customers first defrauded shortly after a purchase there."""
    verdicts = current_verdicts(FRAUD_LABELS.read(spark, data_dir))
    return losses.common_points_of_purchase(
        TRANSACTIONS.read_current(spark, data_dir), verdicts
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds and chargebacks to their original transactions."""
    return losses.refund_matching(TRANSACTIONS.read_current(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjustments to closed months caused by late-arriving and corrected transactions."""
    return periods.find_restatements(TRANSACTIONS.read(spark, data_dir))


def account_monthly_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_month: date = DEFAULT_EFFECTIVE_FROM,
    last_month: date = AS_OF.date(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write each account's month-end state, balances and activity, overwriting only the given months."""
    accounts = ACCOUNTS.read(spark, data_dir)
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    snapshot = periods.account_snapshot(accounts, transactions, first_month, last_month)
    table = Table(
        spark, resolve_output_dir(spark, output_dir), time_column="month_start"
    )
    return table.swap(snapshot, ["month_start", "account_id"])
