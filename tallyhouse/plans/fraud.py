"""Fraud detection queries: signals, customer networks and scoring models."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.fraud import network, signals
from tallyhouse.fraud.anomaly import flag_outliers
from tallyhouse.fraud.classifier import CONTEXT_COLUMNS
from tallyhouse.fraud.scoring import ScoringPipeline
from tallyhouse.fraud.thresholds import compute_precision_recall_curves
from tallyhouse.plans.common import CUTOVER, resolve_output_dir
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    FRAUD_LABELS,
    IP_ADDRESSES,
    MERCHANTS,
    TRANSACTIONS,
    read_tables,
)
from tallyhouse.warehouse.history import join_point_in_time_attributes
from tallyhouse.warehouse.staging import current_verdicts

BACKTEST_MONTHS = (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1))
MODEL_SOURCES = (TRANSACTIONS, *CONTEXT_COLUMNS)

# Signals that support alert thresholds, and the source columns for the two score-based signals.
HIGH_IS_RISKY = {
    "amount": True,
    "ip_risk_score": True,
    "merchant_reputation_score": False,
}
ALERT_RATINGS = {
    IP_ADDRESSES: {"ip_risk_score": "ip_risk_score"},
    MERCHANTS: {"merchant_reputation_score": "merchant_reputation_score"},
}


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions that imply faster-than-flight travel since the customer's previous one."""
    versions = TRANSACTIONS.read(spark, data_dir)
    return signals.detect_impossible_travel(
        TRANSACTIONS.current(versions), distributed_like=versions
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate charges: purchases repeated under a new transaction ID within a minute."""
    versions = TRANSACTIONS.read(spark, data_dir)
    return signals.detect_duplicate_charges(
        TRANSACTIONS.current(versions), distributed_like=versions
    )


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: transactions from a device with a burst of distinct cards or declines."""
    versions = TRANSACTIONS.read(spark, data_dir)
    return signals.detect_card_testing(
        TRANSACTIONS.current(versions), distributed_like=versions
    )


def merchant_known_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's fraud rate for each transaction from verdicts in the preceding 90 days."""
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    return signals.compute_merchant_fraud_rate(
        transactions, FRAUD_LABELS.read(spark, data_dir)
    )


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision-recall curves for alert thresholds on amount, IP risk and merchant reputation."""
    transactions = join_point_in_time_attributes(
        read_tables(spark, data_dir, MODEL_SOURCES), ALERT_RATINGS
    )
    verdicts = current_verdicts(FRAUD_LABELS.read(spark, data_dir))
    return compute_precision_recall_curves(transactions, verdicts, HIGH_IS_RISKY)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer groups (households or fraud rings) linked by shared devices and joint accounts."""
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    return network.find_linked_customer_groups(
        transactions, ACCOUNTS.read_current(spark, data_dir)
    )


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each customer to a customer with confirmed fraud."""
    verdicts = current_verdicts(FRAUD_LABELS.read(spark, data_dir))
    return network.compute_hops_to_known_fraud(
        TRANSACTIONS.read_current(spark, data_dir), verdicts
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer by propagating risk from confirmed fraud across shared devices."""
    verdicts = current_verdicts(FRAUD_LABELS.read(spark, data_dir))
    return network.propagate_fraud_risk(
        TRANSACTIONS.read_current(spark, data_dir), verdicts
    )


def reference_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root transaction of each chain of refunds, reversals and recurring payments."""
    return network.trace_transaction_chains(TRANSACTIONS.read_current(spark, data_dir))


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on data available before the cutoff, save the model, and write every transaction's score."""
    tables = read_tables(spark, data_dir, MODEL_SOURCES)
    labels = FRAUD_LABELS.read(spark, data_dir)
    return ScoringPipeline(spark, resolve_output_dir(spark, output_dir)).score_fraud(
        tables, labels, cutoff
    )


def fraud_model_backtest(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = BACKTEST_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the model by month, write each month's metrics, and return the held-out scores."""
    tables = read_tables(spark, data_dir, MODEL_SOURCES)
    labels = FRAUD_LABELS.read(spark, data_dir)
    return ScoringPipeline(spark, resolve_output_dir(spark, output_dir)).backtest(
        tables, labels, months
    )


def anomaly_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the anomaly model, write its scores, and return them with the top 1% flagged."""
    pipeline = ScoringPipeline(spark, resolve_output_dir(spark, output_dir))
    return flag_outliers(
        pipeline.score_anomalies(TRANSACTIONS.read_current(spark, data_dir))
    )
