"""Fraud and refund reports. Unless noted, inputs hold only the current version or label of each record."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE, sum_amounts, sum_amounts_or_zero
from tallyhouse.functions.times import DAY, HOUR, elapsed, utc_month
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.schemas import APPROVED
from tallyhouse.warehouse.fact import FACT_ENTITIES
from tallyhouse.warehouse.staging import current_verdicts

RISK_FACTORS = (
    "channel",
    "payment_method",
    "kyc_status",
    "is_high_risk_merchant",
    "is_proxy",
    "is_tor",
)
PAYING_TYPES = ("purchase", "payment")
RETURN_TYPES = ("refund", "chargeback")
MATURITY_DAYS = (7, 30, 90)
COMPROMISE_LOOKBACK = timedelta(days=30)


def fraud_rate_by_risk_factor(
    transactions: DataFrame,
    verdicts: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    ip_addresses: DataFrame,
) -> DataFrame:
    """Compute the fraud rate among labelled transactions for each value of each risk factor."""
    df = transactions.join(verdicts, "transaction_id", "left")
    df = lookup_join(df, customers.select("customer_id", "kyc_status"), ["customer_id"])
    merchant_risk_df = merchants.select("merchant_id", "is_high_risk_merchant")
    df = lookup_join(df, merchant_risk_df, ["merchant_id"], spread_by="transaction_id")
    ip_risk_df = ip_addresses.select("ip_address", "is_proxy", "is_tor")
    df = lookup_join(
        df,
        ip_risk_df,
        {"customer_ip_address": "ip_address"},
        spread_by="transaction_id",
    )
    count_exprs = {
        "transaction_count": F.count("*"),
        "labelled_count": F.count_if(F.col("is_fraud").isin(0, 1)),
        "fraud_count": F.count_if(F.col("is_fraud") == 1),
    }
    # Pre-aggregate by factor combination so the unpivot fans out aggregates rather than input rows.
    grouped = df.groupBy(
        *(F.col(name).cast("string").alias(name) for name in RISK_FACTORS)
    )
    return (
        grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .unpivot(list(count_exprs), list(RISK_FACTORS), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("fraud_rate", F.try_divide("fraud_count", "labelled_count"))
    )


def fraud_loss_and_recovery(labels: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate confirmed fraud cases, losses, recoveries and handling times by month flagged and type."""

    def mean_elapsed_hours(start_col: str, end_col: str) -> Column:
        hours = elapsed(start_col, end_col, HOUR)
        return F.avg(F.when(hours >= 0, hours))

    timestamps_df = transactions.select("transaction_id", "transaction_timestamp")
    fraud_total = sum_amounts_or_zero("fraud_amount")
    recovered_total = sum_amounts_or_zero("recovery_amount")
    return (
        labels.filter("is_fraud = 1")
        .join(timestamps_df, "transaction_id", "left")
        .groupBy(utc_month("flagged_timestamp").alias("month_start"), "fraud_type")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(F.isnull("resolved_timestamp")).alias("open_count"),
            fraud_total.alias("fraud_total"),
            recovered_total.alias("recovered_total"),
            (fraud_total - recovered_total).cast(TOTAL_TYPE).alias("net_loss"),
            mean_elapsed_hours("transaction_timestamp", "flagged_timestamp").alias(
                "mean_hours_to_flag"
            ),
            mean_elapsed_hours("flagged_timestamp", "resolved_timestamp").alias(
                "mean_hours_to_resolve"
            ),
        )
    )


def label_maturity(
    transactions: DataFrame,
    labels: DataFrame,
    maturity_days: Sequence[int] = MATURITY_DAYS,
) -> DataFrame:
    """Count confirmed frauds per transaction month, with the share first flagged within each day limit.

    Shows how long a month's labels take to become complete enough for training. Unlike the other
    reports, this takes the full history of ``labels``: the current label confirms the fraud, and the
    earliest fraud label gives its detection time.
    """
    grouped_flags = labels.filter("is_fraud = 1").groupBy("transaction_id")
    first_flags_df = grouped_flags.agg(
        F.min("flagged_timestamp").alias("_first_flagged")
    )
    fraud_df = (
        current_verdicts(labels)
        .filter("is_fraud = 1")
        .join(first_flags_df, "transaction_id")
    )
    delay_days = elapsed("transaction_timestamp", "_first_flagged", DAY)
    shares = [
        (F.count_if(delay_days <= n) / F.count("*")).alias(f"known_after_{n}d")
        for n in maturity_days
    ]
    return (
        transactions.join(fraud_df, "transaction_id")
        .groupBy(utc_month("transaction_timestamp").alias("month_start"))
        .agg(F.count("*").alias("fraud_count"), *shares)
    )


def common_points_of_purchase(
    transactions: DataFrame,
    verdicts: DataFrame,
    lookback: timedelta = COMPROMISE_LOOKBACK,
) -> DataFrame:
    """Count each merchant's customers, and those who paid within ``lookback`` before their first fraud.

    An unusually high share of later victims suggests that card data was compromised at the merchant.
    Only approved purchases and payments count; declines, refunds and chargebacks are excluded.
    """
    is_paid = F.col("transaction_type").isin(*PAYING_TYPES) & (
        F.col("processor_response_code") == APPROVED
    )
    payments_df = transactions.filter(is_paid).dropna(
        subset=["merchant_id", "customer_id"]
    )
    event_time = F.col("transaction_timestamp")
    victims_df = (
        transactions.join(verdicts.filter("is_fraud = 1"), "transaction_id")
        .groupBy("customer_id")
        .agg(F.min(event_time).alias("_first_fraud"))
    )
    lookback_fraction = elapsed(event_time, "_first_fraud", lookback)
    return (
        lookup_join(payments_df, victims_df, ["customer_id"])
        .groupBy("merchant_id", "customer_id")
        .agg(
            F.bool_or((lookback_fraction > 0) & (lookback_fraction <= 1)).alias(
                "_is_victim"
            )
        )
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if("_is_victim").alias("victim_count"),
        )
        .withColumn("victim_share", F.col("victim_count") / F.col("customer_count"))
    )


def refund_matching(transactions: DataFrame) -> DataFrame:
    """Total refunds and chargebacks per original transaction and compare them with the amount charged."""
    transaction_type = F.col("transaction_type")
    original_id = F.col("reference_transaction_id")
    returns_df = (
        transactions.filter(
            transaction_type.isin(*RETURN_TYPES)
            & (original_id != F.col("transaction_id"))
        )
        .groupBy(original_id.alias("original_id"))
        .agg(
            *(
                F.count_if(transaction_type == name).alias(f"{name}_count")
                for name in RETURN_TYPES
            ),
            sum_amounts_or_zero(F.abs("amount")).alias("returned_amount"),
        )
    )
    originals_df = transactions.select(
        "transaction_id", F.col("amount").alias("original_amount")
    )
    returned_amount = F.col("returned_amount")
    charged_amount = F.abs("original_amount")
    status = (
        F.when(F.isnull("transaction_id"), "missing")
        .when(charged_amount.isNull(), "unknown")
        .when(returned_amount < charged_amount, "partial")
        .when(returned_amount == charged_amount, "full")
        .otherwise("excess")
    )
    return returns_df.join(
        originals_df, F.col("original_id") == F.col("transaction_id"), "left"
    ).select(
        "original_id",
        "original_amount",
        "refund_count",
        "chargeback_count",
        "returned_amount",
        status.alias("status"),
    )


def monthly_summary(
    fact: DataFrame, customers: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Aggregate the fact table's volume, fraud and unmatched rows by month and customer segment."""
    fraud_df = verdicts.filter("is_fraud = 1")
    enriched_df = lookup_join(
        fact, customers.select("customer_id", "segment"), ["customer_id"]
    )
    is_unmatched = F.expr(
        " OR ".join(f"{entity.key} IS NULL" for entity in FACT_ENTITIES)
    )
    return (
        enriched_df.join(fraud_df, "transaction_id", "left")
        .groupBy(F.trunc("date_key", "month").alias("month_start"), "segment")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_amounts("amount").alias("total_amount"),
            F.count("is_fraud").alias("fraud_count"),
            F.count_if(is_unmatched).alias("unmatched_count"),
        )
    )
