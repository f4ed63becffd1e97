"""Spend and traffic reports. Inputs hold only the current version of each record."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amounts, sum_amounts_or_zero
from tallyhouse.functions.times import minute_of_day
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.trailing import build_distinct_count_deltas
from tallyhouse.sources.schemas import APPROVED
from tallyhouse.warehouse.calendars import (
    date_key,
    is_weekend,
    month_start,
    time_attributes,
)
from tallyhouse.warehouse.entities import account_holders


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        sum_amounts("amount").alias("total_amount"),
    ]


def _volume_rollup_aggregates() -> list[Column]:
    return [
        F.sum("transaction_count").alias("transaction_count"),
        sum_amounts("total_amount").alias("total_amount"),
    ]


def daily_spend_by_channel(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and signed total per booking date and channel, with a weekend flag."""
    grouped = transactions.groupBy(
        date_key("transaction_date").alias("date_key"),
        F.col("channel").alias("channel_name"),
    )
    weekend_flag = is_weekend("date_key").alias("is_weekend")
    return grouped.agg(*_volume_aggregates()).select(
        "date_key", "channel_name", weekend_flag, "transaction_count", "total_amount"
    )


def quarter_hour_traffic(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, distinct customers and declines by 15-minute bucket and weekend flag."""
    time_attrs = time_attributes(minute_of_day("transaction_timestamp"))
    grouped = transactions.groupBy(
        is_weekend(date_key("transaction_date")).alias("is_weekend"),
        time_attrs["hour"].alias("hour"),
        time_attrs["bucket_15min"].alias("bucket_15min"),
    )
    return grouped.agg(
        *_volume_aggregates(),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_if(F.col("processor_response_code") != APPROVED).alias(
            "declined_count"
        ),
    )


def spend_rollup(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Roll up volume and matched customers by month, segment and category.

    ``grain`` is the number of grouping columns in use. ``customers`` and ``merchants`` are dimension
    tables. Transactions are pre-aggregated per customer before the customer join and before the
    rollup expands them for each grain.
    """
    categories_df = merchants.select("merchant_id", "category_code")
    customer_totals_df = (
        lookup_join(
            transactions, categories_df, ["merchant_id"], spread_by="transaction_id"
        )
        .groupBy(
            month_start("transaction_date").alias("month_start"),
            "category_code",
            "customer_id",
        )
        .agg(*_volume_aggregates())
    )
    segments_df = customers.select(
        "customer_id", "segment", F.col("customer_id").alias("_known")
    )
    rollup_cols = ["month_start", "segment", "category_code"]
    grain = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        lookup_join(customer_totals_df, segments_df, ["customer_id"])
        .rollup(*rollup_cols)
        .agg(
            grain.cast("bigint").alias("grain"),
            *_volume_rollup_aggregates(),
            F.count_distinct("_known").alias("customer_count"),
        )
        .select(
            "grain", *rollup_cols, "transaction_count", "total_amount", "customer_count"
        )
    )


def top_merchants_by_country(
    transactions: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` merchants by signed turnover in each registration country."""
    turnover_df = (
        transactions.dropna(subset=["merchant_id", "amount"])
        .groupBy("merchant_id")
        .agg(
            *_volume_aggregates(),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    country = F.col("merchant_registration_country")
    rank_window = Window.partitionBy(country).orderBy(
        F.desc("total_amount"), "merchant_id"
    )
    return (
        turnover_df.join(profiles, "merchant_id")
        .withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") <= top_n)
        .select(
            country.alias("registration_country"),
            F.col("_rank").cast("bigint").alias("merchant_rank"),
            "merchant_id",
            "merchant_name",
            "transaction_count",
            "total_amount",
            "customer_count",
        )
    )


def active_customers(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Count transactions per merchant and active day, and distinct customers over the trailing ``days``.

    A running sum of customers entering and leaving the frame is exact, and cheaper than merging
    one sketch per day of the frame. The window input has one row per merchant and day.
    """
    count_col = f"customers_{days}d"
    visits_df = transactions.dropna(
        subset=["merchant_id", "customer_id", "transaction_date"]
    ).select(
        "merchant_id",
        "customer_id",
        F.unix_date("transaction_date").cast("bigint").alias("_day"),
    )
    deltas_df = build_distinct_count_deltas(
        visits_df, "merchant_id", "customer_id", "_day", days - 1, count_col
    )
    running_window = Window.partitionBy("merchant_id").orderBy("_day")
    return (
        visits_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy("merchant_id", "_day")
        .agg(
            F.count("customer_id").alias("transaction_count"),
            F.sum(count_col).alias(count_col),
        )
        .select(
            "merchant_id",
            F.date_from_unix_date(F.col("_day").cast("int")).alias("transaction_date"),
            "transaction_count",
            F.sum(count_col).over(running_window).alias(count_col),
        )
        .filter("transaction_count > 0")
    )


def holder_exposure(
    accounts: DataFrame, transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Sum each customer's credit limits, balances and spend across owned and jointly held accounts.

    An account counts in full for each holder. Spend covers ``start`` to ``end``, inclusive.
    """
    spend_df = (
        transactions.filter(F.col("transaction_timestamp").between(start, end))
        .groupBy("account_id")
        .agg(F.sum("amount").alias("_spent"))
    )
    holdings_df = (
        accounts.join(spend_df, "account_id", "left")
        .withColumn("_holders", account_holders())
        .withColumn("_is_shared", F.size("_holders") > 1)
        .withColumn("customer_id", F.explode("_holders"))
    )
    totals_df = holdings_df.groupBy("customer_id").agg(
        F.count("*").alias("account_count"),
        F.count_if("_is_shared").alias("shared_count"),
        sum_amounts_or_zero("credit_limit").alias("total_limit"),
        sum_amounts_or_zero("account_balance").alias("total_balance"),
        sum_amounts_or_zero("_spent").alias("spend_30d"),
    )
    utilization = F.col("total_balance").cast("double") / F.col("total_limit").cast(
        "double"
    )
    return totals_df.withColumn(
        "utilization", F.when(F.col("total_limit") > 0, utilization)
    )
