"""Reports by booking month: periodic account snapshots and restatements of closed months."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date, utc_month
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.schemas import ACCOUNTS, TRANSACTIONS

_MONEY_COLUMNS = ("amount", "currency")


def find_restatements(versions: DataFrame) -> DataFrame:
    """Find differences between transactions as reported at month-end close and their current versions.

    A month closes when the next begins in UTC. The ``cause`` is "late" if the transaction arrived after
    the close, "moved_in" or "moved_out" if its booking month has changed, and "corrected" if its amount
    or currency has changed. Only a transaction's last version in each month can be effective at a
    close, so window partitions hold at most one row per month regardless of the number of versions.
    """
    key_col, change_time_col = TRANSACTIONS.version
    bookings_df = versions.select(
        key_col,
        change_time_col,
        utc_month(change_time_col).alias("arrived"),
        F.struct(
            F.trunc("transaction_date", "month").alias("month"), *_MONEY_COLUMNS
        ).alias("booking"),
    )
    arrival_window = Window.partitionBy(key_col).orderBy("arrived")
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month_end_df = latest_per_key(
        bookings_df, [key_col, "arrived"], [change_time_col]
    ).withColumns(
        {
            "superseded": F.lead("arrived").over(arrival_window),
            "is_first": F.row_number().over(arrival_window) == 1,
            "current": F.last("booking").over(unbounded_window),
        }
    )
    booking = F.col("booking")
    current = F.col("current")
    arrival_month = F.col("arrived")

    def is_effective_at_close(month: Column) -> Column:
        has_arrived = arrival_month.isNull() | (arrival_month <= month)
        return (
            month.isNotNull()
            & has_arrived
            & (F.isnull("superseded") | (month < F.col("superseded")))
        )

    def build_entry(month: Column, cause: Column) -> Column:
        return F.struct(month.alias("month_start"), cause.alias("cause"))

    month_changed = ~booking.month.eqNullSafe(current.month)
    current_cause = (
        F.when(F.col("is_first") & (current.month < arrival_month), "late")
        .when(is_effective_at_close(current.month) & month_changed, "moved_in")
        .when(
            is_effective_at_close(current.month) & ~booking.eqNullSafe(current),
            "corrected",
        )
    )
    former_cause = F.when(
        is_effective_at_close(booking.month) & month_changed, "moved_out"
    )
    entries = F.array(
        build_entry(current.month, current_cause),
        build_entry(booking.month, former_cause),
    )
    reported = F.when(F.col("cause").isin("moved_out", "corrected"), booking)
    restated = F.when(F.col("cause") != "moved_out", current)
    return (
        month_end_df.select(key_col, booking, current, F.inline(entries))
        .filter(F.isnotnull("cause"))
        .select(
            "month_start",
            key_col,
            "cause",
            *(reported[name].alias(f"reported_{name}") for name in _MONEY_COLUMNS),
            *(restated[name].alias(f"current_{name}") for name in _MONEY_COLUMNS),
        )
    )


def account_snapshot(
    versions: DataFrame, transactions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build monthly account snapshots of closing state, daily balance metrics and activity by booking date.

    ``versions`` is the full account history; ``transactions`` holds current versions only. An account
    has a row for every month from its first version onward, including months with no activity.
    """
    first_day = F.trunc(F.lit(first_month), "month")
    last_day = F.last_day(F.lit(last_month))
    # Group all earlier activity into the month before the range so it can be carried forward.
    activity_month = F.greatest(
        F.trunc("transaction_date", "month"), F.add_months(first_day, -1)
    )
    activity_df = (
        transactions.filter(F.col("transaction_date") <= last_day)
        .groupBy("account_id", activity_month.alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.max("transaction_date").alias("last_activity_date"),
        )
    )
    running_window = Window.partitionBy("account_id").orderBy("month_start")
    return (
        _monthly_states(versions, first_day, last_day)
        .join(activity_df, ["account_id", "month_start"], "full")
        .withColumn(
            "last_activity_date", F.max("last_activity_date").over(running_window)
        )
        .filter(F.isnotnull("days_known"))
        .fillna({"transaction_count": 0})
    )


def _monthly_states(
    versions: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Aggregate account states by month, weighted by days in effect, without exploding to daily rows."""
    key, change_time_col = ACCOUNTS.version
    dated_df = versions.withColumn(
        "since", F.greatest(utc_date(change_time_col), first_day)
    )
    states_df = latest_per_key(
        dated_df.filter(F.col("since") <= last_day), [key, "since"], [change_time_col]
    )
    valid_to = F.coalesce(
        F.lead("since").over(Window.partitionBy(key).orderBy("since")) - 1, last_day
    )
    months = F.sequence(
        F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month")
    )
    days = (
        F.datediff(
            F.least("until", F.last_day("month_start")),
            F.greatest("since", "month_start"),
        )
        + 1
    )
    balance = F.col("account_balance")
    closing_state = F.struct(
        "customer_id",
        "account_status",
        "credit_limit",
        balance.alias("closing_balance"),
    )
    mean_balance = F.sum(balance * days).cast("double") / F.sum(
        F.when(balance.isNotNull(), days)
    )
    return (
        states_df.withColumn("until", valid_to)
        .withColumn("month_start", F.explode(months))
        .groupBy(key, "month_start")
        .agg(
            F.max_by(closing_state, "since").alias("closing"),
            F.sum(days).alias("days_known"),
            F.sum(F.when(balance > F.col("credit_limit"), days).otherwise(0)).alias(
                "days_over_limit"
            ),
            mean_balance.alias("mean_daily_balance"),
        )
        .select(
            key,
            "month_start",
            "closing.*",
            "days_known",
            "days_over_limit",
            "mean_daily_balance",
        )
    )
