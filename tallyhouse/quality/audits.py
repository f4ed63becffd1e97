"""Audits for referential integrity, join fan-out and ingestion lag."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_amounts_or_zero
from tallyhouse.functions.times import DAY, HOUR, SECOND, duration_to_micros, utc_date
from tallyhouse.operators.latest import first_per_key
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.stacking import union_all
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FRAUD_LABELS,
    IP_ADDRESSES,
    MERCHANTS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    OperationalTable,
)
from tallyhouse.sources.scratch import checkpoint_df

# Maps each relationship name to its foreign key column and referenced table.
Relations = Mapping[str, tuple[str, OperationalTable]]

TRANSACTION_RELATIONS: Relations = {
    "transaction_customer": ("customer_id", CUSTOMERS),
    "transaction_account": ("account_id", ACCOUNTS),
    "transaction_merchant": ("merchant_id", MERCHANTS),
    "transaction_ip": ("customer_ip_address", IP_ADDRESSES),
    "transaction_reference": ("reference_transaction_id", TRANSACTIONS),
}

LAG_QUANTILES = {"median_lag": Fraction(1, 2), "p99_lag": Fraction(99, 100)}


def count_orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, null and orphaned foreign key references for each relationship.

    References are pre-aggregated by value, so a hot key is joined only once.
    """
    accounts = ACCOUNTS.current(tables[ACCOUNTS.name])
    joint_holders = accounts.select(F.explode("joint_customer_ids").alias("holder"))
    sources = [
        (TRANSACTIONS.current(tables[TRANSACTIONS.name]), TRANSACTION_RELATIONS),
        (accounts, {"account_owner": ("customer_id", CUSTOMERS)}),
        (joint_holders, {"account_joint": ("holder", CUSTOMERS)}),
        (
            tables[FRAUD_LABELS.name],
            {"label_transaction": ("transaction_id", TRANSACTIONS)},
        ),
    ]
    fk_counts = (
        union_all(_unpivot_foreign_keys(*source) for source in sources)
        .groupBy("relation", "target", "id")
        .count()
    )
    target_keys = union_all(
        tables[table.name].select(
            F.lit(table.name).alias("target"),
            F.col(table.key).cast("string").alias("id"),
        )
        for table in OPERATIONAL_TABLES
    )
    joined = fk_counts.join(
        target_keys.distinct().withColumn("_known", F.lit(True)),
        ["target", "id"],
        "left",
    )

    zero_counts = [(name, 0) for _, relations in sources for name in relations]
    all_relations = create_local_df(
        accounts.sparkSession, zero_counts, "relation string, count bigint"
    )
    is_orphan = F.isnotnull("id") & F.isnull("_known")
    return (
        joined.unionByName(all_relations, allowMissingColumns=True)
        .groupBy("relation")
        .agg(
            F.sum("count").alias("reference_count"),
            F.sum(F.col("count") * F.isnull("id").cast("int")).alias("null_count"),
            F.sum(F.col("count") * is_orphan.cast("int")).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _unpivot_foreign_keys(df: DataFrame, relations: Relations) -> DataFrame:
    references = [
        F.struct(
            F.lit(name).alias("relation"),
            F.lit(target.name).alias("target"),
            F.col(column).cast("string").alias("id"),
        )
        for name, (column, target) in relations.items()
    ]
    return df.select(F.inline(F.array(*references)))


def device_fanout(transactions: DataFrame) -> DataFrame:
    """Compute the fan-out from joining on ``device_id`` alone for devices with multiple user agents.

    The fan-out is derived from counts, without materializing the joined rows.
    """
    per_agent = (
        transactions.filter(F.isnotnull("device_id"))
        .groupBy("device_id", "user_agent")
        .agg(F.count("*").alias("_rows"), F.sum("amount").alias("_spent"))
    )
    per_device = per_agent.groupBy("device_id").agg(
        F.count("*").alias("agent_count"),
        F.sum("_rows").alias("transaction_count"),
        sum_amounts_or_zero("_spent").alias("_spent"),
    )
    return per_device.filter("agent_count > 1").selectExpr(
        "device_id",
        "agent_count",
        "transaction_count",
        "agent_count * transaction_count AS joined_rows",
        "CAST(_spent * (agent_count - 1) AS decimal(38,2)) AS excess_amount",
    )


def ingestion_lag(versions: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from transaction time to first ingestion, per event date."""
    ingestion_time = "ingestion_timestamp"
    event_time = "transaction_timestamp"
    first_versions = first_per_key(
        versions.filter(F.isnotnull(ingestion_time)),
        ["transaction_id"],
        [F.asc(ingestion_time)],
    )
    lags = checkpoint_df(
        first_versions.filter(F.isnotnull(event_time)).select(
            utc_date(event_time).alias("event_date"),
            (F.unix_micros(ingestion_time) - F.unix_micros(event_time)).alias("lag"),
        )
    )
    lag = F.col("lag")
    count_exprs = {
        "transaction_count": F.count("*"),
        "early_count": F.count_if(lag < 0),
        "over_hour_count": F.count_if(lag > duration_to_micros(HOUR)),
        "over_day_count": F.count_if(lag > duration_to_micros(DAY)),
    }
    daily_stats = lags.groupBy("event_date").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max(lag).alias("max_lag")
    )
    quantiles = exact_quantiles(lags, "event_date", "lag", LAG_QUANTILES)
    lag_seconds = [
        (F.col(c) / duration_to_micros(SECOND)).alias(c)
        for c in (*LAG_QUANTILES, "max_lag")
    ]
    return daily_stats.join(quantiles, "event_date").select(
        "event_date", *count_exprs, *lag_seconds
    )
