"""The transaction fact table: one row per transaction, with a foreign key to each dimension."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.warehouse.calendars import date_key, time_key
from tallyhouse.warehouse.conformed import FRAUD_TYPE, TRANSACTION_DIMENSIONS
from tallyhouse.warehouse.entities import ACCOUNT, CUSTOMER, MERCHANT

FACT = "fact_transactions"
FACT_ENTITIES = (CUSTOMER, ACCOUNT, MERCHANT)
FACT_SOURCES = (TRANSACTIONS, *(entity.source for entity in FACT_ENTITIES))
ENTITY_KEYS = tuple(entity.key for entity in FACT_ENTITIES)

# A reference to a master record: the foreign key column name and its value.
REFERENCE_COLUMNS = ["column_name", "id"]

# Null in the stored fact table. Other jobs store them per transaction, and fill_measures joins them in.
PLACEHOLDER_MEASURES = {
    "fraud_score": "double",
    "anomaly_score": "double",
    "z_score_amount": "double",
    "rolling_30d_spend": TOTAL_TYPE,
    "velocity_1h": "bigint",
    "device_usage_count_30d": "bigint",
    "distinct_merchants_30d": "bigint",
}

FACT_COLUMNS = (
    "transaction_id",
    "date_key",
    "time_key",
    "customer_id",
    "account_id",
    "merchant_id",
    "channel_key",
    "location_key",
    "device_key",
    "payment_method_key",
    "amount",
    "is_recurring",
    *PLACEHOLDER_MEASURES,
    "ingestion_ts",
)

FACT_INPUTS = (
    *TRANSACTIONS.version,
    "transaction_date",
    "transaction_timestamp",
    "amount",
    "is_recurring",
    *(entity.key for entity in FACT_ENTITIES),
    *(column for dimension in TRANSACTION_DIMENSIONS for column in dimension.columns),
)


def lookup_calendar(transactions_df: DataFrame) -> DataFrame:
    """Add ``date_key`` from the booking date and ``time_key`` from the transaction timestamp."""
    return transactions_df.withColumns(
        {
            "date_key": date_key("transaction_date"),
            "time_key": time_key("transaction_timestamp"),
        }
    )


def lookup_conformed(
    transactions_df: DataFrame, dimension_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the channel, payment method, location and device keys."""
    for dimension in TRANSACTION_DIMENSIONS:
        transactions_df = dimension.add_key(
            transactions_df, dimension_dfs[dimension.name]
        )
    return transactions_df


def to_reference_rows(df: DataFrame, key: str) -> DataFrame:
    """Convert the ids in the ``key`` column to rows with the ``REFERENCE_COLUMNS`` schema."""
    return df.select(F.lit(key), key).toDF(*REFERENCE_COLUMNS)


def extract_references(transactions_df: DataFrame) -> DataFrame:
    """Unpivot each transaction version into one row per non-null customer, account and merchant id."""
    return transactions_df.unpivot(
        TRANSACTIONS.version, list(ENTITY_KEYS), *REFERENCE_COLUMNS
    ).dropna(subset=REFERENCE_COLUMNS)


def nullify_unresolved_references(
    transactions_df: DataFrame, unresolved_df: DataFrame
) -> DataFrame:
    """Null out the foreign keys listed in ``unresolved_df``, a small subset of ``extract_references`` output.

    A single join on the transaction id covers all three columns and avoids key skew.
    """
    unresolved_columns_df = unresolved_df.groupBy(TRANSACTIONS.key).agg(
        F.collect_set("column_name").alias("_names")
    )
    key_exprs = {
        key: F.when(F.array_contains("_names", key), None).otherwise(F.col(key))
        for key in ENTITY_KEYS
    }
    return (
        transactions_df.join(unresolved_columns_df, TRANSACTIONS.key, "left")
        .withColumns(key_exprs)
        .drop("_names")
    )


def fill_resolved_references(fact_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return the fact rows for the versions in ``resolved_df``, with their null foreign keys filled in.

    The references in ``resolved_df`` must be distinct.
    """
    id_map = F.map_from_entries(F.collect_list(F.struct(*REFERENCE_COLUMNS))).alias(
        "_ids"
    )
    join_keys = TRANSACTIONS.version
    matched_df = lookup_join(
        fact_df,
        resolved_df.groupBy(*join_keys).agg(id_map),
        join_keys,
        null_matches=join_keys,
        how="inner",
    )
    return matched_df.withColumns(
        {key: F.coalesce(key, F.col("_ids")[key]) for key in ENTITY_KEYS}
    ).drop("_ids")


def fact_rows(
    transactions_df: DataFrame,
    dimension_dfs: Mapping[str, DataFrame],
    unresolved_df: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Build fact rows from current transactions, including the change time of each source version."""
    keyed_df = nullify_unresolved_references(
        lookup_conformed(transactions_df, dimension_dfs), unresolved_df
    )
    placeholders = {
        name: F.lit(None).cast(data_type)
        for name, data_type in PLACEHOLDER_MEASURES.items()
    }
    fact_df = lookup_calendar(keyed_df).withColumns(
        {**placeholders, "ingestion_ts": F.lit(loaded_at)}
    )
    return fact_df.select(*FACT_COLUMNS, TRANSACTIONS.change_time)


def lookup_ip(transactions_df: DataFrame, ip_addresses_df: DataFrame) -> DataFrame:
    """Add the columns of the IP address dimension, all null for an unknown address."""
    lookup_df = ip_addresses_df.withColumn("_address", F.col("ip_address"))
    return lookup_join(
        transactions_df,
        lookup_df,
        {"customer_ip_address": "_address"},
        spread_by=TRANSACTIONS.key,
    )


def lookup_fraud(
    fact_df: DataFrame, labels_df: DataFrame, fraud_types_df: DataFrame
) -> DataFrame:
    """Add ``fraud_flag``, ``fraud_type_key`` and ``fraud_type``, all null for unlabelled transactions."""
    is_fraud = F.col("is_fraud")
    fraud_attributes_df = FRAUD_TYPE.add_key(labels_df, fraud_types_df).select(
        "transaction_id",
        F.when(is_fraud.isin(0, 1), is_fraud == 1).alias("fraud_flag"),
        FRAUD_TYPE.key,
        "fraud_type",
    )
    return fact_df.join(fraud_attributes_df, "transaction_id", "left")


def fill_measures(fact_df: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
    """Replace placeholder measures with values from ``measure_dfs``, joined on ``transaction_id``."""
    result_df = fact_df
    for measure_df in measure_dfs:
        measure_names = [
            name for name in measure_df.columns if name in PLACEHOLDER_MEASURES
        ]
        values_df = measure_df.select("transaction_id", *measure_names)
        result_df = result_df.drop(*measure_names).join(
            values_df, "transaction_id", "left"
        )
    return result_df.select(*fact_df.columns)
