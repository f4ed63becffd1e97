"""Queries that test, audit and profile the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.stacking import union_all
from tallyhouse.plans.common import LOAD_TIME, resolve_output_dir
from tallyhouse.plans.facts import fact_transactions
from tallyhouse.quality import audits, profiles
from tallyhouse.quality.column_tests import (
    find_null_values,
    quality_report,
    find_duplicate_values,
)
from tallyhouse.quality.warehouse_rules import REQUIRED_COLUMNS, WAREHOUSE_RULES
from tallyhouse.sources.schemas import (
    FRAUD_LABELS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    read_tables,
)
from tallyhouse.warehouse.build import build_warehouse
from tallyhouse.warehouse.fact import FACT
from tallyhouse.warehouse.staging import create_staging_views

HEAVY_HITTER_COLUMNS = (
    "merchant_id",
    "customer_id",
    "device_id",
    "customer_ip_address",
)


def warehouse_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse and run all its declared column tests."""
    tables = read_tables(spark, data_dir)
    warehouse = build_warehouse(
        spark, tables, resolve_output_dir(spark, output_dir), LOAD_TIME
    )
    return quality_report(
        spark, {**create_staging_views(tables), **warehouse.models()}, WAREHOUSE_RULES
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each stage table, with their row and version counts."""
    return union_all(
        find_duplicate_values(
            table.read(spark, data_dir), table.key, table.change_time
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("id_value"),
            "row_count",
            "version_count",
        )
        for table in OPERATIONAL_TABLES
    )


def check_not_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fact table's not-null violations, one row per transaction and column."""
    fact = fact_transactions(spark, data_dir, output_dir=output_dir)
    required_columns = [
        column for column in REQUIRED_COLUMNS[FACT] if column in fact.columns
    ]
    return find_null_values(fact, required_columns).select(
        "transaction_id", "column_name"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys for each relationship between the tables."""
    return audits.count_orphan_references(
        read_tables(spark, data_dir, (*OPERATIONAL_TABLES, FRAUD_LABELS))
    )


def device_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how omitting the user agent from the device join key would inflate rows and amounts."""
    return audits.device_fanout(TRANSACTIONS.read_current(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction ingestion lag per event date."""
    return audits.ingestion_lag(TRANSACTIONS.read(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every stage table column."""
    return union_all(
        profiles.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_tables(spark, data_dir).items()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per merchant category and currency."""
    transactions = TRANSACTIONS.read_current(spark, data_dir)
    return profiles.amount_quantiles(
        transactions, ["merchant_category_code", "currency"]
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent merchants, customers, devices and IP addresses in the incoming rows."""
    return profiles.find_heavy_hitters(
        TRANSACTIONS.read(spark, data_dir), HEAVY_HITTER_COLUMNS
    )
