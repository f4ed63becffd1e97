"""Queries that run the ingestion jobs and the staging views."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR
from tallyhouse.ingest.compaction import compact_versions
from tallyhouse.ingest.labels import quarantine_lines
from tallyhouse.ingest.lake import (
    DataLake,
    create_parquet_reader,
    create_dataframe_reader,
)
from tallyhouse.operators.stacking import union_all
from tallyhouse.plans.common import CUTOVER, LOAD_TIME, filter_as_of, resolve_output_dir
from tallyhouse.sources.schemas import (
    FRAUD_LABELS,
    LABEL_LINES,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
)
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.staging import (
    STAGING_VIEWS,
    current_labels,
    create_staging_view,
)

RUN_DATE = LOAD_TIME.date()


def extract_table_to_raw(
    spark: SparkSession,
    data_dir: str,
    table: str = TRANSACTIONS.name,
    since: str | datetime = "2025-06-01 00:00:00+00",
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract a table's changes to the raw zone and return all its raw rows with the next run's cursor."""
    lake = DataLake(spark, resolve_output_dir(spark, output_dir))
    lake.extract(table, create_parquet_reader(spark, data_dir), run_date, since)
    return lake.raw.read_all(table).withColumn(
        "next_cursor", F.lit(lake.cursor(table)).cast("timestamp")
    )


def hourly_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the hourly job at the cutover, an hour later and on all data, and return each run's counts."""
    lake = DataLake(spark, resolve_output_dir(spark, output_dir))
    tables = {
        source: source.read_checked(spark, data_dir) for source in OPERATIONAL_TABLES
    }
    runs = [
        (
            {
                source.name: filter_as_of(source, df, run_time)
                for source, df in tables.items()
            },
            run_time.date(),
        )
        for run_time in (CUTOVER, CUTOVER + HOUR)
    ]
    runs.append(({source.name: df for source, df in tables.items()}, RUN_DATE))
    return union_all(
        lake.ingest(create_dataframe_reader(source_snapshots), run_date).select(
            "table_name",
            F.lit(run_no).cast("bigint").alias("run_no"),
            F.col("rows_read").alias("rows_landed"),
            "rows_staged",
            "stage_rows",
            "next_cursor",
        )
        for run_no, (source_snapshots, run_date) in enumerate(runs, start=1)
    )


def label_file_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid label lines and return them with their rejection reasons."""
    quarantine = Table(spark, resolve_output_dir(spark, output_dir))
    quarantine_lines(LABEL_LINES.read(spark, data_dir), quarantine)
    return quarantine.read()


def stage_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current row for each transaction, with its pre-compaction row and version counts."""
    compacted_table = Table(spark, resolve_output_dir(spark, output_dir))
    return compacted_table.replace(
        compact_versions(TRANSACTIONS.read(spark, data_dir), TRANSACTIONS)
    )


def _load_staging_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return create_staging_view(name, STAGING_VIEWS[name].read_checked(spark, data_dir))


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction rows cast to the staging schema, dropping unknown columns."""
    return _load_staging_view(spark, data_dir, "stg_transactions")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer profile rows cast to the staging schema."""
    return _load_staging_view(spark, data_dir, "stg_customers")


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account rows cast to the staging schema."""
    return _load_staging_view(spark, data_dir, "stg_accounts")


def stg_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merchant profile rows cast to the staging schema."""
    return _load_staging_view(spark, data_dir, "stg_merchants")


def stg_ip_intel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all IP address ratings cast to the staging schema."""
    return _load_staging_view(spark, data_dir, "stg_ip_intel")


def stg_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current label for each labelled transaction."""
    return current_labels(FRAUD_LABELS.read(spark, data_dir))
