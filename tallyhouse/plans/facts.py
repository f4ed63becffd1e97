"""Queries that build, update and enrich the transaction fact table and related warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.deployment import Deployment
from tallyhouse.erasure import PII_VIEWS, CustomerEraser
from tallyhouse.ingest.lake import create_parquet_reader
from tallyhouse.operators.stacking import union_all
from tallyhouse.plans.common import (
    AS_OF,
    CUTOVER,
    LOAD_TIME,
    resolve_output_dir,
    filter_tables_before,
)
from tallyhouse.reports.losses import monthly_summary
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import WriteTracker
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DELETION_MARKERS,
    ERASURE_REQUESTS,
    FRAUD_LABELS,
    IP_ADDRESSES,
    MERCHANTS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    read_tables,
)
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.build import MODEL_KINDS, STORED_MODELS, build_warehouse
from tallyhouse.warehouse.calendars import date_dimension, time_dimension
from tallyhouse.warehouse.conformed import FRAUD_TYPE, TRANSACTION_DIMENSIONS
from tallyhouse.warehouse.deletions import apply_deletions, build_deletion_report
from tallyhouse.warehouse.entities import CUSTOMER, IP_ADDRESS
from tallyhouse.warehouse.fact import (
    FACT,
    FACT_SOURCES,
    lookup_calendar,
    lookup_fraud,
    lookup_ip,
)
from tallyhouse.warehouse.history import join_point_in_time_attributes
from tallyhouse.warehouse.staging import STAGING_VIEWS, current_labels, current_verdicts

# Master data columns used to assess a transaction, mapped to their output column names.
POINT_IN_TIME_ATTRIBUTES = {
    CUSTOMERS: {"kyc_status": "kyc_status", "customer_segment": "segment"},
    ACCOUNTS: {"account_status": "account_status", "credit_limit": "credit_limit"},
    MERCHANTS: {
        "is_high_risk_merchant": "high_risk_flag",
        "merchant_reputation_score": "reputation_score",
    },
    IP_ADDRESSES: {"ip_risk_score": "ip_risk_score"},
}


def warehouse_full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    full_refresh: bool = True,
) -> DataFrame:
    """Build the star schema and return the kind and row count of each of its 16 models."""
    tables = read_tables(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    warehouse = build_warehouse(spark, tables, root, LOAD_TIME, full_refresh)
    staging_counts = run_concurrently(
        spark, [tables[source.name].count for source in STAGING_VIEWS.values()]
    )
    row_counts = dict(zip(STAGING_VIEWS, staging_counts))
    row_counts |= {model: warehouse.table(model).count() for model in STORED_MODELS}
    summary = [(model, kind, row_counts[model]) for model, kind in MODEL_KINDS.items()]
    return create_local_df(
        spark, summary, "model string, kind string, row_count bigint"
    )


def warehouse_incremental_run(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the warehouse at the cutover, then run an incremental load and return its changes per model."""
    tables = read_tables(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    initial_versions = build_warehouse(
        spark, filter_tables_before(tables, cutover), root, cutover
    ).versions()
    return build_warehouse(spark, tables, root, LOAD_TIME).changes_since(
        initial_versions
    )


def fact_transactions(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = LOAD_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the fact table and the nine dimensions it references; return the fact table."""
    tables = read_tables(spark, data_dir, FACT_SOURCES)
    return build_warehouse(
        spark, tables, resolve_output_dir(spark, output_dir), loaded_at
    ).model(FACT)


def fact_incremental(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the fact table at the cutover and again at ``LOAD_TIME``; return it with dimension attributes."""
    tables = read_tables(spark, data_dir, FACT_SOURCES)
    root = resolve_output_dir(spark, output_dir)
    pre_cutover_tables = filter_tables_before(
        {TRANSACTIONS.name: tables[TRANSACTIONS.name]}, cutover
    )
    build_warehouse(spark, {**tables, **pre_cutover_tables}, root, cutover)
    warehouse = build_warehouse(
        spark, {TRANSACTIONS.name: tables[TRANSACTIONS.name]}, root, LOAD_TIME
    )
    return warehouse.spelled_out(warehouse.model(FACT), TRANSACTION_DIMENSIONS).select(
        "transaction_id",
        "date_key",
        "customer_id",
        "account_id",
        "merchant_id",
        "channel_name",
        "payment_method",
        "device_id",
        "city",
        "amount",
        "ingestion_ts",
    )


def fact_late_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the fact table at the cutover, then the late-arriving dimensions; return the backfilled keys."""
    tables = read_tables(spark, data_dir, FACT_SOURCES)
    pre_cutover_tables = filter_tables_before(tables, cutover)
    warehouse = build_warehouse(
        spark, pre_cutover_tables, resolve_output_dir(spark, output_dir), cutover
    )
    warehouse.load_entities(tables)
    return warehouse.repair_late_keys()


def source_deletions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and build all tables, apply the deletion markers, and report the remaining data per record."""
    deployment = Deployment(spark, resolve_output_dir(spark, output_dir))
    lake = deployment.lake
    run_concurrently(
        spark,
        [
            partial(lake.stage_rows, *item)
            for item in read_tables(spark, data_dir).items()
        ],
    )
    staged = lake.stage_tables()
    warehouse = deployment.build(LOAD_TIME)
    apply_deletions(lake, warehouse, DELETION_MARKERS.read(spark, data_dir))
    return union_all(
        build_deletion_report(table, staged[table.name], lake, warehouse)
        for table in OPERATIONAL_TABLES
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate all stores, process customer erasure requests, and return redaction counts per record.

    Superseded directories written by this run are deleted, so new stores retain no files with erased data.
    """
    deployment = Deployment(spark, resolve_output_dir(spark, output_dir))

    def materialize_snapshots() -> None:
        deployment.labels.replace(FRAUD_LABELS.read(spark, data_dir))
        for end_time in (CUTOVER, AS_OF):
            deployment.feature_store().materialize_views(PII_VIEWS, end_time)

    with WriteTracker(spark) as write_tracker:
        deployment.lake.ingest(create_parquet_reader(spark, data_dir), LOAD_TIME.date())
        run_concurrently(
            spark, [partial(deployment.build, LOAD_TIME), materialize_snapshots]
        )
        eraser = CustomerEraser(deployment)
        report = eraser.erase(ERASURE_REQUESTS.read(spark, data_dir))
        write_tracker.discard(eraser.folders_to_expire())
    return report


def fact_calendar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the date and time dimensions."""
    calendar_keys = lookup_calendar(TRANSACTIONS.read_current(spark, data_dir))
    dim_date = date_dimension(spark)
    dim_time = time_dimension(spark)
    # Both calendar dimensions have a fixed size, so they are safe to broadcast.
    with_date_df = calendar_keys.join(F.broadcast(dim_date), "date_key", "left")
    enriched_df = with_date_df.join(F.broadcast(dim_time), "time_key", "left")
    return enriched_df.select("transaction_id", *dim_date.columns, *dim_time.columns)


def fact_ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the current ratings of its IP address."""
    ip_addresses = IP_ADDRESS.current(IP_ADDRESSES.read(spark, data_dir))
    enriched_df = lookup_ip(TRANSACTIONS.read_current(spark, data_dir), ip_addresses)
    return enriched_df.select("transaction_id", *ip_addresses.columns)


def fact_fraud_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fraud type dimension and return each transaction's fraud flag and type."""
    labels = current_labels(FRAUD_LABELS.read(spark, data_dir))
    fraud_types = FRAUD_TYPE.rebuild(
        Table(spark, resolve_output_dir(spark, output_dir)), labels
    )
    transactions = (
        TRANSACTIONS.read(spark, data_dir).select("transaction_id").distinct()
    )
    return lookup_fraud(transactions, labels, fraud_types)


def attributes_at_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with master data attributes as of the transaction time."""
    enriched_df = join_point_in_time_attributes(
        read_tables(spark, data_dir), POINT_IN_TIME_ATTRIBUTES
    )
    attribute_cols = (
        name
        for attributes in POINT_IN_TIME_ATTRIBUTES.values()
        for name in attributes.values()
    )
    return enriched_df.select("transaction_id", *attribute_cols)


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest, build and test in one job; return spend and fraud by month and customer segment."""
    deployment = Deployment(spark, resolve_output_dir(spark, output_dir))
    deployment.refresh(
        create_parquet_reader(spark, data_dir), LOAD_TIME.date(), LOAD_TIME
    )
    warehouse = deployment.warehouse()
    verdicts = current_verdicts(FRAUD_LABELS.read(spark, data_dir))
    return monthly_summary(
        warehouse.model(FACT), warehouse.model(CUSTOMER.name), verdicts
    )
