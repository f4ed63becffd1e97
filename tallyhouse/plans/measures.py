"""Queries for the fact table's behavioural measures."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.common import CUTOVER, filter_before, resolve_output_dir
from tallyhouse.plans.facts import fact_transactions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.warehouse.fact import fill_measures
from tallyhouse.warehouse.measure_store import MeasureStore
from tallyhouse.warehouse.measures import (
    DEVICE_USAGE,
    DISTINCT_MERCHANTS,
    SPEND,
    VELOCITY,
    Z_SCORE,
    Measure,
    compute_measures,
)


def _measured(spark: SparkSession, data_dir: str, measure: Measure) -> DataFrame:
    versions = TRANSACTIONS.read(spark, data_dir)
    return compute_measures(
        TRANSACTIONS.current(versions), [measure], distributed_like=versions
    )


def z_score_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score relative to the customer's 30-day mean."""
    return _measured(spark, data_dir, Z_SCORE)


def rolling_30d_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the customer's signed amounts over each transaction's trailing 30-day window."""
    return _measured(spark, data_dir, SPEND)


def velocity_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's transactions over each transaction's trailing one-hour window."""
    return _measured(spark, data_dir, VELOCITY)


def device_usage_count_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device's transactions over each transaction's trailing 30-day window."""
    return _measured(spark, data_dir, DEVICE_USAGE)


def distinct_merchants_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's distinct merchants over each transaction's trailing 30-day window."""
    return _measured(spark, data_dir, DISTINCT_MERCHANTS)


def fact_measures_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all five measures for every transaction."""
    store = MeasureStore(spark, resolve_output_dir(spark, output_dir))
    store.backfill(TRANSACTIONS.read(spark, data_dir))
    return store.read()


def fact_with_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table and its five measures, and return it with the measure columns populated."""
    root_dir = resolve_output_dir(spark, output_dir)
    jobs = [
        partial(fact_transactions, spark, data_dir, output_dir=f"{root_dir}/warehouse"),
        partial(
            fact_measures_backfill, spark, data_dir, output_dir=f"{root_dir}/measures"
        ),
    ]
    return fill_measures(*run_concurrently(spark, jobs))


def fact_measures_late_refresh(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = CUTOVER,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill spend and velocity up to the cutover, then return the rows changed by late-arriving data."""
    versions = TRANSACTIONS.read(spark, data_dir)
    store = MeasureStore(
        spark, resolve_output_dir(spark, output_dir), [SPEND, VELOCITY]
    )
    store.backfill(filter_before(TRANSACTIONS, versions, cutover))
    return store.refresh(versions).select(
        "transaction_id",
        "outcome",
        F.col("old")[SPEND.name].alias("old_spend"),
        SPEND.name,
        F.col("old")[VELOCITY.name].alias("old_velocity"),
        VELOCITY.name,
    )
