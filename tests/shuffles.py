"""Helpers for generating synthetic transactions and measuring the shuffle writes of jobs that use them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import TRANSACTIONS
from tests.support import START

ROW_COUNT = 2_000


def generate_transactions(spark: SparkSession) -> DataFrame:
    """Generate transactions 90 minutes apart, each with the same channel and a unique device ID."""
    row_id = F.col("id")
    timestamp = F.timestamp_seconds(int(START.timestamp()) + 5_400 * row_id)
    column_exprs = {
        "transaction_id": row_id,
        "transaction_timestamp": timestamp,
        "transaction_date": timestamp,
        "ingestion_timestamp": timestamp,
        "channel": F.lit("web"),
        "payment_method": F.lit("card"),
        "device_id": F.concat(
            *(
                F.sha2((row_id + ROW_COUNT * part).cast("string"), 512)
                for part in range(4)
            )
        ),
    }
    columns = (
        column_exprs.get(name, F.lit(None)).cast(data_type)
        for name, data_type in TRANSACTIONS.columns.items()
    )
    return spark.range(0, ROW_COUNT, 1, 2).select(*columns).toDF(*TRANSACTIONS.columns)


def measure_shuffle_ratio(spark: SparkSession, job: Callable[[], object]) -> float:
    """Return the shuffle bytes written by ``job`` relative to one full shuffle of ``generate_transactions``."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before_baseline = get_shuffle_write_bytes()
    generate_transactions(spark).repartition("transaction_id").write.format(
        "noop"
    ).mode("overwrite").save()
    bytes_before_job = get_shuffle_write_bytes()
    job()
    return (get_shuffle_write_bytes() - bytes_before_job) / (
        bytes_before_job - bytes_before_baseline
    )
