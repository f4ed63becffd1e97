"""Streaming jobs that load transactions into the staging table, fact table and hourly aggregates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import sum_amounts_or_zero
from tallyhouse.functions.times import HOUR, period_start
from tallyhouse.ingest.lake import DataLake
from tallyhouse.operators.lookup import null_safe_semi_join
from tallyhouse.operators.merge import upsert_latest
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.warehouse.build import Warehouse


def stage_transactions(
    stream_df: DataFrame, lake: DataLake, run: StreamRun
) -> StreamingQuery:
    """Append transaction versions to the staging table, dropping duplicates however late they arrive."""
    return run.for_each_batch(
        stream_df, lambda batch_df: lake.stage_rows(TRANSACTIONS.name, batch_df)
    )


def upsert_fact(
    stream_df: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Upsert transaction versions into the fact table. The entity dimensions must already be loaded."""
    return run.for_each_batch(
        stream_df,
        lambda batch_df: warehouse.merge_transactions(batch_df, datetime.now(UTC)),
    )


class HourlySpend:
    """Transaction count and spend per hour and channel, using only each transaction's latest version.

    A ledger stores each transaction's contribution. A correction retracts the old contribution from
    its group and adds the new one, so only the groups affected by a batch are rewritten.
    """

    _GROUP = ["hour_start", "channel"]

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Table(spark, f"{path}/ledger")
        self._totals = Table(spark, f"{path}/totals")

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(stream_df, self.apply)

    def read(self) -> DataFrame:
        spend = F.when(F.col("amount_count") > 0, F.col("total_amount")).alias(
            "total_amount"
        )
        return self._totals.read().select(*self._GROUP, "transaction_count", spend)

    @temporary_pins()
    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the batch into the ledger, then update the totals from the last processed ledger version."""
        key, change_time = TRANSACTIONS.version
        hour = period_start("transaction_timestamp", HOUR).alias("hour_start")
        entries_df = batch_df.select(key, change_time, hour, "channel", "amount")
        upsert_latest(self._ledger, entries_df, [key], [change_time])

        processed_version = self._totals.version().notes.get("ledger_version", 0)
        new_entries_df = TRANSACTIONS.current(
            self._ledger.added_since(processed_version)
        )
        changes_df = self._contributions(new_entries_df, sign=1)
        if processed_version:
            retracted_df = self._ledger.read_matching(
                new_entries_df, [key], processed_version
            )
            changes_df = checkpoint_df(
                self._summed(
                    changes_df.unionByName(self._contributions(retracted_df, sign=-1))
                )
            )
            changes_df = changes_df.unionByName(
                null_safe_semi_join(self._totals.read(), changes_df, self._GROUP)
            )
        updated_totals_df = checkpoint_df(self._summed(changes_df))
        self._totals.swap(
            updated_totals_df.filter("transaction_count > 0"),
            self._GROUP,
            obsolete=updated_totals_df,
            ledger_version=self._ledger.version().number,
        )

    def _contributions(self, entries_df: DataFrame, sign: int) -> DataFrame:
        return entries_df.filter(F.isnotnull("hour_start")).select(
            *self._GROUP,
            F.lit(sign).alias("transaction_count"),
            (F.isnotnull("amount").cast("int") * sign).alias("amount_count"),
            (F.col("amount") * sign).alias("total_amount"),
        )

    def _summed(self, contributions_df: DataFrame) -> DataFrame:
        return contributions_df.groupBy(*self._GROUP).agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("amount_count").alias("amount_count"),
            sum_amounts_or_zero("total_amount").alias("total_amount"),
        )
