"""Check that small upserts have low write amplification in every keyed table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.features.catalog import FRESH_HOURLY_STATS
from tallyhouse.features.store import FeatureStore
from tallyhouse.sources.schemas import ACCOUNTS, DRIVER_STATS, TRANSACTIONS
from tallyhouse.sources.table import Table
from tallyhouse.streaming.loading import HourlySpend
from tallyhouse.warehouse.entities import ACCOUNT
from tallyhouse.warehouse.history import DimensionHistory
from tests.support import timestamp_at


def dimension(spark, path, rows):
    ACCOUNT.load(Table(spark, path), rows)


def history(spark, path, rows):
    DimensionHistory(spark, path, ACCOUNT).apply(rows)


def snapshot(spark, path, rows):
    FeatureStore(spark, path, {}).push_rows(
        FRESH_HOURLY_STATS.push_source, rows, "online"
    )


def ledger(spark, path, rows):
    HourlySpend(spark, path).apply(rows)


SOURCE_BY_LOADER = {
    dimension: ACCOUNTS,
    history: ACCOUNTS,
    snapshot: DRIVER_STATS,
    ledger: TRANSACTIONS,
}


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize("load", SOURCE_BY_LOADER)
def test_upserting_two_percent_of_keys_avoids_full_rewrite(spark, tmp_path, load):
    def make_batch_df(row_count: int, day: int):
        expr_by_type = {
            "bigint": F.col("id"),
            "timestamp": F.lit(timestamp_at(days=day)),
            "string": F.lit(day),
        }
        columns = SOURCE_BY_LOADER[load].columns.items()
        return spark.range(row_count).select(
            *(
                expr_by_type.get(dtype, F.lit(None)).cast(dtype).alias(name)
                for name, dtype in columns
            )
        )

    load(spark, str(tmp_path), make_batch_df(4000, day=0))
    initial_row_count = count_parquet_rows(tmp_path)
    load(spark, str(tmp_path), make_batch_df(80, day=1))
    assert 80 <= count_parquet_rows(tmp_path) - initial_row_count <= 3 * 80
