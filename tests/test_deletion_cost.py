"""Tests that deleting a few transactions does not shuffle the remaining rows."""

from tallyhouse.ingest.lake import DataLake
from tallyhouse.sources.schemas import TRANSACTIONS
from tests.shuffles import generate_transactions, measure_shuffle_ratio
from tests.support import assert_rows_equal, collect_sorted_rows


def test_delete_does_not_shuffle_rewritten_month_partitions(spark, tmp_path):
    staging_table = DataLake(spark, str(tmp_path)).stage(TRANSACTIONS.name)
    transactions_df = generate_transactions(spark)
    staging_table.append(transactions_df)
    deletes_df = transactions_df.filter("transaction_id % 50 = 0")
    assert (
        measure_shuffle_ratio(
            spark, lambda: staging_table.delete(deletes_df, TRANSACTIONS.version)
        )
        < 0.3
    )
    assert_rows_equal(
        staging_table.read(),
        collect_sorted_rows(transactions_df.filter("transaction_id % 50 != 0")),
    )
