"""Tests that a backfill finds the latest transaction versions without a full shuffle."""

from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.warehouse.measure_store import MeasureStore
from tallyhouse.warehouse.measures import DEVICE_USAGE
from tests.shuffles import ROW_COUNT, generate_transactions, measure_shuffle_ratio
from tests.support import assert_rows_equal


def test_backfill_shuffles_only_to_compute_and_write_measures(spark, tmp_path):
    store = MeasureStore(spark, str(tmp_path), [DEVICE_USAGE])
    transactions_df = checkpoint_df(generate_transactions(spark))
    assert measure_shuffle_ratio(spark, lambda: store.backfill(transactions_df)) < 2.5
    assert_rows_equal(
        store.read(), [(transaction_id, 1) for transaction_id in range(ROW_COUNT)]
    )
