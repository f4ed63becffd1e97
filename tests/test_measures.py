"""Tests for behavioural measures: window boundaries, numeric precision and incremental refresh."""

from decimal import Decimal
from fractions import Fraction
from math import sqrt
from statistics import mean, variance

import pytest

from tallyhouse.plans.common import CUTOVER, filter_as_of
from tallyhouse.plans.measures import fact_with_measures
from tallyhouse.plans.statements import statement
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.warehouse.fact import FACT, FACT_COLUMNS
from tallyhouse.warehouse.measure_store import MeasureStore
from tallyhouse.warehouse.measures import MEASURES, SPEND, Z_SCORE, compute_measures
from tests.support import (
    TICK,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    collect_sorted_rows,
    make_source_df,
)

MAX_AMOUNT = Decimal("9999999999999999.99")


def make_transaction(
    transaction_id, timestamp, amount, customer=1, arrived=None
) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id": customer,
        "transaction_timestamp": timestamp,
        "amount": None if amount is None else Decimal(amount),
        "ingestion_timestamp": arrived,
    }


def test_window_frame_includes_both_bounds_and_tied_timestamps(spark):
    rows = [
        make_transaction(1, timestamp_at(), 1),
        make_transaction(2, timestamp_at(days=30), 10),
        make_transaction(3, timestamp_at(days=30), -100),
        make_transaction(4, timestamp_at(days=30) + TICK, None),
        make_transaction(5, timestamp_at(days=90), None),
        make_transaction(6, None, 5),
        make_transaction(7, timestamp_at(), 5, customer=None),
    ]
    spend_df = compute_measures(make_source_df(spark, TRANSACTIONS, rows), [SPEND])
    assert_rows_equal(
        spend_df, enumerate([1, -89, -89, -90, None, None, None], start=1)
    )


def expected_z_score(amounts: list[Decimal]) -> float | None:
    values = list(map(Fraction, amounts))
    return (
        float(values[-1] - mean(values)) / sqrt(variance(values))
        if len(set(values)) > 1
        else None
    )


def test_z_scores_keep_precision_across_full_amount_range(spark, tiny_slices):
    deltas = [Decimal(cents) / 100 for cents in (0, 0, -2, -4, -1, -3, 0, -7)] * 6
    offsets = (0, Decimal("10000000.02"), 10**12, MAX_AMOUNT, -MAX_AMOUNT + 1)
    series = [[delta + offset for delta in deltas] for offset in offsets] + [
        [MAX_AMOUNT, -MAX_AMOUNT] * 150
    ]
    rows, expected = [], []
    for customer_id, amounts in enumerate(series):
        for index, amount in enumerate(amounts):
            expected.append((len(rows), expected_z_score(amounts[: index + 1])))
            rows.append(
                make_transaction(
                    len(rows), timestamp_at(minutes=index), amount, customer_id
                )
            )
    assert_rows_equal(
        compute_measures(make_source_df(spark, TRANSACTIONS, rows), [Z_SCORE]), expected
    )


def test_large_amount_outside_window_does_not_affect_z_score(spark):
    rows = [
        make_transaction(1, timestamp_at(), MAX_AMOUNT),
        make_transaction(2, timestamp_at(days=40), "0.10"),
        make_transaction(3, timestamp_at(days=41), "0.10"),
    ]
    scores_df = compute_measures(make_source_df(spark, TRANSACTIONS, rows), [Z_SCORE])
    assert_rows_equal(scores_df, [(1, None), (2, None), (3, None)])


def test_corrected_transaction_updates_old_and_new_windows(spark, tmp_path):
    store = MeasureStore(spark, str(tmp_path), [SPEND])
    rows = [
        make_transaction(1, timestamp_at(), 1),
        make_transaction(2, timestamp_at(days=29), 10),
        make_transaction(3, timestamp_at(days=99), 100, customer=2),
    ]
    initial_changes_df = store.refresh(make_source_df(spark, TRANSACTIONS, rows)).drop(
        "old"
    )
    assert_rows_equal(
        initial_changes_df,
        [(1, "inserted", 1), (2, "inserted", 11), (3, "inserted", 100)],
    )

    corrected_df = make_source_df(
        spark,
        TRANSACTIONS,
        [
            *rows,
            make_transaction(1, timestamp_at(days=98), 1, 2, arrived=timestamp_at()),
        ],
    )
    changes_df = store.refresh(corrected_df).selectExpr(
        "transaction_id", f"old.{SPEND.name} AS old", SPEND.name
    )
    assert_rows_equal(changes_df, [(2, 11, 10), (3, 100, 101)])
    assert_rows_equal(store.refresh(corrected_df), [])
    assert_rows_equal(store.read(), [(1, 1), (2, 10), (3, 101)])


def test_sparse_late_arrivals_preserve_unaffected_windows(spark, tmp_path):
    store = MeasureStore(spark, str(tmp_path), [SPEND])
    initial_rows = [
        make_transaction(day, timestamp_at(days=day), 1) for day in range(0, 400, 3)
    ]
    store.backfill(make_source_df(spark, TRANSACTIONS, initial_rows))
    late_rows = [
        make_transaction(
            1000 + day, timestamp_at(days=day), 100, arrived=timestamp_at()
        )
        for day in (20, 95, 140, 300)
    ]
    transactions_df = make_source_df(spark, TRANSACTIONS, initial_rows + late_rows)
    store.refresh(transactions_df)
    assert_rows_equal(
        store.read(), collect_sorted_rows(compute_measures(transactions_df, [SPEND]))
    )


def test_fact_with_measures_matches_fact_and_measure_sql(spark, odd_dir):
    fact_table = fact_with_measures(spark, odd_dir).toArrow()
    measure_names = [measure.name for measure in MEASURES]
    assert tuple(fact_table.column_names) == FACT_COLUMNS
    measures = fact_table.select(["transaction_id", *measure_names])
    assert_matches_sql(measures, odd_dir, statement("fact_measures_backfill"))
    non_measure_sql = (
        f"SELECT * EXCLUDE ({', '.join(measure_names)}) FROM ({statement(FACT)})"
    )
    assert_matches_sql(fact_table.drop_columns(measure_names), odd_dir, non_measure_sql)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_incremental_refresh_matches_full_recomputation(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    versions_df = TRANSACTIONS.read(spark, data_dir)
    store = MeasureStore(spark, str(tmp_path))
    store.backfill(filter_as_of(TRANSACTIONS, versions_df, CUTOVER))
    store.refresh(versions_df)
    assert_matches_sql(store.read(), data_dir, statement("fact_measures_backfill"))
