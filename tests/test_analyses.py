"""Tests for reports and signals, using synthetic inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal
from math import log, nan

from tallyhouse.features.catalog import HOURLY_STATS
from tallyhouse.features.monitoring import compute_daily_drift
from tallyhouse.features.store import FeatureStore
from tallyhouse.fraud.signals import detect_card_testing
from tallyhouse.fraud.thresholds import compute_precision_recall_curves
from tallyhouse.quality.reconciliation import diff_tables
from tallyhouse.reports.losses import common_points_of_purchase, label_maturity
from tallyhouse.reports.periods import account_snapshot, find_restatements
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    DRIVER_STATS,
    FRAUD_LABELS,
    TRANSACTIONS,
    Source,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    collect_sorted_rows,
    make_source_df,
)

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
VERDICTS_SCHEMA = "transaction_id bigint, is_fraud bigint"


def make_partial_df(spark, source: Source, columns: str, *rows):
    return make_source_df(
        spark, source, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def test_label_maturity_uses_earliest_fraud_flag(spark):
    transactions_df = make_partial_df(
        spark,
        TRANSACTIONS,
        "transaction_id transaction_timestamp",
        *enumerate([timestamp_at()] * 3)
    )
    flags = [(0, 1, 2), (0, 1, 50), (1, 0, 1), (1, 1, 20), (2, 1, 1), (2, 0, 3)]
    label_rows = [
        (transaction_id, is_fraud, timestamp_at(days=days))
        for transaction_id, is_fraud, days in flags
    ]
    labels_df = make_partial_df(
        spark, FRAUD_LABELS, "transaction_id is_fraud flagged_timestamp", *label_rows
    )
    assert_rows_equal(
        label_maturity(transactions_df, labels_df), [(MARCH, 2, 0.5, 1.0, 1.0)]
    )


def test_common_points_of_purchase_counts_only_approved_payments(spark):
    transactions_df = make_partial_df(
        spark,
        TRANSACTIONS,
        "transaction_id customer_id merchant_id transaction_timestamp "
        "transaction_type processor_response_code",
        (1, 1, 10, timestamp_at(days=-30), "purchase", "00"),
        (2, 2, 10, timestamp_at(days=-5), "payment", "00"),
        (3, 1, 11, timestamp_at(days=-31), "purchase", "00"),
        (4, 1, 12, timestamp_at(days=-5), "purchase", "05"),
        (5, 1, 13, timestamp_at(days=-5), "refund", "00"),
        (6, 1, 14, timestamp_at(), "purchase", "05"),
    )
    result_df = common_points_of_purchase(
        transactions_df, create_local_df(spark, [(6, 1)], VERDICTS_SCHEMA)
    )
    assert_rows_equal(result_df, [(10, 2, 1, 0.5), (11, 1, 0, 0.0)])


def test_detects_card_testing_on_third_card_or_decline_within_an_hour(spark):
    attempts = [
        *(
            ("cards", card, "00", minute)
            for card, minute in (("a", 0), ("b", 30), ("c", 60), ("c", 61))
        ),
        *(("declines", "a", "05", minute) for minute in (0, 1, 2)),
    ]
    rows = [
        (transaction_id, *row, timestamp_at(minutes=minute))
        for transaction_id, (*row, minute) in enumerate(attempts)
    ]
    columns = "transaction_id device_id card_number_masked processor_response_code transaction_timestamp"
    flagged_df = detect_card_testing(
        make_partial_df(spark, TRANSACTIONS, columns, *rows)
    )
    assert collect_sorted_rows(flagged_df, "transaction_id") == [(2,), (6,)]


def test_drift_for_two_days_with_one_value_each(spark, tmp_path):
    rows = (1, timestamp_at(), 0.0), (1, timestamp_at(days=1), 1.0)
    stats_df = make_partial_df(
        spark, DRIVER_STATS, "driver_id event_timestamp conv_rate", *rows
    )
    drift_df = compute_daily_drift(
        FeatureStore(spark, str(tmp_path), {DRIVER_STATS.name: stats_df}),
        HOURLY_STATS,
        bins=2,
    )
    expected_psi = sum(
        (daily - baseline) * log(daily / baseline)
        for daily, baseline in ((0.6, 3 / 7), (0.2, 3 / 7), (0.2, 1 / 7))
    )
    assert_rows_equal(
        drift_df.filter("feature = 'conv_rate'").select("stability_index"),
        [(expected_psi,)] * 2,
    )


def test_classifies_each_restatement_cause(spark):
    original_amount = Decimal("5.00")
    corrected_amount = Decimal("6.00")
    after_close = timestamp_at(days=31)
    versions_df = make_partial_df(
        spark,
        TRANSACTIONS,
        "transaction_id ingestion_timestamp transaction_date amount",
        (1, after_close, MARCH, original_amount),
        (2, None, MARCH, original_amount),
        (2, after_close, MARCH, corrected_amount),
        (3, timestamp_at(), MARCH, original_amount),
        (3, timestamp_at(days=70), APRIL, original_amount),
        (4, timestamp_at(), MARCH, original_amount),
        (4, timestamp_at(days=30), MARCH, corrected_amount),
    )
    expected = [
        (MARCH, 1, "late", None, original_amount),
        (MARCH, 2, "corrected", original_amount, corrected_amount),
        (MARCH, 3, "moved_out", original_amount, None),
        (APRIL, 3, "moved_in", None, original_amount),
    ]
    assert_rows_equal(
        find_restatements(versions_df).drop("reported_currency", "current_currency"),
        expected,
    )


def test_account_snapshot_weights_balances_by_days_and_forward_fills_activity(spark):
    account_versions = [
        (1, timestamp_at(days=day), Decimal(balance), Decimal(50))
        for day, balance in ((21, 10), (29, 60))
    ]
    columns = "account_id last_account_update account_balance credit_limit"
    transactions_df = make_partial_df(
        spark,
        TRANSACTIONS,
        "account_id transaction_date",
        (1, date(1999, 1, 1)),
        (1, APRIL),
    )
    snapshot_df = account_snapshot(
        make_partial_df(spark, ACCOUNTS, columns, *account_versions),
        transactions_df,
        date(2025, 1, 1),
        APRIL,
    )
    metrics_df = snapshot_df.select("month_start", *snapshot_df.columns[-5:])
    assert_rows_equal(
        metrics_df,
        [(MARCH, 10, 2, 20.0, 0, date(1999, 1, 1)), (APRIL, 30, 30, 60.0, 1, APRIL)],
    )


def test_precision_recall_accumulates_from_highest_to_lowest_risk(spark):
    scores_df = create_local_df(
        spark,
        enumerate([1.0, 1.0, 2.0, nan, None]),
        "transaction_id bigint, trust double",
    )
    labels_df = create_local_df(spark, [(0, 1), (2, 0), (3, 1)], VERDICTS_SCHEMA)
    expected = [
        ("trust", 1.0, 2, 1, 0, 1.0, 1.0, 0.0),
        ("trust", 2.0, 3, 1, 1, 0.5, 1.0, 1.0),
    ]
    assert_rows_equal(
        compute_precision_recall_curves(scores_df, labels_df, {"trust": False}),
        expected,
    )


def test_diff_tables_classifies_each_difference_type(spark):
    schema = "id int, score double, tags array<int>, time int"
    source_rows = [
        (1, nan, [None], 1),
        (2, 0.0, [], 1),
        (3, None, None, 2),
        (4, None, None, None),
    ]
    target_rows = [
        (1, nan, [None], 1),
        (2, 0.0, None, 1),
        (3, None, None, 1),
        (5, None, None, 1),
    ]
    diff_df = diff_tables(
        create_local_df(spark, source_rows, schema),
        create_local_df(spark, target_rows, schema),
        "id",
        "time",
    )
    expected = [
        ("2", "changed", ["tags"]),
        ("3", "touched", []),
        ("4", "missing", []),
        ("5", "deleted", []),
    ]
    assert_rows_equal(diff_df.select("id_value", "status", "changed_columns"), expected)
