"""Tests for the scoring models: holdout performance, temporal leakage and edge-case inputs."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import ceil, isfinite

import pytest

from tallyhouse.fraud import anomaly, classifier
from tallyhouse.fraud.scoring import ScoringPipeline
from tallyhouse.fraud.traits import TRANSACTION_MODEL_FEATURES
from tallyhouse.plans import fraud, streams
from tallyhouse.sources.schemas import FRAUD_LABELS, TRANSACTIONS
from tests.support import (
    TICK,
    assert_rows_equal,
    timestamp_at,
    collect_sorted_rows,
    select,
    make_source_df,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def get_holdout_labels(data_dir: str, cutoff_date: str) -> dict[int, int]:
    join_clause = "current_transactions JOIN current_labels USING (transaction_id)"
    holdout_filter = f"is_fraud IN (0, 1) AND transaction_timestamp >= '{cutoff_date}'"
    return dict(
        select(
            data_dir,
            f"SELECT transaction_id, is_fraud FROM {join_clause} WHERE {holdout_filter}",
        )
    )


def get_trainable_ids_before(data_dir: str, cutoff_date: str) -> set[int]:
    query = f"""
        SELECT transaction_id FROM current_transactions JOIN fraud_labels USING (transaction_id)
        WHERE transaction_timestamp < '{cutoff_date}' AND flagged_timestamp < '{cutoff_date}'
        GROUP BY ALL HAVING last(is_fraud ORDER BY flagged_timestamp, is_fraud NULLS FIRST) IN (0, 1)
    """
    return {row[0] for row in select(data_dir, query)}


def compute_roc_auc(scores: dict[int, float], labels: dict[int, int]) -> float:
    negative_scores = sorted(
        scores[txn_id] for txn_id, is_fraud in labels.items() if not is_fraud
    )
    positive_scores = [
        scores[txn_id] for txn_id, is_fraud in labels.items() if is_fraud
    ]
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    return u_statistic / len(positive_scores) / len(negative_scores)


def test_fraud_model_meets_holdout_auc_threshold(spark, large_dir):
    scored_rows = collect_sorted_rows(fraud.fraud_score_model(spark, large_dir))
    assert {
        txn_id for txn_id, in_training, _ in scored_rows if in_training
    } == get_trainable_ids_before(large_dir, "2025-06-01")
    assert (
        compute_roc_auc(
            {txn_id: score for txn_id, _, score in scored_rows},
            get_holdout_labels(large_dir, "2025-06-01"),
        )
        >= 0.85
    )


def test_backtest_trains_on_prior_data_and_stores_exact_metrics(
    spark, large_dir, tmp_path, tiny_slices
):
    scored_rows = collect_sorted_rows(
        fraud.fraud_model_backtest(spark, large_dir, output_dir=str(tmp_path))
    )
    scores = {row[0]: row[-1] for row in scored_rows}
    assert compute_roc_auc(scores, get_holdout_labels(large_dir, "2025-04-01")) >= 0.85
    expected = []
    for month in fraud.BACKTEST_MONTHS:
        month_rows = [row for row in scored_rows if row[1] == month]
        assert {row[2] for row in month_rows} == {
            len(get_trainable_ids_before(large_dir, str(month)))
        }
        labels = {row[0]: row[3] for row in month_rows}
        fraud_count = sum(labels.values())
        expected.append(
            (
                month,
                fraud_count,
                len(month_rows) - fraud_count,
                compute_roc_auc(scores, labels),
            )
        )
    assert_rows_equal(
        ScoringPipeline(spark, str(tmp_path)).backtest_metrics.read(), expected
    )


def test_streaming_scores_match_batch_and_meet_holdout_auc_threshold(
    spark, large_dir, tmp_path
):
    streamed_df = streams.stream_fraud_scoring(spark, large_dir, str(tmp_path))
    model = ScoringPipeline(spark, str(tmp_path)).stream_model.load()
    batch_df = classifier.score(model, TRANSACTIONS.read(spark, large_dir)).select(
        *streamed_df.columns
    )
    assert_rows_equal(streamed_df, collect_sorted_rows(batch_df.distinct()))
    scores = dict(
        collect_sorted_rows(
            TRANSACTIONS.current(streamed_df), "transaction_id", "fraud_score"
        )
    )
    assert compute_roc_auc(scores, get_holdout_labels(large_dir, "2025-06-01")) >= 0.85


def test_anomaly_model_flags_top_percentile_and_meets_auc_threshold(spark, large_dir):
    scored_rows = collect_sorted_rows(fraud.anomaly_score_model(spark, large_dir))
    ranked_rows = sorted(scored_rows, key=lambda row: (-row[1], row[0]))
    outlier_count = ceil(len(scored_rows) / 100)
    assert [row[2] for row in ranked_rows] == [True] * outlier_count + [False] * (
        len(scored_rows) - outlier_count
    )
    assert (
        compute_roc_auc(
            {txn_id: score for txn_id, score, _ in scored_rows},
            get_holdout_labels(large_dir, "1970-01-01"),
        )
        >= 0.75
    )


def test_models_score_all_edge_case_transactions(spark, odd_dir):
    expected = select(odd_dir, "SELECT transaction_id FROM current_transactions")
    supervised = collect_sorted_rows(fraud.fraud_score_model(spark, odd_dir))
    unsupervised = collect_sorted_rows(fraud.anomaly_score_model(spark, odd_dir))
    assert (
        [row[:1] for row in supervised] == [row[:1] for row in unsupervised] == expected
    )
    assert all(0 <= score <= 1 for _, _, score in supervised)
    assert all(score >= 0 and isfinite(score) for _, score, _ in unsupervised)
    assert {row[0] for row in supervised if row[1]} == get_trainable_ids_before(
        odd_dir, "2025-06-01"
    )


def test_training_set_uses_point_in_time_labels(spark):
    timestamps = {
        1: timestamp_at(days=-9),
        2: timestamp_at(days=-9),
        3: timestamp_at(days=-9),
        4: timestamp_at(),
    }
    transactions = [
        {"transaction_id": txn_id, "transaction_timestamp": ts}
        for txn_id, ts in timestamps.items()
    ]
    label_history = [
        (1, 0, timestamp_at() - TICK),
        (1, 1, timestamp_at()),
        (2, 1, timestamp_at()),
        (3, 1, timestamp_at(days=-2)),
        (3, None, timestamp_at(days=-1)),
    ]
    labels = [
        {"transaction_id": txn_id, "is_fraud": is_fraud, "flagged_timestamp": ts}
        for txn_id, is_fraud, ts in [*label_history, (4, 1, timestamp_at(days=-1))]
    ]
    training_df = classifier.build_training_set(
        make_source_df(spark, TRANSACTIONS, transactions),
        make_source_df(spark, FRAUD_LABELS, labels),
        timestamp_at(),
    )
    assert collect_sorted_rows(training_df, "transaction_id", "is_fraud") == [(1, 0)]


@pytest.mark.parametrize("examples", [0, 50])
def test_empty_or_single_class_training_set_yields_constant_score(
    spark, odd_dir, examples
):
    transactions_df = TRANSACTIONS.read(spark, odd_dir)
    all_fraud_df = transactions_df.limit(examples).selectExpr("*", "1L AS is_fraud")
    model = classifier.train(all_fraud_df, TRANSACTION_MODEL_FEATURES)
    assert_rows_equal(
        classifier.score(model, transactions_df).select("fraud_score").distinct(),
        [(0.5,)],
    )


def test_high_cardinality_feature_gets_separate_weight_per_category(spark):
    features = {"category": "code"}
    df = spark.range(10_000).selectExpr("id % 1000 AS code", "id % 2 AS is_fraud")
    scored_rows = collect_sorted_rows(
        classifier.score(classifier.train(df, features), df), "is_fraud", "fraud_score"
    )
    negative_scores, positive_scores = (
        [score for is_fraud, score in scored_rows if is_fraud == label]
        for label in (0, 1)
    )
    assert max(negative_scores) < min(positive_scores)
    assert_rows_equal(
        anomaly.score(anomaly.fit(df, features), df).select("anomaly_score").distinct(),
        [(0.0,)],
    )


def test_unseen_amount_is_more_anomalous_than_common_amount(spark):
    def make_transactions_df(*amounts):
        return make_source_df(
            spark, TRANSACTIONS, [{"amount": Decimal(amount)} for amount in amounts]
        )

    model = anomaly.fit(make_transactions_df(20, 21, 22, 500))
    scores = dict(
        collect_sorted_rows(
            anomaly.score(model, make_transactions_df(20, 500, 10**9)),
            "amount",
            "anomaly_score",
        )
    )
    assert 0 == scores[20] < scores[500] < scores[10**9] < 10


@pytest.mark.parametrize("count", [0, 1, 100, 101, 20_000])
def test_flag_outliers_breaks_ties_by_lowest_id(spark, count):
    scored_df = spark.range(count).selectExpr(
        "id AS transaction_id", "double(id % 2) AS anomaly_score"
    )
    expected = sorted(range(count), key=lambda txn_id: -(txn_id % 2))[
        : ceil(count / 100)
    ]
    assert_rows_equal(
        anomaly.flag_outliers(scored_df).filter("is_outlier").select("transaction_id"),
        zip(expected),
    )
