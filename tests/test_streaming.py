"""Check that streaming results don't depend on arrival order, batch boundaries or restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.fraud.classifier import score
from tallyhouse.fraud.scoring import ScoringPipeline
from tallyhouse.plans import streams
from tallyhouse.plans.statements import statement
from tallyhouse.sources.files import Journal
from tallyhouse.sources.schemas import (
    DRIVER_PUSHES,
    DRIVER_REQUESTS,
    FRAUD_LABELS,
    TRANSACTIONS,
)
from tallyhouse.streaming.behaviour import CustomerSessions, VelocityAlerts
from tallyhouse.streaming.loading import HourlySpend
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    collect_sorted_rows,
    stopping,
    make_source_df,
)

# Maps each job to its source tables and the number of commits to allow so that it fails mid-batch.
STREAMING_JOBS = {
    streams.stream_stage_transactions: ([TRANSACTIONS], 0),
    streams.stream_fact_upsert: ([TRANSACTIONS], 4),
    streams.stream_hourly_channel_spend: ([TRANSACTIONS], 1),
    streams.stream_velocity_alerts: ([TRANSACTIONS], 1),
    streams.stream_customer_sessions: ([TRANSACTIONS], 1),
    streams.stream_label_join: ([TRANSACTIONS, FRAUD_LABELS], 1),
    streams.stream_push_features: ([DRIVER_PUSHES], 2),
    streams.stream_online_features: ([DRIVER_REQUESTS], 1),
}


def run_with_restart_and_replay(
    spark, source_dir, tmp_path, job, sources, allowed_commits
):
    """Return the job's result after failing its second batch, restarting and replaying the first batch."""
    dir_names = [f"{source.name}.parquet" for source in sources]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    shutil.copytree(source_dir, input_dir, ignore=shutil.ignore_patterns(*dir_names))

    def copy_part(source_part: int, target_part: int) -> None:
        for name in dir_names:
            (input_dir / name).mkdir(exist_ok=True)
            shutil.copy(
                Path(source_dir, name, f"part-{source_part}.parquet"),
                input_dir / name / f"{target_part}.parquet",
            )

    copy_part(2, target_part=0)
    job(spark, str(input_dir), output_dir)
    copy_part(0, target_part=1)
    with stopping(Journal, "write", after=allowed_commits), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, str(input_dir), output_dir)
    copy_part(1, target_part=2)
    copy_part(2, target_part=3)
    return job(spark, str(input_dir), output_dir)


def test_scoring_reuses_initial_model_after_restart(spark, odd_dir, tmp_path):
    stream_scores_df = run_with_restart_and_replay(
        spark, odd_dir, tmp_path, streams.stream_fraud_scoring, [TRANSACTIONS], 0
    )
    model = ScoringPipeline(spark, str(tmp_path / "output")).stream_model.load()
    batch_scores_df = score(model, TRANSACTIONS.read(spark, odd_dir)).select(
        *stream_scores_df.columns
    )
    assert_rows_equal(stream_scores_df, collect_sorted_rows(batch_scores_df.distinct()))


@pytest.fixture
def events(spark):
    def make_events_df(*minutes):
        rows = [
            {
                "transaction_id": minute,
                "customer_id": 1,
                "transaction_timestamp": timestamp_at(minutes=minute),
            }
            for minute in minutes
        ]
        return make_source_df(spark, TRANSACTIONS, rows)

    return make_events_df


def test_late_event_merges_two_sessions(spark, tmp_path, events):
    sessions = CustomerSessions(spark, str(tmp_path))
    sessions.apply(events(0, 60, 200))
    sessions.apply(events(30, 60))
    assert_rows_equal(
        sessions.read(),
        [
            (1, timestamp_at(), timestamp_at(minutes=60), 3),
            (1, timestamp_at(minutes=200), timestamp_at(minutes=200), 1),
        ],
    )


def test_late_event_triggers_alert_for_previously_processed_event(
    spark, tmp_path, events
):
    alerts = VelocityAlerts(spark, str(tmp_path))
    alerts.apply(events(0, 10, 20, 59))
    assert_rows_equal(alerts.read(), [])
    alerts.apply(events(-1))
    assert_rows_equal(alerts.read(), [(59, 1, timestamp_at(minutes=59), 5)])


def test_correction_retracts_row_from_previous_group(spark, tmp_path):
    original = {
        "transaction_id": 1,
        "transaction_timestamp": timestamp_at(minutes=5),
        "channel": "web",
    }
    corrected = {**original, "channel": None, "ingestion_timestamp": timestamp_at()}
    hourly_spend = HourlySpend(spark, str(tmp_path))
    for version in (original, corrected, original):
        hourly_spend.apply(make_source_df(spark, TRANSACTIONS, [version]))
    assert_rows_equal(hourly_spend.read(), [(timestamp_at(), None, 1, None)])


@pytest.mark.parametrize(
    "job, query",
    [
        (CustomerSessions, "stream_customer_sessions"),
        (VelocityAlerts, "stream_velocity_alerts"),
        (HourlySpend, "stream_hourly_channel_spend"),
    ],
)
def test_sparse_late_rows_update_all_affected_state(
    spark, odd_dir, tmp_path, job, query
):
    transactions_df = TRANSACTIONS.read(spark, odd_dir)
    processor = job(spark, str(tmp_path))
    is_late = "pmod(hash(transaction_id, ingestion_timestamp), 60) = 0"
    processor.apply(transactions_df.filter(f"NOT {is_late}"))
    processor.apply(transactions_df.filter(is_late))
    assert_matches_sql(processor.read(), odd_dir, statement(query))
