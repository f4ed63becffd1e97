"""Queries that run a streaming job over all files of a source table and return its sink table.

When rerun with the same ``output_dir``, each resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features.catalog import (
    ADJUSTED_RATES,
    FRESH_HOURLY_STATS,
    HOURLY_STATS,
    get_feature_refs,
)
from tallyhouse.features.definitions import FEATURE_TIME
from tallyhouse.features.store import PUSH_ID
from tallyhouse.fraud.scoring import ScoringPipeline
from tallyhouse.ingest.lake import DataLake
from tallyhouse.operators.stacking import union_all
from tallyhouse.plans.common import (
    AS_OF,
    CUTOVER,
    REQUEST_FIELDS,
    open_feature_store,
    resolve_output_dir,
    select_request_columns,
)
from tallyhouse.sources.schemas import (
    DRIVER_PUSHES,
    DRIVER_REQUESTS,
    FRAUD_LABELS,
    TRANSACTIONS,
    Source,
    read_tables,
)
from tallyhouse.sources.table import Table
from tallyhouse.streaming.behaviour import CustomerSessions, VelocityAlerts
from tallyhouse.streaming.features import push_features, serve_features
from tallyhouse.streaming.labelling import LabelledTransactions, score_transactions
from tallyhouse.streaming.loading import HourlySpend, stage_transactions, upsert_fact
from tallyhouse.streaming.runner import StreamRun, read_stream
from tallyhouse.warehouse.build import open_warehouse
from tallyhouse.warehouse.conformed import CHANNEL, PAYMENT_METHOD
from tallyhouse.warehouse.fact import FACT, FACT_SOURCES


def _stream(
    spark: SparkSession, data_dir: str, source: Source = TRANSACTIONS
) -> DataFrame:
    return read_stream(spark, source, f"{data_dir}/{source.name}.parquet")


def _prepare_stream_run(
    spark: SparkSession, output_dir: str | None
) -> tuple[str, StreamRun]:
    root_dir = resolve_output_dir(spark, output_dir)
    return root_dir, StreamRun(f"{root_dir}/_checkpoint")


def stream_stage_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into their stage table, deduplicating replayed rows."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    lake = DataLake(spark, root_dir)
    stage_transactions(_stream(spark, data_dir), lake, run).awaitTermination()
    return lake.stage(TRANSACTIONS.name).read()


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed transactions into the fact table and return it with channel and payment method names."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    warehouse = open_warehouse(spark, root_dir)
    warehouse.load_entities(read_tables(spark, data_dir, FACT_SOURCES))
    upsert_fact(_stream(spark, data_dir), warehouse, run).awaitTermination()
    return warehouse.spelled_out(
        warehouse.table(FACT).read(), [CHANNEL, PAYMENT_METHOD]
    ).select(
        "transaction_id",
        "date_key",
        "time_key",
        "customer_id",
        "account_id",
        "merchant_id",
        "channel_name",
        "payment_method",
        "amount",
        "is_recurring",
        "ingestion_timestamp",
    )


def stream_hourly_channel_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain transaction counts and spend per hour and channel, handling replays and corrections."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    hourly_spend = HourlySpend(spark, root_dir)
    hourly_spend.start(_stream(spark, data_dir), run).awaitTermination()
    return hourly_spend.read()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on each event that brings the customer's trailing one-hour count to five or more."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    alerts = VelocityAlerts(spark, root_dir)
    alerts.start(_stream(spark, data_dir), run).awaitTermination()
    return alerts.read()


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's events, splitting on inactivity gaps longer than 30 minutes."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    sessions = CustomerSessions(spark, root_dir)
    sessions.start(_stream(spark, data_dir), run).awaitTermination()
    return sessions.read()


def stream_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streamed fraud verdicts to streamed transactions from the preceding 90 days."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    labelled_transactions = LabelledTransactions(spark, root_dir)
    labels = _stream(spark, data_dir, FRAUD_LABELS)
    labelled_transactions.start(
        _stream(spark, data_dir), labels, run
    ).awaitTermination()
    return labelled_transactions.read()


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the stream with a model that uses only transaction columns, training it on the first run."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    pipeline = ScoringPipeline(spark, root_dir)
    scores = Table(spark, f"{root_dir}/scores")
    if not pipeline.stream_model.exists():
        transactions = TRANSACTIONS.read_current(spark, data_dir)
        pipeline.train_for_streams(
            transactions, FRAUD_LABELS.read(spark, data_dir), CUTOVER
        )
    score_transactions(
        _stream(spark, data_dir), pipeline.stream_model.load(), scores, run
    ).awaitTermination()
    return scores.read()


def stream_push_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream pushes into the feature store and return the pushed offline rows and the online snapshot."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    store = open_feature_store(spark, data_dir, root_dir)
    view = FRESH_HOURLY_STATS
    store.materialize(view, AS_OF, whole_history=True)
    push_features(
        _stream(spark, data_dir, DRIVER_PUSHES), store, view, run
    ).awaitTermination()
    return union_all(
        table.read().selectExpr(
            f"'{name}' AS store", *view.keys, PUSH_ID, *view.precedence
        )
        for name, table in (
            ("offline", store.pushed(view)),
            ("online", store.snapshot(view)),
        )
    )


def stream_online_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve features for a stream of requests from the online snapshot."""
    root_dir, run = _prepare_stream_run(spark, output_dir)
    store = open_feature_store(spark, data_dir, root_dir)
    responses = Table(spark, f"{root_dir}/answers")
    store.materialize(HOURLY_STATS, AS_OF, whole_history=True)
    requests = select_request_columns(_stream(spark, data_dir, DRIVER_REQUESTS))
    feature_refs = get_feature_refs(
        HOURLY_STATS, FEATURE_TIME, *HOURLY_STATS.fields
    ) + get_feature_refs(ADJUSTED_RATES)
    serve_features(requests, store, feature_refs, responses, run).awaitTermination()
    return responses.read().drop(*REQUEST_FIELDS)
