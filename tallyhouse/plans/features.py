"""Queries that retrieve, materialize, push and monitor features."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.features import monitoring
from tallyhouse.features.catalog import (
    ACTIVITY_V1,
    ACTIVITY_V2,
    ACTIVITY_V3,
    ADJUSTED_RATES,
    FRESH_ADJUSTED_RATES,
    FRESH_HOURLY_STATS,
    HOURLY_STATS,
    LABEL_FEATURES,
    TRANSACTION_FEATURES,
    get_feature_refs,
)
from tallyhouse.features.definitions import FEATURE_TIME
from tallyhouse.features.store import PUSH_ID, PUSH_MODE, PUSH_MODES, FeatureRefs
from tallyhouse.functions.times import DAY
from tallyhouse.operators.stacking import union_all
from tallyhouse.plans.common import (
    AS_OF,
    CUTOVER,
    REQUEST_FIELDS,
    open_feature_store,
    select_request_columns,
)
from tallyhouse.sources.schemas import (
    DRIVER_PUSHES,
    DRIVER_REQUESTS,
    DRIVER_STATS,
    FRAUD_LABELS,
    FRAUD_OBSERVATIONS,
    TRANSACTIONS,
)

FRAUD_FEATURES = get_feature_refs(TRANSACTION_FEATURES) + get_feature_refs(
    LABEL_FEATURES
)
SERVED_FEATURES = get_feature_refs(HOURLY_STATS, "acc_rate") + get_feature_refs(
    ADJUSTED_RATES
)
SERVICES = (ACTIVITY_V1.name, ACTIVITY_V2.name, ACTIVITY_V3.name)
MATERIALIZATION_ENDS = (AS_OF - 3 * DAY, AS_OF - 2 * DAY, AS_OF)


def fraud_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its point-in-time transaction features and label."""
    store = open_feature_store(spark, data_dir, None, (TRANSACTIONS, FRAUD_LABELS))
    return store.historical_features(
        FRAUD_OBSERVATIONS.read(spark, data_dir), FRAUD_FEATURES
    )


def fraud_online_store(
    spark: SparkSession,
    data_dir: str,
    ends: Sequence[datetime] = (CUTOVER, AS_OF),
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize the transaction and label views up to each end time and join their final snapshots."""
    store = open_feature_store(
        spark, data_dir, output_dir, (TRANSACTIONS, FRAUD_LABELS)
    )
    views = (TRANSACTION_FEATURES, LABEL_FEATURES)
    for end_time in ends:
        store.materialize_views(views, end_time)
    features, labels = (
        store.snapshot(view).read().select(*view.keys, view.event_time, *view.fields)
        for view in views
    )
    return features.join(labels, "transaction_id", "full")


def driver_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly statistics, keeping the most recently computed row per entity and hour."""
    return HOURLY_STATS.feature_rows(DRIVER_STATS.read_checked(spark, data_dir))


def driver_training_set(
    spark: SparkSession, data_dir: str, wanted: FeatureRefs = ACTIVITY_V2.features
) -> DataFrame:
    """Join each request to its point-in-time stored and derived features."""
    store = open_feature_store(spark, data_dir, None)
    return store.historical_features(DRIVER_REQUESTS.read(spark, data_dir), wanted)


def batch_scoring_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Retrieve the features valid at ``as_of`` for every request."""
    requests = select_request_columns(DRIVER_REQUESTS.read(spark, data_dir)).withColumn(
        "as_of", F.lit(as_of)
    )
    store = open_feature_store(spark, data_dir, None)
    return store.features_at(requests, ACTIVITY_V2.name, as_of).drop(*REQUEST_FIELDS)


def feature_services(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[str] = SERVICES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest pushed rows, then retrieve historical features per request and feature service."""
    store = open_feature_store(spark, data_dir, output_dir)
    store.push(FRESH_HOURLY_STATS, DRIVER_PUSHES.read(spark, data_dir))
    responses = store.historical_by_service(
        DRIVER_REQUESTS.read(spark, data_dir), services
    )
    feature_columns = responses.drop("service", *DRIVER_REQUESTS.columns).columns
    return responses.select("service", "request_id", *feature_columns)


def materialize_incremental(
    spark: SparkSession,
    data_dir: str,
    ends: Sequence[datetime] = MATERIALIZATION_ENDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally materialize the hourly statistics up to each end time and return each run's snapshot."""
    store = open_feature_store(spark, data_dir, output_dir)
    snapshots = []
    for run_no, end_time in enumerate(ends, start=1):
        store.materialize(HOURLY_STATS, end_time)
        run_no_column = F.lit(run_no).cast("bigint").alias("run_no")
        snapshots.append(store.snapshot(HOURLY_STATS).read().select(run_no_column, "*"))
    return union_all(snapshots)


def online_features(
    spark: SparkSession,
    data_dir: str,
    wanted: FeatureRefs = SERVED_FEATURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize the full history and serve the requested features from the online snapshot."""
    store = open_feature_store(spark, data_dir, output_dir)
    store.materialize(HOURLY_STATS, AS_OF, whole_history=True)
    requests = select_request_columns(DRIVER_REQUESTS.read(spark, data_dir))
    return store.online_features(requests, wanted).drop(*REQUEST_FIELDS)


def feature_logging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests through one service with logging and one without, and return the feature log."""
    store = open_feature_store(spark, data_dir, output_dir)
    store.materialize(HOURLY_STATS, AS_OF, whole_history=True)
    for service in (ACTIVITY_V1, ACTIVITY_V2):
        store.serve(
            select_request_columns(DRIVER_REQUESTS.read(spark, data_dir)),
            service.name,
            AS_OF,
        )
    return store.read_log(ACTIVITY_V1.name)


def feature_refresh_and_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the view and return each request's online features before and after a push."""
    store = open_feature_store(spark, data_dir, output_dir)
    view = FRESH_HOURLY_STATS
    store.materialize(view, AS_OF)
    requests = select_request_columns(DRIVER_REQUESTS.read(spark, data_dir))
    renames = {name: f"{name}_before" for name in (FEATURE_TIME, "conv_rate")}
    before_push = store.online_features(
        requests, get_feature_refs(view, *renames)
    ).withColumnsRenamed(renames)
    store.push(view, DRIVER_PUSHES.read(spark, data_dir))
    feature_refs = get_feature_refs(
        view, FEATURE_TIME, *view.fields
    ) + get_feature_refs(FRESH_ADJUSTED_RATES)
    return store.online_features(before_push, feature_refs).drop(*REQUEST_FIELDS)


def push_feature_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Push plain feature rows in one call per push mode and return the offline history and online snapshot."""
    store = open_feature_store(spark, data_dir, output_dir)
    view = FRESH_HOURLY_STATS
    store.materialize(view, AS_OF, whole_history=True)
    for push_mode in PUSH_MODES:
        pushes = DRIVER_PUSHES.read(spark, data_dir).filter(
            F.col(PUSH_MODE) == push_mode
        )
        store.push_rows(view.push_source, pushes.drop(PUSH_ID, PUSH_MODE), push_mode)
    store_dfs = {"offline": store.history(view), "online": store.snapshot(view).read()}
    return union_all(
        df.select(F.lit(name).alias("store"), *view.keys, *view.precedence)
        for name, df in store_dfs.items()
    )


def online_offline_skew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pushed rows, then compare each entity's online row with its latest offline row."""
    store = open_feature_store(spark, data_dir, output_dir)
    view = FRESH_HOURLY_STATS
    store.materialize(view, AS_OF, whole_history=True)
    store.push(view, DRIVER_PUSHES.read(spark, data_dir))
    return monitoring.compute_online_offline_skew(store, view)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day that match valid hourly statistics, with misses broken down by reason."""
    requests = DRIVER_REQUESTS.read(spark, data_dir)
    return monitoring.compute_daily_coverage(
        open_feature_store(spark, data_dir, None), HOURLY_STATS, requests
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of the hourly statistics against their overall distribution."""
    return monitoring.compute_daily_drift(
        open_feature_store(spark, data_dir, None), HOURLY_STATS
    )
