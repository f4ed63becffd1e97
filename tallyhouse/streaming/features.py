"""Streaming ingestion into the feature store and online feature serving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.features.definitions import FeatureView
from tallyhouse.features.store import FeatureStore, FeatureRefs
from tallyhouse.operators.merge import append_missing
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamRun


def push_features(
    pushes_df: DataFrame, store: FeatureStore, view: FeatureView, run: StreamRun
) -> StreamingQuery:
    """Write pushed rows to the feature view's history, its snapshot or both."""
    return run.for_each_batch(pushes_df, lambda batch_df: store.push(view, batch_df))


def serve_features(
    requests_df: DataFrame,
    store: FeatureStore,
    feature_refs: FeatureRefs,
    responses: Table,
    run: StreamRun,
    keys: Sequence[str] = ("request_id",),
) -> StreamingQuery:
    """Enrich requests from the current feature snapshot and append to ``responses``, deduplicated on ``keys``."""
    return run.for_each_batch(
        requests_df,
        lambda batch_df: append_missing(
            responses, store.online_features(batch_df, feature_refs), keys
        ),
    )
