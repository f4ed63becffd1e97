"""Retrieving, materializing, pushing and logging features.

A view's offline history is its source plus the rows pushed to it. Training uses point-in-time joins
on that history. Serving reads the view's online snapshot, a table of the latest row per entity.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.features.catalog import CATALOG
from tallyhouse.features.definitions import (
    FEATURE_TIME,
    DerivedView,
    FeatureCatalog,
    FeatureView,
)
from tallyhouse.functions.times import parse_instant
from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.merge import append_missing, upsert_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import write_parquet
from tallyhouse.sources.schemas import conform, require_columns
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.sources.table import Table

REQUEST_TIME = "event_timestamp"
PUSH_ID, PUSH_MODE = "push_id", "push_mode"
ONLINE_MODES = ("online", "online_and_offline")
OFFLINE_MODES = ("offline", "online_and_offline")
PUSH_MODES = ("online", "offline", "online_and_offline")

# A feature service name, or a list of view:feature references.
FeatureRefs = str | Sequence[str]
FeatureSelection = Mapping[str, FeatureView | DerivedView]


class FeatureStore:
    """Feature store over the ``sources`` tables, with snapshots, pushes and logs stored under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Mapping[str, DataFrame],
        catalog: FeatureCatalog = CATALOG,
    ):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self._sources = sources

    def snapshot(self, view: FeatureView) -> Table:
        """Return the view's online table, which holds the latest row per entity."""
        return Table(self.spark, f"{self.root}/online/{view.name}")

    def pushed(self, view: FeatureView) -> Table:
        """Return the table of rows pushed to the view's offline history."""
        return Table(self.spark, f"{self.root}/pushed/{view.name}")

    def history(self, view: FeatureView) -> DataFrame:
        """Return all rows of the view, including superseded ones."""
        source_df = view.project(self._sources[view.source])
        pushed_table = self.pushed(view)
        return (
            source_df.unionByName(view.project(pushed_table.read()))
            if pushed_table.exists()
            else source_df
        )

    def historical_features(
        self, requests: DataFrame, feature_refs: FeatureRefs
    ) -> DataFrame:
        """Join each request to the feature values as of its ``event_timestamp``."""
        selection = self.catalog.resolve(feature_refs)
        joined = _join_feature_views(
            requests, [selection], partial(self._row_as_of, requests)
        )
        return joined.select(*requests.columns, *_feature_columns(selection).values())

    def historical_by_service(
        self, requests: DataFrame, services: Sequence[str]
    ) -> DataFrame:
        """Return one row per request and ``service``, with nulls for features outside that service.

        A view shared by several services is joined only once.
        """
        selections = {service: self.catalog.resolve(service) for service in services}
        joined = _join_feature_views(
            requests, selections.values(), partial(self._row_as_of, requests)
        )
        widest_first = sorted(selections.values(), key=len, reverse=True)
        null_columns = {
            name: F.lit(None).alias(name)
            for selection in widest_first
            for name in selection
        }
        service_structs = [
            F.struct(
                F.lit(service).alias("service"),
                *(null_columns | _feature_columns(selection)).values(),
            )
            for service, selection in selections.items()
        ]
        return joined.select(*requests.columns, F.inline(F.array(*service_structs)))

    def features_at(
        self, requests: DataFrame, feature_refs: FeatureRefs, as_of: datetime
    ) -> DataFrame:
        """Join every request to the feature values at a single ``as_of`` timestamp.

        A single timestamp needs no sort: one TTL of history is reduced to the latest row per key.
        """

        def join_latest_row(df: DataFrame, view: FeatureView) -> DataFrame:
            is_within_ttl = F.col(view.event_time).between(as_of - view.ttl, as_of)
            latest = latest_per_key(
                self.history(view).filter(is_within_ttl), view.keys, view.precedence
            )
            return _join_feature_row(df, view, latest)

        selection = self.catalog.resolve(feature_refs)
        joined = _join_feature_views(requests, [selection], join_latest_row)
        return joined.select(*requests.columns, *_feature_columns(selection).values())

    def online_features(
        self, requests: DataFrame, feature_refs: FeatureRefs
    ) -> DataFrame:
        """Join a batch or stream of requests to the current online features, ignoring TTL."""

        def join_snapshot_row(df: DataFrame, view: FeatureView) -> DataFrame:
            return _join_feature_row(
                df, view, self.snapshot(view).read_matching(requests, view.keys)
            )

        selection = self.catalog.resolve(feature_refs)
        joined = _join_feature_views(requests, [selection], join_snapshot_row)
        return joined.select(*requests.columns, *_feature_columns(selection).values())

    def serve(
        self, requests: DataFrame, service: str, logged_at: datetime | None = None
    ) -> DataFrame:
        """Return a service's ``online_features``, appending them to the feature log if logging is enabled."""
        served = self.online_features(requests, service)
        if self.catalog.service(service).logged:
            served = checkpoint_df(served)
            logged_at = parse_instant(logged_at or datetime.now(UTC))
            log_entries = served.withColumns(
                {"service": F.lit(service), "logged_at": F.lit(logged_at)}
            )
            write_parquet(
                log_entries,
                f"{self._log_folder(service)}/log_date={logged_at.date()}",
                mode="append",
            )
        return served

    def read_log(self, service: str) -> DataFrame:
        return self.spark.read.parquet(self._log_folder(service))

    def materialize(
        self, view: FeatureView, end: datetime, whole_history: bool = False
    ) -> None:
        """Incrementally update the online snapshot from the last run's watermark to ``end``.

        The first run looks back one TTL, or without limit if ``whole_history`` is set. The watermark
        is committed atomically with the rows, so an interrupted run is safe to retry. Only the view's
        source is read: pushed rows reach the snapshot only through an online push.
        """
        snapshot = self.snapshot(view)
        end = parse_instant(end)
        watermark = snapshot.version().notes.get("materialized_until")
        start = parse_instant(watermark) if watermark else end - view.ttl
        updates = view.project(self._sources[view.source]).filter(
            F.col(view.event_time) <= end
        )
        if watermark or not whole_history:
            updates = updates.filter(F.col(view.event_time) >= start)
        if view.push_source:
            updates = _add_null_push_id(updates)
        self._update_snapshot(
            view, updates, materialized_until=max(start, end).isoformat()
        )

    def materialize_views(self, views: Iterable[FeatureView], end: datetime) -> None:
        """Run ``materialize`` for several views concurrently."""
        run_concurrently(
            self.spark, [partial(self.materialize, view, end) for view in views]
        )

    def push(self, view: FeatureView, pushes: DataFrame) -> None:
        """Write rows to the online snapshot, the offline history or both, according to ``push_mode``.

        The history is deduplicated on ``push_id``, and a row never replaces a newer one in the
        snapshot, so pushes are idempotent and may arrive out of order.
        """
        if not view.push_source:
            raise ValueError(f"the view {view.name} does not accept pushes")
        messages = conform(
            pushes, {PUSH_ID: "bigint", PUSH_MODE: "string"}, "the pushes"
        )
        offline_df, online_df = (
            view.project(messages.filter(F.col(PUSH_MODE).isin(*modes)), PUSH_ID)
            for modes in (OFFLINE_MODES, ONLINE_MODES)
        )
        append_to_history = partial(
            append_missing, self.pushed(view), offline_df, [PUSH_ID]
        )
        run_concurrently(
            self.spark,
            [append_to_history, partial(self._update_snapshot, view, online_df)],
        )

    def push_rows(self, push_source: str, df: DataFrame, target: str) -> None:
        """Write rows to the online snapshot, the offline history or both, according to ``target``.

        The rows have no push ID to deduplicate on, so duplicates are appended to the history too.
        An unknown target or a missing column raises ``ValueError`` before anything is written.
        """
        if target not in PUSH_MODES:
            raise ValueError(
                f"unknown target {target!r}; expected one of {', '.join(PUSH_MODES)}"
            )
        view_dfs = {
            view: _add_null_push_id(view.project(df))
            for view in self.catalog.pushed_views(push_source)
        }
        for view, view_df in view_dfs.items():
            # Run the idempotent upsert first, so retrying after a failure between the writes adds no duplicates.
            if target in ONLINE_MODES:
                self._update_snapshot(view, view_df)
            if target in OFFLINE_MODES:
                self.pushed(view).append(view_df)

    def _update_snapshot(
        self, view: FeatureView, updates: DataFrame, **metadata
    ) -> None:
        order_by = [*view.precedence, PUSH_ID] if view.push_source else view.precedence
        upsert_latest(self.snapshot(view), updates, view.keys, order_by, **metadata)

    def _row_as_of(
        self, requests: DataFrame, df: DataFrame, view: FeatureView
    ) -> DataFrame:
        require_columns(requests, [REQUEST_TIME], "the request table")
        return as_of_join(
            df,
            self.history(view),
            view.keys,
            row_time=REQUEST_TIME,
            state_time=view.event_time,
            values=view.precedence,
            name=_row_column_name(view),
            max_age=view.ttl,
            distributed_like=requests,
        )

    def _log_folder(self, service: str) -> str:
        return f"{self.root}/logs/{service}"


def _add_null_push_id(df: DataFrame) -> DataFrame:
    return df.withColumn(PUSH_ID, F.lit(None).cast("bigint"))


def _row_column_name(view: FeatureView) -> str:
    return f"_{view.name}_row"


def _join_feature_row(
    df: DataFrame, view: FeatureView, features_df: DataFrame
) -> DataFrame:
    lookup_df = features_df.select(
        *view.keys, F.struct(*view.precedence).alias(_row_column_name(view))
    )
    return lookup_join(df, lookup_df, view.keys)


def _join_feature_views(
    requests: DataFrame,
    selections: Iterable[FeatureSelection],
    join_view: Callable[[DataFrame, FeatureView], DataFrame],
) -> DataFrame:
    """Validate the request columns, then join each required stored view as a struct column."""
    required_views = {}
    for feature, view in (
        item for selection in selections for item in selection.items()
    ):
        if feature in requests.columns:
            raise ValueError(f"the request table already has a column {feature}")
        if isinstance(view, DerivedView):
            require_columns(requests, view.request_fields, "the request table")
            view = view.view
        require_columns(requests, view.keys, "the request table")
        required_views[view.name] = view
    for view in required_views.values():
        requests = join_view(requests, view)
    return requests


def _feature_columns(selection: FeatureSelection) -> dict[str, Column]:
    columns_by_view = {}
    for view in set(selection.values()):
        if isinstance(view, DerivedView):
            columns_by_view[view] = view.evaluate(F.col(_row_column_name(view.view)))
        else:
            row = F.col(_row_column_name(view))
            columns_by_view[view] = {
                FEATURE_TIME: row[view.event_time],
                **{f: row[f] for f in view.fields},
            }
    return {
        name: columns_by_view[view][name].alias(name)
        for name, view in selection.items()
    }
