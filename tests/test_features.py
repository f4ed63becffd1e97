"""Tests for feature store TTLs, derived features, materialization, pushes and logging."""

from dataclasses import replace
from itertools import permutations

import pandas as pd
import pytest

from tallyhouse.features.catalog import (
    ACTIVITY_V1,
    ACTIVITY_V2,
    ACTIVITY_V3,
    ADJUSTED_RATES,
    FRESH_HOURLY_STATS,
    HOURLY_STATS,
    get_feature_refs,
)
from tallyhouse.features.definitions import FeatureCatalog, pandas_transform
from tallyhouse.features.store import FeatureStore
from tallyhouse.sources.files import Journal
from tallyhouse.sources.schemas import DRIVER_PUSHES, DRIVER_REQUESTS, DRIVER_STATS
from tests.support import (
    TICK,
    Stopped,
    timestamp_at,
    collect_sorted_rows,
    stopping,
    make_source_df,
)


def make_stats_row(event_timestamp, conv_rate, driver_id=1) -> dict:
    return {
        "driver_id": driver_id,
        "event_timestamp": event_timestamp,
        "conv_rate": conv_rate,
    }


@pytest.fixture
def store_of(spark, tmp_path):
    def make_store(*rows, folder="store", **options):
        sources = {DRIVER_STATS.name: make_source_df(spark, DRIVER_STATS, rows)}
        return FeatureStore(spark, str(tmp_path / folder), sources, **options)

    return make_store


@pytest.fixture
def requests_at(spark):
    def make_requests_df(*timestamps):
        defaults = {"driver_id": 1, "val_to_add": 1000, "val_to_add_2": 2000}
        rows = [
            {"request_id": i, "event_timestamp": ts, **defaults}
            for i, ts in enumerate(timestamps)
        ]
        return make_source_df(spark, DRIVER_REQUESTS, rows)

    return make_requests_df


def test_features_are_valid_from_event_time_through_ttl(store_of, requests_at):
    requests_df = requests_at(
        timestamp_at() - TICK,
        timestamp_at(),
        timestamp_at(days=1),
        timestamp_at(days=1) + TICK,
        None,
    )
    features_df = store_of(make_stats_row(timestamp_at(), 0.5)).historical_features(
        requests_df, ACTIVITY_V1.name
    )
    assert collect_sorted_rows(features_df, "request_id", "conv_rate") == list(
        enumerate([None, 0.5, 0.5, None, None])
    )


def test_null_in_latest_row_does_not_fall_back_to_older_value(store_of, requests_at):
    store = store_of(
        make_stats_row(timestamp_at(), 0.5), make_stats_row(timestamp_at(hours=1), None)
    )
    features_df = store.historical_features(
        requests_at(timestamp_at(hours=2)), ACTIVITY_V1.name
    )
    assert collect_sorted_rows(features_df, "conv_rate", "conv_rate_plus_val1") == [
        (None, None)
    ]


def test_pandas_transform_computes_derived_features(store_of, requests_at):
    def scale_conv_rate(inputs: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"scaled": inputs["conv_rate"] * inputs["val_to_add"]})

    outputs = {"scaled": "double"}
    view = replace(
        ADJUSTED_RATES,
        outputs=outputs,
        transform=pandas_transform(scale_conv_rate, outputs),
    )
    store = store_of(
        make_stats_row(timestamp_at(), 0.5),
        catalog=FeatureCatalog([HOURLY_STATS, view]),
    )
    features_df = store.historical_features(
        requests_at(timestamp_at(), None), get_feature_refs(view)
    )
    assert "conv_rate" not in features_df.columns
    assert collect_sorted_rows(features_df, "request_id", "scaled") == [
        (0, 500.0),
        (1, None),
    ]


@pytest.mark.parametrize(
    "wanted, without, complaint",
    [
        ("no_such_service", "", "unknown feature service"),
        (["driver_hourly_stats:no_such_feature"], "", "unknown feature"),
        (["conv_rate"], "", "unknown feature"),
        (ACTIVITY_V2.features + ACTIVITY_V3.features, "", "two views"),
        (ACTIVITY_V1.name, "val_to_add_2", "val_to_add_2"),
        (ACTIVITY_V1.name, "driver_id", "driver_id"),
    ],
)
def test_rejects_invalid_requests(store_of, requests_at, wanted, without, complaint):
    with pytest.raises(ValueError, match=complaint):
        store_of().online_features(requests_at(timestamp_at()).drop(without), wanted)


def test_rejects_feature_name_collision_with_request_column(store_of, requests_at):
    requests_df = requests_at(timestamp_at()).withColumnRenamed(
        "request_id", "conv_rate"
    )
    with pytest.raises(ValueError, match="already has a column conv_rate"):
        store_of().historical_features(requests_df, ACTIVITY_V1.name)


@pytest.mark.parametrize("column", ["driver_id", "created", "acc_rate"])
def test_rejects_source_missing_declared_column(spark, column):
    with pytest.raises(ValueError, match=column):
        HOURLY_STATS.feature_rows(make_source_df(spark, DRIVER_STATS, []).drop(column))


def test_materialization_resumes_from_watermark_and_never_rewinds_it(store_of):
    store = store_of(
        make_stats_row(timestamp_at(days=-1) - TICK, 0.25, 1),
        make_stats_row(timestamp_at(), 0.5, 2),
        make_stats_row(timestamp_at(days=1), 0.75, 3),
    )
    snapshot = store.snapshot(HOURLY_STATS)
    store.materialize(HOURLY_STATS, timestamp_at())
    with stopping(Journal, "write"), pytest.raises(Stopped):
        store.materialize(HOURLY_STATS, timestamp_at(days=5))
    assert collect_sorted_rows(snapshot.read(), "driver_id") == [(2,)]

    for end_time in (timestamp_at(days=-3), timestamp_at(days=5)):
        store.materialize(HOURLY_STATS, end_time)
    assert collect_sorted_rows(snapshot.read(), "driver_id") == [(2,), (3,)]


def test_pushes_are_order_independent(spark, store_of, requests_at):
    fresh_push = {
        "push_id": 1,
        "push_mode": "online_and_offline",
        **make_stats_row(timestamp_at(hours=5), 1.0),
    }
    late_push = {
        "push_id": 2,
        "push_mode": "online_and_offline",
        **make_stats_row(timestamp_at(hours=-5), 0.25),
    }
    for run_id, batches in enumerate(
        permutations([[fresh_push], [late_push, fresh_push, late_push]])
    ):
        store = store_of(make_stats_row(timestamp_at(), 0.5), folder=str(run_id))
        for batch in batches:
            store.push(FRESH_HOURLY_STATS, make_source_df(spark, DRIVER_PUSHES, batch))
        store.materialize(FRESH_HOURLY_STATS, timestamp_at())
        online_df = store.online_features(requests_at(None), ACTIVITY_V3.name)
        assert collect_sorted_rows(
            online_df, "conv_rate_plus_val1", "conv_rate_plus_val2"
        ) == [(1001.0, 2001.0)]
        assert collect_sorted_rows(store.history(FRESH_HOURLY_STATS), "conv_rate") == [
            (0.25,),
            (0.5,),
            (1.0,),
        ]
        assert collect_sorted_rows(store.history(HOURLY_STATS), "conv_rate") == [(0.5,)]


def test_offline_push_does_not_update_snapshot(spark, store_of):
    store = store_of(make_stats_row(timestamp_at(hours=-1), 0.5))
    offline_push = {
        "push_id": 1,
        "push_mode": "offline",
        **make_stats_row(timestamp_at(), 1.0),
    }
    store.materialize(FRESH_HOURLY_STATS, timestamp_at())
    store.push(FRESH_HOURLY_STATS, make_source_df(spark, DRIVER_PUSHES, [offline_push]))
    store.materialize(FRESH_HOURLY_STATS, timestamp_at())
    assert collect_sorted_rows(
        store.snapshot(FRESH_HOURLY_STATS).read(), "conv_rate"
    ) == [(0.5,)]


def test_push_rows_routes_by_target_and_rejects_invalid_input(spark, store_of):
    store, view = store_of(), FRESH_HOURLY_STATS
    for driver_id, target in enumerate(("online", "offline", "online_and_offline")):
        store.push_rows(
            view.push_source,
            make_source_df(
                spark,
                DRIVER_STATS,
                [make_stats_row(timestamp_at(), 0.5, driver_id)] * 2,
            ),
            target,
        )
    stats_df = make_source_df(
        spark, DRIVER_STATS, [make_stats_row(timestamp_at(), 0.5, 9)]
    )
    for invalid_args in (
        ("other", stats_df, "online"),
        (view.push_source, stats_df, "both"),
    ):
        with pytest.raises(ValueError, match="unknown"):
            store.push_rows(*invalid_args)
    with pytest.raises(ValueError, match="created"):
        store.push_rows(
            view.push_source, stats_df.drop("created"), "online_and_offline"
        )
    assert collect_sorted_rows(store.snapshot(view).read(), "driver_id") == [(0,), (2,)]
    assert collect_sorted_rows(store.history(view), "driver_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_rejects_push_to_view_without_push_source(spark, store_of):
    with pytest.raises(ValueError, match="does not accept pushes"):
        store_of().push(HOURLY_STATS, make_source_df(spark, DRIVER_PUSHES, []))


def test_serve_logs_only_services_with_logging_enabled(store_of, requests_at, tmp_path):
    store = store_of(make_stats_row(timestamp_at(), 0.5))
    store.materialize(HOURLY_STATS, timestamp_at())
    for service, day in ((ACTIVITY_V1, 0), (ACTIVITY_V1, 1), (ACTIVITY_V2, 2)):
        store.serve(requests_at(None), service.name, timestamp_at(days=day))
    log_dir = tmp_path / "store" / "logs"
    partitions = sorted(
        str(path.relative_to(log_dir)) for path in log_dir.glob("*/log_date=*")
    )
    assert partitions == [
        f"{ACTIVITY_V1.name}/log_date=2025-03-0{day}" for day in (1, 2)
    ]
    assert collect_sorted_rows(store.read_log(ACTIVITY_V1.name), "conv_rate") == [
        (0.5,),
        (0.5,),
    ]


def test_empty_request_batch_produces_empty_log(store_of, requests_at):
    store = store_of()
    store.materialize(HOURLY_STATS, timestamp_at())
    store.serve(requests_at(), ACTIVITY_V1.name)
    assert (
        collect_sorted_rows(store.read_log(ACTIVITY_V1.name), "conv_rate", "log_date")
        == []
    )
