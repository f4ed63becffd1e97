"""The feature views and services of this warehouse."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column

from tallyhouse.features.definitions import (
    DerivedView,
    FeatureCatalog,
    FeatureService,
    FeatureView,
)
from tallyhouse.sources.schemas import DRIVER_STATS, FRAUD_LABELS, TRANSACTIONS

TRANSACTION_FEATURES = FeatureView(
    "transaction_features",
    source=TRANSACTIONS.name,
    entity={"transaction_id": "bigint"},
    event_time="transaction_timestamp",
    created_time="ingestion_timestamp",
    fields={"amount": "double", "channel": "string"},
    ttl=timedelta(days=90),
)

LABEL_FEATURES = FeatureView(
    "fraud_labels",
    source=FRAUD_LABELS.name,
    entity={"transaction_id": "bigint"},
    event_time="flagged_timestamp",
    fields={"is_fraud": "bigint"},
    ttl=timedelta(days=90),
)

HOURLY_STATS = FeatureView(
    "driver_hourly_stats",
    source=DRIVER_STATS.name,
    entity={"driver_id": "bigint"},
    event_time="event_timestamp",
    created_time="created",
    fields={"conv_rate": "float", "acc_rate": "float", "avg_daily_trips": "bigint"},
    ttl=timedelta(days=1),
)

FRESH_HOURLY_STATS = replace(
    HOURLY_STATS,
    name="driver_hourly_stats_fresh",
    push_source="driver_stats_push_source",
)

# Maps each output feature to the request field that is added to the stored conversion rate.
RATE_ADJUSTMENTS = {
    "conv_rate_plus_val1": "val_to_add",
    "conv_rate_plus_val2": "val_to_add_2",
}


def adjust_conversion_rate(inputs: Column) -> dict[str, Column]:
    """Add each request value to the stored conversion rate, in double precision."""
    rate = inputs["conv_rate"].cast("double")
    return {
        name: rate + inputs[request_field]
        for name, request_field in RATE_ADJUSTMENTS.items()
    }


ADJUSTED_RATES = DerivedView(
    "transformed_conv_rate",
    view=HOURLY_STATS,
    request_fields=dict.fromkeys(RATE_ADJUSTMENTS.values(), "bigint"),
    outputs=dict.fromkeys(RATE_ADJUSTMENTS, "double"),
    transform=adjust_conversion_rate,
)

FRESH_ADJUSTED_RATES = replace(
    ADJUSTED_RATES, name="transformed_conv_rate_fresh", view=FRESH_HOURLY_STATS
)


def get_feature_refs(view: FeatureView | DerivedView, *names: str) -> tuple[str, ...]:
    """Return ``view:feature`` references for ``names``, defaulting to all of the view's declared features."""
    declared_features = view.fields if isinstance(view, FeatureView) else view.outputs
    return tuple(f"{view.name}:{name}" for name in names or declared_features)


ACTIVITY_V1 = FeatureService(
    "driver_activity_v1",
    get_feature_refs(HOURLY_STATS, "conv_rate") + get_feature_refs(ADJUSTED_RATES),
    logged=True,
)
ACTIVITY_V2 = FeatureService(
    "driver_activity_v2",
    get_feature_refs(HOURLY_STATS) + get_feature_refs(ADJUSTED_RATES),
)
ACTIVITY_V3 = FeatureService(
    "driver_activity_v3",
    get_feature_refs(FRESH_HOURLY_STATS) + get_feature_refs(FRESH_ADJUSTED_RATES),
)

CATALOG = FeatureCatalog(
    views=(
        TRANSACTION_FEATURES,
        LABEL_FEATURES,
        HOURLY_STATS,
        FRESH_HOURLY_STATS,
        ADJUSTED_RATES,
        FRESH_ADJUSTED_RATES,
    ),
    services=(ACTIVITY_V1, ACTIVITY_V2, ACTIVITY_V3),
)
