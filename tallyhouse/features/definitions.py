"""Feature store definitions: stored feature views, on-demand derived views and feature services."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.schemas import to_ddl, conform

# Every stored view also exposes the served row's event time as a feature with this name.
FEATURE_TIME = "feature_time"

# Maps a struct of inputs to named outputs, returned as a mapping of columns or as a struct.
Transform = Callable[[Column], Mapping[str, Column] | Column]


@dataclass(frozen=True, eq=False)
class FeatureView:
    """Typed ``fields`` per entity and event time, read from the table named ``source``.

    ``entity`` maps the join key columns to their types.

    A row is valid for ``ttl`` after its event time. Ties on event time are broken by the latest
    created time and then by the greatest field values, so the result is independent of row
    order. A view with a ``push_source`` also accepts rows pushed to that source.
    """

    name: str
    source: str
    entity: Mapping[str, str]
    event_time: str
    fields: Mapping[str, str]
    ttl: timedelta
    created_time: str | None = None
    push_source: str | None = None

    @property
    def keys(self) -> list[str]:
        return list(self.entity)

    @property
    def times(self) -> list[str]:
        return (
            [self.event_time, self.created_time]
            if self.created_time
            else [self.event_time]
        )

    @property
    def precedence(self) -> list[str]:
        """All non-key columns, in the order used to rank an entity's rows."""
        return [*self.times, *self.fields]

    @property
    def features(self) -> list[str]:
        return [*self.fields, FEATURE_TIME]

    def project(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the view's columns, dropping rows with a null key or event time."""
        schema = {
            **self.entity,
            **dict.fromkeys(self.times, "timestamp"),
            **self.fields,
        }
        valid_df = conform(df, schema, self.name).dropna(
            subset=[*self.keys, self.event_time]
        )
        return valid_df.select(*self.keys, *self.precedence, *extra_cols)

    def feature_rows(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the highest-precedence row per entity and event time."""
        event_time, *tiebreakers = self.precedence
        return latest_per_key(self.project(df), [*self.keys, event_time], tiebreakers)


@dataclass(frozen=True, eq=False)
class DerivedView:
    """An on-demand view whose ``outputs`` are computed at retrieval from ``view`` and request fields."""

    name: str
    view: FeatureView
    request_fields: Mapping[str, str]
    outputs: Mapping[str, str]
    transform: Transform

    @property
    def features(self) -> list[str]:
        return list(self.outputs)

    def evaluate(self, feature_struct: Column) -> dict[str, Column]:
        """Compute the outputs from a struct of the stored view's fields and the request columns."""
        inputs = F.struct(
            *(feature_struct[name].alias(name) for name in self.view.fields),
            *(
                F.col(name).cast(dtype).alias(name)
                for name, dtype in self.request_fields.items()
            ),
        )
        computed = self.transform(inputs)
        return {
            name: computed[name].cast(dtype) for name, dtype in self.outputs.items()
        }


def pandas_transform(
    func: Callable[[pd.DataFrame], pd.DataFrame], output_schema: Mapping[str, str]
) -> Transform:
    """Wrap ``func`` as a pandas UDF transform over Arrow batches, for logic that SQL can't express."""
    return lambda inputs: F.pandas_udf(func, to_ddl(output_schema))(inputs)


@dataclass(frozen=True)
class FeatureService:
    """The ``view:feature`` references used by one model version, and whether serving is logged."""

    name: str
    features: tuple[str, ...]
    logged: bool = False


class FeatureCatalog:
    """Registry of feature views and services, keyed by name."""

    def __init__(
        self,
        views: Iterable[FeatureView | DerivedView],
        services: Iterable[FeatureService] = (),
    ):
        self._views = {view.name: view for view in views}
        self._services = {service.name: service for service in services}

    def stored_views(self) -> list[FeatureView]:
        return [view for view in self._views.values() if isinstance(view, FeatureView)]

    def pushed_views(self, push_source: str) -> list[FeatureView]:
        """Return the views that receive rows from ``push_source``."""
        if not (
            views := [
                view for view in self.stored_views() if view.push_source == push_source
            ]
        ):
            raise ValueError(f"unknown push source {push_source!r}")
        return views

    def service(self, name: str) -> FeatureService:
        if name not in self._services:
            raise ValueError(f"unknown feature service {name!r}")
        return self._services[name]

    def resolve(
        self, features: str | Sequence[str]
    ) -> dict[str, FeatureView | DerivedView]:
        """Map each feature to its view, given a service name or a list of ``view:feature`` references."""
        view_by_feature = {}
        for feature_ref in (
            self.service(features).features if isinstance(features, str) else features
        ):
            view_name, _, feature = feature_ref.partition(":")
            view = self._views.get(view_name)
            if view is None or feature not in view.features:
                raise ValueError(f"unknown feature {feature_ref!r}")
            if view_by_feature.setdefault(feature, view) is not view:
                raise ValueError(f"{feature!r} is asked for from two views")
        return view_by_feature
