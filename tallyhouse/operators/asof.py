"""Point-in-time (as-of) join: match each row to the state in effect for its key at its timestamp."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import duration_to_micros
from tallyhouse.operators.lookup import JoinColumns, normalize_join_keys
from tallyhouse.operators.timeline import Timeline

_MIN_TIME_SENTINEL = -(2**63)


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    on: JoinColumns,
    *,
    row_time: str,
    state_time: str,
    values: Sequence[str],
    name: str,
    max_age: timedelta | None = None,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column ``name`` with the ``values`` of the key's latest state as of ``row_time``.

    Timestamp ties are broken by ``values`` in order, nulls lowest. All fields come from the greatest
    state, so a null field never falls back to an older value. A state with a null timestamp sorts before
    all others. The struct is null if the row has a null key or timestamp, or if the state is older than
    ``max_age``. Rows are never dropped or duplicated, and both sides are shuffled once. Join keys of
    different types are cast to the wider type.

    ``distributed_like`` is a cheaper DataFrame to sample for hot keys in place of ``df``.
    """
    key_mapping = normalize_join_keys(on)
    keys = [f"_key_{index}" for index in range(len(key_mapping))]
    key_schema = (
        df.select(*key_mapping).union(states.select(*key_mapping.values())).schema
    )

    def build_join_cols(columns: Iterable[str], timestamp: Column) -> dict[str, Column]:
        cast_keys = (
            F.col(column).cast(field.dataType)
            for column, field in zip(columns, key_schema)
        )
        return {**dict(zip(keys, cast_keys)), "_at": timestamp}

    valid_from = F.coalesce(F.unix_micros(state_time), F.lit(_MIN_TIME_SENTINEL))
    state_struct = F.struct(valid_from.alias("_since"), *values).alias(name)
    states = states.withColumns(
        build_join_cols(key_mapping.values(), valid_from)
    ).select(*keys, "_at", state_struct)
    left_join_cols = build_join_cols(key_mapping, F.unix_micros(row_time))
    left_keys_df = (
        (distributed_like or df).withColumns(left_join_cols).select(*keys, "_at")
    )
    timeline = Timeline.sampled(
        left_keys_df.unionByName(states.drop(name)), keys, "_at"
    )
    joined = timeline.latest_state(df.withColumns(left_join_cols), states, name)
    state = F.col(name).dropFields("_since")
    if max_age is not None:
        state = F.when(
            F.col(name)["_since"] >= F.col("_at") - duration_to_micros(max_age), state
        )
    return joined.withColumn(name, state).drop(*left_join_cols)
