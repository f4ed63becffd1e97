"""Behavioural measures for the fact table: trailing-window aggregates per customer or device.

A transaction's window frame covers transactions with the same key from ``span`` before its event
time up to that time, including both bounds and all ties. A transaction with a null key or
timestamp is excluded from every frame, and its measure is null.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.moments import moment_terms, z_score
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.times import HOUR, duration_to_micros
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.trailing import (
    WindowTerm,
    build_distinct_count_deltas,
    build_window_deltas,
)
from tallyhouse.sources.scratch import checkpoint_df

THIRTY_DAYS = timedelta(days=30)
EVENT_TIME_COLUMN = "transaction_timestamp"


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate over a trailing window of length ``span``, partitioned by ``key``.

    The ``terms`` are computed from the ``inputs`` columns, summed over the window and passed to
    ``result``. If ``counts_distinct`` is set, the measure is instead the distinct count of its
    single input. Measures with the same key and span share terms that have the same name.
    """

    name: str
    key: str
    span: timedelta
    inputs: tuple[str, ...] = ()
    terms: Callable[[], Mapping[str, Column]] = lambda: {"rows": F.lit(1)}
    result: Callable[[Mapping[str, Column]], Column] = lambda sums: sums["rows"]
    counts_distinct: bool = False

    def frame_terms(self) -> dict[str, WindowTerm]:
        """Return the window terms, keyed by the names of their sum columns."""
        span_micros = duration_to_micros(self.span)
        return {
            f"_{name}_{span_micros}": WindowTerm(value, span_micros)
            for name, value in self.terms().items()
        }

    def value(self) -> Column:
        """Return the expression that computes the measure from a row's window sums."""
        if self.counts_distinct:
            return F.col(self.name)
        sums = dict(zip(self.terms(), map(F.col, self.frame_terms())))
        return self.result(sums).alias(self.name)


Z_SCORE = Measure(
    "z_score_amount",
    "customer_id",
    THIRTY_DAYS,
    inputs=("amount",),
    terms=lambda: moment_terms(F.col("amount")),
    result=lambda sums: z_score(F.col("amount"), sums),
)

SPEND = Measure(
    "rolling_30d_spend",
    "customer_id",
    THIRTY_DAYS,
    inputs=("amount",),
    terms=lambda: {
        "spent": F.col("amount"),
        "amounts": F.isnotnull("amount").cast("bigint"),
    },
    result=lambda sums: F.when(sums["amounts"] > 0, sums["spent"]).cast(TOTAL_TYPE),
)

VELOCITY = Measure("velocity_1h", "customer_id", HOUR)

DEVICE_USAGE = Measure("device_usage_count_30d", "device_id", THIRTY_DAYS)

DISTINCT_MERCHANTS = Measure(
    "distinct_merchants_30d",
    "customer_id",
    THIRTY_DAYS,
    inputs=("merchant_id",),
    counts_distinct=True,
)

MEASURES = (Z_SCORE, SPEND, VELOCITY, DEVICE_USAGE, DISTINCT_MERCHANTS)


def group_measures_by_key(measures: Sequence[Measure]) -> dict[str, list[Measure]]:
    """Group measures by their window partition key."""
    groups = defaultdict(list)
    for measure in measures:
        groups[measure.key].append(measure)
    return groups


def input_columns(measures: Sequence[Measure]) -> list[str]:
    """Return the transaction columns required to compute the measures."""
    return [
        EVENT_TIME_COLUMN,
        *dict.fromkeys(
            column for measure in measures for column in (measure.key, *measure.inputs)
        ),
    ]


def compute_measures(
    transactions_df: DataFrame,
    measures: Sequence[Measure] = MEASURES,
    id_columns: Sequence[str] = ("transaction_id",),
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``id_columns`` and the measures for each row. Measures with the same key share a shuffle.

    ``distributed_like`` is a cheaper proxy for ``transactions_df``, sampled to detect hot keys.
    """
    if distributed_like and any(measure.counts_distinct for measure in measures):
        # Distinct counts and sums read different columns, so checkpoint to avoid computing the input twice.
        columns = dict.fromkeys((*id_columns, *input_columns(measures)))
        transactions_df, distributed_like = (
            checkpoint_df(transactions_df.select(*columns)),
            None,
        )
    measure_dfs = [
        _compute_measures_for_key(
            transactions_df, key, group, id_columns, distributed_like or transactions_df
        )
        for key, group in group_measures_by_key(measures).items()
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, list(id_columns)), measure_dfs
    )
    return joined_df.select(*id_columns, *(measure.name for measure in measures))


def _compute_measures_for_key(
    transactions_df: DataFrame,
    key: str,
    measures: Sequence[Measure],
    id_columns: Sequence[str],
    distributed_like: DataFrame,
) -> DataFrame:
    event_micros = F.unix_micros(EVENT_TIME_COLUMN).alias("_at")
    sum_measures = [measure for measure in measures if not measure.counts_distinct]
    distinct_measures = [measure for measure in measures if measure.counts_distinct]

    terms = {
        column: term
        for measure in sum_measures
        for column, term in measure.frame_terms().items()
    }
    inputs = (column for measure in sum_measures for column in measure.inputs)
    keep_columns = [
        column for column in dict.fromkeys((*id_columns, *inputs)) if column != key
    ]
    deltas_df = build_window_deltas(
        transactions_df.select(key, event_micros, *keep_columns),
        "_at",
        terms,
        keep_columns,
    )
    deltas_df = deltas_df.filter(
        F.col("is_entry") | (F.isnotnull(key) & F.isnotnull("_at"))
    )
    for measure in distinct_measures:
        [value_column], span_micros = measure.inputs, duration_to_micros(measure.span)
        events_df = transactions_df.select(key, value_column, event_micros)
        distinct_deltas_df = build_distinct_count_deltas(
            events_df, key, value_column, "_at", span_micros, measure.name
        )
        deltas_df = deltas_df.unionByName(distinct_deltas_df, allowMissingColumns=True)

    # Sample window exits too; otherwise all exits after a hot key's last transaction land in one slice.
    count_terms = {
        measure.name: WindowTerm(F.lit(1), duration_to_micros(measure.span))
        for measure in measures
    }
    distribution_df = build_window_deltas(
        distributed_like.select(key, event_micros), "_at", count_terms
    )
    timeline = Timeline.sampled(distribution_df.select(key, "_at"), [key], "_at")
    window_sums_df = timeline.running_sums(
        deltas_df, [*terms, *(measure.name for measure in distinct_measures)]
    )
    return window_sums_df.filter("is_entry").select(
        *id_columns, *(measure.value() for measure in measures)
    )
