"""Stored behavioural measures, updated incrementally for new, late-arriving and corrected transactions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import period_index, duration_to_micros
from tallyhouse.operators.latest import latest_of_mostly_unique
from tallyhouse.operators.lookup import lookup_join, null_safe_semi_join
from tallyhouse.operators.merge import get_newer_records
from tallyhouse.operators.stacking import union_all
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.cursors import filter_since_cursor
from tallyhouse.warehouse.measures import (
    MEASURES,
    EVENT_TIME_COLUMN,
    Measure,
    group_measures_by_key,
    compute_measures,
    input_columns,
)

ID = TRANSACTIONS.key


class MeasureStore:
    """Per-transaction measures stored at ``path``, along with their input columns."""

    def __init__(
        self, spark: SparkSession, path: str, measures: Sequence[Measure] = MEASURES
    ):
        self.table = Table(spark, path, time_column=EVENT_TIME_COLUMN)
        self._measures = measures
        self._names = [measure.name for measure in measures]
        self._inputs = [*TRANSACTIONS.version, *input_columns(measures)]

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read().select(ID, *self._names)

    @temporary_pins()
    def backfill(self, transactions_df: DataFrame) -> None:
        """Compute measures over the full history and overwrite the table."""
        versions_df = transactions_df.select(*self._inputs)
        latest_df = checkpoint_df(
            latest_of_mostly_unique(versions_df, [ID], [TRANSACTIONS.change_time])
        )
        measures_df = latest_df.join(compute_measures(latest_df, self._measures), ID)
        self.table.replace(measures_df, cursor_column=TRANSACTIONS.change_time)

    def refresh(
        self, transactions_df: DataFrame, from_cursor: bool = True
    ) -> DataFrame:
        """Upsert transactions and recompute only the affected window frames.

        Starts at the cursor unless ``from_cursor`` is False. Returns the transactions that are new or
        whose measures changed, with their current measures, the previous values in the struct ``old``,
        and an ``outcome`` of "inserted" or "updated".
        """
        previous_version = self.table.version().number
        if previous_version:
            self._apply(
                filter_since_cursor(
                    self.table, TRANSACTIONS, transactions_df, from_cursor
                )
            )
        else:
            self.backfill(transactions_df)
        written_df = self.table.added_since(previous_version)
        measure_values = F.struct(*self._names)
        previous_df = self.table.read_matching(written_df, [ID], previous_version)
        outcome = (
            F.when(F.isnull("old"), "inserted").otherwise("updated").alias("outcome")
        )
        return (
            written_df.join(
                previous_df.select(ID, measure_values.alias("old")), ID, "left"
            )
            .filter(~measure_values.eqNullSafe(F.col("old")))
            .select(ID, outcome, "old", *self._names)
        )

    @temporary_pins()
    def _apply(self, batch_df: DataFrame) -> None:
        table = self.table
        versions_df = batch_df.select(*self._inputs)
        updates_df = checkpoint_df(
            get_newer_records(table, versions_df, [ID], [TRANSACTIONS.change_time])
        )
        context_df = checkpoint_df(self._neighbourhood(updates_df))

        refreshed_df = context_df
        is_changed = F.col("_arrived")
        for key, measures in group_measures_by_key(self._measures).items():
            measure_values = F.struct(*(measure.name for measure in measures))
            new_column = f"_new_{key}"
            recomputed_df = compute_measures(
                context_df.filter(f"_context_{key}"), measures
            )
            is_stale = F.col("_arrived") | F.col(f"_stale_{key}")
            refreshed_df = refreshed_df.join(
                recomputed_df.select(ID, measure_values.alias(new_column)), ID, "left"
            )
            refreshed_df = refreshed_df.withColumn(
                new_column,
                F.when(is_stale, F.col(new_column)).otherwise(measure_values),
            )
            is_changed |= ~F.col(new_column).eqNullSafe(measure_values)
        measure_columns = [
            F.col(f"_new_{measure.key}")[measure.name].alias(measure.name)
            for measure in self._measures
        ]
        changed_df = refreshed_df.filter(is_changed).select(
            *self._inputs, *measure_columns
        )
        table.swap(changed_df, [ID], cursor_column=TRANSACTIONS.change_time)

    def _neighbourhood(self, updates_df: DataFrame) -> DataFrame:
        """Return the updates, flagged ``_arrived``, and the stored rows needed to recompute affected windows.

        An update affects the windows for its own keys and event time. A correction also affects those
        for the keys and event time of the version it supersedes.
        """
        superseded_df = self.table.read_matching(updates_df, [ID])
        changes_df = checkpoint_df(
            updates_df.unionByName(superseded_df.select(*self._inputs))
        )
        max_spans = {
            key: max(measure.span for measure in measures)
            for key, measures in group_measures_by_key(self._measures).items()
        }

        candidates_df = self.table.read_near(changes_df, max(max_spans.values()))
        affected_key_dfs = (
            changes_df.select(key).dropna().distinct() for key in max_spans
        )
        stored_df = union_all(
            null_safe_semi_join(candidates_df, keys_df, keys_df.columns)
            for keys_df in affected_key_dfs
        )
        flagged_updates_df = updates_df.withColumn("_arrived", F.lit(True))
        context_df = TRANSACTIONS.current(
            stored_df.unionByName(flagged_updates_df, allowMissingColumns=True)
        )
        for key, span in max_spans.items():
            context_df = _flag_rows_for_recompute(context_df, changes_df, key, span)
        return context_df.filter(
            " OR ".join(["_arrived", *(f"_context_{key}" for key in max_spans)])
        )


def _flag_rows_for_recompute(
    df: DataFrame, changes_df: DataFrame, key: str, span: timedelta
) -> DataFrame:
    """Flag rows whose window frame may contain a change to their key, and the rows within those frames.

    The flags are ``_stale_<key>`` and ``_context_<key>`` respectively. Changes are aggregated into time
    buckets of length ``span``, so each row joins to at most one aggregate and rows between widely
    separated changes are not flagged.
    """
    event_micros = F.unix_micros(EVENT_TIME_COLUMN)
    period = period_index(EVENT_TIME_COLUMN, span)
    span_micros = duration_to_micros(span)
    current_or_prior_micros = F.when(F.col("_offset") >= 0, event_micros)
    bounds_df = (
        changes_df.withColumn("_offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy(key, (period + F.col("_offset")).alias("_period"))
        .agg(
            F.array(
                F.min(current_or_prior_micros),
                F.max(current_or_prior_micros) + span_micros,
            ).alias(f"_stale_{key}"),
            F.array(
                F.min(event_micros) - span_micros, F.max(event_micros) + span_micros
            ).alias(f"_context_{key}"),
        )
    )
    flags = {
        name: event_micros.between(F.col(name)[0], F.col(name)[1])
        for name in bounds_df.columns[2:]
    }
    bucketed_df = df.withColumn("_period", period)
    return (
        lookup_join(bucketed_df, bounds_df, [key, "_period"])
        .withColumns(flags)
        .drop("_period")
    )
