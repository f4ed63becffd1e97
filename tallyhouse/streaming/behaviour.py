"""Velocity alerts and sessionization over a stream of transactions.

Both operate on events: distinct (transaction, customer, time) tuples. Replays are deduplicated, while
a correction to the customer or time creates a new event. Each job appends a batch's new events to a
log, then incrementally updates its result from the last processed log version. If the job fails
between the two commits, the next batch catches up.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import period_index, duration_to_micros
from tallyhouse.operators.lookup import lookup_join, null_safe_semi_join
from tallyhouse.operators.merge import append_missing
from tallyhouse.operators.pruning import Footprint
from tallyhouse.operators.sessions import merge_sessions, single_event_sessions
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.warehouse.measures import EVENT_TIME_COLUMN, VELOCITY, compute_measures

CUSTOMER_KEY = "customer_id"
EVENT_COLUMNS = ["transaction_id", CUSTOMER_KEY, EVENT_TIME_COLUMN]

VELOCITY_ALERT_THRESHOLD = 5
SESSION_GAP = timedelta(minutes=30)


class IncrementalEventView(ABC):
    """A materialized view maintained incrementally from a log of customer events."""

    def __init__(self, spark: SparkSession, path: str):
        self._events = Table(spark, f"{path}/events", time_column=EVENT_TIME_COLUMN)
        self._result = Table(spark, f"{path}/result")

    def start(self, stream_df: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(stream_df.select(*EVENT_COLUMNS), self.apply)

    def read(self) -> DataFrame:
        return self._result.read()

    @temporary_pins()
    def apply(self, batch_df: DataFrame) -> None:
        append_missing(
            self._events, batch_df.select(*EVENT_COLUMNS).dropna(), EVENT_COLUMNS
        )
        processed_version = self._result.version().notes.get("events_version", 0)
        self._take_in(
            self._events.added_since(processed_version),
            events_version=self._events.version().number,
        )

    @abstractmethod
    def _take_in(self, events_df: DataFrame, **notes) -> None:
        """Apply unprocessed events to the result, committing atomically with ``notes``."""


class VelocityAlerts(IncrementalEventView):
    """Alerts on events whose customer has at least ``threshold`` events in the trailing hour."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = VELOCITY_ALERT_THRESHOLD
    ):
        super().__init__(spark, path)
        self._threshold = threshold

    def _take_in(self, events_df: DataFrame, **notes) -> None:
        if self._result.exists():
            # An event increases counts in its own hour bucket and the next, whose window frames extend
            # into the previous hour. Counts never decrease, so alerts never need to be retracted.
            nearby_df = self._events.read_near(events_df, 2 * VELOCITY.span)
            context_df = checkpoint_df(
                _filter_by_hour_offsets(nearby_df, events_df, [-1, 0, 1])
            )
            velocity_df = _filter_by_hour_offsets(
                compute_measures(context_df, [VELOCITY], EVENT_COLUMNS),
                events_df,
                [0, 1],
            )
        else:
            velocity_df = compute_measures(events_df, [VELOCITY], EVENT_COLUMNS)
        self._result.swap(
            velocity_df.filter(F.col(VELOCITY.name) >= self._threshold),
            EVENT_COLUMNS,
            **notes,
        )


def _filter_by_hour_offsets(
    df: DataFrame, events_df: DataFrame, offsets: list[int]
) -> DataFrame:
    """Keep rows whose hour bucket is at one of ``offsets`` from an event of the same customer."""
    hour = period_index(EVENT_TIME_COLUMN, VELOCITY.span)
    hours_df = events_df.select(
        CUSTOMER_KEY, F.explode(F.array(*(hour + n for n in offsets))).alias("_hour")
    )
    matched_df = null_safe_semi_join(
        df.withColumn("_hour", hour), hours_df.distinct(), [CUSTOMER_KEY, "_hour"]
    )
    return matched_df.drop("_hour")


class CustomerSessions(IncrementalEventView):
    """Per-customer sessions, split wherever inactivity exceeds ``gap``."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, path)
        self._gap = gap

    def _take_in(self, events_df: DataFrame, **notes) -> None:
        sessions_df = single_event_sessions(events_df, CUSTOMER_KEY, EVENT_TIME_COLUMN)
        if not self._result.exists():
            self._result.replace(
                merge_sessions(sessions_df, CUSTOMER_KEY, self._gap), **notes
            )
            return
        # Merging only needs each session's bounds and count, so old events are not reread.
        gap_micros = duration_to_micros(self._gap)
        bounds_df = events_df.groupBy(CUSTOMER_KEY).agg(
            F.timestamp_micros(
                F.unix_micros(F.min(EVENT_TIME_COLUMN)) - gap_micros
            ).alias("_from"),
            F.timestamp_micros(
                F.unix_micros(F.max(EVENT_TIME_COLUMN)) + gap_micros
            ).alias("_until"),
        )
        overlaps_batch = Footprint.of(events_df, EVENT_TIME_COLUMN, self._gap).overlaps(
            "session_start", "session_end"
        )
        candidates_df = lookup_join(
            self._result.read().filter(overlaps_batch),
            bounds_df,
            [CUSTOMER_KEY],
            how="inner",
        )
        overlapping_df = candidates_df.filter(
            "session_end >= _from AND session_start <= _until"
        )
        reopened_df = checkpoint_df(overlapping_df.drop("_from", "_until"))
        merged_df = merge_sessions(
            sessions_df.unionByName(reopened_df), CUSTOMER_KEY, self._gap
        )
        self._result.swap(
            merged_df, ["session_start", CUSTOMER_KEY], obsolete=reopened_df, **notes
        )
