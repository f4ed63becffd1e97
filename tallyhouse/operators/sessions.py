"""Sessionize events per key based on inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import period_index, duration_to_micros


def single_event_sessions(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Convert each event to a single-event session, as input for ``merge_sessions``."""
    return events.select(
        key,
        F.col(time_col).alias("session_start"),
        F.col(time_col).alias("session_end"),
        F.lit(1).cast("bigint").alias("event_count"),
    )


def merge_sessions(sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of length ``gap`` always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket, even for a heavily
    skewed key.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    )
    by_period = sessions.groupBy(
        key, period_index("session_start", gap).alias("_period")
    )
    window = Window.partitionBy(key).orderBy("_period")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    return (
        by_period.agg(*session_aggs)
        .withColumn("_after_gap", idle_micros > duration_to_micros(gap))
        .withColumn("_session", F.count_if("_after_gap").over(window))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
