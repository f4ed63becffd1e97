"""Check that ordered operators match brute-force results and keep window partitions small under key skew."""

from datetime import timedelta
from fractions import Fraction
from itertools import permutations
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.sessions import merge_sessions, single_event_sessions
from tallyhouse.operators.timeline import MIN_SLICE_ROWS_SETTING, Timeline
from tallyhouse.operators.trailing import build_distinct_count_deltas
from tallyhouse.sources.literals import create_local_df
from tests.support import TICK, assert_rows_equal, timestamp_at, collect_sorted_rows

SKEWED_KEYS = ["hot"] * 6 + ["warm", "warm", "a", "b", None]


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate (id, key, position, value) rows, about a third of which share the same position."""
    rng = Random(1)
    positions = [7] * 25 + list(range(-20, 30)) + [None]
    values = [None, -4, 1, 2, 9]
    return [
        (row_id, rng.choice(SKEWED_KEYS), rng.choice(positions), rng.choice(values))
        for row_id in range(1500)
    ]


@pytest.fixture
def frame(spark, points):
    return create_local_df(
        spark, points, "id bigint, key string, position bigint, value bigint"
    )


def expected_running_sums(points):
    for row_id, key, position, _ in points:
        window_values = (
            v or 0
            for _, k, p, v in points
            if k == key and p is not None and p <= position
        )
        yield row_id, key, position, (
            None if None in (key, position) else sum(window_values)
        )


@pytest.mark.parametrize("min_slice_rows, is_cut", [("1", True), ("100000", False)])
def test_running_sums(frame, points, configure, min_slice_rows, is_cut):
    configure({MIN_SLICE_ROWS_SETTING: min_slice_rows})
    timeline = Timeline.sampled(frame, ["key"], "position")
    assert (timeline.cuts is not None) == is_cut
    assert_rows_equal(
        timeline.running_sums(frame, ["value"]), expected_running_sums(points)
    )


def test_running_sums_are_exact_with_boundaries_from_unrepresentative_sample(
    frame, points, tiny_slices
):
    unrepresentative_df = frame.withColumn("position", F.col("id") - 700)
    timeline = Timeline.sampled(unrepresentative_df, ["key"], "position")
    assert_rows_equal(
        timeline.running_sums(frame, ["value"]), expected_running_sums(points)
    )


def test_running_sums_recover_from_shuffle_output_loss_between_tasks(
    spark, frame, points, tiny_slices, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sums_df = Timeline.sampled(frame, ["key"], "position").running_sums(
        frame.distinct(), ["value"]
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    actual = []
    for row in sums_df.toLocalIterator():
        actual.append(tuple(row))
        if len(actual) % 400 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(actual) == list(expected_running_sums(points))


def test_previous_row_is_found_across_boundaries_and_empty_slices(
    frame, points, tiny_slices
):
    timeline = Timeline.sampled(frame, ["key"], "id")
    filtered_df = frame.filter("key IS NOT NULL AND id NOT BETWEEN 300 AND 900")
    last_id_by_key, expected = {}, []
    for row_id, key, _, _ in points:
        if key is not None and not 300 <= row_id <= 900:
            expected.append((row_id, last_id_by_key.get(key)))
            last_id_by_key[key] = row_id
    assert_rows_equal(
        timeline.with_previous(filtered_df, [], "before").selectExpr(
            "id", "before.id AS b"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_position", ["id", "5", "NULL"])
def test_hot_key_is_split_across_partitions(spark, configure, hot_position):
    configure(
        {
            MIN_SLICE_ROWS_SETTING: "1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, -1, id) AS key",
        f"if(id % 2 = 0, {hot_position}, id) AS position",
        "1 AS n",
    )
    sums_df = Timeline.sampled(skewed_df, ["key"], "position").running_sums(
        skewed_df, ["n"]
    )
    partition_stats = (
        sums_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 60_000 / 8


@pytest.mark.parametrize("min_slice_rows", ["1", "100000"])
def test_as_of_join(spark, configure, min_slice_rows):
    configure({MIN_SLICE_ROWS_SETTING: min_slice_rows})
    rng, max_age = Random(2), timedelta(hours=2)
    timestamps = [None] + [
        timestamp_at(hours=hour) + offset * TICK
        for hour in range(0, 60, 2)
        for offset in (-1, 0, 1)
    ]
    event_rows = [
        (row_id, rng.choice(SKEWED_KEYS), rng.choice(timestamps))
        for row_id in range(600)
    ]
    state_rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(timestamps), rng.choice([None, 1, 2]))
        for _ in range(90)
    ]

    def get_expected_state(key, event_time):
        if None in (key, event_time):
            return None
        candidates = [
            (t, v)
            for k, t, v in state_rows
            if k == key and t and event_time - max_age <= t <= event_time
        ]
        return (
            {"value": max(candidates, key=lambda state: (state[0], state[1] or 0))[1]}
            if candidates
            else None
        )

    joined_df = as_of_join(
        create_local_df(
            spark, event_rows * 2, "id bigint, key string, asked timestamp"
        ),
        create_local_df(
            spark, state_rows, "owner string, since timestamp, value bigint"
        ),
        {"key": "owner"},
        row_time="asked",
        state_time="since",
        values=["value"],
        name="state",
        max_age=max_age,
    )
    assert_rows_equal(
        joined_df, [(*row, get_expected_state(*row[1:])) for row in event_rows * 2]
    )


@pytest.mark.parametrize("span", [0, 1, 6, 100])
def test_deltas_sum_to_distinct_count_of_each_window(frame, points, span):
    non_null_points = [point for point in points[:200] if None not in point]
    deltas = collect_sorted_rows(
        build_distinct_count_deltas(
            frame.filter("id < 200"), "key", "value", "position", span, "step"
        )
    )
    for key in set(SKEWED_KEYS):
        for window_end in range(-25, 135):
            distinct_values = {
                v
                for _, k, p, v in non_null_points
                if k == key and window_end - span <= p <= window_end
            }
            assert sum(
                delta for k, p, delta in deltas if k == key and p <= window_end
            ) == len(distinct_values)


def test_exact_quantiles(frame, points, tiny_slices):
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for key in set(SKEWED_KEYS) - {None}:
        values = sorted(p for _, k, p, _ in points if k == key and p is not None)
        expected.append(
            (key, *(values[ceil(q * len(values)) - 1] for q in quantiles.values()))
        )
    assert_rows_equal(exact_quantiles(frame, "key", "position", quantiles), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_numbers(spark.range(1000), [F.desc("id")], "number", start=10)
    assert_rows_equal(
        numbered_df, [(10 + 999 - row_id, row_id) for row_id in range(1000)]
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert_rows_equal(add_row_numbers(spark.range(0), ["id"], "number"), [])


def test_gap_equal_to_timeout_does_not_end_session(spark):
    timestamps = [
        timestamp_at(minutes=0),
        timestamp_at(minutes=30),
        timestamp_at(minutes=30),
        timestamp_at(minutes=60) + TICK,
    ]
    events_df = create_local_df(
        spark, [(1, ts) for ts in timestamps], "key bigint, time timestamp"
    )
    sessions_df = merge_sessions(
        single_event_sessions(events_df, "key", "time"), "key", timedelta(minutes=30)
    )
    assert_rows_equal(
        sessions_df,
        [(1, timestamps[0], timestamps[1], 3), (1, timestamps[3], timestamps[3], 1)],
    )


@pytest.mark.parametrize("min_slice_rows", ["1", "100000"])
@pytest.mark.parametrize(
    "row_type, state_type", list(permutations(("int", "bigint", "double"), 2))
)
def test_as_of_join_supports_mixed_join_key_types(
    spark, configure, row_type, state_type, min_slice_rows
):
    configure({MIN_SLICE_ROWS_SETTING: min_slice_rows})
    events_df = spark.range(600).selectExpr(
        "id", f"{row_type}(7) AS key", "timestamp_micros(id) AS time"
    )
    states_df = events_df.filter("id % 200 = 0").withColumn(
        "key", F.col("key").cast(state_type)
    )
    joined_df = as_of_join(
        events_df,
        states_df,
        ["key"],
        row_time="time",
        state_time="time",
        values=["id"],
        name="state",
    )
    assert joined_df.dtypes[:3] == events_df.dtypes
    assert_rows_equal(
        joined_df.selectExpr("id", "state.id AS found"),
        [(n, n - n % 200) for n in range(600)],
    )
