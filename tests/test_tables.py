"""Check that table writes are atomic and rewrite only the affected data."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.merge import (
    DuplicateKeyError,
    append_missing,
    upsert_latest,
    newer_than_target,
    upsert,
)
from tallyhouse.sources.files import ConcurrentWriteError, Journal
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.scratch import checkpoint_df, get_checkpoint_dir, temporary_pins
from tallyhouse.sources.table import Table
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key bigint, value string")


def test_journal_tracks_latest_version_and_rejects_duplicate_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in range(1, 20):
        assert journal.last_number() == version - 1
        journal.write(version, {"number": version})
    with pytest.raises(ConcurrentWriteError):
        journal.write(19, {})
    assert journal.read(19) == {"number": 19}


def test_reading_nonexistent_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, pairs):
    table.replace(pairs((1, "kept"), (2, "old"), (None, "old")))
    for _ in range(2):
        upsert(table, pairs((2, None), (3, "new"), (None, "new")), ["key"])
        assert_rows_equal(
            table.read(), [(1, "kept"), (2, None), (3, "new"), (None, "new")]
        )


def test_upsert_rejects_duplicate_keys(table, pairs):
    table.replace(pairs((1, "old")))
    with pytest.raises(DuplicateKeyError):
        upsert(table, pairs((1, "a"), (1, "b")), ["key"])
    assert_rows_equal(table.read(), [(1, "old")])


def test_failed_write_preserves_previous_version(spark, table, pairs):
    table.replace(pairs((1, "old")), cursor=1)
    failing_df = spark.range(100).selectExpr(
        "id AS key", "if(id < 99, 'new', raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        table.swap(failing_df, ["key"], cursor=2)
    assert_rows_equal(table.read(), [(1, "old")])
    assert table.version().notes == {"cursor": 1}


def test_update_writes_only_updated_rows(spark, table, pairs):
    table.replace(
        spark.range(0, 40, numPartitions=4).selectExpr("id AS key", "'old' AS value")
    )
    original_files = set(table.read().inputFiles())
    for key in (5, 35, 5):
        table.swap(pairs((key, "new")), ["key"])
    assert original_files < set(table.read().inputFiles())
    assert sorted(table.version().partitions.values()) == [1, 1, 1, 40]
    expected = [(key, "new" if key in (5, 35) else "old") for key in range(40)]
    assert_rows_equal(table.read(), expected)

    table.compact()
    assert_rows_equal(table.read(), expected)
    assert list(table.version().partitions.values()) == [
        40
    ] and "Join" not in get_physical_plan(table.read())


def test_auto_compaction_merges_updates_without_rewriting_base_partition(
    table, pairs, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.table.VERSIONS_PER_TIDYING", 4)
    expected = dict.fromkeys(range(200), "old")
    table.replace(pairs(*expected.items()))
    [base_partition] = table.version().partitions
    for step, key in enumerate((7, 150, 7, 8, 999, 150, 8)):
        if step % 3 == 1:
            table.delete(pairs((key, None)), ["key"])
            expected.pop(key, None)
        else:
            table.swap(pairs((key, str(step))), ["key"])
            expected[key] = str(step)
    assert_rows_equal(table.read(), expected.items())
    assert (
        base_partition in table.version().partitions
        and len(table.version().pending) == 2
    )


def test_successive_updates_can_use_different_merge_keys(table, pairs):
    table.replace(pairs((1, "a"), (2, "b"), (3, "c")))
    table.swap(pairs((1, "b")), ["key"])
    table.swap(pairs((9, "b")), ["value"])
    assert_rows_equal(table.read(), [(3, "c"), (9, "b")])


def test_time_partitioned_table_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), time_column="time")
    schema = "key int, time timestamp"
    table.replace(
        create_local_df(
            spark,
            [
                (1, None),
                (2, timestamp_at()),
                (3, timestamp_at()),
                (4, timestamp_at(days=40)),
            ],
            schema,
        )
    )
    original_partitions = table.version().partitions
    table.swap(create_local_df(spark, [(2, timestamp_at(days=70))], schema), ["key"])
    [replaced_partition] = (
        original_partitions.keys() - table.version().partitions.keys()
    )
    assert replaced_partition.endswith("2025-03-01")
    assert [
        folder.endswith(replaced_partition) for folder in table.unused_folders()
    ] == [True]
    assert_rows_equal(
        table.read(),
        [
            (1, None),
            (2, timestamp_at(days=70)),
            (3, timestamp_at()),
            (4, timestamp_at(days=40)),
        ],
    )
    assert "Join" not in get_physical_plan(table.read())


def test_swap_can_delete_rows_without_replacing_them(table, pairs):
    table.replace(pairs((1, "a"), (1, "b"), (2, "c")))
    table.swap(pairs(), ["key"], obsolete=pairs((1, None)))
    assert_rows_equal(table.read(), [(2, "c")])
    assert (table.count(), table.version().rows_written) == (1, 3)


def test_append_missing_treats_nulls_as_equal(table, pairs):
    append_missing(table, pairs((1, None), (1, None), (None, "a")), ["key", "value"])
    appended_df = append_missing(
        table, pairs((1, None), (None, "a"), (1, ""), (1, "")), ["key", "value"]
    )
    assert_rows_equal(appended_df, [(1, "")])
    assert_rows_equal(table.read(), [(1, None), (None, "a"), (1, "")])


def test_upsert_latest_ignores_stale_records(table, pairs):
    upsert_latest(table, pairs((1, "m"), (2, None), (3, "m")), ["key"], ["value"])
    upserted_df = upsert_latest(
        table, pairs((1, "a"), (1, None), (2, "a"), (3, "m")), ["key"], ["value"]
    )
    assert_rows_equal(upserted_df, [(2, "a")])
    assert_rows_equal(table.read(), [(1, "m"), (2, "a"), (3, "m")])


def test_newer_than_target_returns_all_rows_for_empty_target(pairs):
    source_df = pairs((1, "a"), (None, "b"))
    assert_rows_equal(
        newer_than_target(source_df, pairs(), "key"),
        [(1, "a", None), (None, "b", None)],
    )
    assert_rows_equal(newer_than_target(source_df, pairs((1, "a")), "key"), [])


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(table, pairs):
    table.append(pairs((1, "a")))
    table.append(pairs((2, "b")).withColumn("extra", F.lit(True)))
    assert_rows_equal(table.read(), [(1, "a", None), (2, "b", True)])
    with pytest.raises(ValueError, match="key:string"):
        table.append(pairs((3, "c")).withColumn("key", F.lit("3")))


def test_compaction_preserves_rows_metadata_and_append_history(table, pairs):
    for key in range(3):
        table.append(pairs((key, "a")), last=key)
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(table.read(), [(0, "a"), (1, "a"), (2, "a")])
    assert_rows_equal(table.added_since(2), [(2, "a")])
    assert table.version().notes == {"last": 2}
    assert len(table.unused_folders()) == 3


def test_frequent_appends_do_not_accumulate_small_files(table, pairs, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.table.VERSIONS_PER_TIDYING", 4)
    for key in range(8):
        table.append(pairs((key, "a")))
    assert len(table.read().inputFiles()) == 2
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.added_since(0))
        == [(key, "a") for key in range(8)]
    )


def test_time_partitioned_table_reads_only_requested_time_range(spark, tmp_path):
    table = Table(spark, str(tmp_path), time_column="time")
    timestamps = [
        None,
        timestamp_at(days=-40),
        timestamp_at(hours=-1),
        timestamp_at(hours=1),
        timestamp_at(days=5),
        timestamp_at(days=70),
    ]
    table.replace(create_local_df(spark, zip(timestamps), "time timestamp"))
    batch_df = create_local_df(spark, [(timestamp_at(),)], "time timestamp")
    assert_rows_equal(
        table.read_near(batch_df, timedelta(hours=1)), zip(timestamps[2:4])
    )
    assert_rows_equal(table.read_near(batch_df.limit(0)), [])
    assert_rows_equal(
        table.read([None, date(2025, 5, 1)]), [(None,), (timestamps[-1],)]
    )


def test_read_matching_uses_broadcast_semi_join_for_small_batch(spark, table, pairs):
    column_exprs = "nullif(id, 0) AS key", "nullif(string(id % 3), '0') AS value"
    table.replace(spark.range(30_000).selectExpr(*column_exprs))
    matched_df = table.read_matching(
        create_local_df(spark, [(None,), (3,), (5,)], "key int"), ["key"]
    )
    assert_rows_equal(matched_df, [(None, None), (3, None), (5, "2")])
    assert "LessThanOrEqual(key,5)" in get_physical_plan(
        matched_df
    ) and "BroadcastHashJoin LeftSemi" in get_physical_plan(matched_df)

    upsert_latest(
        table,
        pairs((None, "z"), (4, "z"), (5, "0"), (40_000, None)),
        ["key"],
        ["value"],
    )
    assert_rows_equal(
        table.read().filter("value = 'z' OR key = 5"), [(None, "z"), (4, "z"), (5, "2")]
    )
    assert table.read().count() == table.count() == 30_001


@pytest.mark.parametrize("size", [100, 250_000])
def test_key_that_overflows_stored_type_is_unmatched(spark, table, pairs, size):
    table.replace(spark.range(size).selectExpr("int(id) AS key", "true AS found"))
    batch_df = pairs((2**40, "far"), (7, "near"))
    joined_df = lookup_join(batch_df, table.read_matching(batch_df, ["key"]), ["key"])
    assert_rows_equal(joined_df, [(2**40, "far", None), (7, "near", True)])


def test_outlier_timestamp_does_not_widen_read_range(spark, tmp_path):
    table = Table(spark, str(tmp_path), time_column="time")
    outlier_ts = datetime(1, 1, 2, tzinfo=UTC)
    table.append(
        create_local_df(
            spark,
            [(outlier_ts,), (timestamp_at(),), (timestamp_at(days=20),)],
            "time timestamp",
        )
    )
    batch_df = create_local_df(
        spark, [(outlier_ts,), (timestamp_at(days=21),)], "time timestamp"
    )
    in_range_df = table.read_near(batch_df, timedelta(days=5)).select(utc_date("time"))
    assert_rows_equal(in_range_df, [(date(1, 1, 2),), (date(2025, 3, 21),)])


def test_only_temporary_checkpoints_are_cleaned_up(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    retained_df = checkpoint_df(spark.range(3))
    with temporary_pins():
        temp_dir = get_data_dir(checkpoint_df(spark.range(3)))
        assert temp_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not temp_dir.exists()
    assert collect_sorted_rows(retained_df) == [(0,), (1,), (2,)]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
