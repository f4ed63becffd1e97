"""Tests that ingestion stages each row exactly once, regardless of where a run is interrupted."""

import re
from datetime import date
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tallyhouse.ingest.lake import DataLake, create_dataframe_reader
from tallyhouse.ingest.publishing import StagingCatalog
from tallyhouse.sources.files import HadoopFileSystem, Journal
from tallyhouse.sources.schemas import CUSTOMERS, OPERATIONAL_TABLES, TRANSACTIONS
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.staging import create_staging_view
from tests.support import (
    TICK,
    Stopped,
    assert_rows_equal,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
    stopping,
    make_source_df,
)

TABLE = CUSTOMERS.name
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def lake(spark, tmp_path) -> DataLake:
    return DataLake(spark, str(tmp_path))


@pytest.fixture
def profiles(spark):
    def make_profiles_df(*versions):
        rows = [
            {"customer_id": customer_id, "last_profile_update": ts}
            for customer_id, ts in versions
        ]
        return make_source_df(spark, CUSTOMERS, rows)

    return make_profiles_df


def source(df):
    return create_dataframe_reader({TABLE: df})


@pytest.mark.parametrize(
    "since",
    [
        "2025-03-01 00:00:00+00",
        "2025-03-01T00:00:00+00:00",
        "2025-03-01 02:00+02",
        "2025-03-01",
    ],
)
def test_extract_includes_cursor_boundary_and_drops_null_timestamps(
    lake, profiles, since
):
    profiles_df = profiles(
        (1, timestamp_at() - TICK),
        (2, timestamp_at()),
        (2, timestamp_at()),
        (3, timestamp_at() + TICK),
        (4, None),
    )
    lake.extract(TABLE, source(profiles_df), MONDAY, since)
    assert collect_sorted_rows(lake.raw.read_all(TABLE), "customer_id", "dt") == [
        (2, MONDAY)
    ] * 2 + [(3, MONDAY)]
    assert lake.cursor(TABLE) == timestamp_at() + TICK


def test_empty_extract_preserves_cursor(lake, profiles):
    assert lake.extract(TABLE, source(profiles()), MONDAY).next_cursor is None
    assert (
        lake.extract(
            TABLE, source(profiles((1, None))), MONDAY, timestamp_at()
        ).rows_landed
        == 0
    )
    assert lake.cursor(TABLE) == timestamp_at()
    assert lake.load_new_batches(TABLE) == (0, 0, 0)


def test_extract_rejects_unknown_tables_and_missing_columns(lake, profiles):
    with pytest.raises(ValueError, match="unknown operational table"):
        lake.extract("fraud_labels", source(profiles()), MONDAY)
    with pytest.raises(ValueError, match="gender"):
        lake.extract(TABLE, source(profiles().drop("gender")), MONDAY)


def test_retry_after_failed_cursor_commit_does_not_duplicate_batch(lake, profiles):
    lake.extract(TABLE, source(profiles((1, timestamp_at()))), MONDAY)
    updated_source = source(profiles((1, timestamp_at()), (2, timestamp_at(hours=1))))
    with stopping(Journal, "write"), pytest.raises(Stopped):
        lake.extract(TABLE, updated_source, TUESDAY)
    assert lake.cursor(TABLE) == timestamp_at()

    lake.extract(TABLE, updated_source, TUESDAY)
    landed_rows = collect_sorted_rows(lake.raw.read_all(TABLE), "customer_id", "dt")
    assert landed_rows == [(1, MONDAY), (1, TUESDAY), (2, TUESDAY)]
    assert lake.cursor(TABLE) == timestamp_at(hours=1)


def test_uncommitted_batch_is_ignored_and_reextracted(lake, profiles, tmp_path):
    lake.extract(TABLE, source(profiles((1, timestamp_at()))), MONDAY)
    with stopping(HadoopFileSystem, "write_text"), pytest.raises(Stopped):
        lake.extract(TABLE, source(profiles((3, timestamp_at(hours=2)))), MONDAY)
    assert list(tmp_path.glob(f"raw/{TABLE}/dt={MONDAY}/batch=2-*/*.parquet"))
    assert (lake.load_day(TABLE, MONDAY), lake.cursor(TABLE)) == (
        (1, 1, 1),
        timestamp_at(),
    )

    lake.extract(
        TABLE,
        source(profiles((2, timestamp_at(hours=1)), (3, timestamp_at(hours=2)))),
        MONDAY,
    )
    assert collect_sorted_rows(lake.raw.read_all(TABLE), "customer_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("table", OPERATIONAL_TABLES, ids=lambda table: table.name)
def test_load_pushes_down_time_range_filter_to_staging_scan(
    spark, lake, odd_dir, table
):
    source_df = table.read(spark, odd_dir)
    lake.stage_rows(table.name, source_df)
    with patch.object(Table, "append") as mock_append:
        lake.stage_rows(table.name, source_df.filter(F.isnotnull(table.change_time)))
    scan_pattern = rf"stage/{table.name}/.*\n(?:.*\n)?PushedFilters: .*GreaterThanOrEqual\({table.change_time}"
    assert re.search(scan_pattern, get_physical_plan(mock_append.call_args.args[0]))


def test_catalog_load_is_idempotent_per_run_date(spark, lake, profiles, tmp_path):
    spark.sql(f"CREATE DATABASE by_day LOCATION '{tmp_path}/by_day'")
    lake.raw.land(profiles((1, None), (1, None), (2, timestamp_at())), TABLE, MONDAY, 1)
    catalog = StagingCatalog(lake, "by_day")
    for run_date in (MONDAY, TUESDAY, MONDAY):
        catalog.load_day(TABLE, run_date)
    column_stats_df = (
        catalog.describe(TABLE).filter("column_no IN (1, 9)").drop("table_name")
    )
    assert_rows_equal(
        column_stats_df,
        [
            ("customer_id", 1, "bigint", 2, 0),
            ("last_profile_update", 9, "timestamp", 2, 1),
        ],
    )


def test_next_day_run_stages_rows_from_interrupted_run(lake, profiles):
    with stopping(Journal, "write"), pytest.raises(Stopped):
        lake.extract(TABLE, source(profiles((1, None), (2, timestamp_at()))), MONDAY)
    lake.extract(
        TABLE, source(profiles((2, timestamp_at()), (3, timestamp_at(days=1)))), TUESDAY
    )
    assert lake.load_new_batches(TABLE) == (4, 3, 3)
    assert lake.load_new_batches(TABLE) == (0, 0, 3)


@pytest.mark.parametrize("days", [(MONDAY, TUESDAY, TUESDAY), (TUESDAY, MONDAY)])
def test_loads_are_idempotent_and_order_independent(lake, profiles, days):
    lake.raw.land(profiles((1, None), (1, None), (1, timestamp_at())), TABLE, MONDAY, 1)
    lake.raw.land(
        profiles((1, None), (1, timestamp_at()), (2, timestamp_at())), TABLE, TUESDAY, 2
    )
    for run_date in days:
        lake.load_day(TABLE, run_date)
    assert_rows_equal(
        lake.stage(TABLE).read().select(*CUSTOMERS.version),
        [(1, None), (1, timestamp_at()), (2, timestamp_at())],
    )


def test_staging_schema_evolves_with_new_source_column(lake, profiles):
    lake.extract(TABLE, source(profiles((1, timestamp_at()))), MONDAY)
    lake.load_new_batches(TABLE)
    lake.extract(
        TABLE,
        source(profiles((2, timestamp_at())).withColumn("tier", F.lit("gold"))),
        MONDAY,
    )
    lake.load_new_batches(TABLE)
    assert collect_sorted_rows(lake.stage(TABLE).read(), "customer_id", "tier") == [
        (1, None),
        (2, "gold"),
    ]


def test_reload_does_not_read_sources_or_update_cursors(lake, profiles):
    lake.raw.land(profiles((1, timestamp_at()), (1, timestamp_at())), TABLE, MONDAY, 1)
    for staged_count in (1, 0):
        summary = lake.ingest(None, MONDAY, extract=False)
        empty_summaries = [
            (table.name, 0, 0, 0, None)
            for table in OPERATIONAL_TABLES
            if table is not CUSTOMERS
        ]
        assert_rows_equal(
            summary, [(TABLE, 2, staged_count, 1, None), *empty_summaries]
        )


def test_publishes_each_version_exactly_once_after_interruption(
    spark, lake, profiles, tmp_path
):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/published'")
    empty_sources = {
        table.name: make_source_df(spark, table, []) for table in OPERATIONAL_TABLES
    }
    lake.ingest(
        create_dataframe_reader(
            {**empty_sources, TABLE: profiles((1, None), (2, timestamp_at()))}
        ),
        MONDAY,
    )
    with stopping(Journal, "write"), pytest.raises(Stopped):
        StagingCatalog(lake, "published").load_staged()

    lake.extract(TABLE, source(profiles((2, timestamp_at(days=1)))), TUESDAY)
    lake.load_new_batches(TABLE)
    StagingCatalog(lake, "published").load_staged()
    versions_df = spark.table(f"published.{TABLE}").select(*CUSTOMERS.version)
    assert_rows_equal(
        versions_df, [(1, None), (2, timestamp_at()), (2, timestamp_at(days=1))]
    )


@pytest.fixture(scope="module")
def database(spark, odd_dir) -> str:
    """Create an in-memory Derby database in the test JVM and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test_{uuid4().hex}"
    CUSTOMERS.read(spark, odd_dir).write.jdbc(f"{url};create=true", TABLE)
    return url


def make_string_timestamp_df(spark, timestamp_str):
    df = make_source_df(spark, TRANSACTIONS, [{"transaction_id": 1}])
    return df.withColumn("transaction_timestamp", F.lit(timestamp_str).cast("string"))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-01T00:00:00.000001", timestamp_at() + TICK),
        ("2025-03-01 00:00:00Z", timestamp_at()),
        ("2025-03-01T05:30:00+05:30", timestamp_at()),
        ("2025-02-28 23:00:00.5-01", timestamp_at(seconds=0.5)),
        ("2025-03-01T01:00+0100", timestamp_at()),
        ("2025-03-01 00:00:00 UTC", timestamp_at()),
        ("2025-03-01", timestamp_at()),
        (None, None),
    ],
)
def test_staging_parses_timestamp_strings(spark, text, expected):
    reordered_df = make_string_timestamp_df(spark, text).select(
        F.lit(1).alias("extra"), *sorted(TRANSACTIONS.columns)
    )
    create_staging_view("stg_transactions", reordered_df)
    staging_df = spark.table("stg_transactions")
    assert staging_df.dtypes == list(TRANSACTIONS.columns.items())
    assert collect_sorted_rows(staging_df, "transaction_timestamp") == [(expected,)]


def test_staging_treats_timestamp_ntz_as_utc(spark):
    df = make_string_timestamp_df(spark, "2025-03-01 00:00:00.000001")
    ntz_df = df.withColumn(
        "transaction_timestamp", F.col("transaction_timestamp").cast("timestamp_ntz")
    )
    assert collect_sorted_rows(
        create_staging_view("stg_transactions", ntz_df), "transaction_timestamp"
    ) == [(timestamp_at() + TICK,)]


# These timestamps are intentionally malformed.
@pytest.mark.parametrize("text", ["2025-02-30 10:00:00", "10:00:00Z", "2025", ""])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_fails_on_malformed_timestamp(spark, configure, ansi, text):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="malformed timestamp"):
        create_staging_view(
            "stg_transactions", make_string_timestamp_df(spark, text)
        ).collect()
