"""Check the star schema across loads: stable surrogate keys, corrections, restarts and full refreshes."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.deployment import Deployment
from tallyhouse.ingest.lake import create_dataframe_reader
from tallyhouse.plans.facts import end_to_end_refresh
from tallyhouse.plans.statements import statement
from tallyhouse.sources.files import Journal
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    DELETION_MARKERS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
    read_tables,
)
from tallyhouse.warehouse.build import build_warehouse, open_warehouse
from tallyhouse.warehouse.calendars import (
    CALENDAR_DIMENSIONS,
    date_dimension,
    time_dimension,
)
from tallyhouse.warehouse.deletions import apply_deletions
from tallyhouse.warehouse.entities import ACCOUNT, OPEN_END_DATE
from tallyhouse.warehouse.fact import FACT, fill_measures
from tallyhouse.warehouse.history import DimensionHistory
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    collect_sorted_rows,
    stopping,
    make_source_df,
)

FIRST_LOAD = timestamp_at(days=10)
SECOND_LOAD = timestamp_at(days=11)
THIRD_LOAD = timestamp_at(days=12)
MARCH, MAY = date(2025, 3, 1), date(2025, 5, 1)


def make_transaction(
    transaction_id, arrived, channel="web", transaction_date=MARCH, customer=1
) -> dict:
    return {
        "transaction_id": transaction_id,
        "ingestion_timestamp": arrived,
        "channel": channel,
        "transaction_date": transaction_date,
        "customer_id": customer,
    }


@pytest.fixture
def stage(spark):
    def make_staged_tables(transactions, customers=(1,)):
        profiles = [
            {"customer_id": customer_id, "last_profile_update": timestamp_at()}
            for customer_id in customers
        ]
        rows_by_table = {TRANSACTIONS: transactions, CUSTOMERS: profiles}
        return {
            table.name: make_source_df(spark, table, rows_by_table.get(table, []))
            for table in OPERATIONAL_TABLES
        }

    return make_staged_tables


def collect_warehouse_rows(warehouse) -> dict:
    models = warehouse.models().items()
    return {
        name: collect_sorted_rows(df)
        for name, df in models
        if name not in CALENDAR_DIMENSIONS
    }


def test_date_dimension(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(11_323)]
    assert days[-1] == date(2030, 12, 31)
    expected = [
        (
            d,
            d.day,
            int(f"{d:%U}"),
            d.month,
            (d.month + 2) // 3,
            d.year,
            int(f"{d:%w}") + 1,
            d.weekday() > 4,
        )
        for d in days
    ]
    assert_rows_equal(date_dimension(spark), expected)


def test_time_dimension(spark):
    expected = [
        (f"{h:02}:{m:02}:00", h, m, m // 15) for h in range(24) for m in range(60)
    ]
    assert_rows_equal(time_dimension(spark), expected)


def test_materialized_models_match_reference_sql(spark, odd_dir, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = build_warehouse(
        spark, read_tables(spark, odd_dir), str(tmp_path), timestamp_at(days=153)
    )
    for name, df in warehouse.models().items():
        if name not in CALENDAR_DIMENSIONS:
            assert_matches_sql(df, odd_dir, statement(name))


def test_incremental_load_preserves_keys_applies_corrections_and_is_idempotent(
    spark, stage, tmp_path
):
    initial_rows = [make_transaction(1, None), make_transaction(2, timestamp_at())]
    build_warehouse(spark, stage(initial_rows), str(tmp_path), FIRST_LOAD)
    tables = stage(
        [
            *initial_rows,
            make_transaction(1, timestamp_at(hours=1), "atm", MAY),
            make_transaction(3, timestamp_at()),
        ]
    )

    warehouse = build_warehouse(spark, tables, str(tmp_path), SECOND_LOAD)
    assert_rows_equal(warehouse.model("dim_channel"), [(1, "web"), (2, "atm")])
    fact_rows = collect_sorted_rows(
        warehouse.model(FACT),
        "transaction_id",
        "date_key",
        "channel_key",
        "ingestion_ts",
    )
    assert fact_rows == [
        (1, MAY, 2, SECOND_LOAD),
        (2, MARCH, 1, FIRST_LOAD),
        (3, MARCH, 1, SECOND_LOAD),
    ]
    assert collect_sorted_rows(
        warehouse.table(FACT).read([MARCH]), "transaction_id"
    ) == [(2,), (3,)]

    rows_before = collect_warehouse_rows(warehouse)
    assert (
        collect_warehouse_rows(
            build_warehouse(spark, tables, str(tmp_path), THIRD_LOAD)
        )
        == rows_before
    )


def test_interrupted_load_leaves_fact_table_unchanged_and_completes_on_retry(
    spark, stage, tmp_path
):
    warehouse = build_warehouse(
        spark, stage([make_transaction(1, timestamp_at())]), str(tmp_path), FIRST_LOAD
    )
    tables = stage(
        [
            make_transaction(1, timestamp_at()),
            make_transaction(2, timestamp_at(hours=1), "atm"),
        ]
    )
    with stopping(Journal, "write", after=3), pytest.raises(Stopped):
        build_warehouse(spark, tables, str(tmp_path), SECOND_LOAD)
    assert collect_sorted_rows(warehouse.model(FACT), "transaction_id") == [(1,)]

    build_warehouse(spark, tables, str(tmp_path), SECOND_LOAD)
    assert collect_sorted_rows(
        warehouse.model(FACT), "transaction_id", "channel_key"
    ) == [(1, 1), (2, 2)]


def test_full_refresh_replaces_all_models_atomically(spark, stage, tmp_path):
    root = str(tmp_path)
    rows_before = collect_warehouse_rows(
        build_warehouse(
            spark, stage([make_transaction(1, timestamp_at())]), root, FIRST_LOAD
        )
    )
    tables = stage([make_transaction(2, timestamp_at(), "atm")])
    with stopping(Journal, "write", after=10), pytest.raises(Stopped):
        build_warehouse(spark, tables, root, SECOND_LOAD, full_refresh=True)
    assert collect_warehouse_rows(open_warehouse(spark, root)) == rows_before

    build_warehouse(spark, tables, root, SECOND_LOAD, full_refresh=True)
    assert_rows_equal(open_warehouse(spark, root).model("dim_channel"), [(1, "atm")])
    assert collect_sorted_rows(
        open_warehouse(spark, root).model(FACT), "transaction_id", "channel_key"
    ) == [(2, 1)]


def test_late_key_repair_uses_stored_version_and_preserves_other_columns(
    spark, stage, tmp_path
):
    initial_rows = [
        make_transaction(1, None, customer=2),
        make_transaction(2, timestamp_at(), customer=9),
        make_transaction(3, timestamp_at()),
    ]
    warehouse = build_warehouse(spark, stage(initial_rows), str(tmp_path), FIRST_LOAD)
    rows_before = collect_sorted_rows(warehouse.model(FACT).drop("customer_id"))
    updated_tables = stage(
        [*initial_rows, make_transaction(1, timestamp_at(days=1), customer=3)],
        customers=(1, 2, 3),
    )
    warehouse.load_entities(updated_tables)

    assert_rows_equal(warehouse.repair_late_keys(), [(1, "customer_id", 2)])
    assert collect_sorted_rows(
        warehouse.model(FACT), "transaction_id", "customer_id"
    ) == [(1, 2), (2, None), (3, 1)]
    assert collect_sorted_rows(warehouse.model(FACT).drop("customer_id")) == rows_before
    assert_rows_equal(warehouse.repair_late_keys(), [])


def test_late_key_repair_ignores_foreign_key_of_superseded_version(
    spark, stage, tmp_path
):
    build_warehouse(
        spark,
        stage([make_transaction(1, timestamp_at(), customer=2)]),
        str(tmp_path),
        FIRST_LOAD,
    )
    corrected_tables = stage(
        [make_transaction(1, timestamp_at(days=1), customer=None)], customers=(2,)
    )
    warehouse = build_warehouse(spark, corrected_tables, str(tmp_path), SECOND_LOAD)
    assert_rows_equal(warehouse.repair_late_keys(), [])
    assert collect_sorted_rows(
        warehouse.model(FACT), "transaction_id", "customer_id"
    ) == [(1, None)]


def test_deletions_persist_after_restart_and_raw_file_replay(spark, stage, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    versions = [
        make_transaction(1, None),
        make_transaction(2, timestamp_at()),
        make_transaction(2, timestamp_at(days=2)),
    ]
    deployment.lake.ingest(create_dataframe_reader(stage(versions)), MAY)
    warehouse = deployment.build(FIRST_LOAD)
    deleted_keys = [(TRANSACTIONS, 1), (TRANSACTIONS, 2), (CUSTOMERS, 1)]
    marker_rows = [
        {"table_name": table.name, table.key: key, "deleted_at": timestamp_at()}
        for table, key in deleted_keys
    ]
    markers_df = make_source_df(spark, DELETION_MARKERS, marker_rows)
    with stopping(Journal, "write", after=8), pytest.raises(Stopped):
        apply_deletions(deployment.lake, warehouse, markers_df)
    apply_deletions(deployment.lake, warehouse, markers_df)

    deployment.lake.load_day(TRANSACTIONS.name, MAY)
    assert collect_sorted_rows(deployment.transactions(), *TRANSACTIONS.version) == [
        (2, timestamp_at(days=2))
    ]
    assert collect_sorted_rows(
        warehouse.model(FACT), "transaction_id", "customer_id", "channel_key"
    ) == [(2, None, 1)]
    assert_rows_equal(warehouse.model("dim_customer"), [])


def test_empty_warehouse_can_be_built_and_then_loaded(spark, stage, tmp_path):
    assert not any(
        collect_warehouse_rows(
            build_warehouse(spark, stage([], ()), str(tmp_path))
        ).values()
    )
    warehouse = build_warehouse(
        spark, stage([make_transaction(1, None)]), str(tmp_path)
    )
    assert collect_sorted_rows(warehouse.model(FACT), "customer_id", "channel_key") == [
        (1, 1)
    ]


def test_fill_measures_populates_placeholders_and_preserves_column_order(spark):
    fact_df = create_local_df(
        spark,
        [(1, None, 5), (2, None, 6)],
        "transaction_id int, fraud_score double, n int",
    )
    scores_df = create_local_df(
        spark, [(1, True, 0.5)], "transaction_id int, other boolean, fraud_score double"
    )
    assert_rows_equal(fill_measures(fact_df, scores_df), [(1, 0.5, 5), (2, None, 6)])


def test_scd2_history_is_independent_of_arrival_order(spark, tmp_path):
    history = DimensionHistory(spark, str(tmp_path), ACCOUNT)

    def apply_versions(*versions):
        rows = [
            {
                "account_id": 1,
                "credit_limit": credit_limit and Decimal(credit_limit),
                "last_account_update": updated_at,
            }
            for updated_at, credit_limit in versions
        ]
        history.apply(make_source_df(spark, ACCOUNTS, rows))

    def collect_periods():
        return collect_sorted_rows(
            history.read(), "effective_from", "effective_to", "credit_limit"
        )

    apply_versions((timestamp_at(days=0), 100), (timestamp_at(days=9), 100))
    assert collect_periods() == [(MARCH, OPEN_END_DATE, 100)]

    with stopping(Journal, "write", after=1), pytest.raises(Stopped):
        apply_versions((timestamp_at(days=4), None))
    apply_versions()
    march_5 = date(2025, 3, 5)
    march_10 = date(2025, 3, 10)
    assert set(collect_periods()) == {
        (MARCH, march_5, 100),
        (march_5, march_10, None),
        (march_10, OPEN_END_DATE, 100),
    }

    apply_versions((timestamp_at(days=4, hours=1), 100), (timestamp_at(days=4), None))
    assert collect_periods() == [(MARCH, OPEN_END_DATE, 100)]


def test_late_staged_record_with_old_timestamp_is_loaded_into_fact_table(
    spark, stage, tmp_path
):
    deployment = Deployment(spark, str(tmp_path))
    deployment.refresh(
        create_dataframe_reader(stage([make_transaction(1, timestamp_at())])),
        MAY,
        FIRST_LOAD,
    )
    late_df = stage(
        [
            make_transaction(1, timestamp_at(days=-9), "atm"),
            make_transaction(2, timestamp_at(days=-9)),
        ]
    )[TRANSACTIONS.name]
    deployment.lake.stage(TRANSACTIONS.name).append(late_df)
    assert deployment.compact()

    fact_df = deployment.build(SECOND_LOAD).model(FACT)
    expected = [(1, 1, FIRST_LOAD), (2, 1, SECOND_LOAD)]
    assert (
        collect_sorted_rows(fact_df, "transaction_id", "channel_key", "ingestion_ts")
        == expected
    )
