"""Tests that erasure covers every store, resumes after interruption, and never deletes files from earlier runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.deployment import Deployment
from tallyhouse.erasure import PII_TABLES, CustomerEraser
from tallyhouse.ingest.lake import create_dataframe_reader
from tallyhouse.operators.redaction import Redaction
from tallyhouse.sources.files import WriteTracker
from tallyhouse.sources.raw_zone import RawZone
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FRAUD_LABELS,
    OPERATIONAL_TABLES,
    TRANSACTIONS,
)
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.entities import CUSTOMER
from tallyhouse.warehouse.fact import FACT
from tests.support import (
    Stopped,
    timestamp_at,
    collect_sorted_rows,
    stopping,
    make_source_df,
)

# All customer data here is synthetic. The second customer has no profile record.
LEAVER, STRANGER, STAYER = 770_001, 770_002, 5
PRIVATE = "private"
PAYMENTS = [
    (1, timestamp_at(), LEAVER, f"{PRIVATE} phone"),
    (1, timestamp_at(days=1), STAYER, f"{PRIVATE} phone"),
    (2, timestamp_at(), STRANGER, "tablet"),
    (3, timestamp_at(days=40), STAYER, "tablet"),
]
SOURCE_ROWS = {
    TRANSACTIONS: [
        dict(zip([*TRANSACTIONS.version, "customer_id", "device_id"], row))
        for row in PAYMENTS
    ],
    CUSTOMERS: [
        {
            "customer_id": LEAVER,
            "gender": PRIVATE,
            "last_profile_update": timestamp_at(days=2),
        },
        {"customer_id": STAYER, "last_profile_update": timestamp_at()},
    ],
    ACCOUNTS: [
        {
            "account_id": 9,
            "customer_id": LEAVER,
            "joint_customer_ids": [LEAVER, None, STAYER, STRANGER],
        }
    ],
    FRAUD_LABELS: [{"transaction_id": 1, "notes": PRIVATE}] * 2,
}


def find_files_with_erased_data(root: Path) -> list[Path]:
    contents = {
        path: str(pq.ParquetFile(path).read().to_pylist())
        for path in root.rglob("*.parquet")
    }
    pii_values = (PRIVATE, str(LEAVER), str(STRANGER))
    return [
        path
        for path, text in contents.items()
        if any(value in text for value in pii_values)
    ]


def test_interrupted_erasure_resumes_and_removes_all_customer_pii(spark, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    lake = deployment.lake
    warehouse = deployment.warehouse()
    eraser = CustomerEraser(deployment)
    source_dfs = {
        source.name: make_source_df(spark, source, SOURCE_ROWS.get(source, []))
        for source in OPERATIONAL_TABLES
    }

    def get_cursors() -> list:
        return [
            *map(lake.cursor, PII_TABLES),
            *(version.cursor for version in warehouse.versions().values()),
        ]

    with WriteTracker(spark) as tracker:
        lake.ingest(create_dataframe_reader(source_dfs), timestamp_at().date())
        deployment.labels.replace(
            make_source_df(spark, FRAUD_LABELS, SOURCE_ROWS[FRAUD_LABELS])
        )
        deployment.build(timestamp_at(days=50))
        deployment.histories[CUSTOMER].apply(source_dfs[CUSTOMERS.name])
        deployment.measures.backfill(source_dfs[TRANSACTIONS.name])
        cursors_before = get_cursors()
        with stopping(Table, "redact", after=2), pytest.raises(Stopped):
            eraser.erase([LEAVER, STRANGER])
        eraser.erase([LEAVER, STRANGER, LEAVER, None])
        assert find_files_with_erased_data(tmp_path)
        tracker.discard(eraser.folders_to_expire())

    assert not find_files_with_erased_data(tmp_path) and not eraser.folders_to_expire()
    assert get_cursors() == cursors_before
    for versions_df in (
        lake.raw.read_all(TRANSACTIONS.name),
        deployment.transactions(),
    ):
        remaining_rows = collect_sorted_rows(
            versions_df, "transaction_id", "customer_id", "device_id"
        )
        assert remaining_rows == [
            (1, STAYER, None),
            (1, None, None),
            (2, None, None),
            (3, STAYER, "tablet"),
        ]
    accounts_df = lake.stage(ACCOUNTS.name).read()
    assert collect_sorted_rows(accounts_df, "customer_id", "joint_customer_ids") == [
        (None, [None, STAYER])
    ]
    assert (
        collect_sorted_rows(deployment.labels.read(), "transaction_id", "notes")
        == [(1, None)] * 2
    )
    assert collect_sorted_rows(
        warehouse.model("dim_device"), "device_key", "device_id"
    ) == [(2, "tablet")]
    assert collect_sorted_rows(
        warehouse.model(FACT), "transaction_id", "device_key"
    ) == [(1, None), (2, None), (3, 2)]


def test_erase_command_lists_replaced_folders_and_is_idempotent(
    spark, tmp_path, capsys
):
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    raw_zone.land(
        make_source_df(spark, CUSTOMERS, SOURCE_ROWS[CUSTOMERS]),
        CUSTOMERS.name,
        timestamp_at().date(),
        1,
    )
    raw_zone.land(
        make_source_df(spark, CUSTOMERS, [{"customer_id": 6}]),
        CUSTOMERS.name,
        timestamp_at().date(),
        2,
    )
    [pii_file] = find_files_with_erased_data(tmp_path)
    for _ in range(2):
        main(["erase", "--root", str(tmp_path), "--customers", str(LEAVER)])
        assert str(pii_file.parent) in capsys.readouterr().out and pii_file.exists()
        assert collect_sorted_rows(
            raw_zone.read_all(CUSTOMERS.name), "customer_id"
        ) == [(STAYER,), (6,)]
        assert len(raw_zone.unused_folders(CUSTOMERS.name)) == 1


def test_replaced_files_from_earlier_runs_are_retained_but_excluded_from_incremental_reads(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3))
    with WriteTracker(spark) as tracker:
        table.redact(Redaction("id").deleting(spark.range(1)))
        tracker.discard(table.unused_folders())
    assert len(table.unused_folders()) == 1
    assert collect_sorted_rows(table.added_since(0)) == [(1,), (2,)]
    assert collect_sorted_rows(table.added_since(1)) == []
