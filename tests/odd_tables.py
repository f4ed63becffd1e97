"""Small synthetic source tables covering the edge cases that their data contracts allow.

Keys are skewed, with a third of the rows sharing one value. Timestamps cluster at window frame, TTL
and load boundaries, nullable columns are often null, and strings differ only in case, whitespace or
Unicode normalization form.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import OPERATIONAL_TABLES, Source

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<bigint>": pa.list_(pa.int64()),
}

BASE_TIMESTAMPS = [datetime(2025, month, 1, tzinfo=UTC) for month in (6, 6, 7)]
TIME_OFFSETS = [
    timedelta(**{unit: amount})
    for unit, amounts in (("minutes", (0, 0, 1, 30, 60, -60)), ("days", (1, 3, 30, 90)))
    for amount in amounts
]
TEXTS = ["web", "Web", "web ", "", "caf\u00e9", "cafe\u0301", "\uffee", "\U0001f642"]
ADDRESSES = [f"192.0.2.{host}" for host in range(12)] + ["", "unknown"]

VALUES_BY_TYPE = {
    "bigint": [0, 1, 5, -3, 2**40],
    "string": TEXTS,
    "boolean": [True, False],
    "float": [0.0, 0.25, 0.7, float("nan")],
    "double": [0.0, 12.5, 55.0, 99.9],
    "date": [date(2025, 6, day) for day in (1, 2, 30)]
    + [
        date(2025, 7, 1),
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2030, 12, 31),
        date(2031, 1, 1),
    ],
    "decimal(18,2)": [
        Decimal(text)
        for text in ("10", "10", "10", "0", "-10", "0.01", "-7.5", "4321.99")
    ],
    "array<bigint>": [[], [], [None], [21], [22, 22, None], [21, None], [3, 40]],
}

VALUES_BY_COLUMN = {
    "customer_id": [1] * 8 + list(range(2, 18)),
    "account_id": [1] * 8 + list(range(2, 18)),
    "merchant_id": [1] * 8 + list(range(2, 18)),
    "driver_id": [1] * 12 + list(range(2, 26)),
    "transaction_id": [1] * 20 + list(range(2, 400)),
    "reference_transaction_id": [None] * 200 + list(range(1, 440)),
    "ip_address": ADDRESSES[:1] * 6 + ADDRESSES,
    "customer_ip_address": ADDRESSES[:1] * 6 + ADDRESSES,
    "device_id": ["kiosk"] * 20
    + ["Kiosk", ""]
    + [f"device-{index}" for index in range(38)],
    "transaction_type": ["purchase"] * 6 + ["Purchase", "refund", "chargeback"],
    "processor_response_code": ["00"] * 6 + ["00 ", "05"],
    "currency": ["QMD", "QMD", "qmd"],
    "transaction_location_lat": [0.0, 0.5, 48.0, -90.0, 90.5, float("nan")],
    "transaction_location_lon": [0.0, 0.5, 180.0, -180.0, 181.0],
    "is_fraud": [0, 0, 0, 1, 1, 2],
    "table_name": [table.name for table in OPERATIONAL_TABLES]
    + ["Customer_profiles", "fraud_labels"],
    "push_mode": ["online", "offline", "online_and_offline", "Online"],
}


def _random_value(rng: Random, column: str, data_type: str):
    if data_type != "timestamp":
        return rng.choice(VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[data_type])
    if rng.random() < 0.02:
        return datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    jitter = timedelta(microseconds=rng.choice((-1, 0, 0, 1)))
    return rng.choice(BASE_TIMESTAMPS) - rng.choice(TIME_OFFSETS) + jitter


def _random_rows(
    rng: Random, source: Source, row_count: int, non_null_columns: tuple[str, ...] = ()
) -> list[dict]:
    return [
        {
            name: (
                _random_value(rng, name, data_type)
                if name in non_null_columns or rng.random() > 0.08
                else None
            )
            for name, data_type in source.columns.items()
        }
        for _ in range(row_count)
    ]


def _make_duplicate_charges(rng: Random, transactions: list[dict]) -> list[dict]:
    delays = [timedelta(seconds=seconds) for seconds in (0, 30, 60, 60.000001)]
    return [
        {
            **row,
            "transaction_id": 1000 + index,
            "transaction_timestamp": timestamp + rng.choice(delays),
        }
        for index, row in enumerate(transactions)
        if (timestamp := row["transaction_timestamp"])
    ]


def _assign_sequential_ids(rows: list[dict], column: str) -> list[dict]:
    return [{**row, column: index} for index, row in enumerate(rows)]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)


def write_table(
    data_dir: Path, source: Source, rows: list[dict], part_index: int = 0
) -> None:
    """Write ``rows`` as one Parquet file of the source table in ``data_dir``. Omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in source.columns.items()}
    )
    table_dir = data_dir / f"{source.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_index}.parquet"
    )


def write_edge_case_tables(data_dir: Path, seed: int = 0, part_count: int = 3) -> None:
    """Generate each table and distribute its rows randomly across ``part_count`` Parquet files."""
    rng, tables = Random(seed), {}
    for source in OPERATIONAL_TABLES:
        rows = _random_rows(
            rng, source, 700 if source is schemas.TRANSACTIONS else 45, (source.key,)
        )
        if source is schemas.TRANSACTIONS:
            rows += _make_duplicate_charges(rng, rows[:150])
        versions = {(row[source.key], row[source.change_time]): row for row in rows}
        tables[source] = _add_duplicates(rng, list(versions.values()))
    non_null_columns = ("driver_id", "event_timestamp", "push_mode")
    pushes = _assign_sequential_ids(
        _random_rows(rng, schemas.DRIVER_PUSHES, 60, non_null_columns), "push_id"
    )
    observations = _random_rows(rng, schemas.FRAUD_OBSERVATIONS, 400)
    tables |= {
        schemas.FRAUD_LABELS: _add_duplicates(
            rng, _random_rows(rng, schemas.FRAUD_LABELS, 400)
        ),
        schemas.FRAUD_OBSERVATIONS: _assign_sequential_ids(
            observations, "observation_id"
        ),
        schemas.DRIVER_STATS: _add_duplicates(
            rng, _random_rows(rng, schemas.DRIVER_STATS, 150, non_null_columns)
        ),
        schemas.DRIVER_PUSHES: _add_duplicates(rng, pushes),
        schemas.DRIVER_REQUESTS: _assign_sequential_ids(
            _random_rows(rng, schemas.DRIVER_REQUESTS, 300), "request_id"
        ),
    }
    markers = _random_rows(Random(seed), schemas.DELETION_MARKERS, 90, ("table_name",))
    tables[schemas.DELETION_MARKERS] = _add_duplicates(
        Random(seed), _assign_sequential_ids(markers, "marker_id")
    )
    requests = _random_rows(Random(seed), schemas.ERASURE_REQUESTS, 8, ())
    tables[schemas.ERASURE_REQUESTS] = _assign_sequential_ids(requests, "erasure_id")
    for source, rows in tables.items():
        rng.shuffle(rows)
        for part_index in range(part_count):
            write_table(data_dir, source, rows[part_index::part_count], part_index)
