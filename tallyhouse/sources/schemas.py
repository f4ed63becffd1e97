"""Source table schemas and helpers for reading tables with them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.functions.times import parse_iso_timestamp, ntz_to_utc
from tallyhouse.operators.latest import latest_per_key

# The processor_response_code of an approved transaction.
APPROVED = "00"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns."""
    present = set(df.columns)
    if missing := [name for name in names if name not in present]:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def conform(df: DataFrame, columns: Mapping[str, str], dataset_name: str) -> DataFrame:
    """Select and cast the declared columns in order, followed by any extra columns unchanged."""
    require_columns(df, columns, dataset_name)
    if df.dtypes[: len(columns)] == list(columns.items()):
        return df
    actual_types = dict(df.dtypes)

    def cast_column(name: str) -> Column | str:
        if actual_types[name] == columns[name]:
            return name
        if (actual_types[name], columns[name]) == ("string", "timestamp"):
            return parse_iso_timestamp(F.col(name)).alias(name)
        if (actual_types[name], columns[name]) == ("timestamp_ntz", "timestamp"):
            return ntz_to_utc(F.col(name)).alias(name)
        return F.col(name).cast(columns[name]).alias(name)

    return df.select(
        *map(cast_column, columns),
        *(f"`{c}`" for c in actual_types if c not in columns),
    )


@dataclass(frozen=True, eq=False)
class Source:
    """A source table definition: its name, columns and column types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate and cast the declared columns; extra columns pass through."""
        return conform(df, self.columns, self.name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns of ``<data_dir>/<name>.parquet`` without schema inference."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all columns of ``<data_dir>/<name>.parquet`` and conform them to the declared schema."""
        return self.conform(spark.read.parquet(f"{data_dir}/{self.name}.parquet"))


@dataclass(frozen=True, eq=False)
class OperationalTable(Source):
    """A source that emits a full new version of a record whenever the record changes."""

    key: str
    change_time: str

    @property
    def version(self) -> list[str]:
        """The columns that uniquely identify a record version."""
        return [self.key, self.change_time]

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version per key. A null change time sorts as the oldest."""
        return latest_per_key(df, [self.key], [self.change_time])

    def read_current(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the latest version of each record from ``<data_dir>/<name>.parquet``."""
        return self.current(self.read(spark, data_dir))

    def changed_since(self, df: DataFrame, cursor: datetime | None) -> DataFrame:
        """Return the rows changed at or after ``cursor``, or all rows if it is None.

        The bound is inclusive because more rows with that timestamp may have been committed since the last read.
        """
        return df if cursor is None else df.filter(F.col(self.change_time) >= cursor)


TRANSACTIONS = OperationalTable(
    "payment_transactions",
    {
        "transaction_id": "bigint",
        "account_id": "bigint",
        "customer_id": "bigint",
        "merchant_id": "bigint",
        "transaction_timestamp": "timestamp",
        "transaction_date": "date",
        "transaction_type": "string",
        "channel": "string",
        "amount": AMOUNT_TYPE,
        "currency": "string",
        "merchant_category_code": "string",
        "merchant_name": "string",
        "merchant_city": "string",
        "merchant_state": "string",
        "merchant_country": "string",
        "payment_method": "string",
        "card_number_masked": "string",
        "authorization_code": "string",
        "processor_response_code": "string",
        "is_recurring": "boolean",
        "reference_transaction_id": "bigint",
        "customer_ip_address": "string",
        "customer_location_city": "string",
        "customer_location_state": "string",
        "customer_location_country": "string",
        "transaction_location_lat": "double",
        "transaction_location_lon": "double",
        "device_id": "string",
        "user_agent": "string",
        "session_id": "string",
        "ingestion_timestamp": "timestamp",
    },
    key="transaction_id",
    change_time="ingestion_timestamp",
)

CUSTOMERS = OperationalTable(
    "customer_profiles",
    {
        "customer_id": "bigint",
        "customer_since": "date",
        "date_of_birth": "date",
        "gender": "string",
        "income_bracket": "string",
        "employment_status": "string",
        "customer_segment": "string",
        "kyc_status": "string",
        "last_profile_update": "timestamp",
    },
    key="customer_id",
    change_time="last_profile_update",
)

ACCOUNTS = OperationalTable(
    "customer_accounts",
    {
        "account_id": "bigint",
        "customer_id": "bigint",
        "joint_customer_ids": "array<bigint>",
        "account_status": "string",
        "credit_limit": AMOUNT_TYPE,
        "account_balance": AMOUNT_TYPE,
        "opening_date": "date",
        "last_account_update": "timestamp",
    },
    key="account_id",
    change_time="last_account_update",
)

MERCHANTS = OperationalTable(
    "merchant_profiles",
    {
        "merchant_id": "bigint",
        "merchant_name": "string",
        "merchant_category_code": "string",
        "merchant_registration_country": "string",
        "merchant_city": "string",
        "merchant_state": "string",
        "merchant_reputation_score": "double",
        "is_high_risk_merchant": "boolean",
        "last_merchant_update": "timestamp",
    },
    key="merchant_id",
    change_time="last_merchant_update",
)

IP_ADDRESSES = OperationalTable(
    "ip_intelligence",
    {
        "ip_address": "string",
        "is_proxy": "boolean",
        "is_tor": "boolean",
        "country_code": "string",
        "region": "string",
        "city": "string",
        "ip_risk_score": "double",
        "last_updated": "timestamp",
    },
    key="ip_address",
    change_time="last_updated",
)

OPERATIONAL_TABLES = (TRANSACTIONS, CUSTOMERS, ACCOUNTS, MERCHANTS, IP_ADDRESSES)

DELETION_MARKERS = Source(
    "deletion_markers",
    {
        "marker_id": "bigint",
        "table_name": "string",
        **{table.key: table.columns[table.key] for table in OPERATIONAL_TABLES},
        "deleted_at": "timestamp",
    },
)

ERASURE_REQUESTS = Source(
    "erasure_requests",
    {"erasure_id": "bigint", "customer_id": "bigint", "requested_at": "timestamp"},
)

FRAUD_LABELS = Source(
    "fraud_labels",
    {
        "transaction_id": "bigint",
        "is_fraud": "bigint",
        "fraud_type": "string",
        "investigation_status": "string",
        "flagged_timestamp": "timestamp",
        "resolved_timestamp": "timestamp",
        "investigated_by": "string",
        "fraud_amount": AMOUNT_TYPE,
        "recovery_amount": AMOUNT_TYPE,
        "notes": "string",
    },
)

LABEL_LINES = Source(
    "label_lines", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)

FRAUD_OBSERVATIONS = Source(
    "fraud_observations",
    {
        "observation_id": "bigint",
        "transaction_id": "bigint",
        "event_timestamp": "timestamp",
    },
)

DRIVER_STATS = Source(
    "driver_stats",
    {
        "driver_id": "bigint",
        "event_timestamp": "timestamp",
        "created": "timestamp",
        "conv_rate": "float",
        "acc_rate": "float",
        "avg_daily_trips": "bigint",
    },
)

DRIVER_PUSHES = Source(
    "driver_pushes",
    {"push_id": "bigint", **DRIVER_STATS.columns, "push_mode": "string"},
)

DRIVER_REQUESTS = Source(
    "driver_requests",
    {
        "request_id": "bigint",
        "driver_id": "bigint",
        "event_timestamp": "timestamp",
        "label_driver_reported_satisfaction": "bigint",
        "val_to_add": "bigint",
        "val_to_add_2": "bigint",
    },
)


def get_operational_table(name: str) -> OperationalTable:
    """Look up an operational table by name, raising ``ValueError`` if it is unknown."""
    tables = {table.name: table for table in OPERATIONAL_TABLES}
    if name not in tables:
        raise ValueError(
            f"unknown operational table {name!r}; expected one of {', '.join(tables)}"
        )
    return tables[name]


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Source] = OPERATIONAL_TABLES
) -> dict[str, DataFrame]:
    """Read ``tables`` from ``data_dir`` into a dict keyed by table name."""
    return {table.name: table.read(spark, data_dir) for table in tables}
