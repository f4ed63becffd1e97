"""Entity dimensions: the current state of each customer, account, merchant and IP address."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import upsert_latest
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    IP_ADDRESSES,
    MERCHANTS,
    OperationalTable,
)
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.cursors import filter_since_cursor

# Default validity period for a current row with no earlier history.
DEFAULT_EFFECTIVE_FROM = date(2024, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True, eq=False)
class EntityDimension:
    """A dimension keyed by its source's id. ``attributes`` are SQL expressions over the source."""

    name: str
    source: OperationalTable
    attributes: Mapping[str, str]

    @property
    def key(self) -> str:
        return self.source.key

    def versions(self, source_df: DataFrame) -> DataFrame:
        """Select the id, attributes and change time of every source row."""
        attribute_exprs = [f"{sql} AS {name}" for name, sql in self.attributes.items()]
        return source_df.selectExpr(self.key, *attribute_exprs, self.source.change_time)

    def current(self, source_df: DataFrame) -> DataFrame:
        """Return the id and attributes of each record's latest version."""
        return self.source.current(self.versions(source_df)).drop(
            self.source.change_time
        )

    def load(
        self, table: Table, source_df: DataFrame, from_cursor: bool = True
    ) -> None:
        """Upsert source rows by id, applying only versions newer than the stored ones."""
        batch_df = filter_since_cursor(table, self.source, source_df, from_cursor)
        validity_defaults = {
            "effective_from": DEFAULT_EFFECTIVE_FROM,
            "effective_to": OPEN_END_DATE,
            "current_flag": True,
        }
        updates_df = self.versions(batch_df).withColumns(
            {name: F.lit(value) for name, value in validity_defaults.items()}
        )
        change_time = self.source.change_time
        upsert_latest(
            table, updates_df, [self.key], [change_time], cursor_column=change_time
        )

    def read(self, table: Table) -> DataFrame:
        """Read the dimension, dropping the change time column used to order updates."""
        return table.read().drop(self.source.change_time)


CUSTOMER = EntityDimension(
    "dim_customer",
    CUSTOMERS,
    {
        "customer_since": "customer_since",
        "kyc_status": "kyc_status",
        "segment": "customer_segment",
        "income_bracket": "income_bracket",
        "employment_status": "employment_status",
        "gender": "gender",
        "birth_year": "CAST(year(date_of_birth) AS bigint)",
    },
)

ACCOUNT = EntityDimension(
    "dim_account",
    ACCOUNTS,
    {
        "customer_id": "customer_id",
        "account_status": "account_status",
        "credit_limit": "credit_limit",
        "opening_date": "opening_date",
    },
)

MERCHANT = EntityDimension(
    "dim_merchant",
    MERCHANTS,
    {
        "category_code": "merchant_category_code",
        "registration_country": "merchant_registration_country",
        "high_risk_flag": "is_high_risk_merchant",
        "reputation_score": "merchant_reputation_score",
    },
)

IP_ADDRESS = EntityDimension(
    "dim_ip",
    IP_ADDRESSES,
    {"is_proxy": "is_proxy", "is_tor": "is_tor", "risk_score": "ip_risk_score"},
)

ENTITY_DIMENSIONS = (CUSTOMER, ACCOUNT, MERCHANT, IP_ADDRESS)


def account_holders() -> Column:
    """Return the distinct, non-null ids of a source account's owner and joint holders."""
    joint_holder_ids = F.coalesce("joint_customer_ids", F.array())
    return F.array_distinct(
        F.array_compact(F.concat(F.array("customer_id"), joint_holder_ids))
    )
