"""Conformed dimensions: distinct source column values with sequential surrogate keys."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import (
    broadcast_if_tiny,
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.stacking import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table

# Common schema for members of any dimension: the dimension name and an array of string attributes.
_MEMBER_COLUMNS = ["dimension", "values"]


@dataclass(frozen=True, eq=False)
class ConformedDimension:
    """A dimension built from the distinct values of source columns.

    ``columns`` maps source columns to dimension columns, in the sort order used to assign keys.
    Rows with a null in the ``required`` column are excluded. Other columns may be null, but lookups
    are null-safe only on the ``null_matches`` columns.
    """

    name: str
    key: str
    columns: Mapping[str, str]
    required: str | None = None
    null_matches: tuple[str, ...] = ()

    def member(self, column_names: Iterable[str]) -> Column:
        """Return a ``_MEMBER_COLUMNS`` struct of the given columns, or null if the required one is null."""
        attributes = dict(
            zip(self.columns.values(), map(F.col, column_names), strict=True)
        )
        member = F.struct(
            F.lit(self.name).alias("dimension"),
            F.array(*attributes.values()).alias("values"),
        )
        return (
            F.when(attributes[self.required].isNotNull(), member)
            if self.required
            else member
        )

    def keyed(self, numbered_df: DataFrame, key_offset: int = 0) -> DataFrame:
        """Select this dimension's members, using ``number`` plus ``key_offset`` as the surrogate key."""
        attributes = (
            F.col("values")[index].alias(name)
            for index, name in enumerate(self.columns.values())
        )
        members_df = numbered_df.filter(F.col("dimension") == self.name)
        return members_df.select(
            (F.col("number") + key_offset).alias(self.key), *attributes
        )

    @temporary_pins()
    def rebuild(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the dimension with the distinct members of ``rows``, assigning keys from 1."""
        members_df = _explode_members(rows, [self.member(self.columns)]).distinct()
        return table.replace(
            self.keyed(add_row_numbers(members_df, _MEMBER_COLUMNS, "number"))
        )

    def add_key(self, rows: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Add each transaction's surrogate key, or null if no member matches."""
        lookup_df = broadcast_if_tiny(dimension_df)
        return lookup_join(
            rows, lookup_df, self.columns, self.null_matches, spread_by="transaction_id"
        )


def extend_dimensions(
    tables: Mapping[ConformedDimension, Table], rows: DataFrame
) -> dict[str, DataFrame]:
    """Append new members from ``rows`` to each dimension table, continuing from its maximum key.

    Existing members are never renumbered or removed, so fact foreign keys stay valid. A single sort
    covers all dimensions. Returns the members referenced by ``rows``, keyed by dimension name.

    Each result is read from its own files. Spark would estimate a filter on shared files at the size of
    all dimensions combined, and shuffle the whole batch into a few tasks to join a handful of channels.
    """
    new_df = _explode_members(
        rows, [dimension.member(dimension.columns) for dimension in tables]
    ).distinct()
    matched_dfs = []
    stored_dfs = {
        dimension: table.read() for dimension, table in tables.items() if table.exists()
    }
    if stored_dfs:
        existing_df = union_all(
            _explode_members(
                dimension_df,
                [dimension.member(dimension.columns.values())],
                F.col(dimension.key).alias("number"),
            )
            for dimension, dimension_df in stored_dfs.items()
        )
        matched_dfs.append(
            checkpoint_df(null_safe_semi_join(existing_df, new_df, _MEMBER_COLUMNS))
        )
        new_df = null_safe_anti_join(new_df, matched_dfs[0], _MEMBER_COLUMNS)
    numbered_df = add_row_numbers(new_df, _MEMBER_COLUMNS, "number")
    min_row_numbers = dict(numbered_df.groupBy("dimension").min("number").collect())
    insert_dfs = {
        dimension: dimension.keyed(
            numbered_df,
            table.version().rows_written + 1 - min_row_numbers.get(dimension.name, 1),
        )
        for dimension, table in tables.items()
    }

    def append_new_members(dimension: ConformedDimension) -> DataFrame:
        if dimension not in stored_dfs:
            return tables[dimension].append(insert_dfs[dimension])
        appended_dfs = (
            [tables[dimension].append(insert_dfs[dimension])]
            if dimension.name in min_row_numbers
            else []
        )
        return union_all(
            [*appended_dfs, checkpoint_df(dimension.keyed(matched_dfs[0]))]
        )

    referenced_dfs = run_concurrently(
        rows.sparkSession,
        [partial(append_new_members, dimension) for dimension in tables],
    )
    return {
        dimension.name: members_df
        for dimension, members_df in zip(tables, referenced_dfs)
    }


def _explode_members(
    rows: DataFrame, member_structs: Iterable[Column], *extra_columns: Column
) -> DataFrame:
    return rows.select(F.inline(F.array(*member_structs)), *extra_columns).filter(
        F.isnotnull("dimension")
    )


CHANNEL = ConformedDimension("dim_channel", "channel_key", {"channel": "channel_name"})

PAYMENT_METHOD = ConformedDimension(
    "dim_payment_method", "payment_method_key", {"payment_method": "payment_method"}
)

LOCATION = ConformedDimension(
    "dim_location",
    "location_key",
    {
        "customer_location_country": "country_code",
        "customer_location_state": "state",
        "customer_location_city": "city",
    },
    required="country_code",
)

# A device has one row per user agent, so joining on its id alone would duplicate transactions.
DEVICE = ConformedDimension(
    "dim_device",
    "device_key",
    {"device_id": "device_id", "user_agent": "user_agent"},
    required="device_id",
    null_matches=("user_agent",),
)

FRAUD_TYPE = ConformedDimension(
    "dim_fraud_type", "fraud_type_key", {"fraud_type": "fraud_type"}
)

# Smallest first, so their string columns are replaced by keys before a large dimension forces a shuffle.
TRANSACTION_DIMENSIONS = (CHANNEL, PAYMENT_METHOD, LOCATION, DEVICE)
