"""SCD Type 2 history for entity dimensions, and point-in-time attribute lookups for transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.merge import upsert_latest
from tallyhouse.sources.schemas import IP_ADDRESSES, TRANSACTIONS, OperationalTable
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.entities import (
    DEFAULT_EFFECTIVE_FROM,
    OPEN_END_DATE,
    EntityDimension,
)


def build_validity_periods(
    snapshots_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive daily snapshots with equal tracked values into validity periods.

    ``effective_to`` is exclusive and equals the next period's ``effective_from``. ``snapshots_df`` has
    one row per key and day, so window size is bounded by the number of days rather than versions.
    """
    window_spec = Window.partitionBy(key).orderBy("effective_from")
    tracked_values = F.struct(*tracked_columns)
    next_start = F.lead("effective_from").over(window_spec)
    return (
        snapshots_df.withColumn(
            "_is_change",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window_spec)),
        )
        .filter("_is_change")
        .select(
            key,
            *tracked_columns,
            "effective_from",
            F.coalesce(next_start, F.lit(OPEN_END_DATE)).alias("effective_to"),
            next_start.isNull().alias("current_flag"),
        )
    )


class DimensionHistory:
    """The stored validity periods of an entity dimension.

    End-of-day snapshots are stored alongside the periods, because an unchanged snapshot matters once a
    late-arriving version precedes it. This makes applying batches idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, dimension: EntityDimension):
        self._dimension = dimension
        self._days = Table(spark, f"{path}/days")
        self._periods = Table(spark, f"{path}/periods")

    def exists(self) -> bool:
        return self._periods.exists()

    def read(self) -> DataFrame:
        return self._periods.read()

    def tables(self) -> tuple[Table, Table]:
        return self._days, self._periods

    def apply(self, source_df: DataFrame) -> None:
        """Upsert source rows and recompute validity periods for the affected records only."""
        key, change_time = self._dimension.source.version
        effective_from = F.coalesce(
            utc_date(change_time), F.lit(DEFAULT_EFFECTIVE_FROM)
        )
        versions_df = self._dimension.versions(source_df).withColumn(
            "effective_from", effective_from
        )
        upsert_latest(self._days, versions_df, [key, "effective_from"], [change_time])

        if last_processed_version := self._periods.version().notes.get("days_version"):
            snapshots_df = self._days.read_matching(
                self._days.added_since(last_processed_version), [key]
            )
        else:
            snapshots_df = self._days.read()
        periods_df = build_validity_periods(
            snapshots_df, key, list(self._dimension.attributes)
        )
        self._periods.swap(periods_df, [key], days_version=self._days.version().number)


def join_point_in_time_attributes(
    tables: Mapping[str, DataFrame],
    attributes: Mapping[OperationalTable, Mapping[str, str]],
) -> DataFrame:
    """Enrich current transactions with master data attributes as of each transaction's timestamp.

    For each master table, ``attributes`` maps the source columns to their output names.
    """
    versions_df = tables[TRANSACTIONS.name]
    result_df = TRANSACTIONS.current(versions_df)
    for source, column_mapping in attributes.items():
        foreign_key = "customer_ip_address" if source is IP_ADDRESSES else source.key
        joined_df = as_of_join(
            result_df,
            tables[source.name],
            {foreign_key: source.key},
            row_time="transaction_timestamp",
            state_time=source.change_time,
            values=list(column_mapping),
            name="_in_force",
            distributed_like=versions_df,
        )
        attribute_columns = {
            name: F.col("_in_force")[column] for column, name in column_mapping.items()
        }
        result_df = joined_df.withColumns(attribute_columns).drop("_in_force")
    return result_df
