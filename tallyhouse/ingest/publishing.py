"""Publishing of stage tables to a catalog, such as an external warehouse's."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.lake import DataLake
from tallyhouse.operators.latest import get_rows_to_upsert
from tallyhouse.operators.pruning import Footprint
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import get_operational_table


@dataclass(frozen=True)
class StagingCatalog:
    """Catalog tables loaded from ``lake`` and queryable in SQL as ``<namespace>.<table>``.

    Each table is created on its first load, under ``location`` if set or else in the catalog's default
    location. Loads are idempotent because they append only the versions missing from the table.
    """

    lake: DataLake
    namespace: str
    data_format: str = "parquet"
    location: str | None = None

    def load_day(self, table: str, run_date: date) -> None:
        """Append the rows landed in the raw zone on ``run_date``."""
        self._append(
            table,
            self.lake.without_deleted(table, self.lake.landed_on(table, run_date)),
        )

    def load_staged(self) -> None:
        """Append the rows staged since the last incremental load to all five tables."""
        with self.lake.newly_staged(f"published-{self.namespace}") as staged:
            run_concurrently(
                self.lake.spark,
                [partial(self._append, *item) for item in staged.items()],
            )

    def describe(self, table: str) -> DataFrame:
        """Return one row per catalog column, with its type, null count and the table's row count."""
        df = self.lake.spark.table(f"{self.namespace}.{table}")
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(position).cast("bigint").alias("column_no"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(f"`{name}`")).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    def _append(self, table: str, df: DataFrame) -> None:
        spark = self.lake.spark
        source = get_operational_table(table)
        target = f"{self.namespace}.{table}"
        if spark.catalog.tableExists(target):
            pruning_filter = Footprint.of(df, source.change_time).holds(
                source.change_time
            )
            existing_df = spark.table(target).filter(pruning_filter)
            options = {}
        else:
            existing_df = df.limit(0)
            options = {"path": f"{self.location}/{table}"} if self.location else {}
        missing_df = get_rows_to_upsert(df, existing_df, source.version)
        missing_df.write.saveAsTable(target, self.data_format, mode="append", **options)
