"""A warehouse deployment: its storage layout under a root path and its scheduled jobs."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.features.store import FeatureStore
from tallyhouse.fraud.scoring import ScoringPipeline
from tallyhouse.ingest.labels import ingest_labels
from tallyhouse.ingest.lake import DataLake, SourceReader
from tallyhouse.quality.column_tests import quality_report
from tallyhouse.quality.warehouse_rules import WAREHOUSE_RULES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import FRAUD_LABELS, OPERATIONAL_TABLES, TRANSACTIONS
from tallyhouse.sources.table import Table
from tallyhouse.warehouse.build import Warehouse, build_warehouse, open_warehouse
from tallyhouse.warehouse.entities import ENTITY_DIMENSIONS
from tallyhouse.warehouse.fact import FACT, fill_measures
from tallyhouse.warehouse.history import DimensionHistory
from tallyhouse.warehouse.measure_store import MeasureStore
from tallyhouse.warehouse.staging import create_staging_views


class Deployment:
    """The data stored under ``root`` and the jobs that maintain it. Interrupted jobs are safe to rerun."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lake = DataLake(spark, root)
        self.labels = Table(spark, f"{root}/labels")
        self.rejected_labels = Table(spark, f"{root}/rejected_labels")
        self.quality_report = Table(spark, f"{root}/quality_report")
        self.measures = MeasureStore(spark, f"{root}/measures")
        self.histories = {
            entity: DimensionHistory(spark, f"{root}/history/{entity.name}", entity)
            for entity in ENTITY_DIMENSIONS
        }
        self.scoring = ScoringPipeline(spark, f"{root}/scoring")
        self._warehouse_root = f"{root}/warehouse"

    def transactions(self) -> DataFrame:
        """Return all staged versions of every transaction."""
        return self.lake.stage(TRANSACTIONS.name).read()

    def warehouse(self) -> Warehouse:
        return open_warehouse(self.spark, self._warehouse_root)

    def create_views(self) -> None:
        """Register the staging tables, dimensions, histories and fact table as temp views for ``spark.sql``.

        ``fact_transactions_measured`` is the fact table enriched with any stored measures and scores.
        """
        create_staging_views(self.lake.stage_tables())
        views = self.warehouse().models()
        measures = (
            self.measures,
            self.scoring.fraud_scores,
            self.scoring.anomaly_scores,
        )
        views[f"{FACT}_measured"] = fill_measures(
            views[FACT], *(m.read() for m in measures if m.exists())
        )
        for entity, history in self.histories.items():
            if history.exists():
                views[f"{entity.name}_history"] = history.read()
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def feature_store(self, **extra_sources: DataFrame) -> FeatureStore:
        """Return a feature store backed by the staged transactions, the labels and ``extra_sources``."""
        tables = {
            TRANSACTIONS.name: self.lake.stage(TRANSACTIONS.name),
            FRAUD_LABELS.name: self.labels,
        }
        sources = {
            name: table.read() for name, table in tables.items() if table.exists()
        }
        return FeatureStore(
            self.spark, f"{self.root}/features", sources | extra_sources
        )

    def ingest_labels(self, path: str) -> DataFrame:
        """Load the label files at ``path`` and return the newly appended records."""
        return ingest_labels(self.spark, path, self.labels, self.rejected_labels)

    def build(
        self, loaded_at: datetime | None = None, full_refresh: bool = False
    ) -> Warehouse:
        """Load the rows staged since the last build into the warehouse, or run a full refresh."""
        loaded_at = loaded_at or datetime.now(UTC)
        with self.lake.newly_staged("warehouse") as incremental_dfs:
            if full_refresh:
                staged_dfs = self.lake.stage_tables()
                build_warehouse(
                    self.spark,
                    staged_dfs,
                    self._warehouse_root,
                    loaded_at,
                    full_refresh=True,
                )
            else:
                self.warehouse().load(incremental_dfs, loaded_at, from_cursor=False)
        return self.warehouse()

    def update_histories(self) -> None:
        """Update each entity dimension's SCD Type 2 history from its staging table."""
        with self.lake.newly_staged("histories") as incremental_dfs:
            jobs = [
                partial(history.apply, incremental_dfs[entity.source.name])
                for entity, history in self.histories.items()
            ]
            run_concurrently(self.spark, jobs)

    def update_measures(self) -> DataFrame:
        """Incrementally update the behavioural measures and return the changed rows."""
        with self.lake.newly_staged("measures") as incremental_dfs:
            return self.measures.refresh(
                incremental_dfs[TRANSACTIONS.name], from_cursor=False
            )

    def score(self, cutoff: datetime) -> None:
        """Retrain the models and rescore. Fraud models train only on data known before ``cutoff``."""
        current_df = TRANSACTIONS.current(self.transactions())
        self.scoring.train_for_streams(current_df, self.labels.read(), cutoff)
        self.scoring.score_fraud(self.lake.stage_tables(), self.labels.read(), cutoff)
        self.scoring.score_anomalies(current_df)

    def test(self) -> DataFrame:
        """Run the declared column tests, then save and return the quality report."""
        models = (
            create_staging_views(self.lake.stage_tables()) | self.warehouse().models()
        )
        return self.quality_report.replace(
            quality_report(self.spark, models, WAREHOUSE_RULES)
        )

    def compact(self) -> list[str]:
        """Compact the staging and warehouse tables, and return the folders no longer in use."""
        warehouse = self.warehouse()
        tables = [self.lake.stage(source.name) for source in OPERATIONAL_TABLES]
        tables += map(warehouse.table, warehouse.models())
        run_concurrently(self.spark, [table.compact for table in tables])
        return [folder for table in tables for folder in table.unused_folders()]

    def refresh(
        self, reader: SourceReader, run_date: date, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Ingest, build and test, then return the quality report."""
        self.lake.ingest(reader, run_date)
        self.build(loaded_at)
        return self.test()
