"""Build and incrementally update the star schema."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import (
    broadcast_if_tiny,
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tallyhouse.operators.merge import get_newer_records
from tallyhouse.operators.stacking import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem, Journal
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table, TableVersion
from tallyhouse.warehouse.calendars import CALENDAR_DIMENSIONS
from tallyhouse.warehouse.conformed import (
    TRANSACTION_DIMENSIONS,
    ConformedDimension,
    extend_dimensions,
)
from tallyhouse.warehouse.cursors import filter_since_cursor
from tallyhouse.warehouse.entities import ENTITY_DIMENSIONS
from tallyhouse.warehouse.fact import (
    FACT,
    FACT_ENTITIES,
    FACT_INPUTS,
    REFERENCE_COLUMNS,
    to_reference_rows,
    fact_rows,
    extract_references,
    fill_resolved_references,
    nullify_unresolved_references,
)
from tallyhouse.warehouse.staging import STAGING_VIEWS, create_staging_views

# Change time column of each upserted model. Every row stores the change time of its source
# version, so an older or duplicate version can never overwrite a newer one.
_CHANGE_TIME_COLUMNS = {
    **{entity.name: entity.source.change_time for entity in ENTITY_DIMENSIONS},
    FACT: TRANSACTIONS.change_time,
}

LOADED_MODELS = (
    *(dimension.name for dimension in TRANSACTION_DIMENSIONS),
    *_CHANGE_TIME_COLUMNS,
)
STORED_MODELS = (*CALENDAR_DIMENSIONS, *LOADED_MODELS)

MODEL_KINDS = {
    **dict.fromkeys(STAGING_VIEWS, "view"),
    **dict.fromkeys(STORED_MODELS, "table"),
    **dict.fromkeys(_CHANGE_TIME_COLUMNS, "incremental"),
}

CHANGES_SCHEMA = "model string, rows_before bigint, rows_added bigint, rows_replaced bigint, rows_after bigint"


class Warehouse:
    """The ten dimensions and the fact table, stored in one folder. See ``open_warehouse``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.unresolved = Table(spark, f"{folder}/unresolved_references")

    def table(self, model: str) -> Table:
        return Table(
            self.spark, f"{self.folder}/{model}", "date_key" if model == FACT else None
        )

    def model(self, name: str) -> DataFrame:
        """Read a dimension or the fact table."""
        df = self.table(name).read()
        return (
            df.drop(_CHANGE_TIME_COLUMNS[name]) if name in _CHANGE_TIME_COLUMNS else df
        )

    def models(self) -> dict[str, DataFrame]:
        """Return all stored models, keyed by name."""
        return {
            name: self.model(name)
            for name in STORED_MODELS
            if self.table(name).exists()
        }

    def other_builds(self) -> list[str]:
        """List the folders of superseded and incomplete full refreshes, for retention cleanup."""
        root, _, current_build = self.folder.rpartition("/")
        build_folders = HadoopFileSystem(self.spark, root).matching(f"{root}/models*")
        return [
            folder
            for folder in build_folders
            if folder.rpartition("/")[2] != current_build
        ]

    def spelled_out(
        self, fact_df: DataFrame, dimensions: Iterable[ConformedDimension]
    ) -> DataFrame:
        """Enrich fact rows with the attributes of the given dimensions, joining on surrogate keys."""
        spread_by = TRANSACTIONS.key if TRANSACTIONS.key in fact_df.columns else None
        for dimension in dimensions:
            dimension_df = broadcast_if_tiny(self.model(dimension.name))
            fact_df = lookup_join(
                fact_df, dimension_df, [dimension.key], spread_by=spread_by
            )
        return fact_df

    @temporary_pins()
    def load(
        self,
        stage_tables: Mapping[str, DataFrame],
        loaded_at: datetime,
        from_cursor: bool = True,
    ) -> None:
        """Load staged rows into all models, starting at each cursor unless ``from_cursor`` is False.

        Dimensions are committed first, so the fact table never references a missing key.
        """
        transactions_df = stage_tables[TRANSACTIONS.name]
        batch_df = filter_since_cursor(
            self.table(FACT), TRANSACTIONS, transactions_df, from_cursor
        )
        updates_df, *_ = run_concurrently(
            self.spark,
            [
                partial(self._admit, batch_df),
                partial(self.load_entities, stage_tables, from_cursor),
                self._store_calendars,
            ],
        )
        self._store_fact(updates_df, loaded_at, cursor_column=TRANSACTIONS.change_time)

    def load_entities(
        self, stage_tables: Mapping[str, DataFrame], from_cursor: bool = True
    ) -> None:
        """Upsert the entity dimensions whose stage tables are given."""
        load_tasks = [
            partial(
                entity.load,
                self.table(entity.name),
                stage_tables[entity.source.name],
                from_cursor,
            )
            for entity in ENTITY_DIMENSIONS
            if entity.source.name in stage_tables
        ]
        run_concurrently(self.spark, load_tasks)

    @temporary_pins()
    def merge_transactions(
        self, transactions_df: DataFrame, loaded_at: datetime
    ) -> None:
        """Upsert transaction versions that may arrive out of order, without advancing the cursor."""
        self._store_fact(self._admit(transactions_df), loaded_at)

    def repair_late_keys(self) -> DataFrame:
        """Backfill foreign keys whose master record arrived after the transaction was loaded.

        Uses the unresolved references recorded by earlier loads and does not read any stage table.
        Returns one row per repaired key: ``transaction_id``, ``column_name`` and ``resolved_id``.
        """
        fact_table = self.table(FACT)
        key = TRANSACTIONS.key
        resolved_df = checkpoint_df(
            null_safe_semi_join(
                self.unresolved.read(), self._known_ids(), REFERENCE_COLUMNS
            ).distinct()
        )
        # Skip references whose version was superseded or that an interrupted repair already filled in.
        stored_df = checkpoint_df(
            null_safe_semi_join(
                fact_table.read_matching(resolved_df, [key]),
                resolved_df,
                TRANSACTIONS.version,
            )
        )
        current_df = null_safe_semi_join(resolved_df, stored_df, TRANSACTIONS.version)
        repairs_df = null_safe_anti_join(
            current_df, extract_references(stored_df), [key, "column_name"]
        )
        fact_table.swap(fill_resolved_references(stored_df, repairs_df), [key])
        self.unresolved.delete(resolved_df, resolved_df.columns)
        return repairs_df.select(key, "column_name", F.col("id").alias("resolved_id"))

    @temporary_pins()
    def clear_references(self, candidate_ids_df: DataFrame) -> None:
        """Null out the fact table's references to candidate ids that are no longer in their dimensions.

        The references are recorded as unresolved, so a repair restores them if a record is recreated.
        """
        fact_table = self.table(FACT)
        key = TRANSACTIONS.key
        deleted_ids_df = checkpoint_df(
            null_safe_anti_join(candidate_ids_df, self._known_ids(), REFERENCE_COLUMNS)
        )
        dangling_df = self.unresolved.append(
            null_safe_semi_join(
                extract_references(fact_table.read()), deleted_ids_df, REFERENCE_COLUMNS
            )
        )
        fact_table.swap(
            nullify_unresolved_references(
                null_safe_semi_join(fact_table.read(), dangling_df, [key]), dangling_df
            ),
            [key],
        )

    def versions(self) -> dict[str, TableVersion]:
        """Return the current table version of each loaded model, as a baseline for ``changes_since``."""
        return {name: self.table(name).version() for name in LOADED_MODELS}

    def changes_since(self, baseline_versions: Mapping[str, TableVersion]) -> DataFrame:
        """Return each model's baseline row count, rows added and replaced since, and current row count."""
        changes = []
        for name, baseline in baseline_versions.items():
            table = self.table(name)
            rows_before = table.count(baseline.number)
            rows_after = table.count()
            rows_written = table.version().rows_written - baseline.rows_written
            changes.append(
                (
                    name,
                    rows_before,
                    rows_after - rows_before,
                    rows_written - (rows_after - rows_before),
                    rows_after,
                )
            )
        return create_local_df(self.spark, changes, CHANGES_SCHEMA)

    def _store_calendars(self) -> None:
        for name, build_dimension in CALENDAR_DIMENSIONS.items():
            if not self.table(name).exists():
                self.table(name).replace(build_dimension(self.spark))

    def _admit(self, transactions_df: DataFrame) -> DataFrame:
        """Return transactions that are missing from the fact table or newer than the stored version."""
        versions_df = transactions_df.select(*FACT_INPUTS)
        key, change_time = TRANSACTIONS.version
        return checkpoint_df(
            get_newer_records(self.table(FACT), versions_df, [key], [change_time])
        )

    def _known_ids(self) -> DataFrame:
        return union_all(
            to_reference_rows(self.model(entity.name), entity.key)
            for entity in FACT_ENTITIES
        )

    def _note_unresolved(self, updates_df: DataFrame) -> DataFrame:
        """Record and return references to ids that are missing from the entity dimensions.

        Only distinct ids are joined to the dimensions, and only the few unknown ones are joined back.
        """
        references_df = extract_references(updates_df)
        ids_df = references_df.select(*REFERENCE_COLUMNS).distinct()
        # Joining on the id alone lets one broadcast of a small batch filter all three dimensions.
        unknown_ids_df = checkpoint_df(
            null_safe_anti_join(
                ids_df,
                null_safe_semi_join(self._known_ids(), ids_df, ["id"]),
                REFERENCE_COLUMNS,
            )
        )
        return self.unresolved.append(
            null_safe_semi_join(references_df, unknown_ids_df, REFERENCE_COLUMNS)
        )

    def _store_fact(
        self, updates_df: DataFrame, loaded_at: datetime, **commit_options
    ) -> None:
        tables = {
            dimension: self.table(dimension.name)
            for dimension in TRANSACTION_DIMENSIONS
        }
        lookup_tasks = [
            partial(extend_dimensions, tables, updates_df),
            partial(self._note_unresolved, updates_df),
        ]
        dimension_dfs, unresolved_df = run_concurrently(self.spark, lookup_tasks)
        fact_df = fact_rows(updates_df, dimension_dfs, unresolved_df, loaded_at)
        self.table(FACT).swap(fact_df, [TRANSACTIONS.key], **commit_options)


def _open_rebuild_journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, f"{root}/_rebuilds")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the active warehouse under ``root``, as published by the last completed full refresh."""
    journal = _open_rebuild_journal(spark, root)
    folder = journal.read(journal.last_number()).get("folder", "models")
    return Warehouse(spark, f"{root}/{folder}")


def build_warehouse(
    spark: SparkSession,
    stage_tables: Mapping[str, DataFrame],
    root: str,
    loaded_at: datetime | None = None,
    full_refresh: bool = False,
) -> Warehouse:
    """Register the staging views, then create or update the star schema under ``root``.

    A full refresh reassigns surrogate keys, so it builds all models in a new folder and publishes
    them atomically. Readers still see the previous warehouse while it runs or if it fails.
    """
    views = create_staging_views(stage_tables)
    staged_dfs = {STAGING_VIEWS[name].name: view for name, view in views.items()}
    loaded_at = loaded_at or datetime.now(UTC)
    if full_refresh:
        journal = _open_rebuild_journal(spark, root)
        folder = f"models-{uuid4().hex}"
        build_number = journal.last_number() + 1
        Warehouse(spark, f"{root}/{folder}").load(staged_dfs, loaded_at)
        journal.write(build_number, {"folder": folder})
    else:
        open_warehouse(spark, root).load(staged_dfs, loaded_at)
    return open_warehouse(spark, root)
