"""Propagate deletions from the operational database to the stage tables and the warehouse.

A change time cursor cannot detect hard deletes, so they arrive as deletion markers (tombstones). The
lake stores the latest marker for each record, and all downstream steps use it. The job is therefore
safe to interrupt or rerun, and reloading old raw files does not restore deleted records.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.lake import DataLake
from tallyhouse.operators.stacking import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import TRANSACTIONS, OperationalTable
from tallyhouse.sources.scratch import temporary_pins
from tallyhouse.warehouse.build import Warehouse
from tallyhouse.warehouse.entities import ENTITY_DIMENSIONS
from tallyhouse.warehouse.fact import (
    ENTITY_KEYS,
    FACT,
    FACT_ENTITIES,
    to_reference_rows,
)

# Target model for each operational table.
MODELS_BY_SOURCE = {
    TRANSACTIONS: FACT,
    **{entity.source: entity.name for entity in ENTITY_DIMENSIONS},
}


@temporary_pins()
def apply_deletions(lake: DataLake, warehouse: Warehouse, markers: DataFrame) -> None:
    """Delete each marked record's versions up to its ``deleted_at``.

    Later versions recreate the record and are kept. A record with no remaining versions is removed from
    its dimension or the fact table. Deletes do not cascade, but fact references to the record are set
    to null. Markers with an unknown table, a missing id or a missing timestamp are ignored.
    """

    def propagate_deletions(source: OperationalTable) -> None:
        lake.delete(source.name, markers)
        # A model stores only the latest version. If that one is deleted, all earlier ones are too.
        model_table = warehouse.table(MODELS_BY_SOURCE[source])
        model_table.delete(
            lake.deleted_among(source.name, model_table.read()), [source.key]
        )

    run_concurrently(
        lake.spark,
        [partial(propagate_deletions, source) for source in MODELS_BY_SOURCE],
    )
    candidate_id_dfs = (
        to_reference_rows(lake.deletions(entity.source.name).read(), entity.key)
        for entity in FACT_ENTITIES
    )
    warehouse.clear_references(union_all(candidate_id_dfs))


def build_deletion_report(
    source: OperationalTable,
    staged_before_df: DataFrame,
    lake: DataLake,
    warehouse: Warehouse,
) -> DataFrame:
    """Report each staged record's removed and remaining version counts and its state in the warehouse."""
    key = source.key
    before_df = staged_before_df.select(
        key, F.lit(1).alias("removed"), F.lit(0).alias("left")
    )
    versions_df = before_df.union(
        lake.stage(source.name).read().select(key, F.lit(-1), F.lit(1))
    )
    counts_df = (
        versions_df.groupBy(key)
        .sum("removed", "left")
        .toDF(key, "versions_removed", "versions_left")
    )
    references = [
        F.col(name) if source is TRANSACTIONS else F.lit(None) for name in ENTITY_KEYS
    ]
    references_struct = F.struct(
        *(
            value.cast("bigint").alias(name)
            for name, value in zip(ENTITY_KEYS, references)
        )
    )
    return counts_df.join(
        warehouse.model(MODELS_BY_SOURCE[source]).select(
            key, references_struct.alias("held")
        ),
        key,
        "left",
    ).select(
        F.lit(source.name).alias("table_name"),
        F.col(key).cast("string").alias("id_value"),
        "versions_removed",
        "versions_left",
        F.isnotnull("held").alias("in_warehouse"),
        "held.*",
    )
