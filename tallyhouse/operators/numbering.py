"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint_df

# monotonically_increasing_id() is the partition index followed by this many bits of row index.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers from ``start``. ``order`` must have no ties.

    Rows are range-sorted and checkpointed with their index within the partition. Only the
    per-partition counts are collected to the driver, to compute each partition's offset.
    """
    indexed_df = checkpoint_df(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    partition_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [start]
    for index in range(max(partition_counts, default=0)):
        offsets.append(offsets[-1] + partition_counts.get(index, 0))
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    row_number = offset + F.col("_place") % (1 << _ROW_BITS)
    return indexed_df.select(row_number.alias(output_col), *df.columns)
