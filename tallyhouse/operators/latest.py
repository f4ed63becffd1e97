"""Deduplicate DataFrames to one row per key.

Spark plans ``row_number() = 1`` as a window group limit that also runs before the shuffle, so each
key shuffles at most one row per input partition and a hot key never overloads a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the duplicate-key bitmap, which bounds its broadcast size.
BITMAP_WORDS = 1 << 19


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given sort order. Null keys are grouped like any other value."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order`` columns descending with nulls last."""
    return first_per_key(rows, keys, [F.desc_nulls_last(column) for column in order])


def latest_of_mostly_unique(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, optimized for wide, re-readable input with few duplicate keys.

    Only the key hashes are counted, and duplicate hashes set a bit in a bitmap. A row whose bit is
    unset has a unique key and skips the shuffle. The remaining rows are deduplicated by their actual
    keys, so the result is exact even if the bitmap saturates.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.pmod(F.shiftright("_hash", 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = hashed.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_unique = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    unique_rows, candidates = (
        joined.filter(cond).drop("_hash", "_word", "_bits")
        for cond in (is_unique, ~is_unique)
    )
    return unique_rows.union(latest_per_key(candidates, keys, order))


def get_rows_to_upsert(
    rows: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key, unless ``target`` has an equally recent or newer row for that key.

    Without ``order``, returns one row for each key missing from ``target``. A single shuffle handles both
    deduplication and comparison, and only the key and ``order`` columns of ``target`` are read.
    """
    existing = target.select(*keys, *order, F.lit(True).alias("_stored"))
    combined = rows.unionByName(existing, allowMissingColumns=True)
    latest = latest_per_key(combined, keys, [*order, "_stored"])
    return latest.filter(F.col("_stored").isNull()).drop("_stored")
