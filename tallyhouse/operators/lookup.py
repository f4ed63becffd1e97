"""Many-to-one joins that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from
a shuffle. A side that was just grouped by the join key needs no new shuffle, which silently disables
the optimization. Null-safe equality gives the join its own hash partitioning keys, so both sides are
always shuffled for it. These joins never force a broadcast: Spark decides based on runtime size,
unless the dimension has a hint from ``broadcast_if_tiny``.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinColumns = Sequence[str] | Mapping[str, str]

# Maximum size of a dimension's values, measured as text, for ``broadcast_if_tiny`` to broadcast it.
TINY_DIMENSION_BYTES = 1 << 18


def normalize_join_keys(on: JoinColumns) -> dict[str, str]:
    """Map left join keys to right join keys. A sequence means both sides use the same names."""
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def broadcast_if_tiny(dimension: DataFrame) -> DataFrame:
    """Measure a materialized ``dimension`` and broadcast it if tiny, regardless of the session threshold.

    Shuffling on a low-cardinality key limits parallelism to a few tasks, whatever the cluster size.
    """
    row_text = F.concat_ws(
        ",", *(F.col(name).cast("string") for name in dimension.columns)
    )
    [size_bytes] = dimension.agg(F.sum(F.octet_length(row_text) + 1)).first()
    return (
        F.broadcast(dimension)
        if (size_bytes or 0) <= TINY_DIMENSION_BYTES
        else dimension
    )


def _join(df: DataFrame, other: DataFrame, on: JoinColumns, how: str) -> DataFrame:
    key_mapping = normalize_join_keys(on)
    aliases = {right: f"_other_{right}" for right in key_mapping.values()}
    conditions = [
        F.col(left).eqNullSafe(F.col(aliases[right]))
        for left, right in key_mapping.items()
    ]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: JoinColumns,
    null_matches: Collection[str] = (),
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Add the non-key columns of ``dimension``, which must have one row per join key.

    Unmatched rows get nulls, or are dropped if ``how`` is "inner". Null keys never match, except in
    the dimension columns listed in ``null_matches``. If null keys are common, set ``spread_by`` to a
    high-cardinality column of ``df`` to salt those unmatchable rows across all partitions.
    """
    key_mapping = normalize_join_keys(on)
    required_keys = {
        left: right for left, right in key_mapping.items() if right not in null_matches
    }
    for column in required_keys.values():
        dimension = dimension.filter(F.col(column).isNotNull())
    if spread_by is None:
        return _join(df, dimension, on, how)
    # The dimension's salt is always 0, but the optimizer would remove a literal from the join key.
    df = df.withColumn(
        "_salt", _salt_null_keys(required_keys.keys(), F.hash(spread_by))
    )
    dimension = dimension.withColumn(
        "_salt", _salt_null_keys(required_keys.values(), F.lit(1))
    )
    return _join(df, dimension, {**key_mapping, "_salt": "_salt"}, how).drop("_salt")


def _salt_null_keys(columns: Iterable[str], salt: Column) -> Column:
    return F.when(reduce(or_, map(F.isnull, columns)), salt).otherwise(0)


def null_safe_semi_join(df: DataFrame, other: DataFrame, on: JoinColumns) -> DataFrame:
    """Return the rows of ``df`` with a matching join key in ``other``, treating nulls as equal."""
    return _join(df, other.select(*normalize_join_keys(on).values()), on, "left_semi")


def null_safe_anti_join(df: DataFrame, other: DataFrame, on: JoinColumns) -> DataFrame:
    """Return the rows of ``df`` with no matching join key in ``other``, treating nulls as equal."""
    return _join(df, other.select(*normalize_join_keys(on).values()), on, "left_anti")
