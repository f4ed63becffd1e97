"""Comparing a table with its copy, to find what incremental loads have not delivered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(
    source: DataFrame, copy: DataFrame, key: str, change_time: str
) -> DataFrame:
    """One row per ``key`` on which two states of a table, with one row per key, disagree.

    ``status`` is "missing" from the copy, "deleted" in the source, "changed" in the
    ``changed_columns``, or "touched" if only the change time differs. Nulls are equal, and so are NaNs.
    """
    compared = [name for name in source.columns if name not in (key, change_time)]
    now, then = F.col("source"), F.col("copy")
    source, copy = (
        rows.select(key, F.struct(change_time, *compared).alias(name))
        for rows, name in ((source, "source"), (copy, "copy"))
    )
    in_both = now.isNotNull() & then.isNotNull()
    changes = (
        F.when(in_both & ~now[name].eqNullSafe(then[name]), name) for name in compared
    )
    status = (
        F.when(then.isNull(), "missing")
        .when(now.isNull(), "deleted")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("touched")
    )
    return (
        source.join(copy, key, "full")
        .filter(~now.eqNullSafe(then))
        .withColumn("changed_columns", F.array_compact(F.array(*changes)))
        .select(
            F.col(key).cast("string").alias("id_value"),
            status.alias("status"),
            F.col("changed_columns").cast("array<string>"),
            then[change_time].alias("copy_time"),
            now[change_time].alias("source_time"),
        )
    )
