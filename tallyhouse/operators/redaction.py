"""Redact matching rows, values and array elements from a table, and count the redactions per record.

Match lists are DataFrames of distinct rows and can be any size: they are joined, never collected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_join, null_safe_semi_join

_LISTED = "_listed"
_DELETED = "_deleted"
_CLEARED = "_cleared"


@dataclass(frozen=True)
class Redaction:
    """An immutable builder of redaction steps for a table whose records are identified by ``key``."""

    key: str
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def deleting(self, match_df: DataFrame) -> Self:
        """Add a step that deletes rows matching ``match_df`` on all of its columns."""
        return self._then(
            lambda df: _flag_matches(df, match_df).withColumn(
                _DELETED, F.col(_DELETED) | F.isnotnull(_LISTED)
            )
        )

    def clearing(self, columns: Sequence[str], match_df: DataFrame) -> Self:
        """Add a step that sets ``columns`` to null in rows matching ``match_df`` on all of its columns."""
        non_null_count = sum(F.isnotnull(name).cast("int") for name in columns)
        updates = {name: F.when(F.isnull(_LISTED), F.col(name)) for name in columns}
        updates[_CLEARED] = F.col(_CLEARED) + F.when(
            F.col(_LISTED), non_null_count
        ).otherwise(0)
        return self._then(lambda df: _flag_matches(df, match_df).withColumns(updates))

    def dropping_elements(self, array_col: str, match_df: DataFrame) -> Self:
        """Add a step that removes the values in ``match_df`` from ``array_col``, preserving nulls and order."""
        filtered_array = F.filter(
            array_col, lambda value: ~F.array_contains(_LISTED, value).eqNullSafe(True)
        )
        removed_count = F.coalesce(
            F.array_size(array_col) - F.array_size(filtered_array), F.lit(0)
        )

        def remove_elements(df: DataFrame) -> DataFrame:
            exploded_df = df.select(self.key, F.explode(array_col).alias(_LISTED))
            matched_elements = null_safe_semi_join(
                exploded_df, match_df.toDF(_LISTED), [_LISTED]
            )
            matches_by_record = matched_elements.groupBy(self.key).agg(
                F.collect_set(_LISTED).alias(_LISTED)
            )
            joined_df = lookup_join(df, matches_by_record, [self.key])
            return joined_df.withColumns(
                {array_col: filtered_array, _CLEARED: F.col(_CLEARED) + removed_count}
            )

        return self._then(remove_elements)

    def applied(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with all redactions applied."""
        return self._marked(df).filter(~F.col(_DELETED)).drop(_DELETED, _CLEARED)

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows that are flagged for deletion or have at least one value cleared."""
        return self._marked(df).filter(F.col(_DELETED) | (F.col(_CLEARED) > 0))

    def losses(self, df: DataFrame) -> DataFrame:
        """For each affected ``record_id``, count ``rows_deleted`` and the ``values_cleared`` in remaining rows."""
        cleared_count = F.sum(F.when(F.col(_DELETED), 0).otherwise(F.col(_CLEARED)))
        by_record = self.affected(df).groupBy(F.col(self.key).alias("record_id"))
        return by_record.agg(
            F.count_if(_DELETED).alias("rows_deleted"),
            cleared_count.alias("values_cleared"),
        )

    def _then(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(self, steps=(*self.steps, step))

    def _marked(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({_DELETED: F.lit(False), _CLEARED: F.lit(0)})
        for step in self.steps:
            df = step(df).drop(_LISTED)
        return df


def _flag_matches(df: DataFrame, match_df: DataFrame) -> DataFrame:
    return lookup_join(df, match_df.withColumn(_LISTED, F.lit(True)), match_df.columns)
