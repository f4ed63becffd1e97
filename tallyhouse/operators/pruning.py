"""Predicates that prune a large stored table to the rows a batch could match, without a shuffle.

This keeps the cost of an incremental run proportional to the batch rather than the table's history.
Pruning may keep false positives, but never drops a matching row.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import duration_to_micros, utc_month

# A batch spread over more months than this is treated as one span.
MAX_SPANS = 24


def key_range_filter(existing_df: DataFrame, batch_df: DataFrame, key: str) -> Column:
    """Build a predicate for rows of ``existing_df`` whose ``key`` is null or within the batch's key range.

    The bounds are computed in the common type that a join would coerce both sides to. As literals
    they are pushed down to the scan, which skips files and pages using their statistics.
    """
    coerced_keys = batch_df.select(key).union(existing_df.select(key).limit(0))
    low, high = (
        column[0].as_py()
        for column in coerced_keys.agg(F.min(key), F.max(key)).toArrow().columns
    )
    bounds = (
        F.lit(value).cast(coerced_keys.schema[key].dataType) for value in (low, high)
    )
    return F.col(key).between(*bounds) | F.isnull(key)


@dataclass(frozen=True)
class Footprint:
    """The ``months`` and time ranges (``spans``, in epoch microseconds) covered by a batch.

    There is one span per month, so a single outlier timestamp cannot stretch the range over decades.
    Each month is the ISO date of its first day; None represents null timestamps.
    """

    months: set[str | None]
    spans: list[tuple[int, int]]

    @classmethod
    def of(
        cls, batch_df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
    ) -> "Footprint":
        """Compute the time ranges covered by ``time_col``, padded by ``margin`` on both sides."""
        low = F.unix_micros(F.min(time_col)) - duration_to_micros(margin)
        high = F.unix_micros(F.max(time_col)) + duration_to_micros(margin)
        first_month, last_month = (
            utc_month(F.timestamp_micros(bound)) for bound in (low, high)
        )
        covered_months = F.sequence(
            first_month, last_month, F.expr("interval 1 month")
        ).cast("array<string>")
        monthly_ranges = (
            batch_df.groupBy(utc_month(time_col))
            .agg(low.alias("low"), high.alias("high"), covered_months.alias("months"))
            .collect()
        )
        spans = sorted((row.low, row.high) for row in monthly_ranges if row.months)
        if len(spans) > MAX_SPANS:
            spans = [(spans[0][0], spans[-1][1])]
        return cls(
            {month for row in monthly_ranges for month in row.months or [None]}, spans
        )

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Build a predicate for rows whose interval from ``start_col`` to ``end_col`` overlaps any span."""
        conditions = [
            f"(`{end_col}` >= timestamp_micros({low}) AND `{start_col}` <= timestamp_micros({high}))"
            for low, high in self.spans
        ]
        return F.expr(" OR ".join(conditions) or "false")

    def holds(self, time_col: str) -> Column:
        """Build a predicate for timestamps within any span. Nulls match if the batch contains nulls."""
        return self.overlaps(time_col, time_col) | (
            F.isnull(time_col) & F.lit(None in self.months)
        )
