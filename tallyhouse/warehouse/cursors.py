"""Cursor-based filtering of staged rows for incremental loads."""

from pyspark.sql import DataFrame

from tallyhouse.functions.times import from_micros
from tallyhouse.sources.schemas import OperationalTable
from tallyhouse.sources.table import Table


def filter_since_cursor(
    table: Table, source: OperationalTable, df: DataFrame, from_cursor: bool = True
) -> DataFrame:
    """Return the rows changed at or after the table's cursor.

    Pass the change time as ``cursor_column`` when writing the results to advance the cursor in the same
    commit. Set ``from_cursor=False`` when all rows are known to be new, regardless of their change time.
    """
    return (
        source.changed_since(df, from_micros(table.version().cursor))
        if from_cursor
        else df
    )
