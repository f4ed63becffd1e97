"""Helpers for running Python in Spark tasks via Arrow, on a bounded amount of data at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.texts import TextBatch
from tallyhouse.shipping import ship_package
from tallyhouse.sources.scratch import checkpoint_df

Item = TypeVar("Item")

# Maximum rows and bytes per slice. A row that exceeds the byte limit gets its own slice.
SLICE_ROWS = 4096
SLICE_BYTES = 1 << 20

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory with zstd compression and clean up their shuffle files."""
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in _LOW_FOOTPRINT_SETTINGS.items():
            conf.set(key, value)
        return checkpoint_df(rows)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def mark_non_broadcast(rows: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to the narrow side of a join with texts.

    That side grows with the corpus, so it must not be broadcast, however well its files compress.
    The hint also avoids sorting the texts.
    """
    return rows.hint("shuffle_hash")


def nest_input_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add working ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def restore_input_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unnest the input columns and add ``results``, replacing any columns with the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def iter_slices(
    items: Iterable[Item], get_size: Callable[[Item], int], max_bytes: int = SLICE_BYTES
) -> Iterator[list[Item]]:
    """Batch consecutive items into lists within the slice row and byte limits."""
    buffer, buffer_bytes = [], 0
    for item in items:
        item_bytes = get_size(item)
        if buffer and (
            buffer_bytes + item_bytes > max_bytes or len(buffer) == SLICE_ROWS
        ):
            yield buffer
            buffer, buffer_bytes = [], 0
        buffer.append(item)
        buffer_bytes += item_bytes
    if buffer:
        yield buffer


def iter_text_slices(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple]:
    """Yield slices sized by the first column, as a ``TextBatch`` for that column and lists for the others."""
    texts, *other_columns = columns
    start = 0
    for sizes in iter_slices(
        pc.binary_length(texts).fill_null(0).to_pylist(), int, max_bytes
    ):
        row_slice = slice(start, start + len(sizes))
        yield TextBatch.of(texts[row_slice]), *(
            column[row_slice].to_pylist() for column in other_columns
        )
        start = row_slice.stop


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, plus any extra columns, to a struct of ``schema``.

    ``func`` is called with each slice from ``iter_text_slices`` and must produce one tuple per text.
    """
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(return_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for args in iter_text_slices(batch.flatten(), max_bytes):
                yield pa.array(list(func(*args)), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    text_udf = F.arrow_udf(evaluate, return_type).asNondeterministic()
    return lambda *columns: text_udf(F.struct(*columns))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting tuples as a DataFrame."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    varlen_indices = [
        index
        for index, dtype in enumerate(arrow_schema.types)
        if dtype in (pa.string(), pa.binary())
    ]

    def estimate_row_size(row: tuple) -> int:
        return sum([len(row[index] or "") for index in varlen_indices])

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in iter_slices(func(batches), estimate_row_size):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return rows.mapInArrow(evaluate, spark_schema)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator and return the resulting tuples as a DataFrame."""
    return map_batches(rows, lambda batches: func(_iter_tuples(batches)), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting tuples as a DataFrame.

    ``func`` receives the group key and the non-key columns of its rows, sorted by ``order_by``.
    Rows are streamed, and many small groups share one Arrow batch.
    """
    n_keys = len(keys)

    def apply_to_groups(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group_rows in groupby(partition_rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group_rows))

    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_rows(
        sorted_df.select(*keys, *rows.drop(*keys).columns), apply_to_groups, schema
    )
