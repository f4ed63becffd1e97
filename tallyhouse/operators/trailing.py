"""Exact aggregates over trailing time windows, with cost linear in the number of rows.

Spark recomputes a sliding frame for every row, which is quadratic in a hot key's row count. Instead,
each row emits a positive delta when it enters the frame and a negative delta when it exits, so the
aggregate at any position is a running sum of the deltas.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class WindowTerm(NamedTuple):
    """A value that contributes to the window from its row's position to ``position + span``, inclusive."""

    value: Column
    span: int


def build_window_deltas(
    df: DataFrame,
    position_col: str,
    terms: Mapping[str, WindowTerm],
    entry_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into one entry delta, plus one exit delta per distinct span.

    ``position_col`` and the term columns hold each delta's position and values. ``is_entry`` flags
    entry rows; ``entry_cols`` are null on exit rows. Other columns are copied to every delta.
    """

    def build_delta(span: int | None) -> Column:
        is_entry = F.lit(span is None)
        return F.struct(
            is_entry.alias("is_entry"),
            (F.col(position_col) + (0 if span is None else span + 1)).alias(
                position_col
            ),
            *(F.when(is_entry, F.col(column)).alias(column) for column in entry_cols),
            *(
                F.when(is_entry, F.col(name))
                .when(F.lit(term.span == span), -F.col(name))
                .alias(name)
                for name, term in terms.items()
            ),
        )

    spans = sorted({term.span for term in terms.values()})
    passthrough_cols = [
        column
        for column in df.columns
        if column not in (position_col, *entry_cols, *terms)
    ]
    terms_df = df.withColumns({name: term.value for name, term in terms.items()})
    return terms_df.select(
        *passthrough_cols,
        F.inline(F.array(build_delta(None), *map(build_delta, spans))),
    )


def build_distinct_count_deltas(
    df: DataFrame,
    key: str,
    value_col: str,
    position_col: str,
    span: int,
    output_col: str,
) -> DataFrame:
    """Return +1/-1 deltas in ``output_col`` for each key's rolling distinct count of ``value_col``.

    Positions are bucketed into blocks of the frame's width. Within a block, a value counts until its
    last occurrence in the previous block expires, and again from its first occurrence in this one.
    Both positions are min/max aggregates, so repeated occurrences are combined before the shuffle.
    """
    width = F.lit(span + 1)
    position = F.col(position_col)
    expiry = F.col(position_col) + width
    block_start = position - F.pmod(position, width)
    null_position = F.lit(None).cast("bigint")
    entry_event = F.struct(
        block_start.alias("_block"),
        position.alias("_seen"),
        null_position.alias("_expires"),
    )
    expiry_event = F.struct(
        (block_start + width).alias("_block"),
        null_position.alias("_seen"),
        expiry.alias("_expires"),
    )
    blocks_df = (
        df.dropna(subset=[key, value_col, position_col])
        .select(key, value_col, F.inline(F.array(entry_event, expiry_event)))
        .groupBy(key, value_col, "_block")
        .agg(F.min("_seen").alias("_seen"), F.max("_expires").alias("_expires"))
    )
    remains_in_window = F.coalesce(F.col("_seen") <= F.col("_expires"), F.lit(False))
    deltas = F.array(
        F.struct(F.col("_seen").alias(position_col), F.lit(1).alias(output_col)),
        F.struct(F.col("_expires").alias(position_col), F.lit(-1).alias(output_col)),
    )
    return (
        blocks_df.filter(~remains_in_window)
        .select(key, F.inline(deltas))
        .filter(position.isNotNull())
    )
