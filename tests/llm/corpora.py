"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.literals import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "digest",
    "line",
    "lines",
    "site",
    "count",
    "group",
    "node",
    "ids",
    "section",
    "a.b",
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
