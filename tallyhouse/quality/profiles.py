"""Data profiling based on mergeable sketches and counts, which avoid shuffling the input rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.scratch import checkpoint_df

# 2**14 HyperLogLog registers give a standard error of 0.8% in 16 KB per column.
DISTINCT_SKETCH_BITS = 14

AMOUNT_QUANTILES = {f"p{percent}": Fraction(percent, 100) for percent in (50, 90, 99)}
HEAVY_HITTER_SHARE = 0.005


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column in one scan."""

    def build_profile_expr(field: StructField) -> str:
        quoted_col = f"`{field.name}`"
        # Array hashing ignores null elements, so nested values are hashed as JSON.
        hash_input = (
            quoted_col
            if isinstance(field.dataType, AtomicType)
            else f"to_json({quoted_col})"
        )
        sketch = f"hll_sketch_agg(nvl2({quoted_col}, xxhash64({hash_input}), NULL), {DISTINCT_SKETCH_BITS})"
        return (
            f"struct(count(*) AS row_count, count(*) - count({quoted_col}) AS null_count, "
            f"hll_sketch_estimate({sketch}) AS distinct_estimate) AS {quoted_col}"
        )

    profiles_df = df.selectExpr(*map(build_profile_expr, df.schema))
    return profiles_df.unpivot([], None, "column_name", "profile").select(
        "column_name", "profile.*"
    )


def amount_quantiles(
    transactions: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, Fraction] = AMOUNT_QUANTILES,
) -> DataFrame:
    """Compute the count, min, max and exact quantiles of non-null amounts per group.

    Spark's quantile sketch stores doubles, which lose precision on 18-digit amounts. Amounts repeat
    heavily, so pre-aggregating them into counts leaves little to sort for an exact result.
    """
    # Use a struct so the group key is never null, even with null values or no grouping columns.
    group_key = F.struct(F.lit(0).alias("_all"), *group_cols).alias("group")
    counts_df = checkpoint_df(
        transactions.filter(F.isnotnull("amount")).groupBy(group_key, "amount").count()
    )
    probs = {"min_amount": Fraction(0), **quantiles, "max_amount": Fraction(1)}
    sizes_df = counts_df.groupBy("group").agg(F.sum("count").alias("amount_count"))
    stats_df = exact_quantiles(counts_df, "group", "amount", probs, times="count").join(
        sizes_df, "group"
    )
    return stats_df.select(
        *(F.col("group")[name].alias(name) for name in group_cols),
        "amount_count",
        *probs,
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the non-null values that occur in at least ``min_share`` of rows, for each of ``columns``.

    A Misra-Gries pass yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second pass computes exact counts for those candidates only.
    """
    strings_df = df.select(*(F.col(column).cast("string") for column in columns))
    candidates = strings_df.freqItems(list(columns), min_share / 2).first()
    candidate_rows = [
        (column, value)
        for column, values in zip(columns, candidates)
        for value in values
    ]
    candidates_df = create_local_df(
        df.sparkSession, candidate_rows, "column_name string, id_value string"
    )
    return (
        strings_df.unpivot([], list(columns), "column_name", "id_value")
        .join(F.broadcast(candidates_df), ["column_name", "id_value"], "left_semi")
        .groupBy("column_name", "id_value")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", F.lit(df.count()).cast("bigint"))
        .filter(F.col("row_estimate") / F.col("total_rows") >= min_share)
    )
