"""Exact order statistics per group, for groups of any size."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.timeline import Timeline


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    times: str | None = None,
) -> DataFrame:
    """For each non-null key, return the values at ranks ``ceil(q * n)`` among its n non-null values.

    For pre-aggregated input, ``times`` names the frequency column. ``df`` is scanned several
    times, so checkpoint it first if it is expensive to compute.
    """
    values_df = df.select(
        key, value_col, (F.col(times) if times else F.lit(1)).alias("_rank")
    ).dropna()
    group_sizes = values_df.groupBy(key).agg(F.sum("_rank").alias("_size"))
    ranked_df = Timeline.sampled(values_df, [key], value_col).running_sums(
        values_df, ["_rank"]
    )

    def build_quantile_expr(q: Fraction) -> Column:
        meets_target_rank = (
            F.col("_rank") * q.denominator >= F.col("_size") * q.numerator
        )
        return F.min(F.when(meets_target_rank, F.col(value_col)))

    quantile_exprs = [
        build_quantile_expr(q).alias(name) for name, q in quantiles.items()
    ]
    return lookup_join(ranked_df, group_sizes, [key]).groupBy(key).agg(*quantile_exprs)
