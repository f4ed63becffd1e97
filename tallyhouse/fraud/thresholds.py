"""Alert volume and fraud detection metrics for each candidate threshold on a risk signal."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import checkpoint_df

_COUNT_COLUMNS = ("alert_count", "fraud_count", "genuine_count")


def compute_precision_recall_curves(
    transactions: DataFrame, verdicts: DataFrame, signals: Mapping[str, bool]
) -> DataFrame:
    """Compute alert counts, precision and recall using each distinct signal value as a threshold.

    ``signals`` maps columns of the current transactions to whether higher values mean higher risk.
    Thresholds are inclusive: equal or riskier values alert. Null and NaN values are excluded. The
    running totals use a ``Timeline``, so a signal's values are never sorted in one task.
    """
    signal_columns = [F.col(name).cast("double").alias(name) for name in signals]
    labeled_df = transactions.select("transaction_id", *signal_columns).join(
        verdicts, "transaction_id", "left"
    )
    count_exprs = (
        F.count("*"),
        F.count_if(F.col("is_fraud") == 1),
        F.count_if(F.col("is_fraud") == 0),
    )
    counts_by_value = checkpoint_df(
        labeled_df.unpivot(["is_fraud"], list(signals), "signal", "threshold")
        .dropna(subset=["threshold"])
        .groupBy("signal", "threshold")
        .agg(*(count.alias(name) for name, count in zip(_COUNT_COLUMNS, count_exprs)))
    )
    high_is_risky = F.col("signal").isin(
        [name for name, is_high in signals.items() if is_high]
    )
    sort_direction = F.when(high_is_risky, -1).otherwise(1)
    with_sort_key = counts_by_value.withColumn(
        "_place", sort_direction * F.col("threshold")
    )
    curves = Timeline.sampled(with_sort_key, ["signal"], "_place").running_sums(
        with_sort_key, _COUNT_COLUMNS
    )
    totals = (
        counts_by_value.groupBy("signal")
        .sum(*_COUNT_COLUMNS[1:])
        .toDF("signal", "_frauds", "_genuine")
    )
    return lookup_join(curves, totals, ["signal"]).select(
        *counts_by_value.columns,
        F.try_divide(
            "fraud_count", F.col("fraud_count") + F.col("genuine_count")
        ).alias("alert_precision"),
        F.try_divide("fraud_count", "_frauds").alias("recall"),
        F.try_divide("genuine_count", "_genuine").alias("false_positive_rate"),
    )
