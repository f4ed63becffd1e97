"""The unsupervised anomaly model: a histogram-based outlier score (Goldstein and Dengel, 2012).

The model is one histogram per feature. A transaction's score sums the smoothed log ratios of each
feature's peak count to the count of its own value, so the most typical transaction possible scores 0.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.fraud.scorecard import Scorecard, ScorecardFeature, count_feature_values
from tallyhouse.fraud.traits import BEHAVIORAL_FEATURES
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.sources.scratch import checkpoint_df

OUTLIER_SHARE = Fraction(1, 100)

_QUANTILE_RELATIVE_ERROR = 0.001


def fit(
    transactions: DataFrame, features: Mapping[str, str] = BEHAVIORAL_FEATURES
) -> Scorecard:
    """Build all feature histograms in one pass and assign each value points based on its rarity."""
    histograms = checkpoint_df(count_feature_values(transactions, features))
    peaks = histograms.groupBy("trait").agg(F.max("count").alias("peak"))
    rarity = F.log((F.col("peak") + 1) / (F.col("count") + 1)).alias("points")
    unseen_points = {name: math.log(peak + 1) for name, peak in peaks.collect()}
    model_features = {
        name: ScorecardFeature(sql, unseen_points.get(name, 0.0))
        for name, sql in features.items()
    }
    return Scorecard(
        model_features,
        lookup_join(histograms, peaks, ["trait"]).select("trait", "value", rarity),
    )


def score(model: Scorecard, transactions: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, which is finite and non-negative even for unseen values."""
    return model.with_total(transactions, "anomaly_score")


def flag_outliers(scored: DataFrame, fraction: Fraction = OUTLIER_SHARE) -> DataFrame:
    """Add ``is_outlier`` for exactly the top ``fraction`` by score, breaking ties by lowest transaction ID.

    An approximate quantile with bounded error gives a lower bound on outlier scores. Only rows at or
    above it are sorted to find the exact cutoff. ``scored`` is scanned several times.
    """
    num_outliers = math.ceil(scored.count() * fraction)
    if not num_outliers:
        return scored.withColumn("is_outlier", F.lit(False))
    anomaly_score = F.col("anomaly_score")
    transaction_id = F.col("transaction_id")
    lower_quantile = max(0.0, 1 - fraction - 2 * _QUANTILE_RELATIVE_ERROR)
    [lower_bound] = scored.approxQuantile(
        "anomaly_score", [lower_quantile], _QUANTILE_RELATIVE_ERROR
    )
    ranked = add_row_numbers(
        scored.filter(anomaly_score >= lower_bound),
        [anomaly_score.desc(), transaction_id],
        "_rank",
    )
    cutoff_row = ranked.filter(F.col("_rank") == num_outliers).first()
    wins_tiebreak = (anomaly_score == cutoff_row.anomaly_score) & (
        transaction_id <= cutoff_row.transaction_id
    )
    return scored.withColumn(
        "is_outlier", (anomaly_score > cutoff_row.anomaly_score) | wins_tiebreak
    )
