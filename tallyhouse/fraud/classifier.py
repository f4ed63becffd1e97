"""The supervised fraud model: point-in-time correct training, scoring and backtesting."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.fraud.scorecard import (
    POINTS_SCHEMA,
    Scorecard,
    ScorecardFeature,
    build_feature_key,
    format_feature_value,
    count_feature_values,
)
from tallyhouse.fraud.traits import (
    CONTEXT_FEATURES,
    MODEL_INPUTS,
    TRANSACTION_MODEL_FEATURES,
)
from tallyhouse.functions.times import utc_month
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.stacking import union_all
from tallyhouse.operators.timeline import Timeline
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import IP_ADDRESSES, MERCHANTS
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.warehouse.history import join_point_in_time_attributes
from tallyhouse.warehouse.staging import current_verdicts

ALL_FEATURES = {**TRANSACTION_MODEL_FEATURES, **CONTEXT_FEATURES}
REGULARIZATION = 0.002
MAX_ITERATIONS = 30

# A value's weight is summed over two hash buckets, so values that collide in one stay distinguishable.
NUM_HASH_BUCKETS = 2**16
HASHES_PER_VALUE = 2

# Master-data columns mapped to the aliases that the context features use.
CONTEXT_COLUMNS = {
    MERCHANTS: {
        "is_high_risk_merchant": "high_risk_flag",
        "merchant_reputation_score": "reputation_score",
    },
    IP_ADDRESSES: {
        "is_proxy": "is_proxy",
        "is_tor": "is_tor",
        "ip_risk_score": "ip_risk_score",
        "country_code": "ip_country",
    },
}


def enrich_transactions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join current transactions to merchant and IP address attributes as of transaction time."""
    aliases = (
        name for attributes in CONTEXT_COLUMNS.values() for name in attributes.values()
    )
    return join_point_in_time_attributes(tables, CONTEXT_COLUMNS).select(
        *MODEL_INPUTS, "customer_location_country", *aliases
    )


def build_training_set(
    transactions: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return transactions made and labeled before ``cutoff``, with ``is_fraud`` as known at that time."""
    decided_labels = current_verdicts(labels, known_before=cutoff).filter(
        F.col("is_fraud").isin(0, 1)
    )
    prior_transactions = transactions.filter(F.col("transaction_timestamp") < cutoff)
    return prior_transactions.join(decided_labels, "transaction_id")


def train(train_df: DataFrame, features: Mapping[str, str] = ALL_FEATURES) -> Scorecard:
    """Fit a logistic regression on ``features`` and return it as a scorecard of log odds.

    Feature hashing maps every value into a fixed-size vector, so no vocabulary is collected.
    If the training set lacks a class there is nothing to learn, and the model scores everything 0.5.
    """
    spark = train_df.sparkSession
    train_df = checkpoint_df(train_df)
    if train_df.select("is_fraud").distinct().count() < 2:
        return Scorecard({}, create_local_df(spark, [], POINTS_SCHEMA))

    terms = F.concat(
        *(
            _hash_feature(F.lit(name), format_feature_value(sql))
            for name, sql in features.items()
        )
    )
    hasher = HashingTF(
        numFeatures=NUM_HASH_BUCKETS, inputCol="terms", outputCol="features"
    )
    lr_model = LogisticRegression(
        labelCol="is_fraud",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    ).fit(hasher.transform(train_df.select("is_fraud", terms.alias("terms"))))

    weights = lr_model.coefficients.toArray()
    nonzero_weights = [(bucket, weights[bucket]) for bucket in weights.nonzero()[0]]
    # HashingTF and the SQL hash function produce the same hash for a number.
    buckets = F.transform(
        _hash_feature(F.col("trait"), F.col("value")),
        lambda term: F.pmod(F.hash(term), NUM_HASH_BUCKETS),
    )
    value_buckets = count_feature_values(train_df, features).withColumn(
        "slot", F.explode(buckets)
    )
    weighted = lookup_join(
        value_buckets,
        create_local_df(spark, nonzero_weights, "slot int, weight double"),
        ["slot"],
        how="inner",
    )
    points = checkpoint_df(
        weighted.groupBy("trait", "value").agg(F.sum("weight").alias("points"))
    )
    return Scorecard(
        {name: ScorecardFeature(sql) for name, sql in features.items()},
        points,
        lr_model.intercept,
    )


def _hash_feature(feature: Column, value: Column) -> Column:
    return F.array(
        *(
            F.xxhash64(build_feature_key(feature, value), F.lit(seed))
            for seed in range(HASHES_PER_VALUE)
        )
    )


def score(model: Scorecard, transactions: DataFrame) -> DataFrame:
    """Add ``fraud_score``, from 0 to 1, to a batch or stream of transactions."""
    log_odds = model.with_total(transactions, "fraud_score")
    return log_odds.withColumn("fraud_score", 1 / (1 + F.exp(-F.col("fraud_score"))))


def backtest(
    transactions: DataFrame, labels: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Score each month's labeled transactions with a model trained on data available before that month.

    ``transactions`` come from ``enrich_transactions`` and are scanned twice per month, so checkpoint
    them first.
    """
    decided_labels = current_verdicts(labels).filter(F.col("is_fraud").isin(0, 1))

    def backtest_month(month: date) -> DataFrame:
        train_df = build_training_set(
            transactions, labels, datetime.combine(month, time(tzinfo=UTC))
        )
        test_df = transactions.filter(utc_month("transaction_timestamp") == month)
        return score(
            train(train_df), test_df.join(decided_labels, "transaction_id")
        ).select(
            "transaction_id",
            F.lit(month).alias("month_start"),
            F.lit(train_df.count()).cast("bigint").alias("training_rows"),
            "is_fraud",
            "fraud_score",
        )

    return union_all(
        run_concurrently(
            labels.sparkSession, [partial(backtest_month, month) for month in months]
        )
    )


def compute_roc_auc(
    scored: DataFrame, group_column: str, score_column: str = "fraud_score"
) -> DataFrame:
    """Compute the class counts and the area under the ROC curve for each group.

    Tied scores count as half. The AUC is exact, and null for a group that lacks a class.
    """
    counts_by_score = scored.groupBy(group_column, score_column).agg(
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count_if(F.col("is_fraud") == 0).alias("genuine"),
    )
    timeline = Timeline.sampled(scored, [group_column], score_column)
    cumulative_counts = timeline.running_sums(
        counts_by_score.withColumn("at_most", F.col("genuine")), ["at_most"]
    )
    mann_whitney_u = F.sum(F.col("frauds") * (F.col("at_most") - F.col("genuine") / 2))
    return cumulative_counts.groupBy(group_column).agg(
        F.sum("frauds").alias("fraud_count"),
        F.sum("genuine").alias("genuine_count"),
        F.try_divide(
            F.try_divide(mann_whitney_u, F.sum("frauds")), F.sum("genuine")
        ).alias("area_under_roc"),
    )
