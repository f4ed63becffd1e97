"""Jobs that train a model, save it, and store its score for every transaction."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.fraud import anomaly, classifier
from tallyhouse.fraud.scorecard import VersionedModel
from tallyhouse.fraud.traits import MODEL_INPUTS, TRANSACTION_MODEL_FEATURES
from tallyhouse.operators.lookup import null_safe_semi_join
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table

ID = TRANSACTIONS.key


class ScoringPipeline:
    """Training and scoring jobs, with models, scores and backtests stored under ``root``.

    The ``tables`` arguments hold the version histories of transactions, merchants and IP addresses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.fraud_model = VersionedModel(spark, f"{root}/fraud_model")
        self.stream_model = VersionedModel(spark, f"{root}/stream_model")
        self.fraud_scores = Table(spark, f"{root}/fraud_scores")
        self.anomaly_model = VersionedModel(spark, f"{root}/anomaly_model")
        self.anomaly_scores = Table(spark, f"{root}/anomaly_scores")
        self.backtest_scores = Table(spark, f"{root}/backtest_scores")
        self.backtest_metrics = Table(spark, f"{root}/backtest_metrics")

    @temporary_pins()
    def score_fraud(
        self, tables: Mapping[str, DataFrame], labels: DataFrame, cutoff: datetime
    ) -> DataFrame:
        """Train on data available before ``cutoff``, and score all transactions with the saved model."""
        transactions = checkpoint_df(classifier.enrich_transactions(tables))
        train_df = classifier.build_training_set(transactions, labels, cutoff)
        self.fraud_model.save(classifier.train(train_df))

        scored = classifier.score(self.fraud_model.load(), transactions).select(
            ID, "fraud_score"
        )
        scores_with_labels = scored.join(train_df.select(ID, "is_fraud"), ID, "left")
        in_training = F.isnotnull("is_fraud").alias("in_training")
        return self.fraud_scores.replace(
            scores_with_labels.select(ID, in_training, "fraud_score")
        )

    @temporary_pins()
    def train_for_streams(
        self, transactions: DataFrame, labels: DataFrame, cutoff: datetime
    ) -> None:
        """Train and save a fraud model that uses only transaction-level features."""
        train_df = classifier.build_training_set(
            transactions.select(*MODEL_INPUTS), labels, cutoff
        )
        self.stream_model.save(classifier.train(train_df, TRANSACTION_MODEL_FEATURES))

    @temporary_pins()
    def backtest(
        self, tables: Mapping[str, DataFrame], labels: DataFrame, months: Sequence[date]
    ) -> DataFrame:
        """Backtest the fraud model on each month, store the metrics, and return the held-out scores."""
        # Only labeled transactions are used for training or testing, so skip enriching the rest.
        labeled_df = null_safe_semi_join(
            tables[TRANSACTIONS.name], labels.select(ID).distinct(), [ID]
        )
        transactions = checkpoint_df(
            classifier.enrich_transactions({**tables, TRANSACTIONS.name: labeled_df})
        )
        held_out_scores = classifier.backtest(transactions, labels, months)
        scores = self.backtest_scores.replace(held_out_scores)
        self.backtest_metrics.replace(classifier.compute_roc_auc(scores, "month_start"))
        return scores

    @temporary_pins()
    def score_anomalies(self, transactions: DataFrame) -> DataFrame:
        """Fit the anomaly model on the current transactions, and score them with the saved model."""
        self.anomaly_model.save(anomaly.fit(transactions))
        scored = anomaly.score(self.anomaly_model.load(), transactions)
        return self.anomaly_scores.replace(scored.select(ID, "anomaly_score"))
