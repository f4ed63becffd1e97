"""Streaming jobs that score transactions and join them with fraud labels."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.features.catalog import LABEL_FEATURES
from tallyhouse.fraud.classifier import score
from tallyhouse.fraud.scorecard import Scorecard
from tallyhouse.fraud.traits import MODEL_INPUTS
from tallyhouse.functions.times import period_index, duration_to_micros
from tallyhouse.operators.merge import append_missing
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import TRANSACTIONS
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import StreamRun

ID = TRANSACTIONS.key
VERDICT_COLUMNS = [ID, "flagged_timestamp", "is_fraud"]
DETAIL_COLUMNS = ["transaction_timestamp", "amount", "channel"]


def score_transactions(
    stream_df: DataFrame, model: Scorecard, scores: Table, run: StreamRun
) -> StreamingQuery:
    """Append the ``fraud_score`` of each transaction version to ``scores`` exactly once."""

    def append_scores(batch_df: DataFrame) -> None:
        scored_df = score(model, batch_df).select(*TRANSACTIONS.version, "fraud_score")
        append_missing(scores, checkpoint_df(scored_df), TRANSACTIONS.version)

    return run.for_each_batch(stream_df.select(*MODEL_INPUTS), append_scores)


class LabelledTransactions:
    """A stream-stream join of transaction versions with labels flagged within ``ttl`` after the transaction.

    Either side may arrive first or arbitrarily late, so both are logged. The output tracks the last
    processed version of each log, and each batch appends only the pairs with a new row on either side.
    """

    def __init__(
        self, spark: SparkSession, path: str, ttl: timedelta = LABEL_FEATURES.ttl
    ):
        self._spark = spark
        self._lifetime = ttl
        self._versions = Table(spark, f"{path}/versions")
        self._verdicts = Table(spark, f"{path}/verdicts")
        self._pairs = Table(spark, f"{path}/pairs")

    def start(
        self, transactions_df: DataFrame, labels_df: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        versions_df = transactions_df.select(*TRANSACTIONS.version, *DETAIL_COLUMNS)
        combined_df = versions_df.unionByName(
            labels_df.select(*VERDICT_COLUMNS).dropna(), allowMissingColumns=True
        )
        is_label = F.isnotnull("is_fraud")
        return run.for_each_batch(
            combined_df,
            lambda batch_df: self.apply(
                batch_df.filter(~is_label), batch_df.filter(is_label)
            ),
        )

    def read(self) -> DataFrame:
        return self._pairs.read()

    def apply(self, transactions_df: DataFrame, labels_df: DataFrame) -> None:
        versions_df = transactions_df.select(*TRANSACTIONS.version, *DETAIL_COLUMNS)
        run_concurrently(
            self._spark,
            [
                partial(
                    append_missing, self._versions, versions_df, TRANSACTIONS.version
                ),
                partial(
                    append_missing,
                    self._verdicts,
                    labels_df.select(*VERDICT_COLUMNS).dropna(),
                    VERDICT_COLUMNS,
                ),
            ],
        )
        log_offsets = self._pairs.version().notes
        new_versions_df = self._versions.added_since(log_offsets.get("versions", 0))
        new_labels_df = self._verdicts.added_since(log_offsets.get("verdicts", 0))
        pairs_df = self._paired(
            self._versions.read_matching(new_labels_df, [ID]), new_labels_df
        )
        if log_offsets:
            old_labels_df = self._verdicts.read_matching(
                new_versions_df, [ID], log_offsets["verdicts"]
            )
            pairs_df = pairs_df.unionByName(
                self._paired(new_versions_df, old_labels_df)
            )
        self._pairs.append(
            pairs_df,
            versions=self._versions.version().number,
            verdicts=self._verdicts.version().number,
        )

    def _paired(self, versions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Range join on transaction ID, using TTL-sized buckets to avoid comparing rows far apart in time."""
        label_bucket = period_index("flagged_timestamp", self._lifetime)
        bucketed_labels_df = labels_df.withColumn(
            "_period", F.explode(F.array(label_bucket - 1, label_bucket))
        )
        bucketed_versions_df = versions_df.withColumn(
            "_period", period_index("transaction_timestamp", self._lifetime)
        )
        delay_micros = F.unix_micros("flagged_timestamp") - F.unix_micros(
            "transaction_timestamp"
        )
        return (
            bucketed_versions_df.join(bucketed_labels_df, [ID, "_period"])
            .filter(delay_micros.between(0, duration_to_micros(self._lifetime)))
            .select(*TRANSACTIONS.version, *VERDICT_COLUMNS[1:], *DETAIL_COLUMNS)
        )
