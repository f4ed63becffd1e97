"""Check that staging transactions and redacting a small subset both avoid a full shuffle."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.ingest.lake import DataLake
from tallyhouse.operators import latest
from tallyhouse.operators.redaction import Redaction
from tallyhouse.sources.schemas import TRANSACTIONS
from tests.shuffles import ROW_COUNT, generate_transactions, measure_shuffle_ratio
from tests.support import assert_rows_equal, collect_sorted_rows


def test_initial_load_shuffles_only_duplicate_versions(spark, tmp_path):
    lake = DataLake(spark, str(tmp_path))
    transactions_df = generate_transactions(spark)
    incoming_df = transactions_df.union(
        transactions_df.filter("transaction_id % 50 = 0")
    )
    assert (
        measure_shuffle_ratio(
            spark, lambda: lake.stage_rows(TRANSACTIONS.name, incoming_df)
        )
        < 0.3
    )
    assert_rows_equal(
        lake.stage(TRANSACTIONS.name).read(), collect_sorted_rows(transactions_df)
    )


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_deduplication_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(latest, "BITMAP_WORDS", words)
    df = spark.range(500).selectExpr(
        "nullif(id % 450, 7) AS key", "nullif(id, 460) AS changed"
    )
    df = df.union(df.filter("changed % 100 = 0"))
    expected = collect_sorted_rows(latest.latest_per_key(df, ["key"], ["changed"]))
    assert_rows_equal(
        latest.latest_of_mostly_unique(df, ["key"], ["changed"]), expected
    )


def test_redaction_does_not_shuffle_rewritten_partitions(spark, tmp_path):
    staging_table = DataLake(spark, str(tmp_path)).stage(TRANSACTIONS.name)
    staging_table.append(generate_transactions(spark))
    keys_df = spark.range(0, ROW_COUNT, 50).toDF(TRANSACTIONS.key)
    redaction = Redaction(TRANSACTIONS.key).clearing(["channel"], keys_df)
    assert measure_shuffle_ratio(spark, lambda: staging_table.redact(redaction)) < 0.3
    assert staging_table.count() == ROW_COUNT
    assert_rows_equal(
        staging_table.read().filter(F.isnull("channel")).select(TRANSACTIONS.key),
        collect_sorted_rows(keys_df),
    )
