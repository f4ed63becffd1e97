"""Check that physical plans are suitable for large, skewed tables."""

import re
from collections import Counter

import pytest

from tallyhouse.operators.lookup import lookup_join
from tallyhouse.plans import facts, features, fraud, measures, quality, reports
from tests.support import get_physical_plan, collect_sorted_rows

FORBIDDEN_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "SinglePartition",
)


@pytest.mark.parametrize(
    "query",
    [
        facts.attributes_at_transaction_time,
        features.fraud_training_set,
        features.driver_training_set,
        fraud.double_charges,
        fraud.impossible_travel,
        fraud.merchant_known_fraud_rate,
        measures.distinct_merchants_30d,
        measures.z_score_amount,
        quality.ingestion_lag,
        quality.orphan_references,
        reports.spend_rollup,
        reports.top_merchants_by_country,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, odd_dir, tiny_slices, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not [pattern for pattern in FORBIDDEN_PLAN_PATTERNS if pattern in plan]


def test_report_prunes_columns_and_deduplicates_before_shuffle(spark, small_dir):
    plan = get_physical_plan(reports.daily_spend_by_channel(spark, small_dir))
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = [
        "transaction_id",
        "transaction_date",
        "channel",
        "amount",
        "ingestion_timestamp",
    ]
    assert re.findall(r"(\w+):", schema) == expected_columns
    assert "row_number(), 1, Partial" in plan


def test_batch_scoring_pushes_down_ttl_filter(spark, small_dir):
    plan = get_physical_plan(features.batch_scoring_features(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp", plan)


def test_skew_join_applies_when_dimension_is_grouped_by_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_join_keys_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact_df = spark.range(8000).selectExpr("id", "if(id < 10, id, NULL) AS key")
    dimension_df = spark.range(10).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined_df = lookup_join(fact_df, dimension_df, ["key"], spread_by="id").selectExpr(
        "spark_partition_id() AS task", "value"
    )
    partition_sizes = Counter(
        partition_id for partition_id, _ in collect_sorted_rows(joined_df)
    )
    assert max(partition_sizes.values()) < 1200 and joined_df.dropna().count() == 9
