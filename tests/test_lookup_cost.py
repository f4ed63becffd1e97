"""Tests that loads never shuffle transactions by channel or payment method, regardless of device count."""

import re

import pytest

from tallyhouse.plans import facts, quality, streams
from tallyhouse.sources.schemas import OPERATIONAL_TABLES, TRANSACTIONS
from tallyhouse.warehouse.fact import fact_rows
from tests.shuffles import generate_transactions
from tests.support import get_physical_plan, make_source_df

LOAD_QUERIES = [
    facts.fact_incremental,
    facts.fact_late_dimension_repair,
    facts.warehouse_incremental_run,
    quality.check_not_null,
    facts.fact_transactions,
    streams.stream_fact_upsert,
    facts.warehouse_full_build,
    quality.warehouse_quality_report,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("devices")
    for table in OPERATIONAL_TABLES:
        df = (
            generate_transactions(spark)
            if table is TRANSACTIONS
            else make_source_df(spark, table, [])
        )
        df.coalesce(1).write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("load", LOAD_QUERIES)
def test_small_dimensions_are_broadcast_when_large_dimension_is_shuffled(
    spark, folder, configure, monkeypatch, load
):
    plans = []

    def capture_fact_plan(*args):
        fact_df = fact_rows(*args)
        plans.append(get_physical_plan(fact_df))
        return fact_df

    monkeypatch.setattr("tallyhouse.warehouse.build.fact_rows", capture_fact_plan)
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    load(spark, folder)
    shuffle_keys = set(
        re.findall(r"hashpartitioning\(coalesce\((\w+)#", "".join(plans))
    )
    assert "device_id" in shuffle_keys
    assert not shuffle_keys & {"channel", "payment_method"}


@pytest.mark.parametrize(
    "load",
    [
        facts.fact_late_dimension_repair,
        facts.warehouse_incremental_run,
        quality.check_not_null,
        facts.fact_transactions,
        streams.stream_fact_upsert,
        facts.warehouse_full_build,
        quality.warehouse_quality_report,
    ],
)
def test_small_dimensions_avoid_shuffle_with_auto_broadcast_disabled(
    spark, folder, configure, monkeypatch, load
):
    plans = []

    def capture_fact_plan(*args):
        fact_df = fact_rows(*args)
        plans.append(get_physical_plan(fact_df))
        return fact_df

    monkeypatch.setattr("tallyhouse.warehouse.build.fact_rows", capture_fact_plan)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans.append(get_physical_plan(load(spark, folder)))
    shuffle_keys = set(
        re.findall(r"hashpartitioning\(coalesce\((\w+)#", "".join(plans))
    )
    assert "device_id" in shuffle_keys
    assert not shuffle_keys & {
        "channel",
        "payment_method",
        "channel_key",
        "payment_method_key",
    }
