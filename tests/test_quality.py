"""Check that data quality rules count violations exactly and estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tallyhouse.plans.quality import approx_amount_quantiles, approx_column_profile
from tallyhouse.quality.audits import count_orphan_references
from tallyhouse.quality.column_tests import NOT_NULL, UNIQUE, Rule, quality_report
from tallyhouse.quality.profiles import amount_quantiles, find_heavy_hitters
from tallyhouse.quality.warehouse_rules import WAREHOUSE_RULES
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import FRAUD_LABELS, OPERATIONAL_TABLES, TRANSACTIONS
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    make_source_df,
)


@pytest.fixture(params=["ordinary", "odd"])
def folder(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_warehouse_declares_54_distinct_rules():
    assert len(set(WAREHOUSE_RULES)) == len(WAREHOUSE_RULES) == 54


def test_rule_failures_and_errors_do_not_affect_other_rules(spark):
    invalid_df = create_local_df(
        spark, [(1, None), (1, None), (1, 5), (2, 6), (2, 7)], "a int, b int"
    )
    expected_by_rule = {
        Rule("faulty", "a", UNIQUE): (2, "fail"),
        Rule("faulty", "a", NOT_NULL): (0, "pass"),
        Rule("faulty", "b", UNIQUE): (0, "pass"),
        Rule("faulty", "b", NOT_NULL): (2, "fail"),
        Rule("empty", "a", UNIQUE): (0, "pass"),
        Rule("empty", "a", NOT_NULL): (0, "pass"),
        Rule("faulty", "absent", NOT_NULL): (None, "error"),
        Rule("absent", "a", UNIQUE): (None, "error"),
        Rule("faulty", "a", "positive"): (None, "error"),
    }
    report_df = quality_report(
        spark,
        {"faulty": invalid_df, "empty": invalid_df.limit(0)},
        list(expected_by_rule),
    )
    assert_rows_equal(
        report_df, [(*rule, *outcome) for rule, outcome in expected_by_rule.items()]
    )


def test_empty_tables_report_no_orphans_for_all_eight_relations(spark):
    tables = {
        table.name: make_source_df(spark, table, [])
        for table in (*OPERATIONAL_TABLES, FRAUD_LABELS)
    }
    assert_rows_equal(
        count_orphan_references(tables).drop("relation"), [(0, 0, 0, 0)] * 8
    )


def test_column_profile_distinct_counts_are_within_five_percent(spark, folder):
    profile = collect_sorted_rows(approx_column_profile(spark, folder))
    assert len(profile) == 65
    for table, column, row_count, null_count, approx_distinct in profile:
        counts_sql = f"SELECT count(*) AS a, count({column}) AS b, count(DISTINCT {column}) AS c FROM {table}"
        [(expected_row_count, non_null_count, exact_distinct)] = collect_sorted_rows(
            run_sql(folder, counts_sql)
        )
        assert (row_count, null_count) == (
            expected_row_count,
            expected_row_count - non_null_count,
        )
        assert abs(approx_distinct - exact_distinct) <= 0.05 * exact_distinct, (
            table,
            column,
        )


def test_amount_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    current_df = TRANSACTIONS.read_current(spark, folder).dropna(subset=["amount"])
    amounts_by_group = defaultdict(list)
    for *group_key, amount in current_df.select(
        "merchant_category_code", "currency", "amount"
    ).collect():
        amounts_by_group[tuple(group_key)].append(amount)
    estimates = collect_sorted_rows(approx_amount_quantiles(spark, folder))
    assert len(estimates) == len(amounts_by_group)
    for category, currency, count, min_amount, *quantiles, max_amount in estimates:
        amounts = sorted(amounts_by_group[category, currency])
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_quantiles_of_extreme_amounts_do_not_overflow(spark):
    max_amount = Decimal("9999999999999999.99")
    amounts_df = make_source_df(
        spark, TRANSACTIONS, [{"amount": max_amount * sign} for sign in (-1, -1, 1)]
    )
    assert_rows_equal(
        amount_quantiles(amounts_df, []),
        [(3, -max_amount, -max_amount, max_amount, max_amount, max_amount)],
    )


def test_quantiles_of_18_digit_amounts_preserve_precision(spark):
    amounts = [Decimal("1234567890123456.01") + offset for offset in range(100)]
    amounts_df = make_source_df(
        spark, TRANSACTIONS, [{"amount": amount} for amount in amounts]
    )
    expected = (None, 100, *(amounts[index] for index in (0, 49, 89, 98, 99)))
    assert_rows_equal(amount_quantiles(amounts_df, ["currency"]), [expected])


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 100_000, numPartitions=7).selectExpr(f"{value_expr} AS value")
    assert_rows_equal(
        find_heavy_hitters(df, ["value"]), [("value", "-1", 500, 100_000)]
    )
    assert_rows_equal(find_heavy_hitters(df.limit(0), ["value"]), [])
