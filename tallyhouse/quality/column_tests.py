"""Declarative ``unique`` and ``not_null`` tests for the columns of any model."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.stacking import union_all
from tallyhouse.sources.literals import create_local_df

UNIQUE = "unique"
NOT_NULL = "not_null"


class Rule(NamedTuple):
    """A ``UNIQUE`` or ``NOT_NULL`` constraint on a model's column."""

    model: str
    column_name: str
    rule: str


def find_duplicate_values(
    df: DataFrame, column: str, version_column: str | None = None
) -> DataFrame:
    """Return the duplicate non-null values of ``column`` with their ``row_count``.

    If ``version_column`` is given, ``version_count`` holds the number of distinct versions per value,
    counting null as a version. This distinguishes duplicate deliveries from actual updates.
    """
    non_null_rows = df.filter(F.col(column).isNotNull())
    if version_column is None:
        counts = non_null_rows.groupBy(column).agg(F.count("*").alias("row_count"))
    else:
        counts = (
            non_null_rows.groupBy(column, version_column)
            .agg(F.count("*").alias("_copies"))
            .groupBy(column)
            .agg(
                F.sum("_copies").alias("row_count"), F.count("*").alias("version_count")
            )
        )
    return counts.filter("row_count > 1")


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with ``column_name`` identifying the column."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in columns))
    )
    # Filter explicitly so predicate pushdown can use Parquet null counts to skip files without nulls.
    failing_rows = df.filter(" OR ".join(f"`{column}` IS NULL" for column in columns))
    return failing_rows.withColumn("column_name", F.explode(null_columns))


def quality_report(
    spark: SparkSession, models: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its ``failures`` and a ``status`` of "pass", "fail" or "error".

    ``failures`` counts null rows or duplicated values. A rule with an unknown type or a missing model
    or column is reported as an error with null ``failures`` and does not affect the other rules.
    """
    runnable_rules = [rule for rule in dict.fromkeys(rules) if _can_run(rule, models)]
    baseline_rows = [(*rule, 0 if rule in runnable_rules else None) for rule in rules]
    schema = "model string, column_name string, rule string, failures bigint"
    results = [create_local_df(spark, baseline_rows, schema)]

    required_columns = defaultdict(list)
    for model, column, rule_type in runnable_rules:
        if rule_type == UNIQUE:
            duplicates = find_duplicate_values(models[model], column)
            results.append(
                _to_failure_rows(
                    duplicates.withColumn("column_name", F.lit(column)),
                    model,
                    rule_type,
                )
            )
        else:
            required_columns[model].append(column)
    for model, columns in required_columns.items():
        results.append(
            _to_failure_rows(find_null_values(models[model], columns), model, NOT_NULL)
        )

    failures = F.col("failures")
    status = F.when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    totals = (
        union_all(results).groupBy(*Rule._fields).agg(F.sum(failures).alias("failures"))
    )
    return totals.withColumn("status", status)


def _can_run(rule: Rule, models: Mapping[str, DataFrame]) -> bool:
    column_exists = (
        rule.model in models and rule.column_name in models[rule.model].columns
    )
    return column_exists and rule.rule in (UNIQUE, NOT_NULL)


def _to_failure_rows(violations: DataFrame, model: str, rule_type: str) -> DataFrame:
    return violations.select(
        F.lit(model).alias("model"),
        "column_name",
        F.lit(rule_type).alias("rule"),
        F.lit(1).alias("failures"),
    )
