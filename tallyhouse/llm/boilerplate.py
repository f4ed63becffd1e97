"""Removal of boilerplate lines shared by many sites, such as navigation, notices and licences.

Lines are classified by distinct site count rather than frequency, as one site may repeat its own slogan
on every page. Each line hash gets a HyperLogLog sketch of its sites. Sketches merge map-side, so even a
line on a third of all pages costs one small row per task. Exact counts are computed only for lines whose
estimate is too close to the threshold. Everything runs in the JVM.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    settle,
    mark_non_broadcast,
    restore_input_columns,
    nest_input_columns,
)
from tallyhouse.llm.texts import ASCII_WHITESPACE
from tallyhouse.operators.lookup import lookup_join

# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it occurs with at least ``min_sites`` distinct values of ``site_column``.

    Lines are split on line feeds and compared exactly after trimming ASCII whitespace. With
    ``spare_first``, a line is kept in the lowest-id document that contains it, so one copy of a widely
    duplicated article is retained. Each sketch has ``2 ** sketch_bits`` registers.
    """

    min_sites: int = 10
    site_column: str = "source"
    spare_first: bool = False
    sketch_bits: int = 10

    @property
    def margin(self) -> int:
        """The distance from the threshold within which estimates are verified by an exact count."""
        return math.ceil(
            _STANDARD_ERRORS * 1.04 / math.sqrt(1 << self.sketch_bits) * self.min_sites
        )


def remove_boilerplate(
    docs_df: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_removed``.

    Existing columns with those names are replaced. Every row is returned regardless of length, even if
    all its lines are removed. Blank lines are always kept. Null text stays null and has zero lines. A
    null site is excluded from site counts, but its documents are still cleaned. Duplicate rows do not
    affect counts, ``doc_id`` may be null or non-unique, and empty input produces empty output.
    """
    output_columns = ("text", "n_lines", "n_removed")
    return restore_input_columns(
        _strip_boilerplate_lines(docs_df, rule),
        **{name: F.col(name) for name in output_columns}
    )


def clean_documents(
    docs_df: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Like ``remove_boilerplate``, but add no columns and drop documents that contain only boilerplate."""
    should_keep = (F.col("n_removed") == 0) | (_trim_whitespace(F.col("text")) != "")
    return restore_input_columns(
        _strip_boilerplate_lines(docs_df, rule).filter(should_keep), text=F.col("text")
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE.decode()))


def _strip_boilerplate_lines(docs_df: DataFrame, rule: BoilerplateRule) -> DataFrame:
    join_keys = ["doc_id", "content"]
    nested_df = nest_input_columns(
        docs_df,
        doc_id=F.col("doc_id"),
        content=F.xxhash64("text"),
        site=F.col(rule.site_column),
    )
    lines = F.split("row.text", "\n")
    lines_df = nested_df.select(
        *join_keys,
        F.col("site").cast("string"),
        F.posexplode(lines).alias("number", "line")
    )
    trimmed_line = _trim_whitespace(F.col("line"))
    line_index_df = settle(
        lines_df.filter(trimmed_line != "").withColumn("line", F.xxhash64(trimmed_line))
    )

    boilerplate_df = lookup_join(
        line_index_df,
        _find_boilerplate_lines(line_index_df, rule),
        ["line"],
        how="inner",
    )
    if rule.spare_first:
        boilerplate_df = boilerplate_df.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
        )
    removals_df = settle(
        boilerplate_df.groupBy(*join_keys).agg(F.collect_set("number").alias("cuts"))
    )

    joined_df = lookup_join(
        nested_df, mark_non_broadcast(removals_df), join_keys, null_matches=join_keys
    ).select("row", "cuts", lines.alias("lines"))
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cuts")
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return joined_df.select(
        "row",
        F.when(F.col("cuts").isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long").alias("n_removed"),
    )


def _find_boilerplate_lines(
    line_index_df: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Return each boilerplate ``line`` hash, with the lowest id of a document containing it as ``first_doc``."""
    # Append a suffix because HLL sketches ignore empty strings as well as nulls.
    sketch = F.hll_sketch_agg(F.concat("site", F.lit(".")), rule.sketch_bits)
    estimate = F.hll_sketch_estimate(sketch).alias("estimate")
    estimates_df = line_index_df.groupBy("line").agg(
        estimate, F.min("doc_id").alias("first_doc")
    )
    candidates_df = settle(
        estimates_df.filter(F.col("estimate") >= rule.min_sites - rule.margin)
    )
    is_above_margin = F.col("estimate") > rule.min_sites + rule.margin
    borderline_df = lookup_join(
        line_index_df, candidates_df.filter(~is_above_margin), ["line"], how="inner"
    )
    exact_counts_df = borderline_df.groupBy("line", "first_doc").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed_df = exact_counts_df.filter(F.col("sites") >= rule.min_sites)
    return (
        candidates_df.filter(is_above_margin)
        .select("line", "first_doc")
        .union(confirmed_df.drop("sites"))
    )
