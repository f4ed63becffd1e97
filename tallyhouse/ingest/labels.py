"""Ingestion of fraud labels from investigators' CSV files. Fields are mapped using each file's header.

The daily job parses one record per line against a declared schema and records a reason for every
rejected line. ``ingest_with_inferred_types`` supports multiline records and infers types from the data.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import is_well_formed, parse_value, split_fields
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.merge import append_missing
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literals import create_local_df
from tallyhouse.sources.schemas import FRAUD_LABELS
from tallyhouse.sources.scratch import checkpoint_df, temporary_pins
from tallyhouse.sources.table import Table

LABEL_COLUMNS = tuple(FRAUD_LABELS.columns)

# Candidate types for inference, narrowest first, mapped to the column that counts parseable values.
INFERRED_TYPES = {
    "bigint": "whole_count",
    "double": "number_count",
    "timestamp": "time_count",
}

_FILE_PATH_COLUMN = "_metadata.file_path"


def _literal_array(names: Sequence[str]) -> Column:
    return F.array(*map(F.lit, names))


def _missing_header_columns(names: Sequence[str]) -> Column:
    return F.array_except(_literal_array(names), "header")


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _FILE_PATH_COLUMN,
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path`` and ``header`` (fields of the first line) of each CSV file at ``path``."""
    first_blocks_df = _read_text_lines(spark, path).filter(
        "file_block_start = 0 AND line_text <> ''"
    )
    numbered_df = first_blocks_df.withColumn("_place", F.monotonically_increasing_id())
    first_lines_df = numbered_df.groupBy("file_path").agg(
        F.min_by("line_text", "_place").alias("line_text")
    )
    return checkpoint_df(
        first_lines_df.select(
            "file_path", split_fields(F.col("line_text")).alias("header")
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name``, ``line_text`` and ``header`` for every line of the files at ``path``.

    A file whose first line names fewer than two label columns is treated as headerless and uses the
    default column order.
    """
    default_header = _literal_array(LABEL_COLUMNS)
    header = F.when(
        F.size(F.array_intersect("header", default_header)) > 1, F.col("header")
    ).otherwise(default_header)
    headers_df = read_headers(spark, path).withColumn("header", header)
    lines_df = lookup_join(
        _read_text_lines(spark, path), headers_df, ["file_path"], how="inner"
    )
    return lines_df.select("file_name", "line_text", "header")


def _reorder_fields_by_header(fields: Column, names: Sequence[str]) -> Column:
    """Reorder a record's fields to match ``names``."""
    return F.array(
        *(
            F.get(fields, F.array_position("header", name).cast("int") - 1)
            for name in names
        )
    )


def _add_field_values(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop empty and header lines and split the rest into ``_values``, which is null for malformed lines.

    Without a ``header`` column, fields are assumed to be in the order of ``names``.
    """
    if "header" not in lines_df.columns:
        lines_df = lines_df.withColumn("header", _literal_array(names))
    line = F.col("line_text")
    fields = F.col("_values")
    # The generator blocks predicate pushdown, so each line is split only once.
    split_expr = F.explode(F.array(F.when(is_well_formed(line), split_fields(line))))
    split_df = (
        lines_df.filter(line != "")
        .withColumn("_values", split_expr)
        .filter(~fields.eqNullSafe(F.col("header")))
    )
    is_valid = (F.size(fields) == F.size("header")) & (
        F.size(_missing_header_columns(names)) == 0
    )
    return split_df.withColumn(
        "_values",
        F.explode(F.array(F.when(is_valid, _reorder_fields_by_header(fields, names)))),
    )


def parse_lines(
    lines_df: DataFrame, columns: Mapping[str, str] = FRAUD_LABELS.columns
) -> DataFrame:
    """Add the typed ``record`` and its rejection ``reason``, skipping empty and header lines.

    The reason is the first that applies: "header" if the header is missing a column, "shape" if the
    line is malformed, or the name of the first column that fails to parse. It is null for valid lines.
    """
    raw_values = {name: F.col("_values")[index] for index, name in enumerate(columns)}
    record = F.struct(
        *(
            parse_value(raw_values[name], data_type).alias(name)
            for name, data_type in columns.items()
        )
    )
    reason = F.when(F.size(_missing_header_columns(list(columns))) > 0, "header").when(
        F.isnull("_values"), "shape"
    )
    for name, raw_value in raw_values.items():
        reason = reason.when(
            raw_value.isNotNull() & F.col("record")[name].isNull(), name
        )
    typed_df = _add_field_values(lines_df, list(columns)).withColumn("record", record)
    return typed_df.withColumn("reason", reason).drop("_values", "header")


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, each with its rejection ``reason``."""
    return parse_lines(lines_df).filter("reason IS NOT NULL").drop("record")


def quarantine_lines(lines_df: DataFrame, quarantine: Table) -> DataFrame:
    """Append the invalid lines not already in ``quarantine`` and return them."""
    rejected_df = get_rejected_lines(lines_df)
    return append_missing(quarantine, rejected_df, rejected_df.columns)


@temporary_pins()
def ingest_labels(
    spark: SparkSession, path: str, labels: Table, quarantine: Table
) -> DataFrame:
    """Run the daily job: append the valid records not already in ``labels`` and return them.

    Invalid lines, and all lines of a file whose header is missing a column, go to ``quarantine`` and
    never fail the run. Each line is parsed once, and raw text is retained only for rejected lines.
    """
    is_valid = F.isnull("reason")
    parsed_df = parse_lines(read_lines(spark, path))
    parsed_df = checkpoint_df(
        parsed_df.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )
    valid_df = parsed_df.filter(is_valid).select("record.*")
    rejected_df = parsed_df.filter(~is_valid).drop("record")
    write_labels = partial(append_missing, labels, valid_df, LABEL_COLUMNS)
    write_quarantine = partial(
        append_missing, quarantine, rejected_df, rejected_df.columns
    )
    appended_df, _ = run_concurrently(spark, [write_labels, write_quarantine])
    return appended_df


def infer_types(lines_df: DataFrame, names: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """For each column, count the values that parse as each type and infer the narrowest type that fits all."""
    return _count_type_matches(_add_field_values(lines_df, names), names)


def _count_type_matches(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    values_df = records_df.select(F.posexplode("_values").alias("index", "text"))
    placeholders = [(index, None) for index in range(len(names))]
    placeholders_df = create_local_df(
        records_df.sparkSession, placeholders, "index int, text string"
    )
    match_counts = [
        F.count(parse_value(F.col("text"), data_type)).alias(name)
        for data_type, name in INFERRED_TYPES.items()
    ]
    return (
        values_df.unionByName(placeholders_df)
        .groupBy("index")
        .agg(F.count("text").alias("value_count"), *match_counts)
        .select(
            _literal_array(names)[F.col("index")].alias("column_name"),
            (F.col("index") + 1).cast("bigint").alias("column_no"),
            "value_count",
            *INFERRED_TYPES.values(),
            _narrowest_type().alias("inferred_type"),
        )
    )


def _narrowest_type() -> Column:
    inferred = F.when(F.col("value_count") == 0, "string")
    for data_type, count_column in INFERRED_TYPES.items():
        inferred = inferred.when(F.col(count_column) == F.col("value_count"), data_type)
    return inferred.otherwise("string")


def _read_records(path: str, headers_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read the ``_values`` of each record, including multiline ones, from the files in ``headers_df``."""
    max_fields = headers_df.agg(F.max(F.size("header"))).first()[0] or 1
    schema = ", ".join(f"field_{index} string" for index in range(max_fields))
    raw_df = headers_df.sparkSession.read.csv(
        path, schema, escape='"', multiLine=True, recursiveFileLookup=True
    )
    fields_df = raw_df.select(
        _FILE_PATH_COLUMN, F.array(*raw_df.columns).alias("fields")
    )
    joined_df = lookup_join(fields_df, headers_df, ["file_path"], how="inner")
    # Ignore the first field when detecting header rows, as it may start with a byte order mark.
    header_tail, fields_tail = (
        F.slice(name, 2, F.size("header") - 1) for name in ("header", "fields")
    )
    return joined_df.filter(fields_tail != header_tail).select(
        _reorder_fields_by_header(F.col("fields"), names).alias("_values")
    )


@temporary_pins()
def ingest_with_inferred_types(
    spark: SparkSession,
    path: str,
    labels: Table,
    quarantine: Table,
    names: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Append every record at ``path`` to ``labels``, inferring column types from the data.

    A file whose header is missing any of ``names`` is skipped entirely and recorded in ``quarantine``
    with its ``missing_columns``. Returns the appended records, including duplicates.
    """
    headers_df = read_headers(spark, path).withColumn(
        "missing_columns", _missing_header_columns(names)
    )
    is_complete = F.size("missing_columns") == 0
    append_missing(quarantine, headers_df.filter(~is_complete), ["file_path"])
    records_df = checkpoint_df(
        _read_records(path, headers_df.filter(is_complete), names)
    )
    types = {
        row.column_name: row.inferred_type
        for row in _count_type_matches(records_df, names).collect()
    }
    raw_values = {name: F.col("_values")[index] for index, name in enumerate(names)}
    typed_columns = (
        parse_value(raw_value, types[name]).alias(name)
        for name, raw_value in raw_values.items()
    )
    return labels.append(records_df.select(*typed_columns))
