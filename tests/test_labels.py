"""Tests for label file ingestion, quarantine of invalid records and type inference."""

from random import Random

import pytest

from tallyhouse.ingest.labels import (
    infer_types,
    ingest_labels,
    ingest_with_inferred_types,
    read_lines,
)
from tallyhouse.plans.ingestion import label_file_rejects
from tallyhouse.sources.schemas import LABEL_LINES
from tallyhouse.sources.table import Table
from tests import label_rules
from tests.label_rules import HEADER, holds_record, outcome_of
from tests.odd_tables import write_table
from tests.support import assert_rows_equal, collect_sorted_rows

VALID_FIELDS = [
    "7",
    "1",
    "stolen_card",
    "open",
    "2025-03-01 10:00:00",
    "",
    "analyst",
    "12.50",
    "0",
    "note",
]

# Synthetic field values at and just beyond the format's limits; many are malformed.
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '""""',
        '"a,b"',
        '"say ""hi"""',
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
        "a\\",
        '"a\\"',
        "a,b",
    ),
    *(
        " 1",
        "+1",
        "-0",
        '"42"',
        "1.0",
        "1.",
        ".5",
        "1e3",
        "1.234",
        "NaN",
        "\u0661",
        "\U0001f642",
    ),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), "9" * 16 + ".99", "1" + "0" * 16),
    *(
        "2024-02-29 23:59:59.999999",
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01",
    ),
    *(
        "2025-03-01 10:00:60",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00.1234567",
        "0000-01-01 00:00:00",
    ),
    '"' + 'long, ""quoted"" ' * 20_000 + '"',
]


@pytest.fixture(scope="module")
def lines() -> list[str]:
    edge_case_lines = [
        ",".join([*VALID_FIELDS[:index], field, *VALID_FIELDS[index + 1 :]])
        for field in EDGE_CASE_FIELDS
        for index in (0, 2, 4, 7, 9)
    ]
    rng = Random(3)
    fuzzed_lines = [
        ",".join(rng.choices(EDGE_CASE_FIELDS[:-1], k=10)) for _ in range(100)
    ]
    quoted_header = ",".join(f'"{name}"' for name in label_rules.COLUMN_NAMES)
    return [
        HEADER,
        *edge_case_lines,
        "",
        " ",
        quoted_header,
        ",".join(VALID_FIELDS[1:]),
        "," * 9,
        *fuzzed_lines,
        *edge_case_lines[:40],
    ]


@pytest.fixture
def label_files(tmp_path, lines) -> str:
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    (input_dir / "unix.csv").write_bytes("\n".join(lines[:100]).encode())
    (input_dir / "windows.csv").write_bytes(
        "\r\n".join([HEADER, *lines[100:], ""]).encode("utf-8-sig")
    )
    return str(input_dir)


def expected_rejects(line_rows: list[tuple]) -> list[tuple]:
    parse_results = [
        (*row, outcome_of(row[-1])) for row in line_rows if holds_record(row[-1])
    ]
    return [row for row in parse_results if isinstance(row[-1], str)]


def test_invalid_lines_are_rejected_with_first_validation_error(spark, tmp_path, lines):
    line_rows = [(line_number, "a.csv", line) for line_number, line in enumerate(lines)]
    write_table(
        tmp_path,
        LABEL_LINES,
        [dict(zip(LABEL_LINES.columns, row)) for row in line_rows],
    )
    assert_rows_equal(
        label_file_rejects(spark, str(tmp_path)), expected_rejects(line_rows)
    )


def test_rejected_lines_match_reference_on_typical_files(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_rows_equal(
        label_file_rejects(spark, data_dir),
        expected_rejects(collect_sorted_rows(LABEL_LINES.read(spark, data_dir))),
    )


def test_valid_records_are_appended_once(spark, tmp_path, lines, label_files):
    labels, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("labels", "quarantine")
    )
    expected = label_rules.parse_valid_records(lines)
    assert_rows_equal(ingest_labels(spark, label_files, labels, quarantine), expected)
    quarantined_rows = collect_sorted_rows(quarantine.read(), "line_text", "reason")
    assert set(quarantined_rows) == set(expected_rejects(list(zip(lines))))

    assert_rows_equal(ingest_labels(spark, label_files, labels, quarantine), [])
    assert_rows_equal(labels.read(), expected)
    assert quarantine.read().count() == len(quarantined_rows)


def test_type_inference_counts_every_value(spark, lines, label_files):
    assert_rows_equal(
        infer_types(read_lines(spark, label_files)),
        label_rules.infer_expected_types(lines),
    )


def test_type_inference_defaults_to_string_for_empty_input(spark, label_files):
    assert_rows_equal(
        infer_types(read_lines(spark, label_files).limit(0)),
        label_rules.infer_expected_types([]),
    )


@pytest.fixture
def mixed_layouts(tmp_path) -> str:
    """Write a record in three CSV layouts: standard, reversed with an extra column, and missing a column."""
    input_dir = tmp_path / "mixed"
    columns = label_rules.COLUMN_NAMES
    layouts = {
        "usual.csv": (columns, VALID_FIELDS),
        "reversed.csv": (
            ["extra", *reversed(columns)],
            ["x", *reversed(VALID_FIELDS[1:]), "8"],
        ),
        "incomplete.csv": (columns[:-1], VALID_FIELDS[:-1]),
    }
    input_dir.mkdir()
    for file_name, rows in layouts.items():
        (input_dir / file_name).write_text(
            "".join(",".join(row) + "\r\n" for row in rows), encoding="utf-8-sig"
        )
    return str(input_dir)


@pytest.fixture
def tables(spark, tmp_path) -> tuple[Table, Table]:
    return Table(spark, str(tmp_path / "labels")), Table(
        spark, str(tmp_path / "quarantine")
    )


def test_ingest_labels_maps_columns_by_file_header(spark, mixed_layouts, tables):
    labels_df = ingest_labels(spark, mixed_layouts, *tables)
    amounts = collect_sorted_rows(
        labels_df, "transaction_id", "fraud_amount", "recovery_amount"
    )
    assert amounts == [(7, 12.5, 0), (8, 12.5, 0)]
    assert collect_sorted_rows(tables[1].read(), "file_name", "reason") == [
        ("incomplete.csv", "header")
    ]


def test_types_are_inferred_across_layouts(spark, mixed_layouts, tables):
    labels_df = ingest_with_inferred_types(spark, mixed_layouts, *tables)
    expected_types = "bigint bigint string string timestamp string string double bigint string".split()
    assert labels_df.dtypes == list(zip(label_rules.COLUMN_NAMES, expected_types))
    assert collect_sorted_rows(
        labels_df, "transaction_id", "fraud_amount", "notes"
    ) == [(7, 12.5, "note"), (8, 12.5, "note")]
    assert collect_sorted_rows(tables[1].read(), "missing_columns") == [(["notes"],)]


def test_quoted_fields_preserve_arbitrary_text(spark, tmp_path, tables):
    notes = [" a\r\nb\n\nc\r ", '"', 'x\\"y\\', "#,", "\0\U0001f642", "long " * 50_000]
    records = [
        ",".join([*VALID_FIELDS[:-1], '"' + note.replace('"', '""') + '"'])
        for note in notes
    ]
    (tmp_path / "labels.csv").write_bytes("\n".join([HEADER, *records]).encode())
    labels_df = ingest_with_inferred_types(spark, str(tmp_path / "labels.csv"), *tables)
    assert_rows_equal(labels_df.select("notes"), zip(notes))
