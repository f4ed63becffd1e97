"""Character-by-character reference parser for label files, used to verify the Spark jobs."""

import re
from datetime import UTC, datetime
from decimal import Decimal

from tallyhouse.sources.schemas import FRAUD_LABELS

COLUMN_NAMES = list(FRAUD_LABELS.columns)
HEADER = ",".join(COLUMN_NAMES)


def split(line: str) -> list[str | None] | None:
    """Split a CSV line into its ten fields, or return None if it is malformed."""
    fields, state = [[]], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += character
        elif character == ",":
            fields.append([])
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    is_well_formed = state != "quoted" and len(fields) == len(COLUMN_NAMES)
    return ["".join(field) or None for field in fields] if is_well_formed else None


def try_cast(text: str, data_type: str):
    """Cast ``text`` to ``data_type``, or return None if it is invalid for that type."""

    def matches(pattern: str) -> bool:
        return bool(re.fullmatch(pattern, text, re.ASCII))

    if data_type == "bigint":
        return (
            int(text) if matches(r"-?\d+") and -(2**63) <= int(text) < 2**63 else None
        )
    if data_type == "double":
        return float(text) if matches(r"-?\d+(\.\d+)?") else None
    if data_type.startswith("decimal"):
        return (
            Decimal(text) + Decimal("0.00")
            if matches(r"-?\d{1,16}(\.\d\d?)?")
            else None
        )
    if data_type == "timestamp":
        try:
            has_valid_format = matches(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}(\.\d{1,6})?")
            return (
                datetime.fromisoformat(text).replace(tzinfo=UTC)
                if has_valid_format
                else None
            )
        except ValueError:
            return None
    return text


def holds_record(line: str) -> bool:
    return line != "" and split(line) != COLUMN_NAMES


def outcome_of(line: str) -> tuple | str:
    """Return the parsed record for a line, or its rejection reason."""
    if (fields := split(line)) is None:
        return "shape"
    record = [
        text and try_cast(text, data_type)
        for text, data_type in zip(fields, FRAUD_LABELS.columns.values())
    ]
    invalid_columns = [
        name
        for name, text, value in zip(COLUMN_NAMES, fields, record)
        if text and value is None
    ]
    return invalid_columns[0] if invalid_columns else tuple(record)


def parse_valid_records(lines: list[str]) -> set[tuple]:
    results = map(outcome_of, filter(holds_record, lines))
    return {result for result in results if isinstance(result, tuple)}


def infer_expected_types(lines: list[str]) -> list[tuple]:
    records = [fields for fields in map(split, filter(holds_record, lines)) if fields]
    report = []
    for index, name in enumerate(COLUMN_NAMES):
        values = [record[index] for record in records if record[index]]
        castable_counts = {
            data_type: sum(try_cast(value, data_type) is not None for value in values)
            for data_type in ("bigint", "double", "timestamp")
        }
        inferred_type = next(
            (
                data_type
                for data_type in castable_counts
                if values and castable_counts[data_type] == len(values)
            ),
            "string",
        )
        report.append(
            (name, index + 1, len(values), *castable_counts.values(), inferred_type)
        )
    return report
