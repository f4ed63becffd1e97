"""Strict parsing of single-line CSV records.

Spark's CSV reader repairs stray quotes, pads short lines and trims numbers. Lines that must be
validated with an explicit rejection reason are therefore split and cast with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT_TYPE

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted text format for each data type.
TYPE_PATTERNS = {
    "bigint": r"-?\d++",
    "double": r"-?\d++(\.\d++)?",
    AMOUNT_TYPE: r"-?\d{1,16}(\.\d{1,2})?",
    "timestamp": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def is_well_formed(line: Column) -> Column:
    """Check whether the line consists of well-formed, comma-separated fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted, untrimmed values, with nulls for empty fields."""

    def parse_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        unquoted = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), unquoted)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.transform(fields, parse_field)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid."""
    if data_type == "string":
        return text
    literal = F.concat(text, F.lit("Z")) if data_type == "timestamp" else text
    return F.when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), literal.try_cast(data_type)
    )
