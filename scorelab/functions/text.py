"""Strict string parsers. Each returns null for malformed input; none of them trims whitespace."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from scorelab.functions.numeric import ColumnOrNumber, column, finite_or_null

DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?+[0-9]++(?:\.0)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"


def texts(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal in a single call, regardless of the number of values."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def parse_double(text: ColumnOrNumber) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    text = column(text)
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: ColumnOrNumber) -> Column:
    """Parse a 64-bit integer. Also accepts the form ``12.0``, which appears in exports of nullable columns."""
    text = column(text)
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_date(text: ColumnOrNumber) -> Column:
    """Parse a date in YYYY-MM-DD format."""
    text = column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_boolean(text: ColumnOrNumber) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    text = column(text)
    return when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


# Parser for each warehouse data type.
PARSERS = {
    "STRING": column,
    "DATE": parse_date,
    "INT64": parse_long,
    "FLOAT64": parse_double,
    "BOOL": parse_boolean,
}


def matches_keyword(text: ColumnOrNumber, keyword: str) -> Column:
    """Return whether manually entered text equals the keyword, ignoring case and surrounding spaces."""
    return column(text).rlike(rf"(?i)\A *+\Q{keyword}\E *+\z")


def parse_csv_fields(line: ColumnOrNumber) -> Column:
    """Split a CSV record into unquoted fields; null if its quoting is malformed.

    Spark's built-in CSV parser silently repairs malformed quoting, which would let corrupt records through.
    """
    line = column(line)

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({CSV_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(CSV_RECORD_PATTERN), transform(raw_fields, unquote)
    )
