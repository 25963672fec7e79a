"""Parsing of RFC 4180 CSV files stored in a string column.

``from_csv`` parses a single record by position and tolerates malformed quoting. These patterns
support what uploads need: whole-file parsing, column lookup by name and quote validation. All
quantifiers are possessive, so matching takes linear time and long files cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring,
    when,
)

from sentimill.functions.text import is_full_match

_QUOTED = r'"(?:[^"]++|"")*+"'
_LONE_CR = r"\r(?!\n)"
_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|{_LONE_CR})*+)'


def strip_bom(text: Column) -> Column:
    """Remove one leading byte order mark (U+FEFF), if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return regexp_extract(text, rf"\A(?:\r?\n)*+((?:[^\r\n]++|{_LONE_CR})*+)", 1)


def has_valid_quoting(text: Column | str) -> Column:
    """Check that quotes enclose whole fields, are escaped by doubling and are all closed."""
    return is_full_match(text, rf"{_FIELD}(?:(?:,|\r?\n){_FIELD})*+")


def records(text: Column | str) -> Column:
    """Split validly quoted CSV text into records, dropping line endings and empty lines."""
    record_pattern = rf'(?:\r?\n)*+((?:[^"\r\n]++|{_QUOTED}|{_LONE_CR})*+)'
    return array_remove(regexp_extract_all(text, lit(record_pattern), 1), "")


def raw_fields(record: Column | str) -> Column:
    """Split a validly quoted record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
