"""Column expressions to parse and validate RFC 4180 CSV, where Spark's reader is too permissive.

Records end with an unquoted LF or CRLF; a bare CR is treated as data. All regex repetitions are
possessive, so matching takes linear time and constant stack space regardless of input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'

_QUOTED = r'(?:"[^"]*+")++'
_UNQUOTED = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED}|{_UNQUOTED})"
_WELL_QUOTED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = rf'(?:{_QUOTED}|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA = f"({_QUOTED}|[^,]*+),"


def strip_byte_order_mark(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def has_valid_quoting(text: Column) -> Column:
    """Check that CSV text is correctly quoted.

    Returns false for an unclosed quote, a quote in an unquoted field or text after a closing quote.
    """
    return ~text.contains(QUOTE) | text.rlike(_WELL_QUOTED)


def split_records(text: Column) -> Column:
    """Split correctly quoted text into records, dropping line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains(QUOTE), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a correctly quoted record without splitting it."""
    unquoted = F.when(
        record.contains(QUOTE), F.regexp_replace(record, _QUOTED, "")
    ).otherwise(record)
    return _count_occurrences(unquoted, ",") + 1


def quote_parity(line: Column) -> Column:
    """Return 1 if the line has an odd number of quotes, which toggles the quote state, else 0."""
    return _count_occurrences(line, QUOTE) % 2


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    return F.when(field.startswith(QUOTE), unescaped).otherwise(field)
