"""Helpers for parsing delimited and quoted text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    ltrim,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# A CSV field is an optional quoted part (quotes escaped by doubling), then anything up to a comma
# or line end. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"(?!\r?\n|\z){_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def split_fields(line: Column | str, separators: str, limit: int = -1) -> Column:
    """Split on any character in ``separators``; with a ``limit``, the last field holds the rest."""
    return split(line, f"[{re.escape(separators)}]", limit)


def field(fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return null_if_empty(get(fields, index))


def csv_records(document: Column | str) -> Column:
    """Parse a CSV document into one field array per record. Keeps quotes and skips blank lines."""
    return transform(regexp_extract_all(document, lit(_CSV_RECORD), 0), _csv_fields)


def csv_header(document: Column | str) -> Column:
    """Return the column names from the first record of a CSV document."""
    return transform(_csv_fields(regexp_extract(document, _CSV_RECORD, 0)), csv_unquote)


def _csv_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1)


def csv_unquote(text: Column) -> Column:
    unquoted = regexp_replace(text, f'^"({_QUOTED_TEXT})"?', "$1")
    return when(text.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        text
    )


def plain_id(identifier: Column | str) -> Column:
    """Normalize an id: trim spaces, strip leading zeros and lowercase ASCII letters."""
    stripped = ltrim(trim(identifier), lit("0"))
    return translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid bytes."""
    return make_valid_utf8(content.cast("string"))
