"""Expressions for parsing RFC 4180 fields and records from a string column.

Unlike ``from_csv``, these expressions support a variable number of fields and distinguish missing
fields from empty ones. All quantifiers are possessive, so a field of any length is matched in
linear time and constant stack space. Records without quotes, the common case, take a fast path.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring_index,
    when,
)

# An escaped (doubled) quote inside a quoted field matches as two adjacent quoted segments.
FIELD_PATTERN = r'(?>(?:"[^"]*+")++|[^,]*+)'
# Matches a field and captures its content without any enclosing quotes.
FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+'
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def unescape(content: Column) -> Column:
    """Replace each doubled quote in a field's content with one quote."""
    return replace(content, lit('""'), lit('"'))


def csv_field(record: Column, index: int) -> Column:
    """Extract and unquote field ``index`` (0-based). Empty if missing, null for a null record."""
    if index < 0:
        raise ValueError(f"field index must not be negative, got {index}")
    regex_field = regexp_extract(
        record, rf"\A(?:{FIELD_PATTERN},){{{index}}}+{FIELD_CONTENT_PATTERN}", 1
    )
    padded_record = concat(record, lit("," * (index + 1)))
    plain_field = substring_index(
        substring_index(padded_record, ",", index + 1), ",", -1
    )
    return when(record.contains('"'), unescape(regex_field)).otherwise(plain_field)


def has_csv_field(record: Column, index: int) -> Column:
    """Check whether the record has a field at ``index``. False for a null record."""
    return record.isNotNull() & record.rlike(rf"\A(?:{FIELD_PATTERN},){{{index}}}+")


def split_csv_fields(record: Column) -> Column:
    """Split a record into an array of fields, stripping their enclosing quotes.

    Apply :func:`unescape` to the elements needed as text. Unescaping the whole array would require
    a higher-order function, which disables whole-stage codegen and more than doubles the runtime.
    """
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"{FIELD_CONTENT_PATTERN},"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def split_csv_records(text: Column) -> Column:
    """Split a file's contents into an array of non-blank records, without LF or CRLF endings."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def first_csv_record(text: Column) -> Column:
    """Return the first non-blank record in a file's contents, or null if there is none."""
    return regexp_substr(text, lit(RECORD_PATTERN))
