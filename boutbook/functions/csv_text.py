"""Column expressions for parsing and formatting RFC 4180 CSV.

These cover gaps in Spark's CSV source, which assumes the same column order in every file, silently
repairs malformed quoting and applies one quoting policy to all columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a stack overflow when matching long values.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)(?:({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?=\r?\n|\z)|[\s\S]++)"

MALFORMED_RECORD = ""


def split_records(content: Column) -> Column:
    """Split file content into records, dropping empty lines and line terminators.

    Record boundaries are ambiguous after malformed quoting, so the array ends there with
    ``MALFORMED_RECORD``.
    """
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)


def is_valid_record(text: Column) -> Column:
    """Return whether the text is a single record with valid quoting."""
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def split_fields(record: Column) -> Column:
    """Split a record into values. An empty field becomes null if unquoted and '' if quoted."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(fields, _unquote)


def quote(value: Column) -> Column:
    """Quote and escape a value. Null becomes an empty field."""
    quote_char = F.lit('"')
    return F.coalesce(
        F.concat(quote_char, F.replace(value, quote_char, F.lit('""')), quote_char),
        F.lit(""),
    )


def quote_if_needed(value: Column) -> Column:
    """Quote a value only if it contains a delimiter, a quote or a line break."""
    return F.when(~value.rlike(r'[",\r\n]'), value).otherwise(quote(value))
