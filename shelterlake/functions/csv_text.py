"""Parse and serialize CSV text stored in a column.

A field is quoted only if it starts with a quote; it may then contain commas, line breaks and
escaped (doubled) quotes. Backslashes are literal, LF or CRLF terminates a record, and empty lines
are skipped.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNQUOTED_VALUE_PATTERN = r'\A[^",\r\n\x{FEFF}]*+\z'

# Possessive quantifiers keep matching linear and non-recursive for fields of any length.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNFINISHED_RECORD = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
# Match an optionally quoted value with no embedded quotes, plus its comma, or else the remainder.
_SIMPLE_VALUE_PATTERN = r'(?s)\G"?+((?<=")[^"]*+(?=",)|(?<!")[^,"\n]*+(?=,)|.++)"?+,?+'


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, dropping any leading byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def split_fields(record: Column) -> Column:
    """Split a record with any number of fields into an array of unquoted values.

    A fast-path regex splits and unquotes most records. When it fails on an escaped or stray quote,
    its last value ends in a comma, which triggers a fallback to unquoting field by field.
    """
    fast_path_values = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_SIMPLE_VALUE_PATTERN), 1
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )

    def apply_fallback(values: Column) -> Column:
        needs_fallback = F.element_at(values, -1).endswith(",")
        return F.when(needs_fallback, F.transform(raw_fields, _unquoted)).otherwise(
            values
        )

    return F.when(
        record.contains('"'), _evaluate_once(fast_path_values, apply_fallback)
    ).otherwise(F.split(record, ","))


def join_fields(values: Column) -> Column:
    """Join values into a CSV record, the inverse of ``split_fields``. Nulls become empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(_UNQUOTED_VALUE_PATTERN), value).otherwise(quoted)

    def format_record(fields: Column) -> Column:
        # Quote a single empty field to distinguish the record from an empty line.
        is_blank = (F.size(fields) == 1) & (
            F.coalesce(F.get(fields, 0), F.lit("")) == ""
        )
        can_skip_quoting = F.array_join(fields, "").rlike(_UNQUOTED_VALUE_PATTERN)
        escaped_fields = F.when(can_skip_quoting, fields).otherwise(
            F.transform(fields, quote_if_needed)
        )
        return F.when(is_blank, '""').otherwise(F.array_join(escaped_fields, ",", ""))

    return _evaluate_once(values, format_record)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, continuing its record on the next line.

    If the last quote follows neither a comma nor a quote, it is a closing quote or a literal. Most
    lines can therefore be classified from their suffix, regardless of ``starts_in_quotes``.
    """
    record = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return (
        F.when(F.substring_index(line, '"', -2).rlike('[^,]"'), False)
        .when(line.contains('"'), record.rlike(_UNFINISHED_RECORD))
        .otherwise(starts_in_quotes)
    )


def _unquoted(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)
