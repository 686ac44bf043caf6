"""Strict RFC 4180 validation of raw CSV text.

Spark's CSV reader silently repairs malformed quoting and trims numbers, so reporting why a record
is invalid requires these stricter checks. All regex quantifiers are possessive, so matching takes
linear time and constant stack space on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",\r\n]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def is_well_quoted(record: Column) -> Column:
    """Check that quotes and line breaks appear only where RFC 4180 allows them."""
    return record.rlike(rf"\A{_RECORD}\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether ``text`` is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields without enclosing quotes; return null if quoting is malformed."""
    field_pattern = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'
    fields = regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 1)
    return when(is_well_quoted(record), fields)


def get_field_by_position(fields: Column, position: int | Column) -> Column:
    """Return one unescaped field from :func:`split_fields`, or null if it is empty or missing."""
    text = get(fields, position)
    return when(text != "", _unescape_quotes(text))


def get_field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Look up a field by its header name. See :func:`get_field_by_position`."""
    return get_field_by_position(fields, array_position(header, name).cast("int") - 1)


def field_values(record: Column) -> Column:
    """Return all unescaped fields of a record, or null if its quoting is malformed."""
    return transform(split_fields(record), _unescape_quotes)


def count_unquoted_commas(text: Column) -> Column:
    """Count the commas outside quotes. ``text`` may end inside a quoted field."""
    return length(regexp_replace(text, '"[^"]*+"?+|[^",]++', ""))


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))


def strict_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; return null if invalid."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date in year 1 or later; return null if invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def strict_flag(text: Column) -> Column:
    """Parse ``'0'`` or ``'1'`` as an integer; return null for any other value."""
    return when(text == "0", 0).when(text == "1", 1)
