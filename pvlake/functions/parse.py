"""Lenient field parsers for raw log lines.

Collectors write whatever the client sent, so a field may be padded, signed,
fractional, quoted or plain junk.  These parsers never fail a job: a field
that is not a clean value becomes NULL, exactly one output row per line.
They are built from Spark's own expressions so that parsing stays inside
whole-stage code generation, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space and control characters that surround a number: ASCII space
# and below, DEL, and the C1 control block.
EDGE_CHARS = "".join(chr(c) for c in [*range(0x00, 0x21), *range(0x7F, 0xA0)])

# A full date, then optionally a time with seconds, fraction and offset.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?(Z|[+-]\d{1,2}(:?\d{2})?)?)?$"
)
# An optional sign and digits, optionally a point and more digits.  A bare
# fraction such as ".5" is allowed and reads as 0.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column | str) -> Column:
    """Split a raw line on tabs, keeping empty and trailing empty fields."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split line; NULL when the line is shorter."""
    return F.get(fields, position)


def trim_edges(value: Column) -> Column:
    """Strip white space and control characters from both ends (no regex)."""
    return F.trim(value, F.lit(EDGE_CHARS))


def lenient_integral(value: Column, dtype: T.DataType) -> Column:
    """Parse a decimal integer field, dropping any fraction toward zero.

    Surrounding white space and control characters are ignored.  Anything
    but an optional sign, digits and an optional fraction (exponents,
    quotes, dotted quads, junk) is NULL, and so is a value out of range for
    ``dtype``.  One regular expression validates the field; the whole part
    is then cut at the point, and a whole part that is empty or only a sign
    (".5", "-.5") reads as 0.
    """
    trimmed = trim_edges(value)
    whole = F.substring_index(trimmed, ".", 1)
    number = F.coalesce(whole.try_cast(dtype), F.when(F.length(whole) <= 1, F.lit(0).cast(dtype)))
    return F.when(trimmed.rlike(NUMBER_PATTERN), number)


def lenient_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 date or date-time, with optional fraction and offset.

    Times without an offset are read in the session time zone (UTC for the
    jobs in this package).  Times without a full date, epoch numbers, named
    zones, day-first dates and impossible dates are NULL.
    """
    return F.when(trim_edges(value).rlike(TIMESTAMP_PATTERN), value.try_cast(T.TimestampType()))


def parse_value(value: Column, dtype: T.DataType) -> Column:
    """Type one raw field as ``dtype``; strings pass through unchanged."""
    if isinstance(dtype, T.TimestampType):
        return lenient_timestamp(value)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return lenient_integral(value, dtype)
    return value


def is_bad_value(value: Column, dtype: T.DataType) -> Column:
    """True when a present, non-blank field still parses to NULL."""
    present = value.isNotNull() & (trim_edges(value) != "")
    return present & parse_value(value, dtype).isNull()
