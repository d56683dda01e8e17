"""CSV line splitting and strict text-to-type conversions as column expressions.

Feeds are headerless comma-separated text.  A line is split exactly like
Python's ``csv.reader`` with default settings: comma separator, double-quote
quoting with ``""`` for a quote inside quotes, nothing trimmed, an empty
field is the empty string.  A quote only opens quoting at the start of a
field; characters after a closing quote are kept; an unterminated quote runs
to the end of the line.  The split is one regular expression evaluated in the
JVM, so it stays inside whole-stage code generation and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One raw field, preceded by its separator (a comma is prepended to the line
# so that every match is non-empty and starts with a comma).
_RAW_FIELD = r',("(?:[^"]|"")*+"?[^,]*|[^,]*)'
# A raw field that starts with a quote: quoted content, optional closing
# quote, and whatever follows up to the next separator.
_QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)\z'

# Both end in \z: $ would let a line end at the end of the text pass.
_INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def csv_fields(line: Column) -> Column:
    """array<string> of the fields of a CSV line (one field for a blank line).

    Lines without a quote are split on commas directly; only lines holding a
    quote take the regular-expression path.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_RAW_FIELD), 1)

    def unquote(x: Column) -> Column:
        content = F.replace(F.regexp_extract(x, _QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(x.startswith('"'), F.concat(content, F.regexp_extract(x, _QUOTED, 2))).otherwise(x)

    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.transform(raw, unquote))


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) or null when the line is shorter."""
    return F.get(fields, position - 1)


def parse_long(text: Column) -> Column:
    """Integer text (optional surrounding spaces and sign, decimal digits) as a
    64-bit value; null when malformed or out of range."""
    return F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """As :func:`parse_long`, within the 32-bit range."""
    return F.when(text.rlike(_INT_TEXT), F.trim(text).try_cast("int"))


def parse_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM`` or ``YYYY-MM-DD HH:MM:SS`` naming a real calendar
    time, as a timestamp without zone; null otherwise."""
    return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def parse_flag(text: Column) -> Column:
    """``true`` / ``false`` in any case as a boolean, anything else null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def too_long(text: Column, limit: int) -> Column:
    """True when the text, trailing spaces dropped, exceeds ``limit`` characters."""
    return F.length(F.rtrim(text)) > limit
