"""Value expressions: blank tests, UTF-8 encoding and conversion to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's whitespace class: U+0009-000D, U+001C-0020, U+1680, U+2000-2006, U+2008-200A, U+2028,
# U+2029, U+205F and U+3000. No-break spaces (U+00A0, U+2007, U+202F) are not whitespace.
# \A and \z anchor the whole value (a '$' would also accept a trailing line terminator).
_BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"

# The same whitespace characters, listed: a non-empty blank value must start with one of them.
_JAVA_WHITESPACE = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)] + ["\u1680"]
    + [chr(c) for c in range(0x2000, 0x2007)] + [chr(c) for c in range(0x2008, 0x200B)]
    + ["\u2028", "\u2029", "\u205f", "\u3000"]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is NULL, empty, or only Java whitespace.

    The regular expression runs only for values that start with whitespace, a cheap set
    lookup on the first character, so most values never reach it.
    """
    col = _col(c)
    maybe = F.substring(col, 1, 1).isin(_JAVA_WHITESPACE)
    return col.isNull() | (col == F.lit("")) | (maybe & col.rlike(_BLANK_PATTERN))


def blank_to_empty(c) -> Column:
    """Blank values become ''; every other value is kept exactly, untrimmed."""
    col = _col(c)
    return F.when(is_blank(col), F.lit("")).otherwise(col)


def utf8_or_empty(c) -> Column:
    """UTF-8 bytes of a text value; NULL becomes empty bytes (a cell value is never NULL)."""
    return F.coalesce(F.encode(_col(c), "UTF-8"), F.lit(bytearray()))


def empty_to_null(c) -> Column:
    """'' becomes NULL, as keyed tables store an empty string."""
    col = _col(c)
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def to_text(c) -> Column:
    """Any atomic value as text: plain decimal integers, 'true'/'false', NULL kept NULL."""
    return _col(c).cast("string")


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")
