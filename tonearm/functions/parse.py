"""Column expressions for the delimited and tuple-formatted text the listening jobs exchange."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647


def strip_chars(col: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col, chars, "")


def strip_tuple_text(col: Column) -> Column:
    """Delete parentheses, spaces and single quotes from a legacy tuple line."""
    return strip_chars(col, "() '")


def trim_ends(col: Column, chars: str = " \t\r\n") -> Column:
    """Trim the given characters (default space, tab, CR, LF) from both ends."""
    return F.btrim(col, F.lit(chars))


def ascii_uint_to_int(text: Column) -> Column:
    """Parse one or more ASCII digits to int; null when not digits or above 2^31 - 1."""
    digits_ok = text.rlike(r"\A[0-9]+\z")
    significant = F.regexp_replace(text, "^0+(?=[0-9])", "")
    fits = (F.length(significant) < 10) | (
        (F.length(significant) == 10) & (significant <= F.lit(str(INT_MAX)))
    )
    return F.when(digits_ok & fits, significant.cast("int"))
