"""Tolerant number parsing for text fields of the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space allowed around a number: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
# Every character a decimal number with sign, fraction and exponent can hold.
NUMBER_CHARS = "0123456789+-.eE"


def to_double(col: Column | str) -> Column:
    """Text to double: a decimal number (optional sign, fraction and
    exponent, white space around it allowed) becomes its value, 'NaN'
    becomes NaN, anything else (null, '', 'n/a', '12,5', '1.5d', 'Infinity')
    becomes null.

    Text made only of number characters is either a decimal number or not a
    number at all, and `try_cast` tells the two apart; the character test
    keeps out what a plain cast would also accept ('Infinity', '1.5d').  It
    is a native expression, with no regular expression per row, and never
    fails, whatever the session's ANSI setting.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c, F.lit(WHITE_SPACE))
    numeric = (F.length(text) > 0) & (F.translate(text, NUMBER_CHARS, "") == "")
    return (
        F.when(numeric, text.try_cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def in_range(value: Column, lo: float, hi: float, inclusive: bool = True) -> Column:
    """True when lo <= value <= hi (or strictly between); null and NaN give False."""
    ok = value.between(lo, hi) if inclusive else (value > lo) & (value < hi)
    return F.coalesce(ok & ~F.isnan(value), F.lit(False))
