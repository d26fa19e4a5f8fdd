"""Checks on JSON held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, white space around it
    allowed; null for null text.

    Spark's JSON parsers stop after the first complete value and ignore what
    follows, so '{"a":1}{"b":2}' or '[1] and more' would pass a plain parse.
    Here the text is parsed as the first element of an array whose second
    element is the text's own SHA-256.  That second element comes out equal
    to the digest only when the text is exactly one value: anything after
    the value either breaks the parse or shifts the digest out of place, and
    no text can hold its own digest.
    """
    digest = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    # get_json_object streams past the first element without building it, but
    # takes single-quoted text; only values with an apostrophe are parsed strictly.
    strict = F.get(F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"}), F.lit(1))
    second = F.when(F.contains(text, F.lit("'")), strict).otherwise(F.get_json_object(wrapped, "$[1]"))
    return F.when(text.isNotNull(), F.coalesce(second == digest, F.lit(False)))


# Stands before a number that is held as text; a private-use character.
MARK = "\uf8ff"
# What comes before the next number: anything but numbers, texts as a whole.
BEFORE_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def mark_numbers(text: Column) -> Column:
    """JSON text with every number as a marked string.

    Spark's JSON functions read numbers as doubles and write them anew, so
    -46.60 and 1e2 would come back as -46.6 and 100.0.  A text that already
    holds the mark is left as it is.
    """
    has_number = F.regexp_like(text, F.lit(r"[\[:,]\s*-?\d")) & ~F.contains(text, F.lit(MARK))
    return F.when(has_number, F.regexp_replace(text, BEFORE_NUMBER, f'$1"{MARK}$2"')).otherwise(text)


def unmark_numbers(value: Column) -> Column:
    """A value or JSON text taken from marked text, its numbers as they were."""
    inside = F.regexp_replace(value, f'"{MARK}([^"]*)"', "$1")
    return F.when(F.contains(value, F.lit(MARK)), F.regexp_replace(inside, f"^{MARK}(-?\\d[\\d.eE+-]*)$", "$1")).otherwise(value)
