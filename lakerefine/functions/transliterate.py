"""Transliteration of any script to ASCII, derived from Unicode character names.

The fold of `functions.text` keeps letters of other scripts.  This module
goes further and spells every character in ASCII, so names written in
Greek, Cyrillic, kana or Hangul still get a Latin key.  The character table
is built once from `unicodedata` by rules on the character names:

* characters whose fold is already ASCII keep that fold;
* syllabic scripts (hiragana, katakana, Hangul syllables) spell the syllable
  their name gives ("HIRAGANA LETTER KA" -> "ka");
* alphabetic letters ("GREEK SMALL LETTER THETA", "CYRILLIC CAPITAL LETTER
  ZHE") spell the sound their letter name starts with: a leading digraph
  such as th, ph, ch, ps, zh, kh, ts, sh or shch, a y-vowel pair, the
  consonant of an e-consonant name ("EL" -> "l"), otherwise the first
  letter; capitals stay capital;
* signs with no sound (hard and soft signs, combining marks) and every other
  character without such a name are dropped, so the result is pure ASCII.

This is an approximation of dedicated transliteration tables, and ideographs
(which need a reading dictionary) are dropped.  It runs as an Arrow-batched
pandas UDF; apply it to distinct values (place spellings) rather than to
every row.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakerefine.functions.text import fold_char

# Leading letter groups of letter names that stand for one sound.
DIGRAPHS = ("SHCH", "TH", "PH", "CH", "PS", "ZH", "KH", "TS", "SH", "GH", "DZ")
SILENT = ("HARD SIGN", "SOFT SIGN")
SYLLABIC = ("HIRAGANA LETTER ", "KATAKANA LETTER ", "HANGUL SYLLABLE ")
LETTER_NAME = re.compile(r"^[A-Z]+(?: [A-Z]+)*? (CAPITAL|SMALL)? ?LETTER (?:FINAL |SMALL )?([A-Z]+(?: [A-Z]+)?)$")
VOWELS = "AEIOU"


def _spell_letter(name: str) -> str:
    word = name.split(" ")[-1]
    for sign in SILENT:
        if name.endswith(sign):
            return ""
    for d in DIGRAPHS:
        if word.startswith(d):
            return d
    if len(word) >= 2 and word[0] == "Y" and word[1] in VOWELS:
        return word[:2]
    if len(word) == 2 and word[0] == "E" and word[1] not in VOWELS:
        return word[1]
    return word[0]


def spell_char(ch: str) -> str:
    """ASCII spelling of one character ('' when there is none)."""
    folded = fold_char(ch)
    if folded.isascii():
        return folded
    # An accented letter is named after its base letter (eta with tonos -> eta).
    name = unicodedata.name(folded if len(folded) == 1 else ch, "")
    for prefix in SYLLABIC:
        if name.startswith(prefix):
            return name[len(prefix):].replace("SMALL ", "").lower()
    m = LETTER_NAME.match(name)
    if not m:
        return ""
    spelled = _spell_letter(m.group(2))
    return spelled.lower() if m.group(1) != "CAPITAL" else spelled.capitalize()


class _Spellings(dict):
    """Code point -> ASCII spelling, filled in as characters are met."""

    def __missing__(self, cp: int) -> str:
        value = chr(cp) if cp < 0x80 else spell_char(chr(cp))
        self[cp] = value
        return value


@functools.lru_cache(maxsize=1)
def spelling_table() -> dict[int, str]:
    """The shared table of one Python process."""
    return _Spellings()


def transliterate_text(text: str | None) -> str | None:
    if text is None:
        return None
    return text.translate(spelling_table())


def transliterate(col: Column | str) -> Column:
    """ASCII spelling of a text column in any script; null stays null."""
    from lakerefine.tasks import ship_package

    ship_package()

    @F.pandas_udf("string")
    def _spell(s: pd.Series) -> pd.Series:
        return s.map(transliterate_text, na_action="ignore")

    c = F.col(col) if isinstance(col, str) else col
    return _spell(c)
