"""Text normalisation as native Spark Column expressions.

Place names arrive in many spellings of one place ("São Paulo", "SAO PAULO",
"Sao Paulo").  `ascii_fold` maps them to plain Latin letters and `place_key`
lower-cases the result, so the spellings share one key.  Both compile to
`translate` and `replace` calls, which run inside whole-stage code generation
with no Python worker.

The fold is: decompose each character to Unicode NFKD, drop combining marks,
then apply the letter replacements below.  Because decomposition and mark
removal act on one character at a time, the fold of a string is the
concatenation of the folds of its characters, so it can be expressed as a
character table.  The table is derived from Python's `unicodedata` when the
module is imported; nothing is typed in by hand except the replacements.
"""

from __future__ import annotations

import functools
import json
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and punctuation that NFKD leaves alone, and what the fold makes of
# them: sharp s, ae and oe ligatures, slashed o, barred l, d with stroke, eth,
# thorn, dotless i, curly single and double quotes, en and em dash.
LETTER_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "þ": "th",
    "œ": "oe",
    "Œ": "OE",
    "ı": "i",
    "’": "'",
    "‘": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "-",
}


def fold_char(ch: str) -> str:
    """The fold of one character, as plain Python (used to build the table)."""
    out = []
    for part in unicodedata.normalize("NFKD", ch):
        if unicodedata.category(part).startswith("M"):
            continue
        out.append(LETTER_REPLACEMENTS.get(part, part))
    return "".join(out)


def fold_text(text: str | None) -> str | None:
    """Python reference of the fold for a whole string; null stays null."""
    if text is None:
        return None
    return "".join(fold_char(ch) for ch in text)


def _is_latin_block(cp: int) -> bool:
    # Basic Latin to Latin Extended-B, IPA and spacing modifiers, Latin
    # Extended Additional, general punctuation and the Latin ligatures.
    return (
        cp < 0x0300
        or 0x1E00 <= cp <= 0x1EFF
        or 0x2000 <= cp <= 0x206F
        or 0xFB00 <= cp <= 0xFB06
    )


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(matching, replacement, expansions) for the native fold.

    `matching`/`replacement` feed `translate`: characters whose fold is one
    character map to it, characters whose fold is empty (combining marks)
    come last and are deleted.  `expansions` lists characters of the Latin
    blocks whose fold is longer than one character (ß -> ss, ǆ -> dz, ﬁ -> fi);
    they are applied with `replace` before the table.
    """
    one_from, one_to, dropped, expansions = [], [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        # Characters with no decomposition, no mark and no replacement fold
        # to themselves; checking that first skips most of the code space.
        if not unicodedata.decomposition(ch) and ch not in LETTER_REPLACEMENTS:
            if not unicodedata.category(ch).startswith("M"):
                continue
        folded = fold_char(ch)
        if folded == ch:
            continue
        if len(folded) == 1:
            one_from.append(ch)
            one_to.append(folded)
        elif not folded:
            dropped.append(ch)
        elif _is_latin_block(cp) or ch in LETTER_REPLACEMENTS:
            expansions.append((ch, folded))
    return "".join(one_from + dropped), "".join(one_to), tuple(expansions)


#: Hangul syllables are numbered by their first, middle and last letter.
FIRST_SYLLABLE, LAST_SYLLABLE = 0xAC00, 0xD7A3
_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


@functools.lru_cache(maxsize=1)
def rare_folds() -> dict[str, str]:
    """Characters outside the Latin blocks that fold to several characters,
    such as Roman numerals and squared units; Hangul syllables follow a rule."""
    found = {}
    for cp in range(0x300, 0x110000):
        if _is_latin_block(cp) or FIRST_SYLLABLE <= cp <= LAST_SYLLABLE or not unicodedata.decomposition(chr(cp)):
            continue
        folded = fold_char(chr(cp))
        if len(folded) > 1:
            found[chr(cp)] = folded
    return found


def _fold_rare(text: Column) -> Column:
    """The text with its rare characters folded one by one."""
    table = F.from_json(F.lit(json.dumps(rare_folds())), "map<string,string>")

    def fold(ch: Column) -> Column:
        number = F.ascii(ch) - FIRST_SYLLABLE
        lead, vowel, tail = F.floor(number / 588), F.floor(number % 588 / 28), number % 28

        def letter(letters: str, at: Column) -> Column:
            return F.substring(F.lit(letters), at.cast("int"), F.lit(1))

        last = F.when(tail > 0, letter(_TAILS, tail)).otherwise("")
        syllable = F.concat(letter(_LEADS, lead + 1), letter(_VOWELS, vowel + 1), last)
        return F.when(number.between(0, LAST_SYLLABLE - FIRST_SYLLABLE), syllable).otherwise(F.coalesce(F.try_element_at(table, ch), ch))

    return F.array_join(F.transform(F.split(text, ""), fold), "")


def ascii_fold(col: Column | str) -> Column:
    """Fold a text column to Latin letters, keeping case and white space.

    Null stays null.  Characters of other scripts keep their base letters:
    Greek and Cyrillic lose their accents, Hangul syllables become letters.
    """
    c = F.col(col) if isinstance(col, str) else col
    matching, replacement, expansions = fold_tables()
    expanded = c
    for src, dst in expansions:
        expanded = F.replace(expanded, F.lit(src), F.lit(dst))
    # Only values holding one of the expanding characters pay for the
    # replace chain; deleting those characters with one translate and
    # comparing lengths decides, which is far cheaper than a regex.
    has_expansion = F.length(F.translate(c, "".join(src for src, _ in expansions), "")) != F.length(c)
    folded = F.translate(F.when(has_expansion, expanded).otherwise(c), matching, replacement)
    # Most texts are plain ASCII by now, which their length in bytes shows.
    return F.when(F.octet_length(folded) > F.length(folded), _fold_rare(folded)).otherwise(folded)


def place_key(col: Column | str) -> Column:
    """City or state key: fold, then lower-case.  No trimming."""
    return F.lower(ascii_fold(col))


def strip_hyphens(col: Column | str) -> Column:
    """Remove every '-' (U+002D); other dash characters and spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "-", "")


def lowercase(col: Column | str) -> Column:
    """Lower-case the whole value with Unicode's default case mapping."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def is_blank(col: Column | str) -> Column:
    """True for '' or white space only; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_like(c, F.lit(r"^\s*$"))
