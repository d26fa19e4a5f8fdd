"""Text, number and day functions against plain-Python references."""

from __future__ import annotations

import math
import random
import re

from lakerefine.functions.dates import run_date_of, utc_day
from lakerefine.functions.numbers import to_double
from lakerefine.functions.text import ascii_fold, fold_tables, fold_text, place_key, strip_hyphens

SAMPLES = [
    "São Vicente do Ribeirão",
    "SAO VICENTE DO RIBEIRAO",
    "Gießen",
    "Łódź",
    "Mount Riv’alßtal",
    "Ærøskøbing",
    "Đakovo Þórshöfn ıi",
    "ǆungla ﬁne ﬂow",
    "école",  # a decomposed accent: base letter plus combining mark
    "Αθήνα Москва́",
    "  padded  ",
    "",
    "plain ascii 123 -/'",
    "“quoted” – and — dashes ‘single’",
]


def test_fold_matches_python_reference(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    got = {r.s: r.f for r in df.select("s", ascii_fold("s").alias("f")).collect()}
    for s in SAMPLES:
        assert got[s] == fold_text(s), s
    assert got[None] is None


def test_fold_is_idempotent_and_keeps_ascii():
    matching, replacement, expansions = fold_tables()
    for ch, out in zip(matching, replacement):
        assert fold_text(out) == out
    for ch, out in expansions:
        assert fold_text(out) == out
    ascii_text = "".join(chr(c) for c in range(128))
    assert fold_text(ascii_text) == ascii_text


def test_fold_table_covers_every_single_character_fold():
    matching, replacement, _ = fold_tables()
    table = dict(zip(matching, replacement))
    for cp in (0xE9, 0x1E9E, 0x0301, 0x1D400, 0x00BD, 0xFF21):
        ch = chr(cp)
        folded = fold_text(ch)
        if len(folded) <= 1 and folded != ch:
            assert table.get(ch, "") == folded


def test_place_key_folds_case_and_accents_but_keeps_spaces(spark):
    df = spark.createDataFrame([("São X",), ("SAO X",), ("sao x",), ("Sao X ",), ("",)], "s string")
    keys = [r.k for r in df.select(place_key("s").alias("k")).collect()]
    assert keys[:3] == ["sao x"] * 3
    assert keys[3] == "sao x "
    assert keys[4] == ""


def test_strip_hyphens_only_removes_ascii_hyphen(spark):
    df = spark.createDataFrame([("555-01-00",), ("+1 (555) 010‐0",), ("",), (None,)], "s string")
    got = [r.p for r in df.select(strip_hyphens("s").alias("p")).collect()]
    assert got == ["5550100", "+1 (555) 010‐0", "", None]


def test_to_double_accepts_decimals_only(spark):
    cases = {
        "-46.6": -46.6,
        " 12.5 ": 12.5,
        "\t180\t": 180.0,
        "-90.000": -90.0,
        "1e3": 1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "NaN": "nan",
        "": None,
        "n/a": None,
        "12,5": None,
        "1.5d": None,
        "Infinity": None,
        "0x10": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", to_double("s").alias("v")).collect()}
    for text, want in cases.items():
        if want == "nan":
            assert math.isnan(got[text])
        else:
            assert got[text] == want, text



def _python_double(text):
    """What to_double means, in plain Python: a decimal number with white
    space around it, or the word NaN."""
    if text is None:
        return None
    space = "[ \\t\\n\\x0b\\f\\r]*"
    m = re.fullmatch(space + r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + space, text)
    if m:
        return float(m.group(1))
    if re.fullmatch(space + "NaN" + space, text):
        return math.nan
    return None


def test_to_double_agrees_with_a_plain_definition_on_random_text(spark):
    rng = random.Random(11)
    alphabet = list("0123456789+-.eE") + list(" \t\n\x0b\f\r\x01\x1c") + list("dfNaIn,_x")
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(20000)]
    texts += ["NaN", " NaN\t", "nan", "Infinity", "1e400", "-0", "0x1p3", "\u0661\u0662", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", to_double("s").alias("v")).collect()}
    for i, text in enumerate(texts):
        want = _python_double(text)
        if want is not None and math.isnan(want):
            assert got[i] is not None and math.isnan(got[i]), repr(text)
        else:
            assert got[i] == want, repr(text)

def test_day_formats(spark):
    df = spark.createDataFrame([("20261201",), ("2026120",), (None,)], "d string")
    got = [r.r for r in df.select(run_date_of("d").alias("r")).collect()]
    assert got == ["2026-12-01", None, None]


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-12-02 23:30:00 UTC' AS ts")
        assert df.select(utc_day("ts").alias("d")).first().d == "20261202"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")



def test_fold_equals_the_python_fold_for_every_character(spark):
    points = [c for c in range(1, 0x110000) if not 0xD800 <= c <= 0xDFFF and (c < 0x30000 or 0xE0000 <= c < 0xE0200)]
    texts = ["".join(map(chr, points[i : i + 40])) for i in range(0, len(points), 40)] + [chr(c) for c in points[:0x2400]]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ascii_fold("t").alias("folded")).collect()
    assert [r.t for r in rows if r.folded != fold_text(r.t)] == []
