"""Line audits of landed NDJSON against plain-Python parsing: which lines
are JSON objects, blank or malformed, and which keys the schema lacks."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakerefine.functions.json_text import is_one_json_value
from lakerefine.sources import pages as PG

SPACE = " \t\n\x0b\f\r"

# Lines made up for the test: objects, blanks, cut-off and non-object JSON.
MADE_UP = [
    '{"id": "a1", "name": "Bräu", "city": "São Paulo"}',
    '  {"id": "a2", "rating": 4.5, "tags": ["x"], "open": true, "owner": null}  ',
    '{"id": "a3", "geo": {"lat": 1}, "rating": "high"}',
    "",
    "   ",
    None,
    '[{"id": "a4"}]',
    '"just text"',
    "42",
    '{"id": "a5", "name": "cut',
    '{"id": "a6"} trailing',
    '{"id": "a7"}{"id": "a8"}',
    "not json at all",
    '{"id": "a9"}]{"id": "b9"}',
    '{"id": "a10"},{"id": "b10"}',
]


def python_object(line):
    """The parsed object when the line is exactly one JSON object, else None."""
    if line is None or line.strip(SPACE) == "":
        return None

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(line.strip(SPACE), parse_constant=no_constants)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def lines_frame(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/bronze_lines.parquet", columns=["transaction_date", "source_file", "line"]).to_pylist()
    rows += [{"transaction_date": "20990101", "source_file": f"made-up-{i % 3}", "line": l} for i, l in enumerate(MADE_UP)]
    df = spark.createDataFrame([(r["transaction_date"], r["source_file"], r["line"]) for r in rows],
                               "transaction_date string, source_file string, line string")
    return rows, df


# Texts made up for the test: single values, and values with more after them.
VALUE_TEXTS = [
    "[]", "[1, 2]", ' [{"a": "]"}] ', "{}", '"s"', "3", "null", "true",
    "[1] x", "[1],[2]", "[1]]", '{"a":1}{"b":2}', "[1", "", "  ", "nul", "[1]\n[2]",
]


def test_one_json_value_agrees_with_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(VALUE_TEXTS)] + [(len(VALUE_TEXTS), None)], "i int, t string")
    got = {r.i: r.ok for r in df.select("i", is_one_json_value(F.col("t")).alias("ok")).collect()}
    for i, text in enumerate(VALUE_TEXTS):
        try:
            json.loads(text.strip(SPACE))
            want = True
        except ValueError:
            want = False
        assert got[i] is want, repr(text)
    assert got[len(VALUE_TEXTS)] is None


def test_a_page_body_with_text_after_the_array_is_an_error(spark):
    # Page responses made up for the test.
    pages = spark.createDataFrame(
        [(1, 1, 200, "[{}, {}]"), (1, 2, 200, "[{}] junk"), (1, 3, 200, "[]"), (1, 4, 200, "[{}],[{}]")],
        "pull_id long, page int, status_code int, body string",
    ).withColumn("requested_at", F.current_timestamp())
    kinds = {r.page: r.kind for r in PG.classify_pages(pages, page_size=2).collect()}
    assert kinds == {1: PG.FULL, 2: PG.ERROR, 3: PG.EMPTY, 4: PG.ERROR}
    records = PG.explode_records(pages).groupBy("page").count().collect()
    assert {r.page: r["count"] for r in records} == {1: 2}
