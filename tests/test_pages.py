"""Stop rules of a paged pull, on made-up page captures."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lakerefine.sources import pages as PG


def page(pull, n, size=None, status=200, body=None, minute=0):
    if size is not None:
        body = json.dumps([{"id": f"{pull}-{n}-{i}", "name": "x", "longitude": 1.5} for i in range(size)])
    at = dt.datetime(2026, 12, 2, 3, minute, n, tzinfo=dt.timezone.utc)
    return (pull, n, at, status, f"https://feed.example/v1?page={n}", body)


SCHEMA = "pull_id bigint, page int, requested_at timestamp, status_code int, request_url string, body string"


def receipts(spark, rows, page_size=4):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.pull_id: r for r in PG.pull_receipts(df, page_size).collect()}, df


@pytest.mark.parametrize(
    "sizes, records, reason",
    [
        ([4, 4, 2], 10, "short"),
        ([4, 4, 0], 8, "empty"),
        ([4, 2, 4], 6, "short"),
        ([4, 4], 8, "error"),  # the page after the last one was never captured
    ],
)
def test_stop_rules(spark, sizes, records, reason):
    got, df = receipts(spark, [page(1, i + 1, s) for i, s in enumerate(sizes)])
    assert (got[1].records, got[1].stop_reason) == (records, reason)
    assert PG.daily_ingest(df, 4).count() == records


def test_failed_and_missing_pages_end_the_pull(spark):
    rows = [
        page(1, 1, 4), page(1, 2, status=502, body="<html>bad gateway</html>"), page(1, 3, 4),
        page(2, 1, 4), page(2, 2, status=None, body=None), page(2, 3, 1),
        page(3, 1, 4), page(3, 3, 2),  # page 2 missing
        page(4, 1, 4), page(4, 2, body='[{"id": "cut'),  # cut off mid-way
        page(5, 2, 4),  # page 1 missing
    ]
    got, df = receipts(spark, rows)
    assert {p: (r.pages_read, r.records, r.stop_reason) for p, r in got.items()} == {
        1: (1, 4, "error"), 2: (1, 4, "error"), 3: (1, 4, "error"), 4: (1, 4, "error"), 5: (0, 0, "error"),
    }
    kept = {(r.pull_id, r.page) for r in PG.kept_pages(df, 4).collect()}
    assert kept == {(1, 1), (2, 1), (3, 1), (4, 1)}


def test_repeated_responses_count_once(spark):
    rows = [page(1, 1, 4), page(1, 1, 4), page(1, 2, 3), page(1, 2, 3)]
    got, df = receipts(spark, rows)
    assert got[1].records == 7
    assert PG.daily_ingest(df, 4).count() == 7


def test_records_are_stamped_with_the_last_read_day(spark):
    late = (1, 2, dt.datetime(2026, 12, 3, 0, 0, 1, tzinfo=dt.timezone.utc), 200, "u", json.dumps([{"id": "z", "transaction_date": "19990101", "extra": {"a": [1]}}]))
    df = spark.createDataFrame([page(1, 1, 4), late], SCHEMA)
    stamped = PG.stamp_ingest_date(df, 4).collect()
    assert {r.transaction_date for r in stamped} == {"20261203"}
    assert {r.replaced for r in stamped} == {None, "19990101"}
    lines = {r.line_no: json.loads(r.line) for r in PG.landing_lines(df, 4).collect()}
    assert sorted(lines) == [1, 2, 3, 4, 5]
    assert lines[5] == {"id": "z", "transaction_date": "20261203", "extra": {"a": [1]}}


def test_page_records_keeps_unknown_keys_in_order(spark):
    body = json.dumps([{"id": "a", "street": "x", "tags": ["t"], "name": "n"}, {"id": None}])
    df = spark.createDataFrame([(1, 1, dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc), 200, "u", body)], SCHEMA)
    got = sorted(PG.page_records(df).collect(), key=lambda r: r.position)
    assert [r.extra_keys for r in got] == [["street", "tags"], []]
    assert [r.id for r in got] == ["a", None]


def test_elements_that_are_no_objects_have_no_fields(spark):
    """Made-up page with numbers, texts (one that reads like an object) and null among its records."""
    body = json.dumps([{"id": "a"}, 5, '{"id": "no record"}', None, ["x"], {"id": "b"}])
    df = spark.createDataFrame([page(1, 1, body=body)], SCHEMA)
    assert [r.id for r in PG.daily_ingest(df, 200).orderBy("position").collect()] == ["a", None, None, None, None, "b"]
    lines = [json.loads(r.line) for r in PG.landing_lines(df, 200).orderBy("line_no").collect()]
    stamp = {"transaction_date": "20261202"}
    assert lines == [{"id": "a"} | stamp, stamp, stamp, stamp, stamp, {"id": "b"} | stamp]
