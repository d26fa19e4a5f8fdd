"""Pages asked for twice, elements that are no records, lines in loose JSON,
and runs that stop while they write.  All rows here are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lakerefine.plans import jobs as J
from lakerefine.plans import publishing as P
from lakerefine.plans.cleaning import bronze
from lakerefine.sources import pages as PG
from lakerefine.sources import tables as tb

PAGES = "pull_id bigint, page int, requested_at timestamp, status_code int, body string"


def _pages(spark, *responses):
    at = dt.datetime(2026, 12, 1, 1)
    rows = [(1, page, at + dt.timedelta(seconds=i), status, body) for i, (page, status, body) in enumerate(responses)]
    return spark.createDataFrame(rows, PAGES)


def test_a_page_asked_for_twice_gives_its_last_response(spark):
    first, second = (json.dumps([{"id": x} for x in ids]) for ids in ("ab", "cd"))
    end = json.dumps([{"id": "e"}])
    pages = _pages(spark, (1, 200, first), (2, 502, "Bad Gateway"), (1, 200, second), (2, 200, end), (2, 200, end))
    got = PG.daily_ingest(pages, page_size=2).select("page", "position", "id").collect()
    assert sorted(map(tuple, got)) == [(1, 0, "c"), (1, 1, "d"), (2, 0, "e")]
    receipt = PG.pull_receipts(pages, page_size=2).first()
    assert (receipt.pages_read, receipt.records, receipt.stop_reason) == (2, 3, "short")


def test_elements_that_are_no_objects_and_repeated_keys_still_land(spark):
    pages = _pages(spark, (1, 200, '[{"id":"a","id":"b"}, 7, null, "text", {"id":"c"}]'))
    lines = [json.loads(r.line) for r in PG.landing_lines(pages).orderBy("line_no").collect()]
    assert [x.get("id") for x in lines] == ["b", None, None, None, "c"]
    assert {x["transaction_date"] for x in lines} == {"20261201"}


def test_a_rerun_clears_what_a_stopped_write_left(spark, small_dir):
    rows = bronze(spark, small_dir)
    lake = P.fresh_lake(spark)
    day = J.clean_days(spark, rows, lake).published[-1]

    def ids():
        return sorted(r[0] for r in tb.read_table(spark, lake.silver).where(F.col("transaction_date") == day).select("id").collect())

    clean = ids()
    P.leave_half_written(spark, rows, lake, day)
    assert len(clean) < len(ids()) < 2 * len(clean)
    J.clean_days(spark, rows, lake, [day])
    assert ids() == clean


def test_a_stopped_write_leaves_one_file_in_each_folder(spark, small_dir):
    """However many tasks clean the day's listings."""
    rows = bronze(spark, small_dir)
    lake = P.fresh_lake(spark, "stopped")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        P.leave_half_written(spark, rows, lake, P.latest_day(rows))
    finally:
        spark.conf.unset(key)
    files = [r[0].rsplit("/", 1)[0] for r in spark.read.parquet(lake.silver.location).select("_metadata.file_path").distinct().collect()]
    assert files and len(files) == len(set(files))
