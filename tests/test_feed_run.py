"""A feed with failing pages goes to published counts in one call."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from lakerefine.plans.feed_run import run_feed
from lakerefine.sources import attempts as AT

SIZE = 3
START = dt.datetime(2026, 12, 2, 23, 59, tzinfo=dt.timezone.utc)


def venues(pull, page, n, city="Sao X", name="Venue"):
    """Made-up venues for the test."""
    fields = {"name": name, "brewery_type": "micro", "state_province": "Y", "city": city, "longitude": "1.5", "latitude": 2, "phone": "123-456-789"}
    return [fields | {"id": f"{pull}-{page}-{i}"} for i in range(n)]


def attempt(pull, page, number, body, status=200, seconds=0):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (pull, page, number, START + dt.timedelta(seconds=seconds), status, text)


def made_up_log():
    return [
        # Page 1 works at the second attempt; a later answer with other records does not count.
        attempt(1, 1, 1, "<html>502</html>", 502),
        attempt(1, 1, 2, venues(1, 1, SIZE)),
        attempt(1, 1, 2, venues(1, 1, SIZE)),
        attempt(1, 1, 3, venues(1, 9, SIZE, "elsewhere")),
        attempt(1, 2, 1, venues(1, 2, 2)),
        attempt(1, 3, 1, venues(1, 3, SIZE, "never read")),
        # No attempt at page 2 works, though page 3 was fetched ahead.
        attempt(2, 1, 1, venues(2, 1, SIZE, "partial")),
        attempt(2, 2, 1, None, None),
        attempt(2, 2, 2, json.dumps(venues(2, 2, SIZE)) + " more"),
        attempt(2, 3, 1, venues(2, 3, 1, "partial")),
        # Ends at an empty page after midnight.
        attempt(3, 1, 1, venues(3, 1, SIZE, "late")),
        attempt(3, 2, 1, [], seconds=120),
        # Page 1 was never asked for.
        attempt(4, 2, 1, venues(4, 2, 1, "headless")),
    ]


def saved(spark, tmp_path, rows):
    path = f"{tmp_path}/log"
    spark.createDataFrame(rows, AT.ATTEMPT_SCHEMA).repartition(3).write.parquet(path)
    return path


def counts_of(run):
    return {(r.transaction_date, r.city): r.brewery_count for r in run.counts.collect()}


def test_complete_pulls_are_published_and_others_refused(spark, tmp_path):
    run = run_feed(spark, saved(spark, tmp_path, made_up_log()), f"{tmp_path}/lake", per_page=SIZE)
    assert counts_of(run) == {("2026-12-02", "sao x"): 5, ("2026-12-03", "late"): 3}
    pulls = {r.pull_id: (r.outcome, r.failed_page, r.records) for r in run.pulls.collect()}
    assert pulls == {1: ("accepted", None, 5), 2: ("refused", 2, 0), 3: ("accepted", None, 3), 4: ("refused", 1, 0)}
    files = [p for p in (tmp_path / "lake" / "bronze").rglob("part-*")]
    assert Counter(p.parent.name for p in files) == {"pull_id=1": 1, "pull_id=3": 1}


def test_truncating_keeps_the_pages_before(spark, tmp_path):
    run = run_feed(spark, saved(spark, tmp_path, made_up_log()), f"{tmp_path}/lake", per_page=SIZE, on_error="truncate")
    assert counts_of(run)[("2026-12-02", "partial")] == 3
    assert {r.pull_id: r.last_page for r in run.pulls.where("outcome = 'cut'").collect()} == {2: 1, 4: 0}
    with pytest.raises(ValueError, match="on_error"):
        run_feed(spark, f"{tmp_path}/log", f"{tmp_path}/lake", on_error="ignore")


def test_a_failed_gate_publishes_nothing_of_its_day(spark, tmp_path):
    rows = [attempt(1, 1, 1, venues(1, 1, 1, name=None)), attempt(2, 1, 1, venues(2, 1, 1), seconds=120)]
    run = run_feed(spark, saved(spark, tmp_path, rows), f"{tmp_path}/lake")
    assert counts_of(run) == {("2026-12-03", "sao x"): 1} and list(run.failed) == ["2026-12-02"]
    assert not (tmp_path / "lake" / "silver" / "transaction_date=2026-12-02").exists()


def test_only_refused_pulls_change_nothing(spark, tmp_path):
    run = run_feed(spark, saved(spark, tmp_path, [attempt(1, 1, 1, None, None)]), f"{tmp_path}/lake")
    assert run.counts.count() == 0 and [p.name for p in (tmp_path / "lake").iterdir()] == ["pulls"]


def test_a_live_feed_is_asked_again(spark, tmp_path):
    """Page 4 is no page; the address names files in place of a server."""
    for page, n in enumerate([SIZE, SIZE, 1], 1):
        (tmp_path / f"{page}.json").write_text(json.dumps(venues(1, page, n)))
    url = f"file://{tmp_path}/{{page}}.json"
    run = run_feed(spark, url, f"{tmp_path}/lake", per_page=SIZE, wave=2, tries=2, pause=0)
    assert sum(counts_of(run).values()) == 7
    (tmp_path / "2.json").write_text("[1, 2")
    run = run_feed(spark, url, f"{tmp_path}/lake2", per_page=SIZE, wave=2, tries=2, pause=0)
    assert [(r.outcome, r.failed_page) for r in run.pulls.collect()] == [("refused", 2)]
