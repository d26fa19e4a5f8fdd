"""The paged feed source fetches waves of pages from file URLs and stops at
the end of the pull."""

from __future__ import annotations

import json

import pytest

from lakerefine.sources import feed
from lakerefine.sources import pages as PG


def serve(tmp_path, sizes, broken=()):
    for n, size in enumerate(sizes, start=1):
        if n in broken:
            (tmp_path / f"page-{n}.json").write_text("<html>502 Bad Gateway</html>")
        else:
            # Made-up venues for the test.
            rows = [{"id": f"{n}-{i}", "name": "Venue", "city": "Sao X"} for i in range(size)]
            (tmp_path / f"page-{n}.json").write_text(json.dumps(rows))
    return f"file://{tmp_path}/page-{{page}}.json"


def test_waves_stop_at_short_page(spark, tmp_path):
    url = serve(tmp_path, [3, 3, 3, 3, 3, 1, 3, 3])
    capture = feed.fetch_pull(spark, url, pull_id=7, wave=2, per_page=3)
    assert sorted(r.page for r in capture.collect()) == [1, 2, 3, 4, 5, 6]
    records = PG.daily_ingest(capture, 3)
    assert records.count() == 16
    assert feed.fetch_records(spark, url, pull_id=8, wave=2, per_page=3).count() == 16


def test_missing_and_failed_pages_end_the_pull(spark, tmp_path):
    url = serve(tmp_path, [3, 3, 3], broken=(2,))
    recs = feed.fetch_records(spark, url, pull_id=1, wave=4, per_page=3, on_error="truncate")
    assert recs.count() == 3
    with pytest.raises(feed.PartialPullError):
        feed.fetch_records(spark, url, pull_id=1, wave=4, per_page=3)
    url = f"file://{tmp_path}/absent-{{page}}.json"
    assert feed.fetch_records(spark, url, pull_id=2, wave=3, per_page=3, on_error="truncate").count() == 0
