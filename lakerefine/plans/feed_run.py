"""From a feed to published counts in one call.

    run = run_feed(spark, "https://feed.example/v1?page={page}&per_page={per_page}", "/data/lake")
    run.pulls      # every pull: accepted, or refused with its failed page
    run.counts     # the counts published by this run

Pages are fetched with retries, complete pulls are landed as one NDJSON file
each, and every day that got records is cleaned from all its landed files and
counted.  Silver and gold of a day are replaced only after their rules pass.
A refused pull lands nothing and changes nothing for the others.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakerefine.plans import jobs as J
from lakerefine.session import materialize, new_scratch_path, table_path
from lakerefine.sources import attempts as AT
from lakerefine.sources import ndjson as N
from lakerefine.sources import pages as PG
from lakerefine.sources import tables as tb
from lakerefine.sources.feed import fetch_attempts


@dataclass(frozen=True)
class FeedRun:
    """What one run did: `pulls` has a row per pull (see
    `attempts.judged_pulls`), `counts` the published gold rows; `failed` lists
    the days that a gate refused, with their failed rules."""

    pulls: DataFrame
    counts: DataFrame
    failed: dict[str, list[dict]]


def attempt_log(spark: SparkSession, feed: str, **fetch) -> DataFrame:
    """The attempts of a feed.  An address with `{page}` is fetched now, as one
    pull; any other is the place of a Parquet log of earlier attempts."""
    if "{page}" in feed:
        return fetch_attempts(spark, feed, fetch.pop("pull_id", None) or time.time_ns(), **fetch)
    return spark.read.parquet(feed)


def run_feed(
    spark: SparkSession, feed: str, location: str, database: str | None = None, on_error: str = "raise", per_page: int = PG.PAGE_SIZE, **fetch
) -> FeedRun:
    """Land, clean, count and publish what a feed gives into the lake at
    `location`.  `fetch` goes to `feed.fetch_attempts` (tries, timeout, ...)."""
    lake = J.Lake(location, database)
    if "{page}" in feed:
        fetch["per_page"] = per_page
    attempts = attempt_log(spark, feed, **fetch)
    answers = materialize(AT.page_answers(attempts, per_page))
    pulls = materialize(AT.judged_pulls(answers, on_error))
    tb.append(spark, pulls, tb.TableSpec(f"{lake.root.rstrip('/')}/pulls", pulls.schema, ()))
    # One row per day, however many pulls there are.
    days = [row[0] for row in pulls.where("records > 0").select("transaction_date").distinct().collect()]
    if not days:
        return FeedRun(pulls, J.empty_gold(spark), {})
    records = PG.page_elements(AT.landed_pages(attempts, answers, pulls))
    N.land(PG.numbered_lines(records, per_page), lake.bronze_root)
    cleaned, counted = J.backfill(spark, N.read_days(spark, lake.bronze_root, days), lake)
    counts = counted.published_rows().select(*lake.gold.schema.names) if counted.published else J.empty_gold(spark)
    return FeedRun(pulls, counts, cleaned.failed | counted.failed)


def feed_to_gold(spark: SparkSession, data_dir: str, on_error: str = "raise") -> DataFrame:
    """The counts published from the logged attempts of a data folder."""
    return run_feed(spark, table_path(data_dir, "feed_attempts"), new_scratch_path(spark, "feed-lake"), on_error=on_error).counts
