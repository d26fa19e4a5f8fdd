"""Attempt logs of a feed reader that asks for a page again when it fails.

A log has one row per attempt (see `ATTEMPT_SCHEMA`).  An attempt succeeds
when its status is 200 and its body is exactly one JSON array; the first
successful attempt at a page counts, all others are ignored.  A pull reads
pages 1, 2, ... up to the first that is not full.  If a page on the way has no
successful attempt, the pull is broken off there: it is refused as a whole,
or cut before that page.

Which attempts count is decided on small rows without bodies; only the bodies
that count are then read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.dates import utc_day
from lakerefine.functions.json_text import is_one_json_value
from lakerefine.sources import pages as PG

ATTEMPT_SCHEMA = "pull_id bigint, page int, attempt int, requested_at timestamp, status_code int, body string"

ACCEPTED, REFUSED, CUT = "accepted", "refused", "cut"


def page_answers(attempts: DataFrame, page_size: int = PG.PAGE_SIZE) -> DataFrame:
    """One row per page that was asked for: pull_id, page, `kind` as in
    `sources.pages`, and the attempt that counts with its requested_at and
    number of elements (null when none succeeded)."""
    good = (F.col("status_code") == 200) & is_one_json_value(F.col("body"))
    elements = F.when(good, F.json_array_length("body"))
    answer = F.when(elements.isNotNull(), F.struct("attempt", "requested_at", elements.alias("elements")))
    rows = attempts.groupBy("pull_id", "page").agg(F.min(answer).alias("answer")).select("pull_id", "page", "answer.*")
    kind = (
        F.when(F.col("elements").isNull(), PG.ERROR)
        .when(F.col("elements") == 0, PG.EMPTY)
        .when(F.col("elements") < page_size, PG.SHORT)
        .otherwise(PG.FULL)
    )
    return rows.withColumn("kind", kind)


def judged_pulls(answers: DataFrame, on_error: str = "raise") -> DataFrame:
    """One row per pull: its `outcome` (accepted, refused or cut), the
    `failed_page` that broke it off, `last_page` that it keeps, and the pages,
    records and transaction_date (yyyyMMdd) that it lands.

    With `on_error="raise"` a broken pull is refused and lands nothing; with
    "truncate" it is cut and lands the pages before.  `read_at` is the time of
    the last attempt that counts, whose UTC date is the pull's day.
    """
    if on_error not in ("raise", "truncate"):
        raise ValueError(f"on_error is 'raise' or 'truncate', not {on_error!r}")
    broken = F.col("end_kind") == PG.ERROR
    kept = F.when(~broken, F.col("end_page")).when(F.lit(on_error == "truncate"), F.col("end_page") - 1).otherwise(0)
    ends = PG.pull_ends(answers).select(
        "pull_id",
        F.when(~broken, ACCEPTED).otherwise(CUT if on_error == "truncate" else REFUSED).alias("outcome"),
        F.when(broken, F.col("end_page")).alias("failed_page"),
        kept.cast("int").alias("last_page"),
    )
    used = answers.join(ends, "pull_id").where("page <= last_page")
    sums = used.groupBy("pull_id").agg(
        F.count("*").alias("pages"),
        F.sum("elements").cast("bigint").alias("records"),
        F.max("requested_at").alias("read_at"),
        utc_day(F.max("requested_at")).alias("transaction_date"),
    )
    return ends.join(sums, "pull_id", "left").na.fill(0, ["pages", "records"])


def landed_pages(attempts: DataFrame, answers: DataFrame, pulls: DataFrame) -> DataFrame:
    """The pages that the judged pulls land, with their bodies, once each."""
    keys = answers.join(pulls.select("pull_id", "last_page", "transaction_date"), "pull_id").where("page <= last_page")
    bodies = attempts.select("pull_id", "page", "attempt", "body")
    chosen = bodies.join(keys.select("pull_id", "page", "attempt", "transaction_date"), ["pull_id", "page", "attempt"])
    return chosen.dropDuplicates(["pull_id", "page"])
