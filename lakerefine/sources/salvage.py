"""Records on good pages that a pull captured after it had broken off.

A pull ends at its first failed page, so listings on the pages behind it are
missing from their day, though the answers are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.dates import utc_day
from lakerefine.functions.json_text import is_one_json_value
from lakerefine.sources import pages as PG


def completed_records(pages: DataFrame, classified: DataFrame) -> DataFrame:
    """One record per (transaction_date, id) of all good pages, read or not.

    `salvaged` says that no page kept by a pull of that day holds the id.  The
    record is the last one, by request, pull, page and position, on the kept
    pages, or on any page if salvaged.  Records without an id are left out.  A
    pull whose first page is missing has no day; its records have a null one.

    `classified` is `sources.pages.classify_pages` of the pages.
    """
    read = PG.read_pages(classified)
    days = read.groupBy("pull_id").agg(utc_day(F.max("requested_at")).alias("transaction_date"))
    kept = read.where("kept").select("pull_id", "page", "requested_at", F.lit(True).alias("landed"))
    good = pages.where((F.col("status_code") == 200) & is_one_json_value(F.col("body")) & F.json_array_length("body").isNotNull())
    good = good.select("pull_id", "page", "requested_at", "body").join(days, "pull_id", "left")
    good = good.join(kept, ["pull_id", "page", "requested_at"], "left").na.fill(False, ["landed"])
    records = PG.page_elements(good, ["requested_at", "landed"]).withColumn("id", PG.record_id(F.col("record")))
    last = F.max(F.struct("landed", "requested_at", "pull_id", "page", "position", "record")).alias("last")
    rows = records.where("id is not null").groupBy("transaction_date", "id").agg(last)
    return rows.select("transaction_date", "id", (~F.col("last.landed")).alias("salvaged"), "last.pull_id", "last.page", "last.position", "last.record")


def unreadable_pages(classified: DataFrame) -> DataFrame:
    """The pages (pull_id, page) that stay unreadable: asked for without a good
    answer, or never asked for though a later page was."""
    asked = classified.where(F.col("kind") == PG.ERROR).select("pull_id", "page")
    before = F.lag("page", 1, 0).over(Window.partitionBy("pull_id").orderBy("page"))
    gaps = classified.select("pull_id", (before + 1).alias("first"), (F.col("page") - 1).alias("last")).where("first <= last")
    return asked.unionByName(gaps.select("pull_id", F.explode(F.sequence("first", "last")).alias("page")))
