"""Completing days whose pulls broke off with what was captured behind the break."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.plans import jobs as J
from lakerefine.plans.landing import api_pages
from lakerefine.plans.publishing import fresh_lake
from lakerefine.schemas import BRONZE_FIELDS
from lakerefine.session import materialize
from lakerefine.sources import ndjson as N
from lakerefine.sources import pages as PG
from lakerefine.sources import tables as tb
from lakerefine.sources.salvage import completed_records, unreadable_pages


@dataclass(frozen=True)
class Completion:
    """What completing did: `records` has one per day and id (see
    `salvage.completed_records`), `unreadable` the pages that stay lost, and
    `published` the days cleaned and counted again."""

    records: DataFrame
    unreadable: DataFrame
    published: list[str]


def complete_days(spark: SparkSession, pages: DataFrame, lake: J.Lake) -> Completion:
    """Land the salvaged records of `pages` beside their day's landed files and
    clean and count these days again.  Ids that a day already holds are not
    landed again, so a second run changes nothing."""
    classified = materialize(PG.classify_pages(pages))
    records = materialize(completed_records(pages, classified))
    further = records.where("salvaged and transaction_date is not null")
    if tb.path_exists(spark, lake.bronze_root):
        landed = N.read_days(spark, lake.bronze_root).select("transaction_date", "id")
        further = further.join(landed, ["transaction_date", "id"], "left_anti")
    further = materialize(further)
    days = [row[0] for row in further.select("transaction_date").distinct().collect()]
    published = []
    if days:
        N.land(PG.numbered_lines(further), lake.bronze_root)
        _, counted = J.backfill(spark, N.read_days(spark, lake.bronze_root, days), lake)
        published = counted.published
    return Completion(records, unreadable_pages(classified), published)


def salvage_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured pulls, complete their days, and return one record per
    day and id, marked if it was salvaged."""
    pages, lake = api_pages(spark, data_dir), fresh_lake(spark, "salvage")
    N.land(PG.landing_lines(pages), lake.bronze_root)
    records = complete_days(spark, pages, lake).records.select("transaction_date", "salvaged", "record")
    return PG.with_record_fields(records, "record").select("transaction_date", *BRONZE_FIELDS, "salvaged")
