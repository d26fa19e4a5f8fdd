"""Lookup queries: one lookup, a logged batch of lookups, and their JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.operators import lookup as L
from lakerefine.operators import profile as P
from lakerefine.plans import jobs as J
from lakerefine.plans.cleaning import bronze
from lakerefine.plans.publishing import fresh_lake
from lakerefine.session import materialize, read_input
from lakerefine.sources import tables as tb


def published(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """The counts every bronze day publishes (snapshot scope), materialised
    once in the checkpoint folder like the published table they stand for.
    With a `date`, only that day's rows are read, cleaned and counted."""
    rows = bronze(spark, data_dir)
    if date:
        rows = rows.where(F.col("transaction_date") == date.replace("-", ""))
    return materialize(L.published_counts(rows))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "lookup_requests")


def summary_lookup(spark: SparkSession, data_dir: str, date: str | None = None, city: str | None = None) -> DataFrame:
    """At most 100 published count rows matching the optional day and city."""
    return L.lookup(published(spark, data_dir, date), date, city)


def batch_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered exactly, at most 100 rows each."""
    return L.batch_lookup(requests(spark, data_dir), published(spark, data_dir))


def lookup_folded_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch lookups with the city parameter folded like the stored cities."""
    return L.batch_lookup(requests(spark, data_dir), published(spark, data_dir), city_param=L.folded_city_param())


def lookup_json_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's answer rendered as the endpoint's JSON array."""
    reqs = requests(spark, data_dir)
    return L.json_responses(reqs, L.batch_lookup(reqs, published(spark, data_dir)))


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts of every day to the summary table, then say from that
    table alone what every logged request found, or why it found nothing."""
    lake = fresh_lake(spark, "outcomes")
    J.backfill(spark, bronze(spark, data_dir), lake)
    return L.lookup_outcomes(requests(spark, data_dir), tb.read_table(spark, lake.gold))


def filter_optional_equals(spark: SparkSession, data_dir: str, day: str | None = None, city: str | None = None) -> DataFrame:
    """Bronze rows equal to each given parameter; no parameter keeps all."""
    return L.filter_optional_equals(bronze(spark, data_dir), {"transaction_date": day, "city": city})


def limit_rows(spark: SparkSession, data_dir: str, n: int = L.LOOKUP_LIMIT) -> DataFrame:
    """At most n unchanged bronze rows, in no particular order."""
    return L.limit_rows(bronze(spark, data_dir), n)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published count row with its JSON object rendering."""
    counts = published(spark, data_dir)
    return counts.select(
        "transaction_date", "state_province", "brewery_type", "city", L.json_object().alias("json")
    )


def place_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of every published count."""
    return P.place_count_drift(published(spark, data_dir))
