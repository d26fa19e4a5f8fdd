"""Queries over the landed bronze records: the cleaning steps one by one.

Every function takes `(spark, data_dir)`, reads the `bronze_records` table of
that folder and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakerefine.functions.dates import run_date_of
from lakerefine.functions.text import lowercase, strip_hyphens
from lakerefine.functions.transliterate import transliterate
from lakerefine.operators import profile as P
from lakerefine.operators.linking import duplicate_groups
from lakerefine.operators import refine as R
from lakerefine.schemas import BRONZE_FIELDS
from lakerefine.session import new_scratch_path, read_input
from lakerefine.sources import tables as tb


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bronze records of a data folder, bronze columns only."""
    return R.bronze_columns(read_input(spark, data_dir, "bronze_records"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven columns the cleaning job uses, values untouched."""
    return R.project_columns(bronze(spark, data_dir))


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude as doubles; text that is no number becomes null."""
    df = bronze(spark, data_dir).select("id", "transaction_date", "source_file", "longitude", "latitude")
    return R.cast_coordinates(df)


def filter_longitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_longitude(bronze(spark, data_dir))


def filter_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_latitude(bronze(spark, data_dir))


def filter_phone_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_phone_present(bronze(spark, data_dir))


def filter_phone_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_phone_length(bronze(spark, data_dir))


def strip_phone_hyphens(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir).select(
        "id", "transaction_date", "source_file", strip_hyphens("phone").alias("phone")
    )


def lowercase_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir).select(
        "id", "transaction_date", "source_file", lowercase("website_url").alias("website_url")
    )


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct city or state spelling and its Latin-letter fold."""
    return P.fold_values(bronze(spark, data_dir))


def normalize_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw (city, state) pair with its city and state keys."""
    return P.normalize_place(bronze(spark, data_dir))


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze day with the run date the clean and summary tables store."""
    days = bronze(spark, data_dir).select("transaction_date").distinct()
    return days.select("transaction_date", run_date_of("transaction_date").alias("run_date"))


def valid_listing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_listing_filter(bronze(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bronze row per (day, id), all columns from one copy."""
    return R.dedup(bronze(spark, data_dir), ["transaction_date", "id"])


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings per day by type, state and city, before any gate."""
    return R.count_by_group(R.clean_listings(bronze(spark, data_dir)))


def rejected_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected bronze row by day and read the table back."""
    rejected = R.rejected_rows(bronze(spark, data_dir))
    spec = tb.quarantine_spec(new_scratch_path(spark, "quarantine"))
    tb.append(spark, rejected, spec)
    return tb.read_table(spark, spec).select(*BRONZE_FIELDS, "transaction_date", "source_file", "reason")


def place_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.place_spelling_groups(bronze(spark, data_dir))


def pull_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pull_conflicts(bronze(spark, data_dir))


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.completeness_profile(bronze(spark, data_dir))


def listing_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.listing_lifespan(bronze(spark, data_dir))


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.bronze_file_inventory(bronze(spark, data_dir))


def approx_distinct_listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_by_place(bronze(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_count_quantiles(R.count_by_group(R.clean_listings(bronze(spark, data_dir))))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that probably name the same venue, linked by phone or website."""
    return duplicate_groups(R.valid_listing_filter(bronze(spark, data_dir)))


def ascii_fold_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct city or state spelling and its ASCII spelling in any script."""
    values = P.fold_values(bronze(spark, data_dir)).select("value")
    return values.select("value", transliterate("value").alias("ascii"))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bronze rows per day and reason."""
    return P.rejection_summary(R.rejected_rows(bronze(spark, data_dir)))
