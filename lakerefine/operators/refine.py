"""Cleaning and summarising operators: bronze rows to silver listings to counts.

Each operator is a function from DataFrame to DataFrame, so a job is a
`DataFrame.transform` chain that Catalyst plans as one query.  The order of
the steps matters and follows the cleaning job: normalise, filter, then keep
one row per listing and day, so an invalid copy never displaces a valid one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.dates import run_date_of
from lakerefine.functions.numbers import in_range, to_double
from lakerefine.functions.text import lowercase, place_key, strip_hyphens
from lakerefine.schemas import BRONZE_FIELDS, CLEAN_FIELDS, PLACE_FIELDS

# Bounds of the cleaning filters: coordinates inclusive, phone length in
# characters after hyphen removal inclusive.
LONGITUDE_BOUNDS = (-180.0, 180.0)
LATITUDE_BOUNDS = (-90.0, 90.0)
PHONE_LENGTH_BOUNDS = (8, 16)


def project_columns(df: DataFrame, columns: Sequence[str] = CLEAN_FIELDS) -> DataFrame:
    """Keep `columns` in the given order, values untouched."""
    return df.select(*columns)


def cast_coordinates(df: DataFrame, columns: Sequence[str] = ("longitude", "latitude")) -> DataFrame:
    """Replace each text coordinate column by its double value (see `to_double`)."""
    return df.withColumns({c: to_double(c) for c in columns})


def keep_in_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep rows whose text `column`, read as a number, lies in [lo, hi].

    The column itself is left as it was; null, NaN and non-numbers fail.
    """
    return df.where(in_range(to_double(column), lo, hi))


def filter_longitude(df: DataFrame) -> DataFrame:
    return keep_in_range(df, "longitude", *LONGITUDE_BOUNDS)


def filter_latitude(df: DataFrame) -> DataFrame:
    return keep_in_range(df, "latitude", *LATITUDE_BOUNDS)


def filter_phone_present(df: DataFrame, column: str = "phone") -> DataFrame:
    """Drop rows whose phone is null; empty text is kept."""
    return df.where(F.col(column).isNotNull())


def filter_phone_length(df: DataFrame, column: str = "phone") -> DataFrame:
    """Strip hyphens from the phone, then keep lengths within the bounds."""
    lo, hi = PHONE_LENGTH_BOUNDS
    stripped = df.withColumn(column, strip_hyphens(column))
    return stripped.where(F.length(column).between(lo, hi))


def normalize_listing(df: DataFrame) -> DataFrame:
    """Bronze row to the cleaning job's columns, before any filter.

    Coordinates become doubles, hyphens leave the phone, the URL is
    lower-cased, city and state become place keys and the day is written
    yyyy-MM-dd.  Nothing is trimmed.
    """
    return df.select(
        "id",
        "name",
        "brewery_type",
        "address_1",
        place_key("city").alias("city"),
        place_key("state_province").alias("state_province"),
        "country",
        to_double("longitude").alias("longitude"),
        to_double("latitude").alias("latitude"),
        strip_hyphens("phone").alias("phone"),
        lowercase("website_url").alias("website_url"),
        run_date_of("transaction_date").alias("transaction_date"),
    )


def rejection_checks() -> list[tuple[str, Column]]:
    """Cleaning checks over bronze text columns, in the order they apply.

    Each entry is (reason, passes); a row is valid when every check passes.
    """
    lo, hi = PHONE_LENGTH_BOUNDS
    phone = strip_hyphens("phone")
    return [
        ("longitude", in_range(to_double("longitude"), *LONGITUDE_BOUNDS)),
        ("latitude", in_range(to_double("latitude"), *LATITUDE_BOUNDS)),
        ("phone_missing", F.col("phone").isNotNull()),
        ("phone_length", F.coalesce(F.length(phone).between(lo, hi), F.lit(False))),
    ]


def rejection_reason() -> Column:
    """The first failing check's name, or null for a valid row."""
    expr = None
    for reason, passes in rejection_checks():
        expr = F.when(~passes, F.lit(reason)) if expr is None else expr.when(~passes, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def valid_rows(df: DataFrame) -> DataFrame:
    """Bronze rows that pass every cleaning check (columns unchanged)."""
    cond = None
    for _, passes in rejection_checks():
        cond = passes if cond is None else cond & passes
    return df.where(cond)


def valid_listing_filter(df: DataFrame) -> DataFrame:
    """Normalised listings that pass the cleaning filters, every copy kept."""
    return normalize_listing(valid_rows(df))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Bronze rows the cleaning filters drop, each with the first rule it breaks."""
    return df.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Keep one row per `keys`, every column taken from that one row.

    The survivor is the first row in `order_by`, then in the remaining
    columns' ascending order with nulls last, so identical inputs always give
    the same result.  Spark plans this as a partial top-1 per key before the
    shuffle, so each key crosses the network at most once per input
    partition, however many copies it has.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order += [F.col(c).asc_nulls_last() for c in rest]
    if not order:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def clean_listings(bronze: DataFrame) -> DataFrame:
    """Bronze rows to silver listings: one valid row per (day, id).

    Every day in the input is cleaned on its own; the result has the silver
    columns with transaction_date as yyyy-MM-dd.
    """
    return dedup(valid_listing_filter(bronze), ["transaction_date", "id"])


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per group; null key parts form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_by_group(silver: DataFrame) -> DataFrame:
    """Listings per day by type, state and city (no quality gate)."""
    return count_by(silver, ["transaction_date", *PLACE_FIELDS], "brewery_count").select(
        "transaction_date", *PLACE_FIELDS, "brewery_count"
    )


def bronze_columns(df: DataFrame) -> DataFrame:
    """The sixteen bronze fields plus transaction_date and source_file."""
    return df.select(*BRONZE_FIELDS, "transaction_date", "source_file")
