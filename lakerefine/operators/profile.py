"""Feed-monitoring aggregations over bronze rows.

All of them aggregate in two levels where a value repeats a lot: first by the
raw value (Spark combines map-side, so a hot city or a hot id shrinks to one
row per task before the shuffle), then by the coarser key.  Text folding runs
on the distinct raw values, not on every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.text import ascii_fold, is_blank, place_key
from lakerefine.schemas import BRONZE_FIELDS


def place_pairs(bronze: DataFrame) -> DataFrame:
    """Distinct raw (city, state_province) pairs with their row counts."""
    return bronze.groupBy("city", "state_province").agg(F.count(F.lit(1)).alias("rows"))


def normalize_place(bronze: DataFrame) -> DataFrame:
    """One row per distinct raw (city, state_province), null a value, with keys."""
    return place_pairs(bronze).select(
        "city",
        "state_province",
        place_key("city").alias("city_key"),
        place_key("state_province").alias("state_key"),
    )


def fold_values(bronze: DataFrame, columns: Sequence[str] = ("city", "state_province")) -> DataFrame:
    """One row per distinct non-null value among `columns`: value and folded."""
    values = (
        bronze.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", ascii_fold("value").alias("folded"))


def place_spelling_groups(bronze: DataFrame) -> DataFrame:
    """Per normalised (state_key, city_key): raw spellings and rows."""
    keyed = place_pairs(bronze).select(
        place_key("state_province").alias("state_key"),
        place_key("city").alias("city_key"),
        "rows",
    )
    return keyed.groupBy("state_key", "city_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("rows")
    )


def _differs(c: str):
    """More than one value among the group's rows, null counting as a value."""
    has_null = F.count(F.lit(1)) > F.count(F.col(c))
    non_null = F.count(F.col(c)) > 0
    return (F.min(c) != F.max(c)) | (has_null & non_null)


def pull_conflicts(bronze: DataFrame, key: Sequence[str] = ("transaction_date", "id")) -> DataFrame:
    """(day, id) pairs whose copies disagree, with the columns that differ."""
    key = list(key)
    compared = [c for c in BRONZE_FIELDS if c not in key]
    flags = [F.when(_differs(c), F.lit(c)) for c in compared]
    per_key = bronze.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in BRONZE_FIELDS])).alias("versions"),
        F.array_compact(F.array(*flags)).alias("changed_columns"),
    )
    return per_key.where(F.col("versions") > 1).select(*key, "copies", "versions", "changed_columns")


def completeness_profile(bronze: DataFrame, columns: Sequence[str] = BRONZE_FIELDS) -> DataFrame:
    """Per (day, column): rows, nulls, blank text and distinct non-null values."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = bronze.select(
        "transaction_date",
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"),
    )
    per_value = long.groupBy("transaction_date", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("transaction_date", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(is_blank("value"), F.col("n")).otherwise(0)).cast("bigint").alias("empty_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )


def listing_lifespan(bronze: DataFrame) -> DataFrame:
    """Per id: first and last day, days present and bronze days missed between."""
    id_days = bronze.select("id", "transaction_date").distinct()
    per_id = id_days.groupBy("id").agg(
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
    )
    # One row per bronze day: bounded by the calendar, so it is broadcast.
    day_index = bronze.select("transaction_date").distinct().select(
        "transaction_date",
        F.row_number().over(Window.orderBy("transaction_date")).alias("ix"),
    )
    first = F.broadcast(day_index.withColumnsRenamed({"transaction_date": "first_day", "ix": "first_ix"}))
    last = F.broadcast(day_index.withColumnsRenamed({"transaction_date": "last_day", "ix": "last_ix"}))
    return (
        per_id.join(first, "first_day")
        .join(last, "last_day")
        .select(
            "id",
            "first_day",
            "last_day",
            "days_present",
            (F.col("last_ix") - F.col("first_ix") + 1 - F.col("days_present")).cast("int").alias("days_missing"),
        )
    )


def bronze_file_inventory(bronze: DataFrame) -> DataFrame:
    """Per (day, landed file): records, distinct ids, and files landed that day."""
    per_file = bronze.groupBy("transaction_date", "source_file").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids")
    )
    files = per_file.groupBy("transaction_date").agg(F.count(F.lit(1)).cast("int").alias("files_that_day"))
    return per_file.join(files, "transaction_date").select(
        "transaction_date", "source_file", "records", "distinct_ids", "files_that_day"
    )


def approx_distinct_by_place(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ids per normalised place over all rows.

    Sketches are built per raw spelling (map-side combinable), folded keys
    are computed on the distinct spellings only, and the sketches of one key
    are merged.  With lg_config_k=14 the relative standard error is about
    0.8%; small places are counted exactly by the sketch's list mode.
    """
    sketches = bronze.groupBy("state_province", "city").agg(
        F.hll_sketch_agg("id", lg_config_k).alias("sketch")
    )
    keyed = sketches.select(
        place_key("state_province").alias("state_key"),
        place_key("city").alias("city_key"),
        "sketch",
    )
    merged = keyed.groupBy("state_key", "city_key").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    # The estimate of a merged sketch does not depend on the order its rows came in.
    return merged.select(
        "state_key",
        "city_key",
        F.coalesce(F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).cast("double"), F.lit(0.0)).alias("distinct_ids"),
    )


def approx_count_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: groups, and approximate p50/p90/p99 of brewery_count."""
    q = F.percentile_approx("brewery_count", [0.5, 0.9, 0.99], accuracy)
    per_day = counts.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("groups"), q.alias("q")
    )
    return per_day.select(
        "transaction_date",
        "groups",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per bronze day and reason, with the distinct listings
    hit, to watch which cleaning rule drops rows over time."""
    return rejected.groupBy("transaction_date", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings")
    )


def place_count_drift(counts: DataFrame) -> DataFrame:
    """For each published day but the first, every (type, state, city) counted
    on that day or on the published day before, with both counts and the
    change: a place that appears or disappears has 0 on the other day.  Places
    of the first day have no previous count."""
    key = ["brewery_type", "state_province", "city"]
    order = Window.orderBy("transaction_date")
    # One row per published day.
    days = counts.select("transaction_date").distinct()
    days = days.select("transaction_date", F.lead("transaction_date").over(order).alias("next_date"), F.lag("transaction_date").over(order).alias("previous_date"))
    now = counts.select("transaction_date", *key, "brewery_count")
    before = (
        counts.join(days.where("next_date is not null").select("transaction_date", "next_date"), "transaction_date")
        .select(F.col("next_date").alias("transaction_date"), *key, F.col("brewery_count").alias("previous_count"))
    )
    both = now.join(before, ["transaction_date", *key], "full").join(days.select("transaction_date", "previous_date"), "transaction_date")
    count = F.coalesce("brewery_count", F.lit(0)).cast("bigint")
    previous = F.when(F.col("previous_date").isNotNull(), F.coalesce("previous_count", F.lit(0))).cast("bigint")
    return both.select(
        "transaction_date", *key, count.alias("brewery_count"), "previous_date", previous.alias("previous_count"), (count - previous).alias("change")
    )
