"""The current directory of listings and day-to-day changes, from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.schemas import CLEAN_FIELDS, SILVER_SCHEMA
from lakerefine.session import new_scratch_path
from lakerefine.sources import tables as tb

CURRENT_COLUMNS = CLEAN_FIELDS + ["last_seen"]
CURRENT_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "transaction_date"] + [T.StructField("last_seen", T.StringType())]
)


def as_current(silver: DataFrame) -> DataFrame:
    """Silver rows in the current table's shape (last_seen is the row's day)."""
    return silver.select(*CLEAN_FIELDS, F.col("transaction_date").alias("last_seen"))


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `current` by id: the row with the latest
    last_seen wins, and on a tie the update wins, so applying the same day
    twice changes nothing and older days never overwrite newer ones."""
    both = current.select(*CURRENT_COLUMNS, F.lit(1).alias("_src")).unionByName(
        updates.select(*CURRENT_COLUMNS, F.lit(0).alias("_src"))
    )
    w = Window.partitionBy("id").orderBy(F.col("last_seen").desc(), F.col("_src"))
    return both.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_src")


def merge_into_current(spark, spec: "tb.TableSpec", updates: DataFrame) -> None:
    """Upsert rows (current-table shape) into the current table at `spec`.

    The merged result is staged first and then replaces the table, so the
    table is never read and overwritten by the same job.  Merging the same
    rows again leaves the table as it was.
    """
    if tb.path_exists(spark, spec.location):
        current = tb.read_table(spark, spec)
    else:
        current = spark.createDataFrame([], CURRENT_SCHEMA)
    merged = tb.stage(merge_latest(current, updates), new_scratch_path(spark, "current-merge"))
    merged.write.mode("overwrite").options(**spec.options).format(spec.format).save(spec.location)


def current_listings(silver: DataFrame) -> DataFrame:
    """One row per id ever published: its row from the latest day holding it.

    Equal to applying every day in date order as an upsert, in one pass.
    """
    rows = as_current(silver)
    w = Window.partitionBy("id").orderBy(F.col("last_seen").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def snapshot_diff(silver: DataFrame) -> DataFrame:
    """Listings added, removed or changed between consecutive published days.

    Every published day after the first is compared with the previous
    published day; unchanged listings give no row.  Each silver row takes
    part twice, as the current row of its own day and as the previous row of
    the next published day, in one join on (day, id).
    """
    # One row per published day, so ordering the days needs no partitioning
    # and the pairs are broadcast.
    days = silver.select("transaction_date").distinct()
    pairs = F.broadcast(
        days.select(
            F.col("transaction_date").alias("day"),
            F.lag("transaction_date").over(Window.orderBy("transaction_date")).alias("previous_date"),
        ).where(F.col("previous_date").isNotNull())
    )
    compared = [c for c in CLEAN_FIELDS if c != "id"]
    cur = silver.join(pairs, silver.transaction_date == pairs.day).select(
        "day", "previous_date", "id", F.lit(True).alias("_in_cur"), *[F.col(c).alias(f"c_{c}") for c in compared]
    )
    prev = silver.join(pairs, silver.transaction_date == pairs.previous_date).select(
        "day", "previous_date", "id", F.lit(True).alias("_in_prev"), *[F.col(c).alias(f"p_{c}") for c in compared]
    )
    joined = cur.join(prev, ["day", "previous_date", "id"], "full_outer")
    same = None
    for c in compared:
        eq = F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("_in_prev").isNull(), F.lit("added"))
        .when(F.col("_in_cur").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        F.col("day").alias("transaction_date"), "previous_date", "id", change.alias("change")
    ).where(F.col("change").isNotNull())


def published_day_index(silver: DataFrame) -> DataFrame:
    """(transaction_date, ix): the published days numbered 1, 2, … in date order.

    One row per day, so numbering them in one ordered window is cheap and
    the result is small enough to broadcast.
    """
    days = silver.select("transaction_date").distinct()
    return days.select("transaction_date", F.row_number().over(Window.orderBy("transaction_date")).alias("ix"))


HISTORY_COLUMNS = CLEAN_FIELDS + ["version", "valid_from", "valid_to", "is_current"]


def listing_history(silver: DataFrame) -> DataFrame:
    """Every version of every listing over the published days.

    A version is a run of consecutive published days on which a listing is
    present with the same values in every clean column.  `valid_from` is the
    run's first day; `valid_to` is the first published day after the run
    (the day the listing changed or was missing), null while the version is
    still current.  A listing that vanishes and comes back starts a new
    version.  Versions are numbered per listing from 1.

    Silver holds one row per (day, id), so the window per id holds at most
    one row per published day; the grouping by (id, version) reuses the
    window's partitioning by id and adds no shuffle.
    """
    index = F.broadcast(published_day_index(silver))
    compared = [c for c in CLEAN_FIELDS if c != "id"]
    rows = silver.join(index, "transaction_date")
    w = Window.partitionBy("id").orderBy("ix")
    same = F.lag("ix").over(w) == F.col("ix") - 1
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = rows.withColumn("_start", F.when(same, 0).otherwise(1))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versioned = starts.withColumn("version", F.sum("_start").over(running))
    spans = versioned.groupBy("id", "version").agg(
        *[F.first(c).alias(c) for c in compared],
        F.min("transaction_date").alias("valid_from"),
        (F.max("ix") + 1).alias("_next_ix"),
    )
    following = index.select(F.col("ix").alias("_next_ix"), F.col("transaction_date").alias("valid_to"))
    return spans.join(following, "_next_ix", "left").select(
        *CLEAN_FIELDS, "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
