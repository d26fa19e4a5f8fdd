"""Job queries that publish tables: each runs the job into a fresh lake under
the session's scratch root and returns what the job published, read back.

A job whose quality gate fails publishes nothing, so its query returns no
rows (the failure itself is in the lake's metrics table).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.dates import as_bronze_day
from lakerefine.operators import directory as Dir
from lakerefine.operators import monthly
from lakerefine.operators import quality as Q
from lakerefine.operators import refine as R
from lakerefine.plans import jobs as J
from lakerefine.plans.cleaning import bronze
from lakerefine.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from lakerefine.session import materialize, new_scratch_path
from lakerefine.sources import tables as tb
from lakerefine.sources.compaction import compact_days


def fresh_lake(spark: SparkSession, label: str = "lake") -> J.Lake:
    """A new, empty lake with its tables in a new catalog database."""
    return J.Lake(new_scratch_path(spark, label), f"lakerefine_{uuid.uuid4().hex[:12]}")


def latest_day(rows: DataFrame) -> str:
    """The newest bronze day of the input (one aggregate row)."""
    day = rows.agg(F.max("transaction_date")).first()[0]
    if day is None:
        raise ValueError("no bronze rows")
    return as_bronze_day(day)


def _silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in SILVER_SCHEMA.fields])


def _gold_columns(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in GOLD_SCHEMA.fields])


def clean_job(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Clean one bronze day (default the latest) into a silver table."""
    rows = bronze(spark, data_dir)
    day = day or latest_day(rows)
    lake = fresh_lake(spark, "clean")
    try:
        return J.clean_job(spark, rows, lake, day)
    except Q.QualityGateError:
        return J.empty_silver(spark)


def summary_job(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Clean and then count one bronze day (default the latest)."""
    rows = bronze(spark, data_dir)
    day = day or latest_day(rows)
    lake = fresh_lake(spark, "summary")
    try:
        silver = J.clean_job(spark, rows, lake, day)
        return J.summary_job(spark, lake, day, silver=silver)
    except (Q.QualityGateError, J.NothingToCountError):
        return J.empty_gold(spark)


def summary_job_history(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Count all silver days up to a run day together, for one run day or, by
    default, for every bronze day."""
    rows = bronze(spark, data_dir)
    days = [as_bronze_day(day)] if day else J.bronze_days(rows)
    if not days:
        return J.empty_gold(spark)
    lake = fresh_lake(spark, "history")
    cleaned = J.clean_days(spark, rows.where(F.col("transaction_date") <= days[-1]), lake)
    if not cleaned.published:
        return J.empty_gold(spark)
    counted = J.summary_days(spark, cleaned.published_rows(), lake, days, scope="history")
    return _gold_columns(counted.published_rows()) if counted.published else J.empty_gold(spark)


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every bronze day into the silver table; return the rows published.

    They come from the staged copy, where an empty city differs from a null
    one; the names of partition folders cannot tell the two apart.
    """
    lake = fresh_lake(spark, "backfill-silver")
    cleaned = J.clean_days(spark, bronze(spark, data_dir), lake)
    return _silver_columns(cleaned.published_rows()) if cleaned.published else J.empty_silver(spark)


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and count every bronze day; return the counts published."""
    lake = fresh_lake(spark, "backfill-gold")
    _, counted = J.backfill(spark, bronze(spark, data_dir), lake)
    return _gold_columns(counted.published_rows()) if counted.published else J.empty_gold(spark)


def mend_blocked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and count every bronze day with gaps filled from each listing's
    history; return the listings published and the columns mended."""
    lake = fresh_lake(spark, "mended")
    cleaned, _ = J.mend_days(spark, bronze(spark, data_dir), lake)
    return cleaned.published_rows()


def write_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every day's clean listings into a partitioned table and read
    the whole table back with its declared types."""
    lake = fresh_lake(spark, "write-silver")
    J.clean_days(spark, bronze(spark, data_dir), lake)
    return tb.read_table(spark, lake.silver).select(*lake.silver.table_columns)


def write_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every day's counts into a partitioned table and read it back."""
    lake = fresh_lake(spark, "write-gold")
    J.backfill(spark, bronze(spark, data_dir), lake)
    return tb.read_table(spark, lake.gold).select(*lake.gold.table_columns)


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every day's clean listings in a folder per place, merge their
    files and report every day's rows, places and files before and after."""
    lake = fresh_lake(spark, "compact")
    J.clean_days(spark, bronze(spark, data_dir), lake)
    return compact_days(spark, lake.silver)


def leave_half_written(spark: SparkSession, rows: DataFrame, lake: J.Lake, day: str) -> None:
    """Put the table in the state that a run of `day` leaves when it stops
    while its files are being moved into place: places are written in order,
    so the files of the first ones are there, beside those of the run before."""
    clean = R.clean_listings(rows.where(F.col("transaction_date") == as_bronze_day(day)))
    middle = clean.agg(F.percentile_approx(F.ascii("city"), 0.5)).first()[0]
    moved = clean.where(F.ascii("city") <= middle).hint("rebalance", *lake.silver.partition_by)
    # One file in each folder, as a run writes them, not one for every task.
    with tb.partitioned_write(spark):
        tb.append(spark, moved, lake.silver)


def restart_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every day, stop a run of the newest published day part way
    through its write, rerun that day and another one, and return the silver
    table's rows.  The rerun must leave exactly one clean copy of each day."""
    rows = bronze(spark, data_dir)
    lake = fresh_lake(spark, "restart")
    first = J.clean_days(spark, rows, lake)
    if first.published:
        day = first.published[-1]
        leave_half_written(spark, rows, lake, day)
        J.clean_days(spark, rows, lake, [*J.pending_days(spark, rows, lake), day, first.published[0]])
    return _silver_columns(tb.read_table(spark, lake.silver))


def published_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows every bronze day publishes, computed without writing:
    each day's clean listings when that day passes the silver rules."""
    clean = materialize(R.clean_listings(bronze(spark, data_dir)))
    report = Q.evaluate(clean, Q.SILVER_RULES, ["transaction_date"])
    # One row per day, so the semi-join broadcasts it.
    return clean.join(Q.passing_groups(report, ["transaction_date"]), "transaction_date", "left_semi")


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every published day into a current-listings table by id and
    read the table back: each id keeps its row from its latest day."""
    spec = tb.TableSpec(new_scratch_path(spark, "current"), Dir.CURRENT_SCHEMA, ())
    Dir.merge_into_current(spark, spec, Dir.as_current(published_silver(spark, data_dir)))
    return tb.read_table(spark, spec).select(*Dir.CURRENT_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings added, removed or changed between consecutive published days."""
    return Dir.snapshot_diff(published_silver(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published venues by calendar month, in total and by type, state and
    city, with how many appeared and vanished."""
    return monthly.monthly_report(published_silver(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every listing over the published days, with the
    day each version started and the day it was replaced or went missing."""
    return Dir.listing_history(published_silver(spark, data_dir))
