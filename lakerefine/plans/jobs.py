"""The daily jobs: clean bronze into silver, count silver into gold.

Each job follows write-audit-publish:

1. build the result as one Spark plan over the bronze (or silver) rows;
2. stage it once to the shared scratch folder, cutting the lineage;
3. evaluate the rule set on the staged rows and append the outcomes to the
   metrics table, passed or failed;
4. raise `QualityGateError` if a rule failed, so nothing is published;
5. otherwise replace the run's day(s) in the target table from the stage.

A backfill runs the same plan over many days at once: listings are
deduplicated per (day, id), rules are evaluated per day, and only days whose
rules all pass are published; the failed days are reported, not raised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.functions.dates import as_bronze_day, as_run_date, run_date_of
from lakerefine.operators import quality as Q
from lakerefine.operators.mending import mended_listings, unmended_rows
from lakerefine.operators.refine import clean_listings, count_by_group, rejected_rows
from lakerefine.schemas import GOLD_SCHEMA, PLACE_FIELDS, SILVER_SCHEMA
from lakerefine.session import new_scratch_path
from lakerefine.sources import tables as tb

CLEANING_CONTEXT = "cleaning"
SUMMARY_CONTEXT = "summary"

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("run_date", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Lake:
    """The lake's tables under one root folder, optionally in a catalog database."""

    root: str
    database: str | None = None
    silver: tb.TableSpec = field(init=False)
    gold: tb.TableSpec = field(init=False)
    quarantine: tb.TableSpec = field(init=False)
    metrics: tb.TableSpec = field(init=False)
    runs: tb.TableSpec = field(init=False)

    def __post_init__(self):
        def name(t):
            return f"{self.database}.{t}" if self.database else None

        root = self.root.rstrip("/")
        object.__setattr__(self, "silver", tb.silver_spec(f"{root}/silver", name("silver")))
        object.__setattr__(self, "gold", tb.gold_spec(f"{root}/gold", name("gold")))
        object.__setattr__(self, "quarantine", tb.quarantine_spec(f"{root}/quarantine", name("quarantine")))
        object.__setattr__(self, "metrics", tb.metrics_spec(f"{root}/metrics", name("quality_metrics")))
        object.__setattr__(
            self, "runs", tb.TableSpec(f"{root}/runs", RUNS_SCHEMA, ("run_date",), name("runs"))
        )

    @property
    def bronze_root(self) -> str:
        return f"{self.root.rstrip('/')}/bronze"


@dataclass
class BatchOutcome:
    """What a multi-day run published and what it refused; `staged` holds
    the checked rows of every day (the published days' rows are the ones
    now in the table)."""

    published: list[str]
    failed: dict[str, list[dict]]
    staged: DataFrame | None = None

    def published_rows(self) -> DataFrame:
        return self.staged.where(F.col("transaction_date").isin(self.published))


def bronze_days(bronze: DataFrame) -> list[str]:
    """Distinct bronze days (yyyyMMdd), sorted.  One small row per day."""
    return sorted(r[0] for r in bronze.select("transaction_date").distinct().collect() if r[0])


def _record_runs(spark: SparkSession, lake: Lake, stage: str, days: Iterable[str], status: str) -> None:
    rows = [(stage, status, as_run_date(d)) for d in days]
    if not rows:
        return
    df = spark.createDataFrame(rows, "stage string, status string, run_date string").select(
        "stage", "status", F.current_timestamp().alias("finished_at"), "run_date"
    )
    tb.append(spark, df, lake.runs)


def _publish_metrics(spark: SparkSession, lake: Lake, report: DataFrame, context: str) -> None:
    tb.append(spark, Q.with_context(report, context, "transaction_date"), lake.metrics)


def clean_days(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake,
    days: Sequence[str] | None = None,
    clean: Callable[[DataFrame], DataFrame] = clean_listings,
    reject: Callable[[DataFrame], DataFrame] = rejected_rows,
) -> BatchOutcome:
    """Clean the given bronze days (default: all) into the silver table.

    Each day is deduplicated and checked on its own; days that pass the
    silver rules replace their partition, failed days are returned with
    their failed rules.  Rejected rows of published days go to the
    quarantine table, so a quarantined row never reaches silver.

    `clean` makes the listings of bronze rows, `reject` the rows to quarantine.
    """
    if days is not None:
        wanted = [as_bronze_day(d) for d in days]
        bronze = bronze.where(F.col("transaction_date").isin(wanted))
    staged = tb.stage(clean(bronze), new_scratch_path(spark, "silver-stage"), ["transaction_date"])
    report = Q.evaluate(staged, Q.SILVER_RULES, ["transaction_date"]).cache()
    try:
        _publish_metrics(spark, lake, report, CLEANING_CONTEXT)
        outcome = _split(report)
        if days is not None:
            missing = sorted({as_run_date(d) for d in days} - set(outcome.published) - set(outcome.failed))
            # A day with bronze rows but no valid listing publishes an empty day.
            outcome.published.extend(d for d in missing if _has_rows(bronze, d))
        if outcome.published:
            tb.replace_days(spark, staged, lake.silver, outcome.published)
            rejected = reject(bronze).withColumn("transaction_date", run_date_of("transaction_date"))
            tb.replace_days(spark, rejected, lake.quarantine, outcome.published)
            _record_runs(spark, lake, CLEANING_CONTEXT, outcome.published, "published")
        outcome.staged = staged
        return outcome
    finally:
        report.unpersist()


def _has_rows(bronze: DataFrame, run_date: str) -> bool:
    return bool(bronze.where(F.col("transaction_date") == as_bronze_day(run_date)).limit(1).count())


def _split(report: DataFrame) -> BatchOutcome:
    """Published and failed days from a per-day report (a few rows per day)."""
    rows = report.collect()
    failed: dict[str, list[dict]] = {}
    days = set()
    for r in rows:
        days.add(r["transaction_date"])
        if r["outcome"] != Q.PASSED:
            failed.setdefault(r["transaction_date"], []).append(r.asDict())
    return BatchOutcome(sorted(days - set(failed)), failed)


def clean_job(spark: SparkSession, bronze: DataFrame, lake: Lake, day: str) -> DataFrame:
    """Clean one bronze day into silver; raise `QualityGateError` on a failed rule.

    Returns the day's published silver rows, read from the stage they were
    published from (the table holds the same rows, with empty partition
    values read back as null).
    """
    bronze_day = as_bronze_day(day)
    day_rows = bronze.where(F.col("transaction_date") == bronze_day)
    if not day_rows.limit(1).count():
        raise ValueError(f"no bronze rows for day {bronze_day}")
    outcome = clean_days(spark, day_rows, lake, [bronze_day])
    if outcome.failed:
        failed = [f for rows in outcome.failed.values() for f in rows]
        lines = "; ".join(f"{f['rule']}: {f['violations']} of {f['row_count']}" for f in failed)
        raise Q.QualityGateError(f"silver quality check failed for {as_run_date(day)}: {lines}", failed)
    return _declared(outcome.published_rows(), lake.silver)


def published_day(spark: SparkSession, spec: tb.TableSpec, day: str) -> DataFrame:
    """One day of a published table, columns in declared order."""
    rows = tb.read_table(spark, spec).where(F.col("transaction_date") == as_run_date(day))
    return rows.select(*[f.name for f in spec.schema.fields])


def summarize(silver: DataFrame) -> DataFrame:
    """Counts by type, state and city per silver day."""
    return count_by_group(silver).select(*GOLD_SCHEMA.names)


def running_counts(silver: DataFrame, days: Sequence[str]) -> DataFrame:
    """For each of `days` the counts by type, state and city of all silver rows
    up to it.

    Silver is counted once per day and group; a group's running total then
    stands for every run until the next day that adds to it.
    """
    order = Window.partitionBy(*PLACE_FIELDS).orderBy("transaction_date")
    daily = count_by_group(silver).select(
        *PLACE_FIELDS,
        F.sum("brewery_count").over(order).alias("brewery_count"),
        F.col("transaction_date").alias("since"),
        F.lead("transaction_date").over(order).alias("next"),
    )
    runs = F.array(*(F.lit(as_run_date(d)) for d in sorted(set(days))))
    covered = F.filter(runs, lambda d: (d >= F.col("since")) & (F.col("next").isNull() | (d < F.col("next"))))
    return daily.withColumn("transaction_date", F.explode(covered)).select(*GOLD_SCHEMA.names)


def summary_days(
    spark: SparkSession,
    silver: DataFrame,
    lake: Lake,
    days: Sequence[str] | None = None,
    scope: str = "snapshot",
) -> BatchOutcome:
    """Count silver into gold and publish the days whose gold rules pass.

    `scope="snapshot"` counts each day on its own.  `scope="history"` counts
    every silver day up to each given day together and labels the totals
    with that day, as the original summary job did; each given day is a run
    of its own, so one bad silver day fails its own run and all later ones.
    """
    if scope == "snapshot":
        if days is not None:
            silver = silver.where(F.col("transaction_date").isin([as_run_date(d) for d in days]))
        counts = summarize(silver)
    elif scope == "history":
        if not days:
            raise ValueError("the history scope needs the days to run for")
        counts = running_counts(silver, days)
    else:
        raise ValueError(f"unknown scope {scope!r}")
    staged = tb.stage(counts, new_scratch_path(spark, "gold-stage"), ["transaction_date"])
    report = Q.evaluate(staged, Q.GOLD_RULES, ["transaction_date"]).cache()
    try:
        _publish_metrics(spark, lake, report, SUMMARY_CONTEXT)
        outcome = _split(report)
        if outcome.published:
            tb.replace_days(spark, staged, lake.gold, outcome.published)
            _record_runs(spark, lake, SUMMARY_CONTEXT, outcome.published, "published")
        outcome.staged = staged
        return outcome
    finally:
        report.unpersist()


class NothingToCountError(ValueError):
    """A day has no silver rows, so no counts are published for it."""


def summary_job(
    spark: SparkSession,
    lake: Lake,
    day: str,
    scope: str = "snapshot",
    silver: DataFrame | None = None,
) -> DataFrame:
    """Count one published silver day (or all up to it) into gold.

    The silver rows come from the silver table, or from `silver` when the
    caller already holds the day's published rows (a run that just cleaned
    it).  Raises `QualityGateError` with the number of failed rules when a
    gold rule fails; returns the published gold rows of the day.
    """
    if silver is None:
        silver = tb.read_table(spark, lake.silver)
    outcome = summary_days(spark, silver, lake, [day], scope)
    if outcome.failed:
        n = sum(len(v) for v in outcome.failed.values())
        raise Q.QualityGateError(f"gold quality check failed for {as_run_date(day)}: {n} rule(s)", [
            f for rows in outcome.failed.values() for f in rows
        ])
    if as_run_date(day) not in outcome.published:
        raise NothingToCountError(f"no silver rows to count for {as_run_date(day)}")
    return _declared(outcome.published_rows(), lake.gold)


def _declared(df: DataFrame, spec: tb.TableSpec) -> DataFrame:
    return df.select(*[f.name for f in spec.schema.fields])


def backfill(spark: SparkSession, bronze: DataFrame, lake: Lake) -> tuple[BatchOutcome, BatchOutcome]:
    """Clean every bronze day and count every published day (snapshot scope)."""
    silver_outcome = clean_days(spark, bronze, lake)
    if not silver_outcome.published:
        return silver_outcome, BatchOutcome([], {})
    # The published days' rows as staged: the same rows the table now holds,
    # without listing every partition folder of the table again.
    silver = silver_outcome.published_rows()
    gold_outcome = summary_days(spark, silver, lake, silver_outcome.published)
    return silver_outcome, gold_outcome


def mend_days(spark: SparkSession, bronze: DataFrame, lake: Lake) -> tuple[BatchOutcome, BatchOutcome]:
    """Clean and count every bronze day, with the gaps of listings filled from
    their own history, so that none of them blocks its day.  Listings that
    cannot be filled go to the quarantine table as `incomplete`."""
    cleaned = clean_days(spark, bronze, lake, bronze_days(bronze), mended_listings, unmended_rows)
    if not cleaned.published:
        return cleaned, BatchOutcome([], {})
    return cleaned, summary_days(spark, cleaned.published_rows(), lake, cleaned.published)


def pending_days(spark: SparkSession, bronze: DataFrame, lake: Lake, stage: str = CLEANING_CONTEXT) -> list[str]:
    """Bronze days with no successful run of `stage` yet, oldest first."""
    days = bronze.select(run_date_of("transaction_date").alias("run_date")).distinct()
    if tb.exists(spark, lake.runs):
        done = tb.read_table(spark, lake.runs).where(F.col("stage") == stage).select("run_date")
        days = days.join(done, "run_date", "left_anti")
    return sorted(as_bronze_day(r[0]) for r in days.collect() if r[0])


def empty_silver(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SILVER_SCHEMA)


def empty_gold(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], GOLD_SCHEMA)
