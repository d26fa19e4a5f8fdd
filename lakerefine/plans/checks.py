"""Quality-rule queries: single rules per bronze day, and the rule sets of
the cleaning and summary jobs evaluated on every day's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.dates import run_date_of
from lakerefine.functions.numbers import to_double
from lakerefine.functions.text import strip_hyphens
from lakerefine.operators import quality as Q
from lakerefine.operators import refine as R
from lakerefine.plans.cleaning import bronze
from lakerefine.plans.jobs import CLEANING_CONTEXT, SUMMARY_CONTEXT
from lakerefine.session import materialize, new_scratch_path
from lakerefine.sources import tables as tb

def _by_column(df: DataFrame, rules: dict[str, Q.Rule]) -> DataFrame:
    """Evaluate rules per day; label each outcome with its column name."""
    report = Q.evaluate(df, list(rules.values()), ["transaction_date"])
    pairs = [x for column, rule in rules.items() for x in (F.lit(rule.text()), F.lit(column))]
    names = F.create_map(*pairs)
    return report.select(
        "transaction_date",
        names[F.col("rule")].alias("column_name"),
        "row_count",
        "violations",
        "outcome",
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze day: is id never null and never repeated?"""
    report = Q.evaluate(bronze(spark, data_dir), [Q.IsPrimaryKey(("id",))], ["transaction_date"])
    return report.select("transaction_date", "row_count", "violations", "outcome")


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: do type, state and city key the ungated counts?"""
    counts = R.count_by_group(R.clean_listings(bronze(spark, data_dir)))
    rule = Q.IsPrimaryKey(("brewery_type", "state_province", "city"))
    report = Q.evaluate(counts, [rule], ["transaction_date"])
    return report.select("transaction_date", "row_count", "violations", "outcome")


def check_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze day and required column: null count."""
    cols = ["name", "brewery_type", "state_province", "city"]
    return _by_column(bronze(spark, data_dir), {c: Q.IsComplete(c) for c in cols})


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze day: coordinates out of range or not numbers."""
    df = bronze(spark, data_dir).select(
        "transaction_date",
        to_double("longitude").alias("longitude"),
        to_double("latitude").alias("latitude"),
    )
    rules = {
        "longitude": Q.ColumnValues("longitude", -180, 180, inclusive=True),
        "latitude": Q.ColumnValues("latitude", -90, 90, inclusive=True),
    }
    return _by_column(df, rules)


def check_length_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze day: phones whose length after hyphen removal is not in (7, 17)."""
    df = bronze(spark, data_dir).select("transaction_date", strip_hyphens("phone").alias("phone"))
    report = Q.evaluate(df, [Q.ColumnLength("phone", 7, 17, inclusive=False)], ["transaction_date"])
    return report.select("transaction_date", "row_count", "violations", "outcome")


def rule_outcomes(bronze_rows: DataFrame) -> DataFrame:
    """Silver rules on each day's clean rows and gold rules on each day's
    ungated counts, in one frame: transaction_date, stage, rule, outcome,
    violations, row_count."""
    clean = materialize(R.clean_listings(bronze_rows))
    silver = Q.evaluate(clean, Q.SILVER_RULES, ["transaction_date"]).withColumn("stage", F.lit("silver"))
    gold = Q.evaluate(R.count_by_group(clean), Q.GOLD_RULES, ["transaction_date"]).withColumn(
        "stage", F.lit("gold")
    )
    cols = ["transaction_date", "stage", "rule", "outcome", "violations", "row_count"]
    return silver.select(*cols).unionByName(gold.select(*cols))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_outcomes(bronze(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed rules per day and stage; such a stage is not published."""
    return Q.failures(rule_outcomes(bronze(spark, data_dir)))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every outcome to a metrics table by run date and read it back."""
    report = rule_outcomes(bronze(spark, data_dir))
    labelled = report.select(
        F.col("transaction_date").alias("run_date"),
        F.when(F.col("stage") == "silver", F.lit(CLEANING_CONTEXT))
        .otherwise(F.lit(SUMMARY_CONTEXT))
        .alias("context"),
        "rule",
        "outcome",
        "violations",
        "row_count",
    )
    spec = tb.metrics_spec(new_scratch_path(spark, "metrics"))
    tb.append(spark, labelled, spec)
    return tb.read_table(spark, spec).select("run_date", "context", "rule", "outcome", "violations", "row_count")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze day: rows through filters, silver and gold, and both gates."""
    rows = bronze(spark, data_dir)
    clean = materialize(R.clean_listings(rows))
    counts = R.count_by_group(clean)
    # Bronze and valid rows per day in one scan: the cleaning checks are
    # counted, not applied as a second filter over bronze.
    valid = F.lit(True)
    for _, passes in R.rejection_checks():
        valid = valid & passes
    per_day = rows.groupBy(run_date_of("transaction_date").alias("run_date"), "transaction_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(valid).alias("valid_rows")
    )
    silver = (
        Q.evaluate(clean, Q.SILVER_RULES, ["transaction_date"])
        .groupBy(F.col("transaction_date").alias("run_date"))
        .agg(
            F.bool_and(F.col("outcome") == Q.PASSED).alias("silver_passed"),
            F.max("row_count").alias("listings"),
        )
    )
    gold_rules = (
        Q.evaluate(counts, Q.GOLD_RULES, ["transaction_date"])
        .groupBy(F.col("transaction_date").alias("run_date"))
        .agg(F.bool_and(F.col("outcome") == Q.PASSED).alias("gold_rules_passed"))
    )
    gold = counts.groupBy(F.col("transaction_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("gold_groups"), F.sum("brewery_count").alias("gold_sum")
    )
    joined = (
        per_day.join(silver, "run_date", "left")
        .join(gold_rules, "run_date", "left")
        .join(gold, "run_date", "left")
    )
    silver_ok = F.coalesce(F.col("silver_passed"), F.lit(True))
    gold_ok = silver_ok & F.coalesce(F.col("gold_rules_passed"), F.lit(True))
    return joined.select(
        "transaction_date",
        "bronze_rows",
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        silver_ok.alias("silver_passed"),
        F.coalesce("gold_groups", F.lit(0)).cast("bigint").alias("gold_groups"),
        gold_ok.alias("gold_passed"),
        F.when(gold_ok, F.coalesce("gold_sum", F.lit(0))).otherwise(0).cast("bigint").alias("gold_total"),
    )
