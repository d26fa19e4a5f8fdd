"""Physical plans: pruning and pushdown reach the scans, the default cleaning
runs without Python, and the deduplication combines before its shuffle."""

from __future__ import annotations

import re

from lakerefine.operators import directory as Dir
from lakerefine.operators import lookup as L
from lakerefine.operators import refine as R
from lakerefine.plans import cleaning
from lakerefine.sources import tables as tb


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_stage(spark, small_dir):
    text = plan(R.clean_listings(cleaning.bronze(spark, small_dir)))
    assert "Python" not in text and "ArrowEval" not in text


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    text = plan(R.clean_listings(cleaning.bronze(spark, small_dir)))
    assert "WindowGroupLimit" in text


def test_projection_prunes_the_scan(spark, small_dir):
    df = cleaning.strip_phone_hyphens(spark, small_dir)
    text = plan(df)
    assert "ReadSchema: struct<id:string,phone:string,transaction_date:string,source_file:string>" in text


def test_lookup_prunes_day_partitions(spark, small_dir, tmp_path):
    counts = L.published_counts(cleaning.bronze(spark, small_dir))
    spec = tb.gold_spec(str(tmp_path / "gold"))
    staged = tb.stage(counts, str(tmp_path / "stage"), ["transaction_date"])
    days = sorted({r.transaction_date for r in staged.select("transaction_date").collect()})
    tb.replace_days(spark, staged, spec, days)
    found = L.lookup(tb.read_table(spark, spec), days[0], "x")
    text = plan(found)
    assert "PartitionFilters: [isnotnull(transaction_date" in text
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,x)]" in text


def test_listing_history_shuffles_silver_once_by_id(spark, small_dir, tmp_path):
    silver = tb.stage(R.clean_listings(cleaning.bronze(spark, small_dir)), str(tmp_path / "silver"), ["transaction_date"])
    text = plan(Dir.listing_history(silver))
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+, ", text)) == 1
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
