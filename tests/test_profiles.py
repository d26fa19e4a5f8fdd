"""Queries with no exact SQL statement, checked against brute-force Python,
exact Spark counts or a round trip: copy conflicts, dedup, the row limit,
JSON rendering and the approximate profiles."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from lakerefine.functions.text import place_key
from lakerefine.operators import lookup as L
from lakerefine.operators import refine as R
from lakerefine.plans import cleaning, lookups
from lakerefine.schemas import BRONZE_FIELDS

KEY = ("transaction_date", "id")
ROW_COLUMNS = BRONZE_FIELDS + ["transaction_date", "source_file"]


def bronze_rows(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/bronze_records.parquet", columns=ROW_COLUMNS).to_pylist()


def test_pull_conflicts_match_brute_force(spark, odd_dir):
    groups = defaultdict(list)
    for r in bronze_rows(odd_dir):
        groups[(r["transaction_date"], r["id"])].append(r)
    compared = [c for c in BRONZE_FIELDS if c not in KEY]
    want = {}
    for key, rows in groups.items():
        versions = {tuple(r[c] for c in BRONZE_FIELDS) for r in rows}
        if len(versions) > 1:
            changed = [c for c in compared if len({r[c] for r in rows}) > 1]
            want[key] = (len(rows), len(versions), changed)
    got = {
        (r.transaction_date, r.id): (r.copies, r.versions, list(r.changed_columns))
        for r in cleaning.pull_conflicts(spark, odd_dir).collect()
    }
    assert want and got == want


def test_dedup_keeps_one_whole_copy_per_key(spark, odd_dir):
    rows = bronze_rows(odd_dir)
    copies = defaultdict(set)
    for r in rows:
        copies[(r["transaction_date"], r["id"])].add(tuple(r[c] for c in ROW_COLUMNS))
    out = cleaning.dedup_by_key(spark, odd_dir).select(*ROW_COLUMNS).collect()
    keys = Counter((r.transaction_date, r.id) for r in out)
    assert set(keys) == set(copies) and max(keys.values()) == 1
    for r in out:
        assert tuple(r) in copies[(r.transaction_date, r.id)]


def test_limit_returns_at_most_100_input_rows(spark, odd_dir):
    rows = Counter(tuple(r[c] for c in ROW_COLUMNS) for r in bronze_rows(odd_dir))
    out = Counter(tuple(r) for r in cleaning.bronze(spark, odd_dir).transform(L.limit_rows).select(*ROW_COLUMNS).collect())
    assert sum(out.values()) == min(100, sum(rows.values()))
    assert not out - rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_count_rows_round_trip_through_json(spark, folder):
    out = lookups.rows_to_json(spark, str(data_root() / folder)).collect()
    if folder == "sf0.001":
        assert out
    for r in out:
        parsed = json.loads(r.json)
        assert list(parsed) == L.JSON_KEYS
        assert parsed["brewery_count"].isdigit()
        for k in ["transaction_date", "state_province", "brewery_type", "city"]:
            value = r[k]
            assert parsed[k] == value
            if value is not None and not value.isascii():
                assert value in r.json


@pytest.fixture(scope="module")
def medium_dir() -> str:
    return str(data_root() / "sf0.01")


def test_quantiles_are_within_one_percent_rank(spark, medium_dir):
    counts = R.count_by_group(R.clean_listings(cleaning.bronze(spark, medium_dir)))
    exact = defaultdict(list)
    for r in counts.collect():
        exact[r.transaction_date].append(r.brewery_count)
    got = cleaning.approx_count_quantiles(spark, medium_dir).collect()
    assert {r.transaction_date for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.transaction_date])
        n = len(values)
        assert r.groups == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (q, v)
            slack = 0.01 * n + 1
            assert positions[0] - slack <= q * n <= positions[-1] + slack, (r.transaction_date, q, v)


def test_distinct_listings_are_within_five_percent(spark, medium_dir):
    b = cleaning.bronze(spark, medium_dir)
    exact = (
        b.where(F.col("id").isNotNull())
        .select(place_key("state_province").alias("state_key"), place_key("city").alias("city_key"), "id")
        .distinct()
        .groupBy("state_key", "city_key")
        .count()
    )
    want = {(r.state_key, r.city_key): r["count"] for r in exact.collect()}
    got = {(r.state_key, r.city_key): r.distinct_ids for r in cleaning.approx_distinct_listings_by_city(spark, medium_dir).collect()}
    assert set(want) <= set(got)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, key
