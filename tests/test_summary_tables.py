"""Running totals over days, outcomes of lookups and merged files, on made-up
listings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakerefine.operators import lookup as L
from lakerefine.plans import jobs as J
from lakerefine.plans.publishing import fresh_lake
from lakerefine.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from lakerefine.sources import compaction as C
from lakerefine.sources import tables as tb


def listings(days, bad_day=None, seed=1):
    rng, rows = random.Random(seed), []
    for day in days:
        for i in range(rng.randint(5, 60)):
            place = None if day == bad_day and i == 0 else rng.choice(["s", "t", "ü v"])
            rows.append((f"{i}", "n", rng.choice(["bar", "micro"]), None, rng.choice(["a", "b", "é"]), place, "c", 1.0, -0.0, "12345678", None, day))
    return rows


def test_every_run_counts_all_days_up_to_it(spark):
    days = [f"2026-01-0{d}" for d in range(1, 8)]
    rows = listings([days[1], days[2], days[5]], bad_day=days[5])
    lake = fresh_lake(spark, "running")
    outcome = J.summary_days(spark, spark.createDataFrame(rows, SILVER_SCHEMA), lake, days, scope="history")
    assert outcome.published == days[1:5] and sorted(outcome.failed) == days[5:]
    expected = Counter((run, r[2], r[5], r[4]) for run in days[1:5] for r in rows if r[11] <= run)
    got = {(r.transaction_date, r.brewery_type, r.state_province, r.city): r.brewery_count for r in tb.read_table(spark, lake.gold).collect()}
    assert got == dict(expected)


def test_every_lookup_has_one_of_six_outcomes(spark):
    counts = [("bar", "s", f"town {i}", 2, "2026-01-01") for i in range(150)] + [("bar", "s", "köln".replace("ö", "o"), 7, "2026-01-02"), ("bar", "s", "", 1, "2026-01-02")]
    asked = {
        (None, None): (152, 308, "cut"),
        ("2026-01-01", ""): (150, 300, "cut"),
        ("2026-01-02", None): (2, 8, "answered"),
        ("", "koln"): (1, 7, "answered"),
        ("2026-01-02", "koln"): (1, 7, "answered"),
        ("20260101", "koln"): (0, 0, "bad_date"),
        ("2026-02-30", None): (0, 0, "bad_date"),
        (" 2026-01-01", None): (0, 0, "bad_date"),
        ("2026-01-03", "koln"): (0, 0, "no_such_day"),
        ("2026-01-02", " Köln\t"): (0, 0, "misspelled"),
        (None, "KOLN"): (0, 0, "misspelled"),
        ("2026-01-01", "Köln"): (0, 0, "no_such_city"),
        (None, "  "): (0, 0, "no_such_city"),
        (None, "x' or '1'='1"): (0, 0, "no_such_city"),
    }
    requests = spark.createDataFrame([(i, *params) for i, params in enumerate(asked)], "request_id long, date_param string, city_param string")
    rows = L.lookup_outcomes(requests, spark.createDataFrame(counts, GOLD_SCHEMA)).collect()
    assert {r.request_id: tuple(r)[1:] for r in rows} == dict(enumerate(asked.values())) and len(rows) == len(asked)


def values_of(df):
    return Counter(tuple(repr(v) for v in r) for r in df.select(*SILVER_SCHEMA.names).collect())


def test_merged_files_hold_the_same_rows(spark, monkeypatch):
    days = ["2026-01-01", "2026-01-02", "2026-01-03"]
    silver = fresh_lake(spark, "merged").silver
    rows = listings(days)
    places = {day: len({(r[4], r[5]) for r in rows if r[11] == day}) for day in days}
    tb.replace_days(spark, spark.createDataFrame(rows, SILVER_SCHEMA), silver, days)
    before = values_of(tb.read_table(spark, silver))

    # The first run stops after switching one day.
    switch, switched = C.switch_day, []

    def stopping(*args):
        if switched:
            raise KeyboardInterrupt
        switched.append(switch(*args))

    monkeypatch.setattr(C, "switch_day", stopping)
    with pytest.raises(KeyboardInterrupt):
        C.compact_days(spark, silver)
    assert values_of(C.read_compact(spark, silver)) == before

    monkeypatch.setattr(C, "switch_day", switch)
    report = {r.transaction_date: r for r in C.compact_days(spark, silver).collect()}
    assert {day: r.places for day, r in report.items()} == places
    assert all(r.files_after == 1 and r.files_before >= r.places for r in report.values())
    assert values_of(C.read_compact(spark, silver)) == values_of(spark.table(C.compact_spec(silver).name)) == before

    # A second run writes nothing; a day published anew is merged anew.
    monkeypatch.setattr(C, "_write", None)
    assert {r.transaction_date: r for r in C.compact_days(spark, silver).collect()} == report
    monkeypatch.undo()
    tb.replace_days(spark, spark.createDataFrame(listings(days[:1], seed=9), SILVER_SCHEMA), silver, days[:1])
    C.compact_days(spark, silver)
    assert values_of(C.read_compact(spark, silver)) == values_of(tb.read_table(spark, silver)) != before


def test_large_days_get_a_file_per_started_size(spark):
    rows = [(f"{i}-{random.random()}", *listings(["2026-01-01"])[0][1:]) for i in range(20_000)]
    silver = fresh_lake(spark, "large").silver
    tb.replace_days(spark, spark.createDataFrame(rows, SILVER_SCHEMA), silver, ["2026-01-01"])
    (day,) = C.compact_days(spark, silver, file_bytes=100_000).collect()
    table = C.day_contents(spark.table(C.compact_spec(silver).name), SILVER_SCHEMA.names).first()
    assert 1 < day.files_after == table.files <= -(-table.bytes // 100_000) and day.rows == 20_000
