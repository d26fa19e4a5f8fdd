"""Lookups: optional exact filters, the 100-row cap and the JSON bodies."""

from __future__ import annotations

import json

from lakerefine.operators import lookup as L

COUNTS = "brewery_type string, state_province string, city string, brewery_count bigint, transaction_date string"


def counts(spark):
    rows = [("micro", "sp", "sao paulo", 2, "2026-12-01"), ("pub", "sp", "sao paulo", 1, "2026-12-02"),
            ("pub", "hessen", "giessen", 1, "2026-12-01"), ("micro", "łódzkie", "łódź", 7, "2026-12-02")]
    rows += [("micro", "big", f"c{i:03d}", 1, "2026-12-03") for i in range(150)]
    return spark.createDataFrame(rows, COUNTS)


def test_parameters_filter_exactly(spark):
    c = counts(spark)
    assert L.lookup(c).count() == 100
    assert L.lookup(c, "", "").count() == 100
    assert L.lookup(c, "2026-12-01").count() == 2
    assert L.lookup(c, None, "sao paulo").count() == 2
    assert L.lookup(c, "2026-12-01", "sao paulo").count() == 1
    for miss in ("Sao Paulo", " sao paulo", "x' OR '1'='1"):
        assert L.lookup(c, None, miss).count() == 0
    assert L.lookup(c, "20261201").count() == 0


def test_batch_answers_equal_single_lookups(spark):
    c = counts(spark)
    # Made-up request log for the test, including an injection-like parameter.
    params = [(1, None, None), (2, "2026-12-01", None), (3, "", "sao paulo"), (4, "2026-12-03", None),
              (5, "2026-12-02", "łódź"), (6, None, "x' OR '1'='1"), (7, " 2026-12-01", None)]
    reqs = spark.createDataFrame(params, "request_id bigint, date_param string, city_param string")
    got = {}
    for r in L.batch_lookup(reqs, c).collect():
        got.setdefault(r.request_id, []).append(r)
    for rid, d, city in params:
        want = L.lookup(c, d, city).count()
        assert len(got.get(rid, [])) == want, rid


def test_folded_city_parameter(spark):
    c = counts(spark)
    reqs = spark.createDataFrame([(1, None, "SÃO PAULO"), (2, None, "Łódź"), (3, None, " sao paulo")],
                                 "request_id bigint, date_param string, city_param string")
    rows = L.batch_lookup(reqs, c, city_param=L.folded_city_param()).collect()
    by = {}
    for r in rows:
        by[r.request_id] = by.get(r.request_id, 0) + 1
    assert by == {1: 2}


def test_json_bodies(spark):
    c = counts(spark)
    reqs = spark.createDataFrame([(1, "2026-12-02", "łódź"), (2, "1999-01-01", None)],
                                 "request_id bigint, date_param string, city_param string")
    bodies = {r.request_id: r for r in L.json_responses(reqs, L.batch_lookup(reqs, c)).collect()}
    assert bodies[2].body == "[]" and bodies[1].status_code == 200
    assert "łódź" in bodies[1].body
    assert json.loads(bodies[1].body) == [
        {"brewery_type": "micro", "city": "łódź", "brewery_count": "7", "transaction_date": "2026-12-02", "state_province": "łódzkie"}
    ]


def test_json_object_keeps_nulls(spark):
    df = spark.createDataFrame([("micro", None, "x", 3, "2026-12-01")], COUNTS)
    obj = json.loads(df.select(L.json_object().alias("j")).first().j)
    assert obj == {"brewery_type": "micro", "city": "x", "brewery_count": "3", "transaction_date": "2026-12-01", "state_province": None}
