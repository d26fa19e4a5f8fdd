"""Neighbours, centres, repaired coordinates and merged counts against plain
Python on made-up venues."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from lakerefine.operators import nearest
from lakerefine.operators.places import merged_counts, repaired_coordinates


def km(a, b):
    (x, y), (u, v) = ([math.radians(c) for c in p] for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def scattered(rng):
    """Venues around the world: a crowded town, one shared address, both sides
    of the 180th meridian, both poles, and some with two points."""
    points = [(f"town{i}", rng.gauss(-46.6, 0.01), rng.gauss(-23.5, 0.01)) for i in range(250)]
    points += [(f"mall{i}", 10.0, 50.0) for i in range(30)]
    points += [(f"date{i}", rng.choice([-179.99, 179.99, 180.0, -180.0]), rng.uniform(-1, 1)) for i in range(20)]
    points += [(f"pole{i}", rng.uniform(-180, 180), rng.choice([-90.0, 90.0, 89.999])) for i in range(15)]
    points += [(f"lone{i}", rng.uniform(-180, 180), rng.uniform(-80, 80)) for i in range(40)]
    return points + [(f"lone{i}", rng.uniform(-180, 180), rng.uniform(-80, 80)) for i in range(0, 40, 5)]


@pytest.mark.parametrize("crowd", [nearest.CROWD, 20])
def test_neighbours_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearest, "CROWD", crowd)
    points = scattered(random.Random(4))
    of = defaultdict(list)
    for name, *point in points:
        of[name].append(point)
    df = spark.createDataFrame([*points, *points[:50], (None, 1.0, 1.0), ("x", None, 1.0)], "id string, longitude double, latitude double")
    found = defaultdict(dict)
    for r in nearest.nearest_neighbours(df).collect():
        found[r.id][r["rank"]] = (r.neighbour_id, r.distance_km)
    assert set(found) == set(of)
    for name, ranks in found.items():
        apart = {n: min(km(a, b) for a in of[name] for b in of[n]) for n in of if n != name}
        assert sorted(ranks) == [1, 2, 3, 4, 5] and len({n for n, _ in ranks.values()}) == 5
        for rank, best in enumerate(sorted(apart.values())[:5], 1):
            neighbour, distance = ranks[rank]
            assert distance == pytest.approx(best, abs=0.0011) and distance == pytest.approx(apart[neighbour], abs=0.0011)


def test_few_listings_have_few_neighbours(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 180.0, 0.0), ("c", 0.0, 0.000001)], "id string, longitude double, latitude double")
    rows = {(r.id, r["rank"]): (r.neighbour_id, round(r.distance_km)) for r in nearest.nearest_neighbours(df).collect()}
    assert rows[("a", 1)] == ("c", 0) and rows[("a", 2)] == ("b", 20015) and len(rows) == 6
    assert nearest.nearest_neighbours(df.limit(1)).count() == nearest.nearest_neighbours(df.limit(0)).count() == 0


def test_points_are_those_of_the_latest_day(spark):
    rows = [("a", "2026-01-01", 1.0, 1.0), ("a", "2026-01-02", 2.0, 2.0), ("a", "2026-01-02", 3.0, 3.0), ("a", "2026-01-02", 3.0, 3.0)]
    df = spark.createDataFrame(rows, "id string, transaction_date string, longitude double, latitude double")
    assert sorted(r.longitude for r in nearest.latest_points(df).collect()) == [2.0, 3.0]


BRONZE = "id string, transaction_date string, source_file string, longitude string, latitude string, state_province string, city string"


def test_every_row_keeps_or_gets_its_best_coordinates(spark):
    cases = [
        ("a", "10.0", "50.0", "S", "Köln", (10.0, 50.0, "kept")),
        ("b", "10,2", " 50,2 ", "s", "koln", (10.2, 50.2, "kept")),
        ("c", "10.4", "50.4", "S", "KÖLN", (10.4, 50.4, "kept")),
        ("d", "10.6", "50.6", "S", "Köln", (10.6, 50.6, "kept")),
        ("e", "50.1", "10.1", "S", "Köln", (10.1, 50.1, "swapped")),
        ("f", "-70", "10", "S", "Köln", (-70.0, 10.0, "far")),
        ("g", "n/a", None, "S", "Köln", None),
        ("h", "NaN", "5", "S", "Nowhere", (None, None, "missing")),
        ("i", "1", "95", None, "Köln", (None, None, "missing")),
        ("j", "1", "2", "", "Köln", (1.0, 2.0, "kept")),
    ]
    rows = [(i, "20260101", "f", lon, lat, state, city) for i, lon, lat, state, city, _ in cases]
    rows += [rows[3]] * 9  # repeats do not move the centre
    valid = [(10.0, 50.0), (10.2, 50.2), (10.4, 50.4), (10.6, 50.6), (50.1, 10.1), (-70.0, 10.0)]
    centre = (median(x for x, _ in valid), median(y for _, y in valid), "filled")
    got = repaired_coordinates(spark.createDataFrame(rows, BRONZE)).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.longitude, r.latitude, r.status) for r in got} == {c[0]: c[5] or centre for c in cases}


def test_counts_join_the_spellings_of_a_place(spark):
    rng = random.Random(2)
    states = ["sao paulo", " sao  paulo", "sp", "SP ", "parana", "pr", None, "", "x"]
    rows = [(f"2026-01-0{rng.randint(1, 3)}", rng.choice(["bar", "Bar", None]), rng.choice(states), rng.choice(["a b", "a  b ", "c", " ", None])) for _ in range(600)]

    def clean(text):
        return " ".join((text or "").split()) or None

    frequent = Counter((clean(c), clean(s)) for _, _, s, c in rows if clean(c) and len(clean(s) or "") > 2)
    full = {town: min((-n, s) for (t, s), n in frequent.items() if t == town)[1] for town, _ in frequent}
    expected = defaultdict(list)
    for day, kind, state, city in rows:
        s, t = clean(state), clean(city)
        expected[(day, kind and kind.lower(), full.get(t, s) if s and len(s) == 2 else s, t)].append((kind, state, city))
    df = merged_counts(spark.createDataFrame(rows, "transaction_date string, brewery_type string, state_province string, city string"))
    got = {tuple(r)[:4]: (r.brewery_count, r.merged) for r in df.collect()}
    assert got == {key: (len(v), len(set(v))) for key, v in expected.items()}
