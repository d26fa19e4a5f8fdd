"""Districts equal those of a search through all pairs."""

from __future__ import annotations

import math
import random

import pytest

from lakerefine.operators import districts
from lakerefine.operators.districts import venue_districts
from lakerefine.operators.nearest import cubes


def km(a, b):
    (lon, lat), (lon2, lat2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def by_all_pairs(points, radius, minimum):
    """Cores with their district, and for others the districts they may join."""
    ids = sorted({p[0] for p in points})
    at = {i: {p[1:] for p in points if p[0] == i} for i in ids}
    apart = {(i, j): min(km(p, q) for p in at[i] for q in at[j]) for i in ids for j in ids}
    near = {i: [j for j in ids if apart[i, j] <= radius] for i in ids}
    cores = [i for i in ids if len(near[i]) >= minimum]
    district = {}
    for i in cores:
        todo = [] if i in district else [i]
        while todo:
            j = todo.pop()
            if j not in district:
                district[j] = i
                todo += [k for k in near[j] if k in cores]
    joins = {}
    for i in set(ids) - set(cores):
        around = [j for j in near[i] if j in district]
        if around:
            least = min(apart[i, j] for j in around)
            joins[i] = {district[j] for j in around if apart[i, j] <= least + 1e-6}
    return district, joins


def scattered(seed):
    rng = random.Random(seed)
    centres = [(179.98, 10.0), (-179.95, 10.05), (20.0, 89.97), (-160.0, 89.98), (5.0, 5.0), (5.2, 5.0)]
    points = [(f"v{n}", rng.gauss(lon, 0.08), min(90.0, rng.gauss(lat, 0.08))) for n, (lon, lat) in enumerate(centres * 25)]
    # A chain, a crowded place, and an id with points in two areas.
    points += [(f"chain{n}", 40 + n * 0.07, 0.0) for n in range(30)] + [(f"same{n}", 60.0, 0.0) for n in range(20)]
    points += [("v4", 60.05, 0.0), ("alone", 100.0, -50.0), points[0], ("nowhere", None, 1.0)]
    return points


@pytest.mark.parametrize("radius, minimum", [(10.0, 3), (4.0, 4), (10.0, 1), (0.0, 2), (30000.0, 3)])
def test_equals_all_pairs(spark, radius, minimum):
    points = scattered(int(radius) + minimum)
    got = {r.id: r for r in venue_districts(spark.createDataFrame(points, "id string, longitude double, latitude double"), radius, minimum).collect()}
    # Distances under a metre count as none.
    district, joins = by_all_pairs([p for p in points if None not in p], max(radius, 0.001), minimum)
    assert {i: r.district_id for i, r in got.items() if r.core} == district
    assert {i for i, r in got.items() if not r.core} == set(joins)
    assert all(got[i].district_id in choice for i, choice in joins.items())
    sizes = [r.district_id for r in got.values()]
    assert all(r.venues == sizes.count(r.district_id) for r in got.values())


def test_no_points(spark):
    assert venue_districts(spark.createDataFrame([], "id string, longitude double, latitude double")).count() == 0


def test_joining_grows_with_the_area_only(spark, monkeypatch):
    """More listings in the same places give no more rows to join."""
    sizes = []
    join = districts.connected_components
    monkeypatch.setattr(districts, "connected_components", lambda links: sizes.append(links.count()) or join(links))
    for copies in (3, 30):
        points = [(f"v{n}-{copy}", n * 0.08, 0.0) for n in range(6) for copy in range(copies)]
        rows = venue_districts(spark.createDataFrame(points, "id string, longitude double, latitude double")).collect()
        assert {r.district_id for r in rows} == {"v0-0"} and len(rows) == 6 * copies
    assert sizes[0] == sizes[1]


def test_cubes_without_ground_are_left_out(spark):
    point = spark.createDataFrame([(1.0, 0.0, 0.0)], "x double, y double, z double")
    around = {tuple(r)[3:] for r in cubes(point, 10.0, around=1).collect()}
    assert around == {(637, y, z) for y in (-1, 0, 1) for z in (-1, 0, 1)}
