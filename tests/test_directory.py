"""Listing versions over published days, checked against a brute-force
walk over hand-built silver rows."""

from __future__ import annotations

from lakerefine.operators import directory as Dir
from lakerefine.schemas import CLEAN_FIELDS, SILVER_SCHEMA

COMPARED = [c for c in CLEAN_FIELDS if c != "id"]


def row(day, id_, name="a", city="x", phone="12345678", lon=1.0):
    values = dict.fromkeys(CLEAN_FIELDS)
    values.update(id=id_, name=name, city=city, phone=phone, longitude=lon, latitude=2.0)
    return tuple(values[c] for c in CLEAN_FIELDS) + (day,)


def brute_force(rows):
    """Walk each listing's days in order and open a version whenever the
    listing was missing on the previous published day or its values moved."""
    days = sorted({r[-1] for r in rows})
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], {})[r[-1]] = r
    out = set()
    for id_, seen in by_id.items():
        version, start, prev = 0, None, None
        for i, d in enumerate(days):
            cur = seen.get(d)
            values = cur[1 : len(CLEAN_FIELDS)] if cur else None
            if prev is not None and values != prev:
                out.add((id_, *start, version, start_day, d, False))
                prev = None
            if values is not None and prev is None:
                version += 1
                start, start_day = values, d
            prev = values
        if prev is not None:
            out.add((id_, *start, version, start_day, None, True))
    return out


def test_versions_match_a_brute_force_walk(spark):
    rows = [
        # a listing that never changes
        row("2026-01-01", "p"), row("2026-01-02", "p"), row("2026-01-03", "p"), row("2026-01-04", "p"),
        # changes name on day 2, back on day 3
        row("2026-01-01", "q"), row("2026-01-02", "q", name="b"), row("2026-01-03", "q"),
        # missing on day 2, back on day 3 with the same values, gone after
        row("2026-01-01", "r"), row("2026-01-03", "r"),
        # null values on both days stay one version; only on the last day
        row("2026-01-03", "s", name=None, city=None), row("2026-01-04", "s", name=None, city=None),
        # a number that moves, a phone that moves
        row("2026-01-02", "t", lon=1.5), row("2026-01-03", "t", lon=1.25), row("2026-01-04", "t", phone="87654321"),
        # non-ASCII text
        row("2026-01-01", "u", city="são paulo"), row("2026-01-04", "u", city="são paulo"),
    ]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    got = {tuple(r) for r in Dir.listing_history(silver).select(*Dir.HISTORY_COLUMNS).collect()}
    assert got == brute_force(rows)


def test_one_day_gives_one_current_version_per_listing(spark):
    rows = [row("2026-02-01", "a"), row("2026-02-01", "b", name="b")]
    out = Dir.listing_history(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    assert sorted((r.id, r.version, r.valid_from, r.valid_to, r.is_current) for r in out) == [
        ("a", 1, "2026-02-01", None, True),
        ("b", 1, "2026-02-01", None, True),
    ]
