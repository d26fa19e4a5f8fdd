"""Duplicate-venue groups equal a brute-force union-find on small rows."""

from __future__ import annotations

import random

from lakerefine.operators.linking import connected_components, duplicate_groups


def brute_force(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for id_, phone, url in rows:
        if id_ is None:
            continue
        find(id_)
        for token in (("p", phone), ("w", url)):
            if token[1] in (None, ""):
                continue
            if token in owners:
                a, b = find(owners[token]), find(id_)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[token] = id_
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        phone = rnd.choice([None, "", f"p{rnd.randrange(120)}"])
        url = rnd.choice([None, "", f"w{rnd.randrange(200)}"])
        rows.append((f"id{i:03d}", phone, url))
    rows += [(None, "p1", "w1"), ("id000", "p-chain", None), ("id299", "p-chain", None)]
    df = spark.createDataFrame(rows, "id string, phone string, website_url string")
    got = {r.id: (r.group_id, r.group_size) for r in duplicate_groups(df).collect()}
    assert got == brute_force(rows)


def test_long_chain_settles(spark):
    rows = [(f"n{i:03d}", f"t{i}", f"t{i + 1}") for i in range(40)]
    df = spark.createDataFrame(rows, "id string, phone string, website_url string")
    got = {r.id: (r.group_id, r.group_size) for r in duplicate_groups(df).collect()}
    assert set(got.values()) == set()  # phone and website tokens never link to each other
    chain = [(f"n{i:03d}", f"t{i}", f"t{i + 1}") for i in range(40)]
    linked = spark.createDataFrame([(a, b, None) for a, b, _ in chain] + [(a, c, None) for a, _, c in chain],
                                   "id string, phone string, website_url string")
    got = {r.id: (r.group_id, r.group_size) for r in duplicate_groups(linked).collect()}
    assert set(got.values()) == {("n000", 40)}


def test_a_long_chain_settles_in_few_rounds(spark):
    # ids ordered so the smallest sits at the far end of a 100-link chain:
    # label propagation alone would need about 100 rounds.
    links = [(f"n{99 - i:03d}", f"t{i}") for i in range(100)] + [(f"n{99 - i:03d}", f"t{i + 1}") for i in range(100)]
    df = spark.createDataFrame(links, "id string, token string")
    got = {r.id: r.label for r in connected_components(df, max_rounds=15).collect()}
    assert got == {f"n{i:03d}": "n000" for i in range(100)}
