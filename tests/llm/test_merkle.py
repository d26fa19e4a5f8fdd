"""The Merkle manifest against trees hashed node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from lakerefine.llm import merkle

SCHEMA = "id long, part string, text string, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    values = (None if v is None else str(v) for v in (row[0], row[2]))
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes and the proof of each."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            first = own // 3 * 3
            proofs[i].append(("".join(nodes[first:own]), "".join(nodes[own + 1 : first + 3])))
            at[i] = own // 3
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0], leaf_of(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([below[g][0] for g in names])
    return [
        (key, leaf, below[g][0], root, own + above[i])
        for i, g in enumerate(names)
        for (_, key, leaf), own in zip(sorted(groups[g]), below[g][1], strict=True)
    ]


def made_up_rows() -> list[tuple]:
    """Groups of many sizes, one much larger, one null, repeated and null keys."""
    rows = [(i, "big", f"text é\n{i}", "other") for i in range(2200)]
    rows += [(10_000 + i, f"part {i % 40}", None if i % 7 == 0 else "", None) for i in range(300)]
    return rows + [(20_000, None, "x", None), (5, "part 1", "x", None), (5, "part 1", "y", None), (5, "part 1", "y", None), (30_000, "Ü", "z", None)]


def entries_of(df) -> list[tuple]:
    return sorted((r.id, r.leaf, r.subroot, r.root, [(p.left, p.right) for p in r.proof]) for r in df.collect())


def test_equals_plain_trees(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert entries_of(merkle.manifest(df, "id", "part", ["id", "text"])) == sorted(expected(rows))


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "a", "x", None)], SCHEMA)
    (entry,) = merkle.manifest(df, "id", "part", ["id", "text"]).collect()
    assert entry.leaf == entry.subroot == entry.root and entry.proof == []
    assert merkle.manifest(df.limit(0), "id", "part", ["id", "text"]).count() == 0


def test_changed_and_missing_rows_are_found(spark):
    rows = made_up_rows()
    delivered = [(i, part, "changed" if i == 77 else text, x) for i, part, text, x in rows if i != 78]
    entries = merkle.manifest(spark.createDataFrame(rows, SCHEMA), "id", "part", ["id", "text"])
    checked = merkle.verified(entries, spark.createDataFrame(delivered, SCHEMA), "id", ["id", "text"])
    bad = {r.id: r.folded_root for r in checked.where("not verified").collect()}
    assert set(bad) == {77, 78} and bad[77] and bad[78] is None
    assert checked.count() == len(rows)
