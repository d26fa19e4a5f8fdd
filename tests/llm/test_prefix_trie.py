"""The prefix trie against one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lakerefine.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_nodes(conversations: dict[int, tuple]) -> Counter:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    rows = Counter()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if conversations[c] == node)
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[(min(own), len(node), above, len(own), children[node], leaves[node], saved[node], digest)] += 1
    return rows


def made_up_conversations(seed: int, n: int = 120) -> dict[int, tuple]:
    """Invented turns of few kinds, so that openings of any length are shared."""
    rng = random.Random(seed)
    turns = [("user", "é"), ("assistant", "é"), ("user", ""), ("", "long " * 50)]
    found = {i: tuple(rng.choice(turns[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))) for i in range(n)}
    found |= {n + i: found[0] for i in range(40)} | {n + 40: (turns[0],) * 70, n + 41: (turns[0],) * 65 + (turns[1],) * 9}
    return found


def rows_of(df) -> Counter:
    return Counter(tuple(r[c] for c in COLUMNS) for r in df.collect())


@pytest.mark.parametrize("stretch, trie_turns", [(1024, 1_000_000), (4, 30)])
def test_equals_a_plain_trie(spark, monkeypatch, stretch, trie_turns):
    """Also with conversations cut into short stretches and small tries."""
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", trie_turns)
    conversations = made_up_conversations(stretch)
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    without_turns = spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id long")
    assert rows_of(prefix_trie.prefix_nodes(turns, without_turns)) == plain_nodes(conversations | {900: (), 901: ()})


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, 5, "", "a"), (2, 6, "user", ""), (2, 6, "user", ""), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    both = (("", "a"), ("user", ""))
    assert rows_of(prefix_trie.prefix_nodes(turns)) == plain_nodes({1: both, 2: (*both, ("user", ""))})
    assert prefix_trie.prefix_nodes(turns.limit(0)).count() == 0
