"""Document operators against brute force, on small made-up texts with nulls,
empty and long texts, repeated rows and extra columns."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lakerefine.llm import decontamination, language_id, ngram_join, quality_rules, repeated_bytes, sentence_spans

SCHEMA = "doc_id long, text string, lang string, source string, id string, size int, keys string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def edited(rng, tokens, n):
    tokens = list(tokens)
    for _ in range(n):
        tokens[rng.randrange(len(tokens))] = "changed" + str(rng.randrange(99))
    return tokens


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 60)
    out = [None, "", " \n\t ", "one two", "One TWO", "a b c d e", "x" * 700, "é ü 漢字 " * 40]
    out += [" ".join(edited(rng, base, k)) for k in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9)]
    out += [" ".join(words(rng, 40) + passage + words(rng, 30)) for _ in range(6)]
    out += [" ".join(words(rng, rng.randint(1, 80))) for _ in range(20)]
    out += [" ".join(words(rng, 5000)), "ab " * 300]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, "s", "clash", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    w = WORD.findall((text or "").translate(lower))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_near_duplicates(docs, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 5


def test_links_between_further_members_of_groups(spark, monkeypatch):
    one, two = list(range(10, 24)), list(range(30, 44))
    b, c = [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 7]
    tokens = [[1, 2, 3, 4, 5, 8, *one], b + one, c + one, b + two, c + two]
    rows = [
        (i, 20, 20, bytearray(b"".join(x.to_bytes(8, "little") for x in t)), t[:6], str(t), str(t[:6])) for i, t in enumerate(tokens)
    ]
    sets = spark.createDataFrame(rows, ngram_join.SETS)
    monkeypatch.setattr(ngram_join, "shingle_sets", lambda *_: sets)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(sets).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3}


def test_repeated_bytes(docs, texts):
    length, data = 200, [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    expected = {}
    for doc, b in enumerate(data):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected[doc] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert got == expected
    assert sum(n for _, n, _, _ in expected.values()) > 1000


def test_repeated_passages_stay_once(spark):
    rng = random.Random(2)
    sentence = lambda n: " ".join(words(rng, n)).capitalize() + "."
    passage = " ".join(sentence(12) for _ in range(5))
    own = [" ".join(sentence(10) for _ in range(6)) for _ in range(5)]
    rows = [(i, f"{t} {passage} {t[::-1]}.") for i, t in enumerate(own)] + [(7, None), (8, ""), (None, own[0]), (9, own[1])]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [passage in (got[i].text) for i in range(5)] == [True, False, False, False, False]
    assert all(got[i].text.startswith(own[i]) and got[i].removed_sentences == (5 if i else 0) for i in range(5))
    assert got[7].text is None and got[8].text == "" and got[None].text == own[0] and got[9].text == ""


def test_repeated_passages_go_whole_in_any_script(spark):
    rng = random.Random(13)
    latin = lambda n: " ".join(words(rng, n)).capitalize() + ". "
    han = lambda n: "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(n)) + "。"
    kinds = [(latin, [15, 15, 5, 4]), (han, [15, 20, 12])]
    for sentence, sizes in kinds:
        passage = "".join(map(sentence, sizes))
        own = [(sentence(10), sentence(10)) for _ in range(3)]
        docs = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(own)], "doc_id long, text string")
        got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(docs).collect()}
        assert got == {0: own[0][0] + passage + own[0][1], 1: "".join(own[1]), 2: "".join(own[2])}


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, 30, "abcdefghijklmnop"))) for i in range(12)] + [(50, None), (51, "tiny")]
    fill = lambda: " ".join(words(rng, 60, "abcdefghijklmnop"))
    slightly = items[3][1][:40] + "XY" + items[3][1][43:90] + items[3][1][92:]
    rows = [(1, f"{fill()} {items[0][1]} {fill()}"), (2, items[1][1].upper()), (3, f"{fill()} {slightly} {fill()}"), (4, fill()), (5, None), (6, "")]
    frame = lambda r, name: spark.createDataFrame(r, f"{name} long, text string")
    found = decontamination.benchmark_matches(frame(rows, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 3)}
    first = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][first.start : first.stop] == items[0][1] and first.edits == 0
    assert decontamination.benchmark_matches(frame(rows, "doc_id"), frame([], "item_id")).count() == 0


def test_benchmark_items_are_found_at_the_limit_of_edits(spark):
    rng = random.Random(12)
    letters = "abcdefghijklmnop"
    items = [(i, " ".join(words(rng, 250, letters))[:size]) for i, size in enumerate([12, 19, 20, 57, 100, 400, 400, 1000, 1000] * 4)]
    rows = []
    for i, item in items:
        text, most = list(item), len(item) // 10
        places = range(5, len(text), 10) if i % 2 else rng.sample(range(len(text)), most)
        for at in list(places)[:most]:
            text[at] = rng.choice(["", "X", "X" + text[at]])
        rows.append((i, " ".join([*words(rng, 20, letters), "".join(text), *words(rng, 20, letters)])))
    frame = lambda r, name: spark.createDataFrame(r, f"{name} long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(frame(rows, "doc_id"), frame(items, "item_id")).collect()}
    expected = {
        (doc, i) for doc, text in rows for i, item in items
        if decontamination.best_match(item.lower().encode(), text.lower().encode(), len(item) // 10)
    }
    assert found == expected
    assert {(i, i) for i, _ in items} <= found


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    kinds = {"aa": "abcde", "bb": "cdefg", "cc": "xyzéü"}
    rows = [(i, " ".join(words(rng, 12, kinds[k])), k) for i, k in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", None), (902, "12 -- 3", "bb")], "doc_id long, text string, lang string")
    held_out = language_id.fold() == 1
    got = {r.doc_id: r for r in language_id.predict(docs, language_id.fit(docs.where(~held_out))).collect()}
    tested = [i for i, _, _ in rows if got[i].lang_pred == rows[i][2]]
    assert len(tested) >= 0.95 * len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    unknown = language_id.predict(docs, language_id.fit(docs.where("false")))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_quality_counts(docs, texts):
    for row in quality_rules.judged(docs).collect():
        text = texts[row.doc_id] or ""
        w = WORD.findall(text)
        grams = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + k for i in range(len(w) - 2) if grams[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = sum(map(text.count, "#*$%&|<>"))
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(w), sum(map(len, w)), symbols)
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def test_quality_limits_hold_against_junk(spark):
    # Made-up texts, plain ones and symbol junk.
    rng = random.Random(11)

    def texts(n, mark, every):
        return [" ".join(mark * (i % every == 0) + w for i, w in enumerate(words(rng, 80))) for _ in range(n)]

    kinds = {"plain": texts(2000, "", 1), "junky": texts(180, "", 1), "junk": texts(70, "###", 1)}
    rows = [("junky" if kind == "junk" else kind, kind, t) for kind, found in kinds.items() for t in found]
    docs = spark.createDataFrame([(i, t, "xx", source) for i, (source, _, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = Counter(rows[r.doc_id][1] for r in quality_rules.judged(docs).where("kept").collect())
    assert kept == {"plain": 2000, "junky": 180}


def test_quality_limits_do_not_jump_with_the_size_of_a_source(spark):
    # Made-up texts: plain ones, and a source of tables with a bar at every second word.
    rng = random.Random(14)
    rows = [("plain", " ".join(words(rng, 80))) for _ in range(3000)]
    rows += [("tables", " ".join("|" * (i % 2) + w for i, w in enumerate(words(rng, 80)))) for _ in range(199)]
    docs = spark.createDataFrame([(i, t, "xx", s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = Counter(rows[r.doc_id][0] for r in quality_rules.judged(docs).where("kept").collect())
    assert kept == {"plain": 3000, "tables": 199}
