"""Tokenizers against the public libraries, and archives as round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lakerefine.llm import byte_bpe, token_counts, warc
from lakerefine.llm.pretokens import PATTERN

# Made-up texts: mixed scripts, white space, a special token's string, long runs.
TEXTS = [None, "", " ", "Hello  world's\n\n end ", "äöü 漢字かな 🙂🙂 ééé", "a<|endoftext|> b", "=" * 500, "ththeren" * 300, "x\r\n\ty"]


def made_up(n=60):
    rng = random.Random(1)
    letters = "etaoinshr dlucm  .,'ßñ12漢\n"
    return TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 400))) for _ in range(n)]


def test_encoding_and_decoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert row.decoded == text


def test_decoder_waits_for_whole_characters():
    data, stream = "aé漢🙂b".encode(), byte_bpe.StreamDecoder()
    parts = [stream.feed([data[i : i + 1]]) for i in range(len(data))]
    assert "".join(parts) + stream.feed([], last=True) == "aé漢🙂b"
    assert "�" not in "".join(parts)


def test_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = made_up()
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' as n_tokens")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é漢</p>\r\n" * 9000
    html = [None, "", "short", "short", long, long, "a WARC/1.1\r\nWARC-Type: x\r\n\r\n b" * 50, "y" * 1000, "y" * 1000, "y" * 1000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    rows = {int(r.record_id.split(":")[2]): r for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    assert {i: r.record_type for i, r in rows.items() if r.record_type == "revisit"} == {4: "revisit", 7: "revisit", 8: "revisit"}
    assert rows[4].refers_to.split(":")[2] == "5" and rows[7].refers_to.split(":")[2] == "9"
    for i, r in rows.items():
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload).decode() == (html[i] or "")
    assert len(rows) == len(html)


def test_a_version_at_any_place_is_no_new_record(spark, tmp_path):
    """Made-up pages that name the archive's version at their end, at chunk
    ends and at segment ends, and one in its address."""
    mark = "WARC/1.1"
    html = [mark, mark + "\r\n", "x" * 7992 + mark, "x" * 7990 + mark + "\r\n" + "y" * 9000, mark * 5000, "WARC-Segment-Number: 2"]
    html += ["z" * (15_850 + 3 * i) + mark for i in range(40)]
    rows = [(i, f"http://a/{mark}", h) for i, h in enumerate(html)] + [(0, "http://again", mark), (None, "http://b", "no id")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archive")
    read = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert len(read) == len(html)
    assert {int(r.record_id.split(":")[2]): bytes(r.payload).decode() for r in read} == dict(enumerate(html))
