"""SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from lakerefine.llm import sentence_pieces

# Made-up texts: nothing, spaces, control characters, pieces' names, long runs, characters outside the vocabulary.
TEXTS = [None, "", " ", "   ", "a ", "▁ ▁", "<s></s><0x0A>", "\n\t\x00", "=" * 700, "漢字かな🙂🙂", "é ñß", "word " * 9000, "y" * 30_000]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "etaoin srhld  ▁.,\n'12ñß漢🙂́"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(n)]


def test_equals_the_library_and_decodes_back(spark, model):
    library, texts = sentencepiece.SentencePieceProcessor(model_file=model), TEXTS + made_up(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' as ids")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected)


def test_decodes_any_ids_like_the_library(spark, model):
    rng, library = random.Random(6), sentencepiece.SentencePieceProcessor(model_file=model)
    ids = [[rng.choice([rng.randrange(260), rng.randrange(32000)]) for _ in range(rng.randint(0, 9))] for _ in range(500)]
    rows = [(i, bytearray(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)] + [(500, None)]
    decoded = sentence_pieces.decode(spark.createDataFrame(rows, "i int, ids binary"), model)
    assert {r.i: r.decoded for r in decoded.collect()} == {i: library.decode(x) for i, x in enumerate([*ids, []])}


def test_without_begin_and_end_and_without_rows(spark, model):
    docs = spark.createDataFrame([("a b",)], "text string")
    (row,) = sentence_pieces.encode(docs, model, begin=False, end=False).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == sentencepiece.SentencePieceProcessor(model_file=model).encode("a b")
    assert sentence_pieces.encode(docs.limit(0), model).count() == 0


def test_an_encoding_unlike_the_library_raises(model):
    pieces = sentence_pieces.PieceModel(model)
    pieces.ids["▁word"]
    pieces.fresh[0] = ("▁word", [0])
    with pytest.raises(ValueError, match="word"):
        pieces.check()
