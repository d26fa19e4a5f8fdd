"""Token counts of texts under a byte-level BPE tokenizer file.

Most words are whole tokens.  Which vocabulary strings are is proved once,
before any text is read: every string that is a single piece is encoded
alone, and those that give exactly one token go into a table.  Counting then
looks pieces up and merges only the rest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lakerefine.llm.pretokens import Remembered, splitter
from lakerefine.llm.text_arrays import chunks
from lakerefine.tasks import ship_package


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that are one piece and encode alone as one token."""
    tokenizer, split = Tokenizer.from_str(definition), splitter()
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids]) if "�" not in t and split(t) == [t]]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded, strict=True) if len(e.ids) == 1)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each text in `column`.

    Counts equal the tokenizer library's with its default settings and no
    added special tokens: a special token's string inside a text is that one
    token.  Null and empty texts count 0.  All rows and columns are kept; a
    column already named `column` is replaced.
    """
    ship_package()
    definition = Path(tokenizer_file).read_text()
    added = [t["content"] for t in json.loads(definition)["added_tokens"]]
    shipped = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, whole = shipped.value
        tokenizer, split = Tokenizer.from_str(definition), splitter()

        def merged(piece: str) -> int:
            return 1 if piece in whole else len(tokenizer.encode(piece, add_special_tokens=False).ids)

        sizes = Remembered(merged)

        def total(value: str) -> int:
            parts = [value]
            for mark in added:
                if mark in value:
                    parts = [x for p in parts for x in p.split(mark)]
            special = _marks(value, added) if len(parts) > 1 else 0
            return special + sum(sum(map(sizes.__getitem__, split(p))) for p in parts)

        for batch in batches:
            for part in chunks(batch, text):
                values = part.column(text)
                counts = pa.array([total(v.as_py() or "") for v in values], pa.int64())
                yield part.append_column(column, counts)

    rest = docs.drop(column)
    schema = T.StructType([*rest.schema.fields, T.StructField(column, T.LongType())])
    return rest.mapInArrow(count, schema)


def _marks(value: str, added: list[str]) -> int:
    """How many special tokens stand in a text, read from the left."""
    found = 0
    for mark in added:
        found += value.count(mark)
        value = value.replace(mark, "")
    return found
