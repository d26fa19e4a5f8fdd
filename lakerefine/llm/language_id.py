"""Language identification with a string kernel.

Two texts are alike when they contain the same byte n-grams of one to four
bytes (a blended spectrum), however often: the kernel is the cosine of their
presence vectors.  A Nyström approximation with a bounded number of landmark
texts turns it into features, and one ridge regression per language, one
against the rest, is fitted on them.  Because this kernel is linear in the
presence vectors, the landmarks and the regression fold into one matrix with a
column per language, so scoring a batch of texts is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.llm.text_arrays import chunks, flat_bytes
from lakerefine.tasks import ship_package

#: Features n-grams are hashed to.
WIDTH = 1 << 15
ORDERS = (1, 2, 3, 4)
_CASE = np.arange(256, dtype=np.uint32)
_CASE[0x41:0x5B] += 32
_ROWS = 256


def presence(column: pa.Array) -> np.ndarray:
    """Unit-length presence vectors of the n-grams of each text."""
    data, offsets = flat_bytes(column)
    out = np.zeros((len(column), WIDTH), np.float32)
    row = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    code, gram = _CASE[data], np.zeros(len(data), np.uint32)
    for n in ORDERS:
        if n > len(data):
            break
        gram = gram[: len(data) - n + 1] * np.uint32(0x01000193) + code[n - 1 :] + np.uint32(1)
        inside = row[: len(gram)] == row[n - 1 :]
        bins = (gram * np.uint32(0x9E3779B1)) >> np.uint32(17)
        out[row[: len(gram)][inside], bins[inside]] = 1
    norms = np.sqrt(out.sum(axis=1, keepdims=True))
    return out / np.maximum(norms, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the matrix that scores presence vectors for each."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 400, landmarks: int = 60, ridge: float = 0.1) -> LanguageModel:
    """Fit the classifier on at most `per_language` texts of each language,
    the first by a hash of their id, `landmarks` of which are landmarks.

    Rows without text or language are not used.  Without any labelled text
    the model knows no language.
    """
    usable = labelled.where(F.col(text).isNotNull() & (F.length(text) > 0) & F.col(lang).isNotNull())
    order = Window.partitionBy("lang").orderBy("turn", "id")
    ids = usable.select(F.col(id_column).alias("id"), F.col(lang).alias("lang"), F.xxhash64(id_column).alias("turn"))
    chosen = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = (
        usable.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen.select("id", "lang", "place")), "id")
        .orderBy("lang", "place")
        .toArrow()
    )
    languages = tuple(sorted(set(rows["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), np.zeros((WIDTH, 0), np.float32))
    texts = rows["text"].combine_chunks()
    marks = presence(texts.filter(pc.less_equal(rows["place"].combine_chunks(), landmarks)))
    kernel = np.concatenate([presence(texts.slice(i, _ROWS)) @ marks.T for i in range(0, len(texts), _ROWS)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ root
    target = np.where(np.array(rows["lang"].to_pylist())[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", column: str = "lang_pred", score: str = "score") -> DataFrame:
    """`docs` with the predicted language of each whole text and its score (0 to 1).

    A text that is null or has no letter is `und` with score 0, as is every
    text if the model knows no language.  All rows and columns are kept;
    columns already named `column` or `score` are replaced.
    """
    ship_package()
    shipped = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shipped.value
        names = np.array([*languages, "und"], object)
        for batch in batches:
            for part in (p.slice(i, _ROWS) for p in chunks(batch, text) for i in range(0, p.num_rows, _ROWS)):
                letters = pc.fill_null(pc.match_substring_regex(part.column(text), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, sure = np.full(part.num_rows, len(languages)), np.zeros(part.num_rows)
                if languages:
                    margins = presence(part.column(text)) @ weights
                    odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
                    best = np.where(letters, margins.argmax(axis=1), best)
                    sure = np.where(letters, 1 / odds.sum(axis=1), 0.0)
                added = part.append_column(column, pa.array(names[best], pa.string()))
                yield added.append_column(score, pa.array(np.clip(sure, 0, 1), pa.float64()))

    rest = docs.drop(column, score)
    fields = [T.StructField(column, T.StringType()), T.StructField(score, T.DoubleType())]
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, *fields]))


def fold(id_column: str = "doc_id", folds: int = 3) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
