"""Quality rules for documents, with thresholds that follow the corpus.

Fixed cutoffs suit one language or source and fail another.  Here each rule
measures a share (symbols, repeated lines, repeated word windows, word
length) and its limit is set per language and source from quantile sketches:
far outside the bulk of similar documents, and never above a share that no
source can justify.  The bulk is what lies between the median and the third
quartile, so junk moves a limit only once it is a quarter of a group, and the
bound holds even then.  The sketches are built next to the data and merged into
those of languages and of the whole corpus.  Everything is a built-in column
function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.staging import staged

#: Share measured by each rule and the least excess over the median that
#: counts, so that groups of nearly equal documents reject nothing.
RULES = {"symbol_share": 0.05, "dup_line_share": 0.2, "repeat_share": 0.15, "word_length": 4.0}
#: What no limit exceeds.  Words can be whole paragraphs in scripts without blanks.
NEVER = {"symbol_share": 0.25, "dup_line_share": 2.0, "repeat_share": 0.5, "word_length": 1000.0}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Each window's hash is joined with its position in one number, so one sort
    of plain numbers brings equal windows together.
    """
    bits = F.length(F.bin(F.size(words)))

    def window(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

    def repeated(keys: Column) -> Column:
        def same(key: Column, other: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", key.bitwiseXOR(other), bits) == 0, F.lit(False))

        twice = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(mask)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long"))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    windows = F.transform(F.slice(words, F.lit(1), F.size(words) - 2), window)
    counted = _let(F.sort_array(windows), lambda keys: _let(repeated(keys), covered))
    return F.when(F.size(words) >= 3, counted).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """A struct of the base counts of a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )


def judged(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    reach: float = 12.0,
    prior: int = 20,
) -> DataFrame:
    """One row per document: its id, base counts, `base_failed` and `kept`.

    `base_failed`: fewer than 50 words, or over half of the words in repeated
    three-word windows.  Other documents are kept unless a share lies further
    above the median of their language and source than `reach` times the
    distance from the median to the third quartile, or above what is never
    acceptable.  Median and distance are blended with those of the language,
    which count like `prior` documents, and these in the same way with those of
    the whole corpus, so limits change smoothly with the size of a group.  Null
    languages and sources form groups of their own.  Repeated rows are judged
    one by one.
    """
    counted = docs.select(
        F.col(id_column).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"), measures(F.col(text)).alias("m")
    ).select("id", "lang", "source", "m.*")
    counted = counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    rows = staged(counted, "quality-measures").withColumns(
        {
            "symbol_share": F.expr("n_symbols / greatest(word_chars, 1)"),
            "dup_line_share": F.expr("n_dup_lines / greatest(n_words, 1) * 10"),
            "repeat_share": F.expr("n_repeat_words / greatest(n_words, 1)"),
            "word_length": F.expr("word_chars / greatest(n_words, 1)"),
        }
    )
    sketches = staged(
        rows.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RULES)),
        "quality-sketches",
    )
    merged = [F.kll_merge_agg_double(r).alias(r) for r in RULES]
    corpus = sketches.agg(*merged).select(*_bulk("0"))
    languages = sketches.groupBy("lang").agg(F.sum("n").alias("n1"), *merged).select(F.col("lang").alias("lang1"), "n1", *_bulk("1"))
    limits = (
        sketches.select(F.col("lang").alias("lang2"), F.col("source").alias("source2"), F.col("n").alias("n2"), *_bulk("2"))
        .join(languages, F.col("lang2").eqNullSafe(F.col("lang1")))
        .join(F.broadcast(corpus), how="inner")
        .select("lang2", "source2", *(_limit(r, reach, prior).alias(f"most_{r}") for r in RULES))
    )
    here = F.col("lang").eqNullSafe(F.col("lang2")) & F.col("source").eqNullSafe(F.col("source2"))
    passed = F.lit(True)
    for rule in RULES:
        passed &= F.coalesce(F.col(rule) <= F.col(f"most_{rule}"), F.lit(True))
    return rows.join(limits, here, "left").select(
        F.col("id").alias(id_column), *MEASURES, "base_failed", (~F.col("base_failed") & passed).alias("kept")
    )


def _bulk(level: str) -> list[Column]:
    """Median of every rule's sketch and its distance to the third quartile."""
    found = []
    for rule in RULES:
        middle, high = (F.kll_sketch_get_quantile_double(rule, F.lit(q)) for q in (0.5, 0.75))
        found += [middle.alias(f"{rule}_middle{level}"), (high - middle).alias(f"{rule}_spread{level}")]
    return found


def _limit(rule: str, reach: float, prior: int) -> Column:
    def blended(value: str) -> Column:
        total = F.col(f"{rule}_{value}0")
        for level in "12":
            n = F.col(f"n{level}")
            total = (n * F.col(f"{rule}_{value}{level}") + prior * total) / (n + prior)
        return total

    return F.least(blended("middle") + F.greatest(reach * blended("spread"), F.lit(RULES[rule])), F.lit(NEVER[rule]))
