"""The corpus operators applied to whole tables of a data folder.

Each query takes (spark, data_dir) and returns one row per document or page,
with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.llm import byte_bpe, decontamination, language_id, ngram_join, quality_rules, repeated_bytes, sentence_pieces, sentence_spans, token_counts, warc
from lakerefine.llm.staging import staged
from lakerefine.session import new_scratch_path, read_input


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct 5-word shingles and its group of
    near duplicates, named by the smallest id in it."""
    return ngram_join.near_duplicates(read_input(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens under the multilingual byte-level vocabulary:
    their number, a digest of the ids and a digest of the decoded text."""
    path = _vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_input(spark, data_dir, "documents").select("doc_id", "text"), path)
    return byte_bpe.decode(encoded.drop("text"), path).select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens under the SentencePiece vocabulary, begin and end
    included: their number, a digest of the ids and one of the decoded text."""
    path = _vocabulary("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(read_input(spark, data_dir, "documents").select("doc_id", "text"), path)
    return sentence_pieces.decode(encoded.drop("text"), path).select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.  One fold of three by id is
    held out of training, so accuracy can be measured on it."""
    docs = read_input(spark, data_dir, "documents")
    held_out = language_id.fold() == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context
    of 512 tokens."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _vocabulary("byte_bpe_50k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe what was
    read: size and digest of each payload, and which record holds it."""
    path = new_scratch_path(spark, "warc")
    warc.write_archive(read_input(spark, data_dir, "pages"), path)
    page = F.split_part("record_id", F.lit(":"), F.lit(3)).cast("long")
    records = staged(
        warc.read_archive(spark, path).select(
            page.alias("page_id"),
            F.length("payload").cast("long").alias("own_bytes"),
            F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
            "record_type",
            F.split_part("refers_to", F.lit(":"), F.lit(3)).cast("long").alias("refers_to"),
        ),
        "warc-records",
    )
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("stored_bytes"))
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every document and whether the adaptive rules keep it."""
    return quality_rules.judged(read_input(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds too."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_spans(docs)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of every document."""
    found = repeated_bytes.remove_repeated_bytes(read_input(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return decontamination.benchmark_matches(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
