"""Continuous landing of page responses as they arrive.

Responses of many pulls arrive interleaved and possibly out of order.  A
pull's records are released only when its end is known from the pages seen
so far: the first page that is not full has arrived and every page before it
has arrived too.  So a page that comes before an earlier missing or failed
page never leaks, and a repeated response changes nothing.  When the stream
is finished, `finish` releases the pulls still waiting, with the batch rule
that a missing page ends a pull.

Each micro-batch (a `foreachBatch` call) stores its responses and their page
summaries in folders named after the batch id, decides which pulls it
releases from the summaries of batches up to its own, and writes the released
records and NDJSON files.  Page bodies never gather in one task; only the
small summaries are re-read, and bodies are read back only from the batch
folders that hold a page of a pull being released.  A batch replayed after a restart overwrites its
own folders and reads only earlier batches' releases, so records are neither
lost nor repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.sources import pages as PG

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


class PageIngest:
    """The `foreachBatch` sink of a page-response stream, rooted at a folder."""

    def __init__(self, root: str, bronze_root: str | None = None, page_size: int = PG.PAGE_SIZE):
        self.root = root.rstrip("/")
        self.bronze_root = bronze_root
        self.page_size = page_size

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _read(self, spark: SparkSession, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            df = spark.read.schema(full).option("basePath", self._path(name)).parquet(self._path(name))
        except AnalysisException:
            return spark.createDataFrame([], full)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*PAGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self._path("responses", batch_id))
        summaries = PG.classify_pages(batch, self.page_size)
        summaries.write.mode("overwrite").parquet(self._path("summaries", batch_id))

        seen = self._read(spark, "summaries", summaries.schema).where(F.col("batch_id") <= batch_id)
        released = self._read(spark, "released", T.StructType([T.StructField("pull_id", T.LongType())]), batch_id)
        waiting = seen.join(released.select("pull_id"), "pull_id", "left_anti")
        first_bad = waiting.where(F.col("kind") != PG.FULL).groupBy("pull_id").agg(F.min("page").alias("bad"))
        before_bad = (
            waiting.join(first_bad, "pull_id")
            .where(F.col("page") < F.col("bad"))
            .groupBy("pull_id", "bad")
            .agg(F.count_distinct("page").alias("n"))
        )
        ready = (
            first_bad.join(before_bad, ["pull_id", "bad"], "left")
            .where(F.coalesce(F.col("n"), F.lit(0)) == F.col("bad") - 1)
            .select("pull_id")
        )
        # The batches holding a page of a released pull: one small number per
        # batch, so the page bodies are read only from those batch folders.
        holding = [r[0] for r in seen.join(ready, "pull_id", "left_semi").select("batch_id").distinct().collect()]
        self._release(spark, ready, batch_id, upto=batch_id, batches=holding)

    def _release(
        self,
        spark: SparkSession,
        pulls: DataFrame,
        batch_id: int,
        upto: int | None,
        batches: list[int] | None = None,
    ) -> None:
        responses = self._read(spark, "responses", PAGE_SCHEMA)
        if upto is not None:
            responses = responses.where(F.col("batch_id") <= upto)
        if batches is not None:
            responses = responses.where(F.col("batch_id").isin(batches))
        chosen = responses.join(pulls, "pull_id", "left_semi").drop("batch_id")
        records = PG.daily_ingest(chosen, self.page_size)
        records.write.mode("overwrite").parquet(self._path("records", batch_id))
        pulls.distinct().write.mode("overwrite").parquet(self._path("released", batch_id))
        if self.bronze_root:
            lines = PG.landing_lines(chosen, self.page_size)
            (
                lines.repartition("transaction_date", "pull_id")
                .sortWithinPartitions("transaction_date", "pull_id", "line_no")
                .select("line", "transaction_date", "pull_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("transaction_date", "pull_id")
                .text(self.bronze_root)
            )

    def finish(self, spark: SparkSession, batch_id: int) -> None:
        """Release every pull still waiting, ending gaps as errors; call it
        once the stream has stopped, with a batch id above all used ones."""
        released = self._read(spark, "released", T.StructType([T.StructField("pull_id", T.LongType())]), batch_id)
        all_pulls = self._read(spark, "responses", PAGE_SCHEMA).select("pull_id").distinct()
        waiting = all_pulls.join(released.select("pull_id"), "pull_id", "left_anti")
        self._release(spark, waiting, batch_id, upto=None)

    def records(self, spark: SparkSession) -> DataFrame:
        """Every released record so far."""
        schema = PG.daily_ingest(spark.createDataFrame([], PAGE_SCHEMA)).schema
        return self._read(spark, "records", schema).drop("batch_id")

