"""A current directory kept from a stream of feed answers with retries.

Each micro-batch of attempts (see `sources.attempts`) completes some pulls: all
their pages up to the first that is not full have a successful attempt.  Their
records update the stored directory by id; other pulls wait for later batches.

Under the sink's root, in folders named after the batch:

- `attempts`: the batch as it came, so that the pages of a pull can be read when it completes;
- `open`: the answers so far of the pulls that wait, small rows without bodies;
- `directory`: the whole directory, written when a batch completes pulls;
- `pulls`: the pulls completed, written last, which makes that directory valid.

A batch reads only what earlier batches left and overwrites its own folders, so
one that is run again after a stop neither loses nor repeats a pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.dates import run_date_of
from lakerefine.schemas import BRONZE_FIELDS
from lakerefine.session import materialize
from lakerefine.sources import attempts as AT
from lakerefine.sources import pages as PG
from lakerefine.sources.tables import path_exists

ANSWER_SCHEMA = "pull_id bigint, page int, attempt int, requested_at timestamp, elements int, kind string, batch bigint"
PULL_SCHEMA = "pull_id bigint, last_page int, read_at timestamp, transaction_date string"
# What a listing was last seen as, in the order that decides which sight is the last.
SEEN = ["read_at", "pull_id", "page", "position"]
DIRECTORY_SCHEMA = (
    "id string, last struct<read_at: timestamp, pull_id: bigint, page: int, position: int, "
    + ", ".join(f"{f}: string" for f in BRONZE_FIELDS if f != "id")
    + ">, first_day string, last_day string"
)


def _merged_answers(answers: DataFrame) -> DataFrame:
    """One answer per page from several batches: the lowest successful attempt."""
    success = F.when(F.col("elements").isNotNull(), F.struct("attempt", "requested_at", "elements", "kind", "batch"))
    merged = answers.groupBy("pull_id", "page").agg(F.min(success).alias("answer")).select("pull_id", "page", "answer.*")
    return merged.na.fill(PG.ERROR, ["kind"])


class LiveDirectory:
    """The `foreachBatch` sink of a stream of attempts, rooted at a folder."""

    def __init__(self, root: str, page_size: int = PG.PAGE_SIZE):
        self.root = root.rstrip("/")
        self.page_size = page_size

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All batches of a table, with the batch each row is from."""
        path, schema = f"{self.root}/{name}", f"{schema}, batch_id bigint"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._write(batch, "attempts", batch_id)
        attempts = self._read(spark, "attempts", AT.ATTEMPT_SCHEMA)
        completed = self._read(spark, "pulls", PULL_SCHEMA).where(F.col("batch_id") < batch_id)

        answers = AT.page_answers(attempts.where(F.col("batch_id") == batch_id), self.page_size)
        answers = answers.withColumn("batch", F.lit(batch_id).cast("bigint")).join(completed, "pull_id", "left_anti")
        if batch_id:
            waiting = spark.read.schema(ANSWER_SCHEMA).parquet(f"{self.root}/open/batch_id={batch_id - 1}")
            answers = waiting.unionByName(answers)
        answers = materialize(_merged_answers(answers))
        pulls = materialize(AT.judged_pulls(answers).where(F.col("outcome") == AT.ACCEPTED))
        self._write(answers.join(pulls, "pull_id", "left_anti"), "open", batch_id)

        # One small number per batch that holds a page of a completed pull.
        holding = [row[0] for row in answers.join(pulls, "pull_id", "left_semi").where("batch is not null").select("batch").distinct().collect()]
        if holding:
            seen = self._seen(AT.landed_pages(attempts.where(F.col("batch_id").isin(holding)), answers, pulls), pulls)
            self._write(self._updated(self._directory(spark, completed), seen), "directory", batch_id)
            self._write(pulls.select("pull_id", "last_page", "read_at", "transaction_date"), "pulls", batch_id)

    def _seen(self, pages: DataFrame, pulls: DataFrame) -> DataFrame:
        """The listings of completed pulls in the directory's columns."""
        records = PG.with_record_fields(PG.page_elements(pages), "record").where("id is not null")
        day = run_date_of("transaction_date")
        return records.join(pulls.select("pull_id", "read_at"), "pull_id").select(
            "id", F.struct(*SEEN, *(f for f in BRONZE_FIELDS if f != "id")).alias("last"), day.alias("first_day"), day.alias("last_day")
        )

    def _updated(self, directory: DataFrame, seen: DataFrame) -> DataFrame:
        """The directory after more sights; their order and repeats do not matter."""
        return directory.unionByName(seen).groupBy("id").agg(
            F.max("last").alias("last"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
        )

    def _directory(self, spark: SparkSession, completed: DataFrame) -> DataFrame:
        """The directory that the last of the completed pulls left."""
        version = completed.agg(F.max("batch_id")).first()[0]
        if version is None:
            return spark.createDataFrame([], DIRECTORY_SCHEMA)
        return spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{self.root}/directory/batch_id={version}")

    def listings(self, spark: SparkSession) -> DataFrame:
        """The current directory: each listing as last seen, its first and last
        day, and whether it is still `listed` on the newest day."""
        directory = self._directory(spark, self._read(spark, "pulls", PULL_SCHEMA))
        newest = directory.agg(F.max("last_day")).first()[0]
        fields = [F.col("id") if f == "id" else F.col(f"last.{f}") for f in BRONZE_FIELDS]
        return directory.select(*fields, "first_day", "last_day", (F.col("last_day") == F.lit(newest)).alias("listed"))

    def incomplete_pulls(self, spark: SparkSession) -> DataFrame:
        """(pull_id, failed_page) of the pulls that still lack a page."""
        completed = self._read(spark, "pulls", PULL_SCHEMA)
        waiting = self._read(spark, "open", ANSWER_SCHEMA).join(completed, "pull_id", "left_anti")
        return AT.judged_pulls(_merged_answers(waiting)).select("pull_id", "failed_page")
