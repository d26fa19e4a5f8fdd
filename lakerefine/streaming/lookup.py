"""Lookups answered as requests arrive.

Counts of day D count as published from D at 04:00 UTC.  A request sees only
counts published by its arrival time.  Because every capped answer lists the
earliest days first, the visible part of a request's answer is exactly the
answer's prefix of days published in time, so the batch lookup's answers
can be joined to the request stream and filtered by publish time.

`answer_batches` reads the published table anew in every micro-batch, so a
stream that runs for long also answers from days published since it started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.operators.lookup import batch_lookup
from lakerefine.session import materialize
from lakerefine.sources.tables import TableSpec, read_table

PUBLISH_HOUR_UTC = 4


def published_micros(run_date_col: str = "transaction_date"):
    """Microseconds since the epoch (UTC) at which a day's counts become
    visible; independent of the session time zone."""
    day = F.unix_date(F.try_to_date(F.col(run_date_col), "yyyy-MM-dd")).cast("bigint")
    return (day * 86_400 + PUBLISH_HOUR_UTC * 3_600) * 1_000_000


def answer_stream(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Answers for requests, streamed or not, against the given published counts."""
    answers = batch_lookup(requests, counts, keep=("requested_at",))
    visible = F.unix_micros(F.col("requested_at")) >= published_micros()
    return answers.where(visible).drop("requested_at")


def answer_batches(counts: TableSpec, out: str):
    """A foreachBatch function that answers each batch of requests from the
    table of counts as it is then, into a folder of the batch's own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        published = read_table(batch.sparkSession, counts)
        answers = answer_stream(materialize(batch), published)
        answers.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    return write
