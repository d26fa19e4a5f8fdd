"""Streaming jobs over inputs cut into several micro-batches give the batch
results, and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from conftest import data_root
from lakerefine.schemas import GOLD_SCHEMA
from lakerefine.sources import pages as PG
from lakerefine.sources import tables as tb
from lakerefine.streaming import ingest as SI
from lakerefine.streaming import lookup as SL


def split_by_landing(spark, table, out, column):
    """Copy a table into one Parquet file per landing hour, oldest first."""
    df = spark.read.parquet(str(data_root() / "sf0.01" / f"{table}.parquet"))
    hours = [r[0] for r in df.select(F.date_trunc("hour", column).alias("h")).distinct().orderBy("h").collect()]
    for i, h in enumerate(hours):
        df.where(F.date_trunc("hour", column) == h).coalesce(1).write.parquet(f"{out}/arrival={i:03d}")
    return df, len(hours)


def test_page_stream_equals_batch_and_resumes(spark, tmp_path):
    pages = spark.read.parquet(str(data_root() / "sf0.1" / "api_pages.parquet"))
    order = [r.page for r in pages.select("page").distinct().orderBy(F.desc("page")).collect()]
    src = tmp_path / "pages"
    # Pages arrive newest page number first, so early pages come late.
    for i, p in enumerate(order):
        pages.where(F.col("page") == p).coalesce(1).write.parquet(f"{src}/arrival={i:03d}")
    sink = SI.PageIngest(str(tmp_path / "ingest"))
    stream = spark.readStream.schema(SI.PAGE_SCHEMA).option("maxFilesPerTrigger", 4).parquet(str(src))
    half = stream.writeStream.foreachBatch(sink).option("checkpointLocation", str(tmp_path / "ck"))
    q = half.trigger(availableNow=True).start()
    q.awaitTermination()
    last = q.lastProgress["batchId"]
    # Running the same query again from its checkpoint finds nothing new.
    q2 = stream.writeStream.foreachBatch(sink).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q2.awaitTermination()
    sink.finish(spark, last + 1)
    got = sink.records(spark)
    want = PG.daily_ingest(pages)
    key = ["pull_id", "page", "position"]
    assert got.count() == want.count()
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())


def test_lookups_see_days_published_while_the_stream_runs(spark, tmp_path):
    table = tb.TableSpec(str(tmp_path / "counts"), GOLD_SCHEMA, ("transaction_date",))
    write = SL.answer_batches(table, str(tmp_path / "answers"))
    request = "select {} as request_id, timestamp'2026-12-0{} 12:00:00' as requested_at, '' as date_param, 'x' as city_param"
    for batch_id, day in enumerate([1, 2]):
        counts = spark.createDataFrame([("micro", "", "x", day, f"2026-12-0{day}")], GOLD_SCHEMA)
        tb.append(spark, counts, table)
        write(spark.sql(request.format(batch_id, day)), batch_id)
    got = spark.read.parquet(str(tmp_path / "answers")).select("request_id", "brewery_count", "state_province").collect()
    assert sorted(map(tuple, got)) == [(0, 1, ""), (1, 1, ""), (1, 2, "")]
