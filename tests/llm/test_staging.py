"""Staged tables and the disk that they and their shuffles take."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from lakerefine.llm.staging import discard, staged


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_staging_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = staged(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    end = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left
    assert table.count() == 10


def test_discarded_tables_are_gone_and_others_stay(spark):
    first, second = (staged(spark.range(n), "numbers") for n in (3, 4))
    folder = Path(first.inputFiles()[0].removeprefix("file:")).resolve().parent
    discard(first)
    assert not folder.exists()
    assert second.count() == 4
