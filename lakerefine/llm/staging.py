"""Written intermediate results: they cut the lineage, survive lost
executors, and give joins a plain scan whose hot keys Spark can split."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lakerefine.session import new_scratch_path

#: Folders that `staged` wrote, by the frames that read them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once under the shared scratch folder and read it from there."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that `staged` returned and nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside free the disk of their shuffles at once.

    Otherwise shuffle files stay until the driver collects its garbage, which
    one with much memory seldom does, and the disk holds those of many steps.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
