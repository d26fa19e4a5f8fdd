"""Partitioned Parquet tables of the lake, registered in the session catalog.

A `TableSpec` names a table's location, declared schema and partition
columns.  Writers replace whole days: `replace_days` runs one
`INSERT OVERWRITE ... PARTITION (transaction_date = 'D')` per day, which
drops every sub-partition of that day (also cities that vanished from it)
and leaves other days alone.  Readers always pass the declared schema, so
partition values come back as text exactly ('2026-12-01' stays a string,
'007' is not a number).
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerefine.functions.dates import as_bronze_day, as_run_date
from lakerefine.schemas import BRONZE_TABLE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and how it is laid out."""

    location: str
    schema: T.StructType
    partition_by: tuple[str, ...]
    name: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=lambda: {"compression": "snappy"})

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.partition_by]

    @property
    def table_columns(self) -> list[str]:
        """Column order of the stored table: data columns, then partitions."""
        return self.data_columns + list(self.partition_by)

    def at(self, location: str, name: str | None = None) -> "TableSpec":
        return replace(self, location=location, name=name)


def silver_spec(location: str, name: str | None = None) -> TableSpec:
    """Clean listings, one folder level each for day, state and city."""
    return TableSpec(location, SILVER_SCHEMA, ("transaction_date", "state_province", "city"), name)


def gold_spec(location: str, name: str | None = None) -> TableSpec:
    """Counts by type and place, one folder level each for day and state."""
    return TableSpec(location, GOLD_SCHEMA, ("transaction_date", "state_province"), name)


def quarantine_spec(location: str, name: str | None = None) -> TableSpec:
    """Bronze rows the cleaning filters rejected, with the reason, by day."""
    schema = T.StructType(BRONZE_TABLE_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return TableSpec(location, schema, ("transaction_date",), name)


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("context", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_date", T.StringType()),
    ]
)


def metrics_spec(location: str, name: str | None = None) -> TableSpec:
    """Rule outcomes of every run, appended, partitioned by run date."""
    return TableSpec(location, METRICS_SCHEMA, ("run_date",), name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, spec: TableSpec) -> None:
    """Create the database and external table if missing (no data is moved)."""
    if not spec.name:
        return
    if "." in spec.name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spec.name.split('.')[0]}`")
    ordered = T.StructType([spec.schema[c] for c in spec.table_columns])
    options = ", ".join(f"'{k}' '{v}'" for k, v in spec.options.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {spec.name} ({_ddl(ordered)}) USING {spec.format} "
        f"OPTIONS ({options}) PARTITIONED BY ({', '.join(spec.partition_by)}) "
        f"LOCATION '{spec.location}'"
    )


def exists(spark: SparkSession, spec: TableSpec) -> bool:
    """Whether the table has been created (in the catalog, or as files)."""
    if spec.name:
        return spark.catalog.tableExists(spec.name)
    try:
        spark.read.format("binaryFile").load(spec.location).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The whole table with its declared types; empty when never written."""
    if spec.name:
        ensure_table(spark, spec)
        return spark.table(spec.name)
    ordered = T.StructType([spec.schema[c] for c in spec.table_columns])
    if not path_exists(spark, spec.location):
        return spark.createDataFrame([], ordered)
    return (
        spark.read.schema(ordered)
        .format(spec.format)
        .option("basePath", spec.location)
        .load(spec.location)
    )


@contextlib.contextmanager
def partitioned_write(spark: SparkSession):
    """Settings for a write that rebalances rows on its partition columns.

    Rebalancing by the partition columns sends each folder's rows to one
    task (a skewed folder is split by adaptive execution), so the number of
    files is set by the folders, not by the number of tasks.  Coalescing the
    shuffle partitions would then only put more folders on fewer tasks and
    create their files one after another, so it is switched off for the
    write and restored afterwards.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (one metadata call, no listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _partition_value(day: str) -> str:
    """A validated day, kept in the form it was given (yyyyMMdd or yyyy-MM-dd)."""
    text = str(day)
    return as_bronze_day(text) if len(text) == 8 else as_run_date(text)


def replace_days(
    spark: SparkSession,
    df: DataFrame,
    spec: TableSpec,
    days: Iterable[str],
    day_column: str = "transaction_date",
) -> None:
    """Replace each listed day of the table by `df`'s rows of that day.

    Days the table does not hold yet are appended together in one job;
    each day it already holds is overwritten on its own, which removes all
    of that day's sub-partitions first.  Rows are rebalanced on the
    partition columns, so each folder gets few files and a hot city is split
    across tasks.  A day with no rows in `df` is emptied.  Other days are
    never touched.  `df` should be cheap to filter by day (staged).
    """
    ensure_table(spark, spec)
    days = sorted({_partition_value(d) for d in days})
    existing = [d for d in days if path_exists(spark, f"{spec.location}/{day_column}={d}")]
    fresh = [d for d in days if d not in existing]
    rest = [c for c in spec.table_columns if c != day_column]
    sub = [c for c in spec.partition_by if c != day_column]
    with partitioned_write(spark):
        if fresh:
            rows = df.where(F.col(day_column).isin(fresh)).select(*spec.table_columns)
            rows = rows.hint("rebalance", *spec.partition_by)
            if spec.name:
                rows.write.insertInto(spec.name, overwrite=False)
            else:
                rows.write.mode("append").options(**spec.options).partitionBy(*spec.partition_by).format(
                    spec.format
                ).save(spec.location)
        for d in existing:
            rows = df.where(F.col(day_column) == d).select(*rest)
            if sub:
                rows = rows.hint("rebalance", *sub)
            if spec.name:
                view = f"_lakerefine_day_{uuid.uuid4().hex}"
                rows.createOrReplaceTempView(view)
                try:
                    dynamic = "".join(f", {c}" for c in sub)
                    spark.sql(
                        f"INSERT OVERWRITE TABLE {spec.name} PARTITION ({day_column} = '{d}'{dynamic}) "
                        f"SELECT {', '.join(f'`{c}`' for c in rest)} FROM {view}"
                    )
                finally:
                    spark.catalog.dropTempView(view)
            else:
                writer = rows.write.mode("overwrite").options(**spec.options)
                if sub:
                    writer = writer.partitionBy(*sub)
                writer.format(spec.format).save(f"{spec.location}/{day_column}={d}")


def append(spark: SparkSession, df: DataFrame, spec: TableSpec) -> None:
    """Append rows, partitioned as the spec says; earlier files are kept."""
    ensure_table(spark, spec)
    if spec.name:
        df.select(*spec.table_columns).write.insertInto(spec.name, overwrite=False)
    else:
        (
            df.select(*spec.table_columns)
            .write.mode("append")
            .options(**spec.options)
            .partitionBy(*spec.partition_by)
            .format(spec.format)
            .save(spec.location)
        )


def stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` once to a staging folder and return a frame over the files.

    This cuts the lineage: later actions (quality checks, per-day publishing)
    read the staged files instead of recomputing the plan, and a lost
    executor costs a re-read, not a re-run of the whole job.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    ordered = T.StructType(
        [f for f in df.schema.fields if f.name not in partition_by]
        + [df.schema[c] for c in partition_by]
    )
    return spark.read.schema(ordered).option("basePath", path).parquet(path).select(*df.columns)
