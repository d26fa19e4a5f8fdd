"""Merging a day-partitioned table's many small files into few per day.

The compact table has the same rows with one folder per day.  A day's new
files are written to a folder of their own, read back and compared with the
day's rows; only then does the catalog point the day's partition at them, in
one step.  A run that stops leaves every day either on its old files or on
complete new ones, and the next run does the rest.  Days whose rows have not
changed since they were merged are left alone.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.session import materialize
from lakerefine.sources import tables as tb

#: A day has at most one file per started so many bytes.
FILE_BYTES = 128 << 20
DAY = "transaction_date"


def compact_spec(source: tb.TableSpec) -> tb.TableSpec:
    """The compact table that belongs to a table in the catalog."""
    if not source.name:
        raise ValueError("a table is compacted through the catalog and needs a name there")
    return replace(source, location=f"{source.location}_by_day", name=f"{source.name}_by_day", partition_by=(DAY,))


def day_contents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per day of a table read from files: rows, places (state and city, both
    given), files, their bytes and a checksum of the rows in any order."""
    row_hash = F.xxhash64(*columns).cast("decimal(20,0)")
    file = F.struct("_metadata.file_path", "_metadata.file_size")
    parts = rows.groupBy(DAY, "state_province", "city", file.alias("file")).agg(F.count("*").alias("rows"), F.sum(row_hash).alias("checksum"))
    place = F.when((F.col("state_province") != "") & (F.col("city") != ""), F.struct("state_province", "city"))
    per_file = parts.groupBy(DAY, "file").agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))
    files = per_file.groupBy(DAY).agg(
        F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"), F.count("*").alias("files"), F.sum("file.file_size").alias("bytes")
    )
    places = parts.select(DAY, place.alias("place")).where("place is not null").distinct().groupBy(DAY).agg(F.count("*").alias("places"))
    return files.join(places, DAY, "left").na.fill(0, ["places"])


def _write(rows: DataFrame, target: tb.TableSpec, files: dict[str, int]) -> tuple[str, DataFrame]:
    """Write the days in `files` to a new folder, in so many files each."""
    path, spark = f"{target.location}/{uuid.uuid4().hex}", rows.sparkSession
    wanted = F.from_json(F.lit(_json(files)), "map<string,int>")
    part = F.pmod(F.xxhash64("id"), F.element_at(wanted, F.col(DAY)))
    spread = rows.where(F.col(DAY).isin(list(files))).select(*target.table_columns).repartition(F.col(DAY), part)
    with tb.partitioned_write(spark):
        spread.write.options(**target.options).partitionBy(DAY).format(target.format).save(path)
    return path, tb.read_table(spark, replace(target, location=path, name=None))


def _json(files: dict[str, int]) -> str:
    return "{" + ", ".join(f'"{day}": {n}' for day, n in files.items()) + "}"


def _most_files(size: int, file_bytes: int) -> int:
    return max(1, -(-size // file_bytes))


def compact_days(spark: SparkSession, source: tb.TableSpec, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Bring the compact table of `source` up to date and report every day:
    rows, places, files_before (in `source`) and files_after.

    Raises, and leaves the day as it was, if merged files do not hold the same
    rows.  The files that a day no longer uses stay until they are cleaned up.
    """
    target = compact_spec(source)
    tb.ensure_table(spark, target)
    columns = target.table_columns
    rows = tb.read_table(spark, source)
    before = materialize(day_contents(rows, columns))
    known = {r[DAY]: r for r in day_contents(spark.table(target.name), columns).collect()}
    days = {r[DAY]: r for r in before.collect()}
    todo = {
        day: _most_files(r["bytes"], file_bytes)
        for day, r in days.items()
        if day not in known or (known[day]["rows"], known[day]["checksum"]) != (r["rows"], r["checksum"])
    }
    while todo:
        path, written = _write(rows, target, todo)
        merged = {r[DAY]: r for r in day_contents(written, columns).collect()}
        again = {}
        for day in todo:
            new, old = merged.get(day), days[day]
            if new is None or (new["rows"], new["checksum"]) != (old["rows"], old["checksum"]):
                raise RuntimeError(f"merged files of {day} do not hold the rows of {source.name}")
            # Merged files are smaller, so a day may need fewer than its old size suggests.
            if new["files"] > _most_files(new["bytes"], file_bytes):
                again[day] = _most_files(new["bytes"], file_bytes)
            else:
                switch_day(spark, target, day, f"{path}/{DAY}={day}")
        todo = again
    spark.catalog.refreshTable(target.name)
    after = day_contents(spark.table(target.name), columns).select(DAY, F.col("files").alias("files_after"))
    return before.join(after, DAY).select(DAY, "rows", "places", F.col("files").alias("files_before"), "files_after")


def switch_day(spark: SparkSession, target: tb.TableSpec, day: str, folder: str) -> None:
    """Point a day of the table at a folder of complete files."""
    partition = f"PARTITION ({DAY} = '{day}')"
    if spark.sql(f"SHOW PARTITIONS {target.name} {partition}").count():
        spark.sql(f"ALTER TABLE {target.name} {partition} SET LOCATION '{folder}'")
    else:
        spark.sql(f"ALTER TABLE {target.name} ADD {partition} LOCATION '{folder}'")


def read_compact(spark: SparkSession, source: tb.TableSpec) -> DataFrame:
    """The table's rows, from merged files for the days that have them and
    from the table itself for the others."""
    target = compact_spec(source)
    tb.ensure_table(spark, target)
    done = [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {target.name}").collect()]
    rest = tb.read_table(spark, source).where(~F.col(DAY).isin(done)) if done else tb.read_table(spark, source)
    return spark.table(target.name).unionByName(rest)
