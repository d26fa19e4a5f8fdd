"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for staging data and lineage cuts.

    It is the cluster's `spark.checkpoint.dir`.  Only a local session with no
    such setting gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    local = tempfile.mkdtemp(prefix="lakerefine-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the scratch root."""
    return f"{scratch_root(spark)}/lakerefine/{label}-{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Location of one input table in a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str):
    return spark.read.parquet(table_path(data_dir, table))


def materialize(df):
    """Write `df` once to the shared checkpoint folder and return a frame
    over the written data.

    Use it where one result feeds several branches of a plan (rules, counts
    and the rows themselves): each branch then reads the checkpoint instead
    of recomputing the scan and its shuffles, and the short lineage means a
    lost executor costs a re-read, not a rerun.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
