"""Locating the tables of a project folder and the shared folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table `name` in a project folder holding one Parquet table per name."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is the folder the session names in spark.checkpoint.dir; jobs never fall back to a
    machine-local temporary folder, which other executors could not read.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job (never reused)."""
    return f"{shared_dir(spark)}/timecask/{job}/{uuid.uuid4().hex}"


def write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write df to a fresh folder under the shared folder and read it back from there.

    Used where one computed table feeds several branches of a job (so it is computed once) or
    where a result must land in a new location; it also cuts the lineage.
    """
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
