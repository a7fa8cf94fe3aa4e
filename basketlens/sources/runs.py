"""Result tables of scheduled jobs: each run replaces the last one for every reader.

A run writes a partition ``run=<time>`` of its own, and readers take the newest. Nothing that
an earlier run wrote is deleted, so a reader in the middle of a scan keeps its files; when old
runs may go is for the owner of the folder to say.
"""

from __future__ import annotations

import os
import time
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.workspace import shared_dir


def table_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder in which a job keeps its runs over one folder of input tables."""
    return os.path.join(shared_dir(spark), "basketlens", job, f"{zlib.crc32(tables_dir.encode()):08x}")


def new_run(path: str) -> str:
    """The folder for a new run of the table at ``path``."""
    return os.path.join(path, f"run={time.time_ns()}")


def publish(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write a result as the newest run of the table at ``path``, and read that run back."""
    run = new_run(path)
    df.write.parquet(run, partitionBy=[*partitions] or None)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def newest(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The newest run of a published table."""
    runs = spark.read.options(**options).format(fmt).load(path)
    return runs.where(F.col("run") == runs.agg(F.max("run")).scalar()).drop("run")
