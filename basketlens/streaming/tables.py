"""Output tables of streaming jobs, one folder per micro-batch.

A streaming aggregate in update mode emits, per micro-batch, the new totals of the keys that
changed. ``write_batch`` stores just these rows, and ``read_current`` takes each key's newest
row. A batch therefore costs what it changed, however large the table has grown.

Each attempt at a batch writes a new folder, named after the batch id and a random suffix, and
counts only once its ``_SUCCESS`` marker exists. A batch that runs again after a stop finds its
complete folder and writes nothing, so replays never double count. What a broken attempt left is
ignored, not deleted. An output folder belongs to one checkpoint folder: start both anew together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of every complete batch by batch id, ascending."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(BATCH_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out[int(name[len(BATCH_PREFIX):].partition("_")[0])] = f"{table_dir.rstrip('/')}/{name}"
    return dict(sorted(out.items()))


def write_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Store the rows of one batch, once."""
    if batch_id not in committed_batches(batch.sparkSession, table_dir):
        batch.write.parquet(f"{table_dir.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}_{uuid.uuid4().hex}")


def write_unseen(keys: DataFrame, batch_id: int, table_dir: str, by: str) -> int:
    """Store the distinct rows of ``keys`` that no earlier batch holds; returns how many there are.

    Only stored rows within the batch's span of ``by`` can equal one of its rows. Where batches follow
    each other in ``by``, Parquet statistics skip the files of all others, so history is hardly read.
    """
    spark = keys.sparkSession
    if batch_id not in committed_batches(spark, table_dir):
        new = keys.withColumn("old", F.lit(False))
        earlier = [path for i, path in committed_batches(spark, table_dir).items() if i < batch_id]
        if earlier:
            kind = keys.schema[by].dataType
            span = keys.agg(F.min(by).cast("string").alias("low"), F.max(by).cast("string").alias("high")).first()
            near = F.col(by).isNull() | F.col(by).between(F.lit(span["low"]).cast(kind), F.lit(span["high"]).cast(kind))
            new = new.unionByName(spark.read.schema(keys.schema).parquet(*earlier).where(near).withColumn("old", F.lit(True)))
        write_batch(new.groupBy(*keys.columns).agg(F.max("old").alias("old")).where("NOT old").drop("old"), batch_id, table_dir)
    return spark.read.schema(keys.schema).parquet(committed_batches(spark, table_dir)[batch_id]).count()


def read_snapshot(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The latest complete batch, where each batch holds the whole table (empty before the first)."""
    batches = committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[max(batches)])


def read_appended(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The rows of all complete batches (empty before the first)."""
    batches = committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches.values())


def read_current(spark: SparkSession, table_dir: str, schema, keys: list[str]) -> DataFrame:
    """Each key's newest row over all complete batches (empty before the first)."""
    batches = committed_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    changes = spark.read.option("basePath", table_dir).parquet(*batches.values())
    columns = [c for c in changes.columns if c != "batch"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row"))  # ids have equal length
    return newest.select("row.*")
