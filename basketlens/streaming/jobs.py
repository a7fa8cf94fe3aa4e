"""Streaming jobs over a landing folder of till files.

Every job reads the landing folder with the declared line schema (files
are taken in arrival order, ``max_files`` per micro-batch), keeps its
progress and state in ``checkpoint_dir`` and writes through an idempotent
sink, so a job may be stopped at any point and started again with the same
checkpoint without losing or double counting a line. Late lines are never
dropped: no watermark is set, because a line may land weeks after its sale
and must still count on its sale date; the state holds one row per key
(date, shop and date, or item).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.ingest import CLEAN_COLUMNS, with_reason
from basketlens.operators.quality import null_cells
from basketlens.sources.lines import sale_lines
from basketlens.sources.tables import LINE_COLUMNS, LINES_SCHEMA
from basketlens.streaming.tables import committed_batches, write_batch, write_unseen


#: Till files read per micro-batch: they are small, and every batch writes its own output.
MAX_FILES = 1000

METRICS_SCHEMA = "lines bigint, missing_values bigint, duplicates bigint, transactions bigint"


def line_key() -> list[Column]:
    """128 bits that stand for a full line, with nulls marked by column."""
    cells = [*LINE_COLUMNS, *(F.col(c).isNull() for c in LINE_COLUMNS)]
    return [F.xxhash64(*cells).alias("h1"), F.xxhash64(F.lit(1), *cells).alias("h2")]


def line_stream(spark: SparkSession, landing_dir: str, max_files: int = MAX_FILES) -> DataFrame:
    """The till files of a landing folder as a stream of lines."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _start(frame: DataFrame, mode: str, sink, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_stats_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Daily line statistics kept current; each batch adds its changed dates to ``out_dir``."""
    stats = (
        sale_lines(line_stream(spark, landing_dir, max_files))
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count("txn_id").alias("transaction_lines"), F.count("item").alias("item_lines"))
    )
    return _start(stats, "update", lambda b, i: write_batch(b, i, out_dir), checkpoint_dir, once)


def shop_daily_sales_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Per shop and sale date, lines with a transaction id; late lines included."""
    sales = (
        sale_lines(line_stream(spark, landing_dir, max_files))
        .filter(F.col("date").isNotNull())
        .groupBy("shop_id", "date")
        .agg(F.count("txn_id").alias("sales"))
    )
    return _start(sales, "update", lambda b, i: write_batch(b, i, out_dir), checkpoint_dir, once)


def item_counts_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Lines per exact item text kept current."""
    counts = (
        line_stream(spark, landing_dir, max_files)
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return _start(counts, "update", lambda b, i: write_batch(b, i, out_dir), checkpoint_dir, once)


def quality_metrics_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Lines, null cells, duplicate lines and transactions kept current.

    Each batch adds its own counts to the last totals. Duplicates are lines minus distinct
    lines, known by their hash; hashes and transaction ids (null counting as one id) seen so far
    are stored beside the totals, under ``out_dir/_seen``, so no task holds them in memory.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = committed_batches(spark, out_dir)
        if batch_id in done:
            return
        one = batch.agg(F.count("*").alias("lines"), F.coalesce(F.sum(null_cells(batch, LINE_COLUMNS)), F.lit(0)).alias("nulls")).first()
        distinct = write_unseen(batch.select(*line_key(), "arrived_at"), batch_id, os.path.join(out_dir, "_seen", "lines"), "arrived_at")
        txns = write_unseen(batch.select("txn_id"), batch_id, os.path.join(out_dir, "_seen", "transactions"), "txn_id")
        totals = (one["lines"], one["nulls"], one["lines"] - distinct, txns)
        if earlier := [i for i in done if i < batch_id]:
            last = spark.read.schema(METRICS_SCHEMA).parquet(done[max(earlier)]).first()
            totals = tuple(a + b for a, b in zip(totals, last))
        write_batch(spark.createDataFrame([totals], METRICS_SCHEMA).coalesce(1), batch_id, out_dir)

    return _start(line_stream(spark, landing_dir, max_files), "append", sink, checkpoint_dir, once)


def ingest_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Validate lines as they land: clean lines to ``out_dir/lines``, rejects to ``out_dir/quarantine``.

    Each micro-batch writes its own folder in both tables, once, so every line
    lands exactly once. ``streaming.tables.read_appended`` reads either table.
    """
    checked = with_reason(line_stream(spark, landing_dir, max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS), batch_id, os.path.join(out_dir, "lines"))
        write_batch(batch.filter(F.col("reason").isNotNull()), batch_id, os.path.join(out_dir, "quarantine"))

    return _start(checked, "append", sink, checkpoint_dir, once)
