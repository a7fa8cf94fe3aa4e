"""Streaming jobs stopped and started again over small till files with hand-counted totals."""

from __future__ import annotations

import datetime as dt
import os

from basketlens.sources.tables import LINES_SCHEMA
from basketlens.streaming import jobs
from basketlens.streaming.tables import committed_batches, read_appended, read_current, read_snapshot, write_batch

LANDED = dt.datetime(2024, 3, 1, 9, 0, 0, 1)


def line(txn, item, shop, card, landed=LANDED):
    """One till line, made up for these tests."""
    values = {
        "txn_id": txn, "item": item, "date_time": "01-03-2024 08:30", "shop_id": shop,
        "card_id": card, "price": 2.5, "arrived_at": landed,
    }
    return tuple(values[f.name] for f in LINES_SCHEMA.fields)


def test_restarted_metrics_count_each_line_once(spark, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    first = [line(1, "Bun", 5, None), line(1, "Bun", 5, None), line(2, "Bun", None, 5)]
    # A copy of an earlier line, one that lands a microsecond later, and one without a transaction.
    second = [line(1, "Bun", 5, None), line(1, "Bun", 5, None, LANDED.replace(microsecond=2)), line(None, None, 5, 5)]
    for name, rows in (("a", first), ("b", second)):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        jobs.quality_metrics_stream(spark, landing, out, progress).awaitTermination()
    found = read_snapshot(spark, out, "lines bigint, missing_values bigint, duplicates bigint, transactions bigint")
    assert [tuple(r) for r in found.collect()] == [(6, 7, 2, 3)]
    assert not os.path.exists(os.path.join(progress, "state"))  # no task keeps every line in memory


def test_daily_stats_write_only_what_a_batch_changes(spark, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    on = lambda txn, item, day: tuple(f"{day} 08:30" if f.name == "date_time" else v for f, v in zip(LINES_SCHEMA.fields, line(txn, item, 5, None)))
    first = [on(1, "Bun", "01-03-2024"), on(1, None, "01-03-2024"), on(2, "Bun", "02-03-2024")]
    late = [on(3, "Tea", "01-03-2024"), on(None, "Tea", "04-03-2024")]
    for name, rows in (("a", first), ("b", late)):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        jobs.daily_stats_stream(spark, landing, out, progress).awaitTermination()
    day = lambda d: dt.date(2024, 3, d)
    found = read_current(spark, out, "date date, transaction_lines bigint, item_lines bigint", ["date"])
    assert sorted(map(tuple, found.collect())) == [(day(1), 3, 2), (day(2), 1, 1), (day(4), 0, 1)]
    second = spark.read.parquet(committed_batches(spark, out)[1])
    assert sorted(r["date"] for r in second.collect()) == [day(1), day(4)]
    write_batch(second.limit(0), 1, out)  # a batch that runs again changes nothing
    assert sorted(map(tuple, found.collect())) == [(day(1), 3, 2), (day(2), 1, 1), (day(4), 0, 1)]


def test_ingest_ignores_a_broken_attempt_and_lands_each_line_once(spark, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    for name, rows in (("a", [line(1, "Bun", 5, None)] * 2), ("b", [line(2, "Tea", 5, None), line(None, "Tea", 5, None)])):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        if name == "b":  # what a lost job left of the next batch: no marker
            broken = os.path.join(out, "lines", "batch=000000000001_broken")
            spark.createDataFrame([(99, "Bun")], "txn_id long, item string").write.parquet(broken)
            os.remove(os.path.join(broken, "_SUCCESS"))
        jobs.ingest_stream(spark, landing, out, progress).awaitTermination()
    read = lambda table: sorted(map(tuple, read_appended(spark, os.path.join(out, table), "txn_id long, item string").collect()), key=str)
    assert read("lines") == [(1, "Bun"), (1, "Bun"), (2, "Tea")] and read("quarantine") == [(None, "Tea")]
    assert os.path.exists(broken)
