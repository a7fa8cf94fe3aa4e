"""Validation of till lines: clean lines and a quarantine with reasons.

Each row gets the first failing check, in order: ``missing_txn`` (no
transaction id), ``missing_item`` (no item, or only white space) and
``bad_time`` (no sale time, or one of neither accepted shape or no real
calendar time). Rows with no reason are clean. The reason is one projected
column, so the clean and quarantined outputs are two filters of one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.timestamps import parse_sale_time

CLEAN_COLUMNS = ["txn_id", "item", "ts", "shop_id", "card_id", "price", "arrived_at"]

REASONS = ("missing_txn", "missing_item", "bad_time")


def _blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def with_reason(lines: DataFrame) -> DataFrame:
    """All columns plus ``ts`` and ``reason`` (null for a clean line)."""
    timed = lines.withColumn("ts", parse_sale_time("date_time"))
    reason = (
        F.when(F.col("txn_id").isNull(), F.lit("missing_txn"))
        .when(F.col("item").isNull() | _blank(F.col("item")), F.lit("missing_item"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return timed.withColumn("reason", reason)


def clean_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return (
        quarantined_lines(with_reason(lines))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
