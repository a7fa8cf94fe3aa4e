"""Daily and hourly series of the lines.

"Sales" count lines (units), not distinct transactions. Every series is one
grouped aggregation with map-side combining, so a hot product or a big shop
only ever sends one partial count per task and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_sales(dated: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., date, sales``: lines with a transaction id per observed date."""
    return (
        dated.filter(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.count("txn_id").alias("sales"))
    )


def daily_stats(dated: DataFrame) -> DataFrame:
    """Per observed date: lines with a transaction id and lines with an item."""
    return (
        dated.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count("txn_id").alias("transaction_lines"), F.count("item").alias("item_lines"))
    )


def item_daily_lines(dated: DataFrame) -> DataFrame:
    """``item, date, lines``: rows per exact item text and observed date."""
    return (
        dated.filter(F.col("date").isNotNull() & F.col("item").isNotNull())
        .groupBy("item", "date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def fill_dates(daily: DataFrame, value: str = "sales") -> DataFrame:
    """A row for every calendar date between the first and last date; 0 where none."""
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    # The calendar has one row per day of the span: a small side for the join.
    return calendar.join(daily, "date", "left").select(
        "date", F.coalesce(F.col(value), F.lit(0).cast("long")).alias(value)
    )


def late_lines_after_report(dated: DataFrame, report_hour: int = 23) -> DataFrame:
    """Per sale date: lines that landed by that day's nightly report, and lines after it."""
    cutoff = F.make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"), F.lit(report_hour), F.lit(0), F.lit(0)
    )
    return (
        dated.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count_if(F.col("arrived_at") <= cutoff).cast("long").alias("reported_lines"),
            F.count_if(F.col("arrived_at") > cutoff).cast("long").alias("late_lines"),
        )
    )


def weekday_lines(dated: DataFrame) -> DataFrame:
    """Lines per weekday of the sale date (1 = Monday ... 7 = Sunday) over all history."""
    return (
        dated.filter(F.col("date").isNotNull())
        .groupBy(((F.dayofweek("date") + 5) % 7 + 1).cast("int").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def weekly_sales(dated: DataFrame, shops: DataFrame) -> DataFrame:
    """Receipts and sales per shop and week (from Monday), and the change from the week before.

    Every shop has a row for each week from its first one to the latest week of any shop.
    """
    week = F.trunc("date", "week").alias("week_start")
    counted = dated.where("date IS NOT NULL").groupBy("shop_id", week).agg(
        F.count_distinct("txn_id").alias("transactions"), F.count("txn_id").alias("sales")
    )
    last = counted.agg(F.max("week_start")).scalar()
    none = F.lit(0).cast("long")
    weeks = counted.groupBy("shop_id").agg(F.min("week_start").alias("first")).select(
        "shop_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAY"))).alias("week_start"), none.alias("transactions"), none.alias("sales")
    )
    whole = counted.unionByName(weeks).groupBy("shop_id", "week_start").agg(F.sum("transactions").alias("transactions"), F.sum("sales").alias("sales"))
    before = F.lag("sales").over(Window.partitionBy("shop_id").orderBy("week_start"))
    named = whole.withColumn("sales_change", F.col("sales") - before).join(shops.select("shop_id", "shop_name", "region"), "shop_id", "left")
    return named.select("week_start", "shop_id", "shop_name", "region", "transactions", "sales", "sales_change")
