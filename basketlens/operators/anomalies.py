"""Anomaly checks: unusual basket sizes, unusual hours and rare items.

Z-scores use the population deviation over the whole population and a
strict threshold; a zero deviation flags nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import outlier_rows
from basketlens.operators.baskets import basket_sizes, item_counts


def unusual_baskets(lines: DataFrame, z: float = 3.0) -> DataFrame:
    """Transactions whose line count is more than ``z`` deviations from the mean."""
    return outlier_rows(basket_sizes(lines), "size", z).select("txn_id", "size", "z_score")


def hourly_line_counts(timed: DataFrame, ts: str = "ts") -> DataFrame:
    """Lines per observed hour of day (at most 24 rows)."""
    return (
        timed.filter(F.col(ts).isNotNull())
        .groupBy(F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unusual_hours(timed: DataFrame, z: float = 3.0) -> DataFrame:
    """Observed hours whose line count is more than ``z`` deviations from the mean."""
    return outlier_rows(hourly_line_counts(timed), "lines", z).select("hour", "lines", "z_score")


def rare_items(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Items sold on fewer than ``min_count`` lines (exact text)."""
    return item_counts(lines).filter(F.col("lines") < min_count)


def anomaly_summary(lines: DataFrame, timed: DataFrame, z: float = 3.0, min_count: int = 5) -> DataFrame:
    """One ``(type, count, details)`` row per check that flagged anything."""
    checks = [
        (1, "Unusual Transaction Size", unusual_baskets(lines, z),
         "Found {} transactions with unusually high or low number of items"),
        (2, "Unusual Time Pattern", unusual_hours(timed, z),
         "Found unusual activity in {} hours of the day"),
        (3, "Rare Items", rare_items(lines, min_count),
         f"Found {{}} items that appear less than {min_count} times"),
    ]
    out = None
    for order, kind, flagged, text in checks:
        pre, post = text.split("{}")
        row = flagged.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(order).alias("position"),
            F.lit(kind).alias("type"),
            F.col("count"),
            F.concat(F.lit(pre), F.col("count").cast("string"), F.lit(post)).alias("details"),
        )
        out = row if out is None else out.unionByName(row)
    return out.filter(F.col("count") > 0)
