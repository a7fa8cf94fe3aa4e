"""Anomaly-check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import anomalies as A
from basketlens.plans.common import lines, timed_lines


def unusual_baskets(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    return A.unusual_baskets(lines(spark, tables_dir), z)


def unusual_hours(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    return A.unusual_hours(timed_lines(spark, tables_dir), z)


def hourly_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_line_counts(timed_lines(spark, tables_dir))


def rare_items(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    return A.rare_items(lines(spark, tables_dir), min_count)


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check that fired: basket sizes, hours, rare items."""
    summary = A.anomaly_summary(lines(spark, tables_dir), timed_lines(spark, tables_dir))
    return summary.select("type", "count", "details")
