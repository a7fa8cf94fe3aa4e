"""Data-quality, transaction and item-count jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import baskets as B
from basketlens.operators import quality as Q
from basketlens.plans.common import lines, timed_lines


def transaction_history(spark: SparkSession, tables_dir: str, txn: int | None = None) -> DataFrame:
    """All lines of one transaction (default: the smallest id)."""
    df = lines(spark, tables_dir)
    return B.transaction_history(df, B.smallest_txn(df) if txn is None else txn)


def transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.transaction_ids(lines(spark, tables_dir))


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.item_counts(lines(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return B.top_items(lines(spark, tables_dir), n)


def shop_top_items(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty items on most lines in each shop."""
    return B.top_items_per(lines(spark, tables_dir), "shop_id", n)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.basket_size_distribution(lines(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.missing_values(lines(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_rows(lines(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.column_profile(lines(spark, tables_dir))


def numeric_outliers(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    return Q.numeric_outliers(lines(spark, tables_dir), z)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.date_range(timed_lines(spark, tables_dir))


def basket_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.basket_size_stats(lines(spark, tables_dir))


def transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.transaction_count(lines(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four formatted rows: missing cells, duplicates, date span, transactions."""
    return Q.quality_report(lines(spark, tables_dir)).select("metric", "value")


def shop_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.shop_quality_metrics(lines(spark, tables_dir))
