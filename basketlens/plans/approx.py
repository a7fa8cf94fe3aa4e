"""Approximate jobs for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import approx as X
from basketlens.plans.common import lines, timed_lines


def approx_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_transaction_count(lines(spark, tables_dir))


def approx_daily_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_daily_transactions(timed_lines(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return X.approx_top_items(lines(spark, tables_dir), n)


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_basket_size_quantiles(lines(spark, tables_dir))
