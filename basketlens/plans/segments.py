"""Segmentation jobs, per transaction or per loyalty card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import segments as S
from basketlens.plans.common import timed_lines
from basketlens.sources.runs import publish, table_dir

RATE_COLUMNS = ["total_items", "unique_items", "first_purchase", "last_purchase", "purchase_frequency", "avg_basket_size"]


def _rates(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    return S.purchase_rates(S.purchase_features(timed_lines(spark, tables_dir), key))


def purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.purchase_features(timed_lines(spark, tables_dir))


def purchase_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rates(spark, tables_dir, "txn_id")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.standardize_features(_rates(spark, tables_dir, "txn_id"))


def segment(rates: DataFrame, key: str, k: int, out_dir: str) -> DataFrame:
    """Scale, cluster and store ``key``, the rate columns and ``segment``."""
    # Scaling, clustering and the final assignment all read the features; the lines are read once.
    rates = rates.persist()
    segmented = S.kmeans_segments(S.standardize_features(rates, key, keep=True), k)
    stored = publish(segmented.select(key, *RATE_COLUMNS, "segment"), out_dir)
    rates.unpersist()
    return stored


def kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Four behaviour segments of the transactions, stored as a table."""
    return segment(_rates(spark, tables_dir, "txn_id"), "txn_id", k, out_dir or table_dir(spark, "segments", tables_dir))


def segment_profile(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Mean features per segment of the stored assignment of this run."""
    return S.segment_profile(kmeans_segments(spark, tables_dir, k))


def card_purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rates(spark, tables_dir, "card_id")


def card_segments(spark: SparkSession, tables_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Four behaviour segments of the loyalty cards."""
    return segment(_rates(spark, tables_dir, "card_id"), "card_id", k, out_dir or table_dir(spark, "card_segments", tables_dir))
