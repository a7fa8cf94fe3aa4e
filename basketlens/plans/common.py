"""Shared building blocks of the jobs: lines, baskets and rules of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.baskets import basket_sets
from basketlens.operators.itemsets import frequent_itemsets
from basketlens.operators.rules import association_rules
from basketlens.sources.lines import sale_lines
from basketlens.sources.tables import catalog_of, lines_of
from basketlens.sources.workspace import shared_dir


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_of(spark, tables_dir)


def timed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_lines(lines_of(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir)


def itemsets_of(lines_df: DataFrame, min_support: float = 0.01) -> tuple[DataFrame, int]:
    return frequent_itemsets(basket_sets(lines_df), min_support)


def rules_of(lines_df: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Association rules over all transaction baskets of the lines."""
    itemsets, n = itemsets_of(lines_df, min_support)
    if n == 0:
        from basketlens.operators.rules import RULES_SCHEMA

        return lines_df.sparkSession.createDataFrame([], RULES_SCHEMA)
    rules = association_rules(itemsets, n, min_confidence)
    # Rules feed several later steps; store them once rather than re-deriving.
    shared_dir(lines_df.sparkSession)
    return rules.checkpoint(eager=True)
