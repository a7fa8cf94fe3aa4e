"""Matching till texts to the catalog by name key.

Keys (NFC, trimmed, single spaces, case-folded) are computed once per
distinct text, never per line: lines are first counted per exact text,
which map-side combining shrinks to one row per text, and only those rows
meet the key function and the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.names import name_key
from basketlens.operators.joins import broadcast_if_small


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """``item_key, catalog_item, category``: the smallest catalog name per key."""
    keyed = catalog.select(name_key("item").alias("item_key"), "item", "category")
    return keyed.groupBy("item_key").agg(
        F.min("item").alias("catalog_item"), F.min_by("category", "item").alias("category")
    )


def text_counts(lines: DataFrame) -> DataFrame:
    """``item, lines, first_arrived`` per exact non-null item text."""
    return (
        lines.filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrived"))
    )


def item_name_variants(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each exact till text with its key, its catalog product (or null) and its lines."""
    texts = text_counts(lines).withColumn("item_key", name_key("item"))
    keys = broadcast_if_small(catalog_keys(catalog))
    return texts.join(keys, "item_key", "left").select("item", "item_key", "catalog_item", "lines")


def uncatalogued_items(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keys of sold texts that match no catalog product, with lines, variants and first arrival."""
    texts = text_counts(lines).withColumn("item_key", name_key("item"))
    keys = broadcast_if_small(catalog_keys(catalog))
    return (
        texts.join(keys, "item_key", "left_anti")
        .groupBy("item_key")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.count(F.lit(1)).alias("variants"),
            F.min("first_arrived").alias("first_arrived"),
        )
    )


def text_categories(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``item, category`` for every distinct non-null item text (category null when unmatched)."""
    texts = lines.filter(F.col("item").isNotNull()).select("item").distinct().withColumn("item_key", name_key("item"))
    keys = broadcast_if_small(catalog_keys(catalog))
    return texts.join(keys, "item_key", "left").select("item", "category")


def category_daily_lines(dated: DataFrame, catalog: DataFrame) -> DataFrame:
    """``category, date, lines``: rows per catalog category (null for unmatched) and date."""
    per_text = (
        dated.filter(F.col("date").isNotNull())
        .groupBy("item", "date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    cats = broadcast_if_small(text_categories(dated, catalog))
    return (
        per_text.join(cats, per_text.item.eqNullSafe(cats.item), "left")
        .groupBy("category", "date")
        .agg(F.sum("lines").cast("long").alias("lines"))
    )


def category_pairs(lines: DataFrame, catalog: DataFrame, key: str = "txn_id") -> DataFrame:
    """Distinct ``(key, item)`` pairs with the item text replaced by its category (null when none).

    Pairs are deduplicated before the lookup, and the text-to-category table
    is broadcast when its size allows, so a hot product causes no skew.
    """
    pairs = lines.filter(F.col(key).isNotNull()).select(key, "item").distinct()
    cats = broadcast_if_small(text_categories(lines, catalog))
    return pairs.join(cats, "item", "left").select(key, F.col("category").alias("item"))
