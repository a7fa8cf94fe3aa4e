"""Products to offer together at one price."""

from __future__ import annotations

from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.names import name_key
from basketlens.operators.catalog_match import catalog_keys
from basketlens.operators.itemsets import frequent_itemsets
from basketlens.operators.joins import broadcast_if_small


def product_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``txn_id, items`` with the distinct products of every transaction; baskets without any stay, empty."""
    sold = lines.where(F.col("txn_id").isNotNull()).select("txn_id", "item").distinct()
    texts = lines.select("item").distinct().withColumn("item_key", name_key("item"))
    named = texts.join(broadcast_if_small(catalog_keys(products)), "item_key").select("item", "catalog_item")
    return sold.join(broadcast_if_small(named), "item", "left").groupBy("txn_id").agg(F.collect_set("catalog_item").alias("items"))


def bundle_offers(lines: DataFrame, catalog: DataFrame, min_support: float = 0.01) -> DataFrame:
    """``products, support, lift, bundle_price, near_baskets`` of product sets bought together more often than chance.

    Only products still on sale count, under any spelling of their names. Lift compares a
    set with independent buying of all its products, in whole numbers, so a set at exactly
    chance level is left out. The price is null if one of the products has none.

    near_baskets counts the baskets that lack just one product of the set. Each holds one of
    the sets that remain without one product, and all of these were mined too. So the count
    comes from theirs, and the lines are read no more.
    """
    products = catalog.where(F.col("retired_on").isNull())
    found, n = frequent_itemsets(product_baskets(lines, products), min_support)

    @F.pandas_udf("double")
    def lift(freq: pd.Series, singles: pd.Series) -> pd.Series:
        sides = [(int(f) * n ** (len(s) - 1), prod(map(int, s))) for f, s in zip(freq, singles)]
        return pd.Series([a / b if a > b else None for a, b in sides], dtype="float64")

    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("freq").alias("sold"))
    priced = single.join(products.select(F.col("item").alias("product"), "list_price"), "product")
    sets = found.where(F.size("items") > 1).select("items", "support", "freq", F.explode("items").alias("product"))
    rest = found.select(F.col("items").alias("rest"), F.col("freq").alias("rest_freq"))
    parts = sets.withColumn("rest", F.array_remove("items", F.col("product"))).join(rest, "rest").join(priced, "product")
    whole = parts.groupBy("items", "support", "freq").agg(
        F.array_sort(F.collect_list(F.struct("product", "sold", "list_price"))).alias("parts"),
        (F.sum("rest_freq") - F.count("*") * F.col("freq")).alias("near_baskets"),
    )
    price = F.aggregate("parts.list_price", F.lit(0.0), lambda total, one: total + one)
    return whole.select(
        F.col("items").alias("products"), "support", lift("freq", "parts.sold").alias("lift"), price.alias("bundle_price"), "near_baskets"
    ).where(F.col("lift").isNotNull())
