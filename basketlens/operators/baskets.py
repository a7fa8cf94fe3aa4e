"""Transactions, item counts and basket views of the lines.

A transaction (basket) is a distinct non-null ``txn_id``. Repeated rows are
real units: they count in sizes and item counts, and once in a basket's set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.joins import broadcast_if_small


def transaction_history(lines: DataFrame, txn) -> DataFrame:
    """Every line of one transaction, repeats and null items kept."""
    return lines.filter(F.col("txn_id") == F.lit(txn))


def smallest_txn(lines: DataFrame):
    """Scalar subquery: the smallest non-null transaction id."""
    return lines.agg(F.min("txn_id")).scalar()


def transaction_ids(lines: DataFrame) -> DataFrame:
    """Each distinct transaction id once; a null id counts as one value."""
    return lines.select("txn_id").distinct()


def item_counts(lines: DataFrame, item: str = "item") -> DataFrame:
    """Lines per exact non-null item text (map-side combined)."""
    return (
        lines.filter(F.col(item).isNotNull())
        .groupBy(F.col(item).alias("item"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def top_items(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` items on most lines, ties by item text; rank 1 first.

    ``orderBy().limit()`` plans as a top-k per partition, so only ``n`` rows
    per partition move before the final rank.
    """
    top = item_counts(lines).orderBy(F.desc("lines"), F.asc("item")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("item")))
    return top.select(rank.cast("int").alias("rank"), "item", "lines")


def top_items_per(lines: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` items on most lines within each value of ``key``; rank 1 first, ties by item.

    Lines are counted per key and item with map-side combining first, so a
    hot product or a big shop adds one partial count per task; the per-key
    top-k then plans as a window group limit over those counts.
    """
    counts = (
        lines.filter(F.col(key).isNotNull() & F.col("item").isNotNull())
        .groupBy(key, "item")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("lines"), F.asc("item")))
    return counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= n).select(key, "rank", "item", "lines")


def basket_sizes(lines: DataFrame, key: str = "txn_id") -> DataFrame:
    """Rows per non-null key, repeats and null items counted."""
    return lines.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("size"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many transactions have each size."""
    return basket_sizes(lines).groupBy("size").agg(F.count(F.lit(1)).alias("baskets"))


def baskets(lines: DataFrame) -> DataFrame:
    """Per transaction: all non-null item texts, repeats kept, sorted.

    A basket is a natural bounded unit (at most a catering order), so
    collecting its items in one row is safe.
    """
    return (
        lines.filter(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )


def basket_item_pairs(lines: DataFrame, key: str = "txn_id", item: str = "item") -> DataFrame:
    """Distinct ``(key, item)`` pairs with both non-null: the basket sets in long form."""
    return (
        lines.filter(F.col(key).isNotNull() & F.col(item).isNotNull())
        .select(F.col(key), F.col(item).alias("item"))
        .distinct()
    )


def basket_sets(lines: DataFrame, key: str = "txn_id", item: str = "item") -> DataFrame:
    """Per non-null key: its distinct non-null items, sorted (empty when none)."""
    return (
        lines.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(F.collect_set(F.col(item))).alias("items"))
    )


def item_index(lines: DataFrame, path: str) -> DataFrame:
    """``position, item``: the distinct items of all baskets, numbered from 0 in binary string order.

    Items are sorted in ranges and written at ``path`` with their place in the range. The sizes
    of the ranges before it then give each range its offset, so no task sees all items.
    """
    items = lines.where("txn_id IS NOT NULL AND item IS NOT NULL").select("item").distinct().orderBy("item")
    items.select("item", F.monotonically_increasing_id().alias("id")).write.parquet(path)
    placed = lines.sparkSession.read.schema("item string, id long").parquet(path)
    part = F.shiftright("id", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.col("offset") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", part).join(offsets, "part").select(place.cast("int").alias("position"), "item")


def basket_matrix(lines: DataFrame, index: DataFrame) -> DataFrame:
    """``txn_id, positions``: per transaction the ascending index positions of its distinct items."""
    held = lines.where("txn_id IS NOT NULL").select("txn_id", "item").distinct()
    return held.join(broadcast_if_small(index), "item", "left").groupBy("txn_id").agg(F.array_sort(F.collect_list("position")).alias("positions"))
