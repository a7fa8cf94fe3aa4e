"""The shared sales table: valid lines, each unit once, under catalog names."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.names import name_key
from basketlens.operators.catalog_match import catalog_keys
from basketlens.operators.joins import broadcast_if_small
from basketlens.sources.workspace import shared_dir

KEY_TYPES = {"region": "string", "category": "string", "month": "date"}

LINE_KEY = ["txn_id", "item", "ts", "shop_id", "card_id", "price"]


def drop_resent(clean: DataFrame) -> DataFrame:
    """Lines without the copies that a till sent again later; equal lines that landed together are units and stay.

    Equal lines are counted per arrival, and of each key the earliest arrival's count is
    written out again. Nulls equal nulls and NaN equals NaN, as in any grouping. Lines are dealt
    out by receipt once; both counts, and later ones by receipt, find theirs in place.
    """
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number is not merged into fewer, larger tasks
    landed = clean.repartition(parts, "txn_id").groupBy(*LINE_KEY, "arrived_at").agg(F.count("*").alias("units"))
    first = landed.groupBy(*LINE_KEY).agg(F.min_by("units", "arrived_at").alias("units"))
    return first.select(*LINE_KEY, F.explode(F.sequence(F.lit(1).cast("long"), "units"))).drop("col")


def curated_sales(clean: DataFrame, catalog: DataFrame, shops: DataFrame) -> DataFrame:
    """``txn_id, product, category, ts, shop_id, region, card_id, price`` of every sold unit.

    Name keys are made once per distinct text. Only texts that match a product are joined back,
    so a hot product meets a small table and free-text orders never travel.
    """
    shared_dir(clean.sparkSession)
    # A key that can't be null spares the join a null check, which would make the key of every line.
    texts = clean.select("item").distinct().withColumn("item_key", F.coalesce(name_key("item"), F.lit("")))
    products = texts.join(broadcast_if_small(catalog_keys(catalog)), "item_key").select("item", "catalog_item", "category").checkpoint()
    regions = broadcast_if_small(shops.select("shop_id", "region"))
    return drop_resent(clean).join(broadcast_if_small(products), "item", "left").join(regions, "shop_id", "left").select(
        "txn_id", F.coalesce("catalog_item", "item").alias("product"), "category", "ts", "shop_id", "region", "card_id", "price"
    )


def _levels(rows: Column, keys: list[str], **values: Column) -> Column:
    """Every group of every subset of ``keys`` that one of ``rows`` is in, once, each with ``values``."""

    def groups(by: tuple[str, ...]) -> Column:
        value = lambda r, k: (r[k] if k in by else F.lit(None).cast(KEY_TYPES[k])).alias(k)
        return F.array_distinct(F.transform(rows, lambda r: F.struct(F.lit(",".join(by)).alias("grouped_by"), *(value(r, k) for k in keys))))

    found = F.concat(*(groups(by) for n in range(len(keys) + 1) for by in combinations(keys, n)))
    return F.transform(found, lambda g: F.struct(g.alias("group"), *(v.alias(n) for n, v in values.items())))


def sales_rollup(curated: DataFrame) -> DataFrame:
    """Lines, receipts and takings for every subset of region, category and month, down to the grand total.

    Receipts with the same mix of region, category and month count alike in every grouping. They
    are added up per mix first; the eight groupings then read that much smaller table.
    """
    keys = [*KEY_TYPES]
    price = F.when(F.abs("price") < float("inf"), F.col("price"))
    parts = curated.withColumn("month", F.trunc("ts", "month")).groupBy("txn_id", *keys).agg(
        F.count("*").alias("lines"), F.sum(price).alias("takings")
    )
    receipts = parts.groupBy("txn_id").agg(F.sort_array(F.collect_list(F.struct(*keys, "lines", "takings"))).alias("parts"))
    mix = F.transform("parts", lambda p: F.struct(*(p[k].alias(k) for k in keys)))
    mixes = receipts.select(mix.alias("mix"), F.posexplode("parts").alias("place", "part")).groupBy("mix", "place").agg(
        F.count("*").alias("receipts"), F.sum("part.lines").alias("lines"), F.sum("part.takings").alias("takings")
    )
    none = F.lit(0).cast("long")
    own = _levels(F.array(F.get("mix", F.col("place"))), keys, lines=F.col("lines"), transactions=none, takings=F.col("takings"))
    once = F.when(F.col("place") == 0, F.col("receipts")).otherwise(none)
    whole = _levels(F.col("mix"), keys, lines=none, transactions=once, takings=F.lit(None).cast("double"))
    return mixes.select(F.explode(F.concat(own, whole)).alias("level")).select("level.group.*", "level.*").drop("group").groupBy("grouped_by", *keys).agg(
        F.sum("lines").alias("lines"), F.sum("transactions").alias("transactions"), F.sum("takings").alias("takings")
    )
