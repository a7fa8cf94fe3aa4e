"""Given rules measured within groups of baskets, without mining each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.names import name_key
from basketlens.operators.joins import broadcast_if_small
from basketlens.operators.rules import exact_product


def lift_by_group(lines: DataFrame, rules: DataFrame, group: str = "shop_id") -> DataFrame:
    """``group, antecedent, consequent, support, lift`` of every rule in every group with a basket.

    Items match by name key, as groups may spell them differently. Each item set that a rule
    needs is filed under its rarest item. A basket then only tests the sets filed under an item
    that it holds, so a product on every other receipt costs no more than its own count. Lift
    is null where a group never sold one side.
    """
    sold = lines.where(F.col("txn_id").isNotNull())
    names = rules.select(F.explode(F.concat("antecedent", "consequent")).alias("item")).distinct().withColumn("key", name_key("item"))
    texts = sold.select("item").distinct().withColumn("key", name_key("item"))
    texts = broadcast_if_small(texts.join(broadcast_if_small(names.select("key").distinct()), "key", "left_semi"))
    baskets = sold.join(texts, "item").groupBy(group, "txn_id").agg(F.collect_set("key").alias("held"))

    names_of = names.agg(F.map_from_entries(F.collect_list(F.struct("item", "key")))).scalar()
    keyed = lambda items: F.array_sort(F.array_distinct(F.transform(items, lambda i: F.element_at("names", i))))
    sides = rules.select("antecedent", "consequent").withColumn("names", names_of).select(
        "antecedent", "consequent", keyed("antecedent").alias("a"), keyed("consequent").alias("c"),
        keyed(F.concat("antecedent", "consequent")).alias("ac"),
    )
    counts = baskets.select(F.explode("held").alias("key")).groupBy("key").count()
    sets = sides.select(F.explode(F.array("a", "c", "ac")).alias("items")).distinct()
    filed = sets.select("items", F.explode("items").alias("key")).join(counts, "key", "left").groupBy("items").agg(
        F.min_by("key", F.struct(F.coalesce("count", F.lit(0)), "key")).alias("key")
    )
    met = baskets.select(group, "held", F.explode("held").alias("key")).join(broadcast_if_small(filed), "key")
    found = met.where(F.size(F.array_except("items", "held")) == 0).groupBy(group, "items").agg(F.count("*").alias("freq"))

    # Every rule has a row in every group, also where nothing was sold.
    sizes = sold.select(group, "txn_id").distinct().groupBy(group).agg(F.count("*").alias("n"))
    groups = sizes.agg(F.collect_list(F.struct(group, "n"))).scalar()
    rows = sides.select("*", F.explode(groups).alias("g")).select("*", "g.*").drop("g")
    found = broadcast_if_small(found)
    for side in ("a", "c", "ac"):
        freq = found.select(F.col(group).alias("of"), F.col("items").alias(side), F.col("freq").alias(f"n_{side}"))
        rows = rows.join(freq, rows[group].eqNullSafe(freq["of"]) & (rows[side] == freq[side]), "left").drop("of").drop(freq[side])
    both, n = F.coalesce("n_ac", F.lit(0)), F.col("n")
    lift = F.when(F.col("n_a").isNotNull() & F.col("n_c").isNotNull(), exact_product(both, n) / exact_product(F.col("n_a"), F.col("n_c")))
    return rows.select(group, "antecedent", "consequent", (both / n).alias("support"), lift.alias("lift"))
