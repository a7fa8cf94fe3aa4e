"""Rule-based recommendations: relevant rules and the top k per basket.

A rule is relevant to a basket when its antecedent shares at least one item
with the basket. Under the total rule order, a basket's top k relevant rules
are always among the top k rules of each of its items (a single item's rule
list is a subset of the basket's). So the rules are first cut to k per
antecedent item - a table bounded by k times the frequent items - which is
broadcast to the baskets; each basket then ranks at most k rules per item
it holds. The baskets stay partitioned by their key throughout, so the only
shuffle is the one that groups lines into baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.joins import broadcast_if_small
from basketlens.operators.rules import rule_order


def relevant_rules(rules: DataFrame, history_items) -> DataFrame:
    """Rules whose antecedent shares any item with ``history_items`` (an array column or scalar)."""
    return rules.filter(F.arrays_overlap("antecedent", history_items))


def rules_per_item(rules: DataFrame, k: int) -> DataFrame:
    """For each antecedent item, its first ``k`` rules in rule order."""
    exploded = rules.select(F.explode(F.array_distinct("antecedent")).alias("item"), *rules.columns)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*rule_order()))
    return exploded.withColumn("item_rank", rank).filter(F.col("item_rank") <= k).drop("item_rank")


def histories(lines: DataFrame, rules: DataFrame, key: str = "txn_id") -> DataFrame:
    """Per key: its distinct items that appear in some rule antecedent.

    Other items can never make a rule relevant, so they are dropped before
    grouping; each history is then bounded by the rule items, even for a
    loyalty card with thousands of receipts.
    """
    rule_items = rules.select(F.explode("antecedent").alias("item")).distinct()
    held = lines.filter(F.col(key).isNotNull()).select(key, "item")
    held = held.join(broadcast_if_small(rule_items), "item", "left_semi")
    return held.groupBy(key).agg(F.collect_set("item").alias("items"))


def recommend(sets: DataFrame, rules: DataFrame, key: str = "txn_id", k: int = 5) -> DataFrame:
    """Top ``k`` relevant rules per key of ``sets`` (``key, items`` with distinct items).

    Returns ``key, rank`` and every rule column. Consequents may repeat and
    may hold items the basket already has.
    """
    best = rules_per_item(rules, k)
    # At most k rules per frequent item are left. Baskets handle their places in rule order, not the rules.
    placed = best.withColumn("place", F.dense_rank().over(Window.orderBy(*rule_order())))
    places = placed.groupBy("item").agg(F.collect_set("place").alias("places"))
    held = sets.select(key, F.explode("items").alias("item")).join(broadcast_if_small(places), "item")
    # A rule reached through two held items appears twice; keep it once.
    first = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))), 1, k)
    ranked = held.groupBy(key).agg(first.alias("places")).select(key, F.posexplode("places").alias("rank", "place"))
    chosen = broadcast_if_small(placed.drop("item").dropDuplicates(["place"]))
    return ranked.join(chosen, "place").select(key, *rules.columns, (F.col("rank") + 1).alias("rank"))
