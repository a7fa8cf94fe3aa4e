"""Association rules between two single items, within groups of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_rules(
    transactions: DataFrame, items: DataFrame, group: str, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules a -> c per group: ``group, antecedent, consequent, support, confidence, lift``.

    ``transactions`` has one row ``(txn_id, group)`` per basket, also for baskets without
    items; ``items`` one row ``(txn_id, item)`` per distinct item of a basket. Both limits
    are inclusive. Items too rare for any pair leave before pairs are built, so each
    basket only pairs its frequent items.
    """
    sizes = transactions.groupBy(group).agg(F.count("*").alias("n"))
    held = items.join(transactions, "txn_id")
    singles = held.groupBy(group, "item").agg(F.count("*").alias("freq")).join(sizes, group)
    singles = singles.filter(F.col("freq") / F.col("n") >= min_support)
    frequent = held.join(singles, [group, "item"]).select("txn_id", group, "item", "freq", "n")
    left = frequent.select("txn_id", group, "n", F.col("item").alias("antecedent"), F.col("freq").alias("freq_a"))
    right = frequent.select("txn_id", F.col("item").alias("consequent"), F.col("freq").alias("freq_c"))
    together = left.join(right, "txn_id").filter("antecedent != consequent")
    counted = together.groupBy(group, "antecedent", "consequent", "n", "freq_a", "freq_c").agg(F.count("*").alias("freq"))
    support, confidence = F.col("freq") / F.col("n"), F.col("freq") / F.col("freq_a")
    lift = (F.col("freq") * F.col("n")) / (F.col("freq_a") * F.col("freq_c"))
    return counted.filter((support >= min_support) & (confidence >= min_confidence)).select(
        group, "antecedent", "consequent", support.alias("support"), confidence.alias("confidence"), lift.alias("lift")
    )
