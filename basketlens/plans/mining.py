"""Itemset, rule, recommendation and product-graph jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import fixed_decimals, join_items
from basketlens.operators import backtest
from basketlens.operators import baskets as B
from basketlens.operators import bundles
from basketlens.operators import graph as G
from basketlens.operators import itemsets as I
from basketlens.operators import pairs as P
from basketlens.operators import recommend as R
from basketlens.operators import rules as M
from basketlens.operators import visits as V
from basketlens.operators.catalog_match import category_pairs
from basketlens.operators.rule_lift import lift_by_group
from basketlens.plans.common import catalog, itemsets_of, lines, rules_of, timed_lines
from basketlens.sources.runs import publish, table_dir
from basketlens.sources.workspace import new_run_dir, shared_dir

RULE_COLUMNS = M.RULE_COLUMNS


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.baskets(lines(spark, tables_dir))


def one_hot_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The true cells of the basket matrix: ``txn_id, item, held``; every other cell is false."""
    return basket_item_pairs(spark, tables_dir).withColumn("held", F.lit(True))


def basket_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction and distinct item it holds."""
    return B.basket_item_pairs(lines(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    found, _ = itemsets_of(lines(spark, tables_dir), min_support)
    return found.select("items", "freq", "support")


def sampled_frequent_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, eps: float = 0.002
) -> DataFrame:
    """Itemsets and their support in a random sample of baskets, each within ``eps`` of the exact support."""
    found, _ = itemsets_of(I.sampled_lines(lines(spark, tables_dir), eps), min_support)
    return found.select("items", F.col("support").alias("support_estimate"))


def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    return rules_of(lines(spark, tables_dir), min_support, min_confidence).select(*RULE_COLUMNS)


def mine_and_store_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mine at the report thresholds (0.01, 0.2); store itemsets and rules; return the rules."""
    path = out_dir or table_dir(spark, "rules", tables_dir)
    df = lines(spark, tables_dir)
    found, n = itemsets_of(df, 0.01)
    publish(found.select("items", "freq", "support"), os.path.join(path, "itemsets"))
    rules = M.association_rules(found, n, 0.2) if n else rules_of(df)
    return publish(rules.select(*RULE_COLUMNS), os.path.join(path, "rules"))


def rule_metrics(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    return M.rule_metrics(rules_of(lines(spark, tables_dir), min_support, min_confidence))


def rule_summary(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    return M.rule_summary(rules_of(lines(spark, tables_dir), min_support, min_confidence))


def format_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    return M.format_rules(rules_of(lines(spark, tables_dir), min_support, min_confidence))


def top_rules(
    spark: SparkSession, tables_dir: str, n: int = 10, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    top = M.top_rules(rules_of(lines(spark, tables_dir), min_support, min_confidence), n)
    return top.select("rank", "antecedent", "consequent", "support", "confidence", "lift")


def relevant_rules(
    spark: SparkSession, tables_dir: str, txn: int | None = None, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules whose antecedent shares an item with one transaction (default: the smallest id)."""
    df = lines(spark, tables_dir)
    chosen = B.smallest_txn(df) if txn is None else F.lit(txn)
    history = df.filter(F.col("txn_id") == chosen).agg(F.collect_set("item")).scalar()
    rules = rules_of(df, min_support, min_confidence)
    return R.relevant_rules(rules, history).select("antecedent", "consequent", "support", "confidence", "lift")


def _recommendations(df: DataFrame, rules: DataFrame, key: str, k: int) -> DataFrame:
    return R.recommend(R.histories(df, rules, key), rules, key, k)


def recommendations(
    spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Top ``k`` relevant rules for every transaction, stored as a table."""
    df = lines(spark, tables_dir)
    recs = _recommendations(df, rules_of(df, min_support, min_confidence), "txn_id", k)
    cols = ["txn_id", "rank", "antecedent", "consequent", "confidence", "lift"]
    return publish(recs.select(*cols), out_dir or table_dir(spark, "recommendations", tables_dir))


def card_recommendations(
    spark: SparkSession, tables_dir: str, k: int = 5, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Top ``k`` relevant rules per loyalty card, from everything the card bought."""
    df = lines(spark, tables_dir)
    recs = _recommendations(df, rules_of(df, min_support, min_confidence), "card_id", k)
    return recs.select("card_id", "rank", "antecedent", "consequent", "confidence", "lift")


def recommendation_text(
    spark: SparkSession, tables_dir: str, k: int = 5, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """One sentence per recommendation; the confidence text is made once per rule."""
    df = lines(spark, tables_dir)
    rules = rules_of(df, min_support, min_confidence).withColumn("confidence_text", fixed_decimals("confidence", 2))
    recs = _recommendations(df, rules, "txn_id", k)
    text = F.concat(
        F.lit("If you bought "), join_items("antecedent"), F.lit(", you might like "),
        join_items("consequent"), F.lit(" (Confidence: "), F.col("confidence_text"), F.lit(")"),
    )
    return recs.select("txn_id", "rank", text.alias("text"))


def rule_graph_edges(
    spark: SparkSession, tables_dir: str, top_n: int = 20, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    edges, _ = G.top_rule_graph(rules_of(lines(spark, tables_dir), min_support, min_confidence), top_n)
    return edges


def rule_graph_nodes(
    spark: SparkSession, tables_dir: str, top_n: int = 20, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    _, nodes = G.top_rule_graph(rules_of(lines(spark, tables_dir), min_support, min_confidence), top_n)
    return nodes


def rule_graph_all_edges(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    edges, _ = G.top_rule_graph(rules_of(lines(spark, tables_dir), min_support, min_confidence), None)
    return edges


def category_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules between catalog categories: a basket's items are its lines' categories."""
    df = lines(spark, tables_dir)
    pairs = category_pairs(df, catalog(spark, tables_dir))
    sets = pairs.groupBy("txn_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found, n = I.frequent_itemsets(sets, min_support)
    if n == 0:
        return spark.createDataFrame([], M.RULES_SCHEMA)
    return M.association_rules(found, n, min_confidence).select(*RULE_COLUMNS)


def grouped_rules(sets: DataFrame, group: str, min_support: float, min_confidence: float) -> DataFrame:
    """Rules mined separately within each ``group`` of ``group, items`` baskets."""
    found = I.grouped_itemsets(sets, group, min_support)
    return M.association_rules(found, F.col("n_baskets"), min_confidence, keys=(group,)).select(group, *RULE_COLUMNS)


def shop_association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules mined within each shop over that shop's baskets."""
    df = lines(spark, tables_dir).filter(F.col("txn_id").isNotNull())
    sets = df.groupBy("shop_id", "txn_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return grouped_rules(sets.select("shop_id", "items"), "shop_id", min_support, min_confidence)


def monthly_pair_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules between two single items within each calendar month, to follow seasonal buying.

    A basket belongs to the month of its first sale time. Unlike itemsets of any size,
    pairs stay few even in a month with one large catering order.
    """
    sold = timed_lines(spark, tables_dir).filter(F.col("txn_id").isNotNull())
    months = sold.groupBy("txn_id").agg(F.trunc(F.min("ts"), "month").alias("month")).filter(F.col("month").isNotNull())
    return P.pair_rules(months, B.basket_item_pairs(sold), "month", min_support, min_confidence)


def rule_lift_by_shop(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Support and lift of each rule over all baskets within every shop, to see where a pairing is strongest."""
    df = lines(spark, tables_dir)
    return lift_by_group(df, rules_of(df, min_support, min_confidence), "shop_id")


def bundle_offers(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products to offer as a bundle, their joint shelf price, and the receipts that lack just one of them."""
    return bundles.bundle_offers(lines(spark, tables_dir), catalog(spark, tables_dir), min_support)


def next_visit_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Which product on one visit is followed by which on the same card's next visit."""
    shared_dir(spark)
    return V.next_visit_rules(timed_lines(spark, tables_dir), min_support, min_confidence)


def recommendation_backtest(
    spark: SparkSession, tables_dir: str, k: int = 5, min_support: float = 0.01, min_confidence: float = 0.2, days: int = 30
) -> DataFrame:
    """How many cards bought in the last ``days`` days what earlier sales alone recommend them."""
    timed = timed_lines(spark, tables_dir).where("date IS NOT NULL")
    cut = F.lit(backtest.cut_date(timed, days))
    earlier, later = timed.where(F.col("date") <= cut), timed.where(F.col("date") > cut)
    found = _recommendations(earlier, rules_of(earlier, min_support, min_confidence), "card_id", k)
    return backtest.recommendation_hits(found, earlier, later, k)


def basket_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The basket matrix with one row per transaction; the item of each column is stored beside it."""
    df = lines(spark, tables_dir)
    index = B.item_index(df, os.path.join(new_run_dir(spark, "sorted_items"), "items"))
    return B.basket_matrix(df, publish(index, out_dir or table_dir(spark, "item_index", tables_dir)))
