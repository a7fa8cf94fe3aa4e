"""Association rules split from frequent itemsets, and their measures.

Every non-empty proper subset A of a frequent itemset S gives a rule
A -> S \\ A. Splits are enumerated as bit masks (``sequence`` + ``explode``),
and the supports of both sides come from equi-joins back to the itemsets:
every subset of a frequent itemset is frequent, so both joins always match.
The consequent may hold several items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.text import fixed_decimals, join_items

RULE_COLUMNS = ["antecedent", "consequent", "antecedent_support", "consequent_support", "support", "confidence", "lift"]

RULES_SCHEMA = T.StructType(
    [
        T.StructField("antecedent", T.ArrayType(T.StringType())),
        T.StructField("consequent", T.ArrayType(T.StringType())),
        T.StructField("antecedent_support", T.DoubleType()),
        T.StructField("consequent_support", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
    ]
)


def exact_product(a: Column, b: Column) -> Column:
    # Exact integer product, then one rounding to double.
    return (a.cast("decimal(20,0)") * b.cast("decimal(20,0)")).cast("double")


def association_rules(
    itemsets: DataFrame,
    n_baskets: Column | int,
    min_confidence: float = 0.2,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Rules ``A -> C`` with ``confidence >= min_confidence`` from ``(items, freq)`` itemsets.

    ``n_baskets`` is N, a number or a column of the itemsets (grouped
    mining). ``keys`` are extra columns that identify a group of itemsets.
    """
    n_col = F.lit(int(n_baskets)).cast("long") if isinstance(n_baskets, int) else n_baskets
    base = itemsets.select(*keys, "items", "freq", n_col.alias("n_baskets"))
    lookup = base.select(*keys, F.col("items").alias("side"), F.col("freq").alias("side_freq"))
    multi = base.filter(F.size("items") >= 2)
    masks = F.expr("sequence(1L, (1L << size(items)) - 2)")
    splits = multi.select(*keys, "items", "freq", "n_baskets", F.explode(masks).alias("mask"))
    splits = splits.select(
        *keys, "freq", "n_baskets",
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"),
    )
    with_a = splits.join(
        lookup.withColumnRenamed("side", "antecedent").withColumnRenamed("side_freq", "freq_a"), [*keys, "antecedent"]
    ).filter(F.col("freq") / F.col("freq_a") >= F.lit(min_confidence))
    with_c = with_a.join(
        lookup.withColumnRenamed("side", "consequent").withColumnRenamed("side_freq", "freq_c"), [*keys, "consequent"]
    )
    n = F.col("n_baskets").cast("double")
    return with_c.select(
        *keys,
        "antecedent",
        "consequent",
        (F.col("freq_a") / n).alias("antecedent_support"),
        (F.col("freq_c") / n).alias("consequent_support"),
        (F.col("freq") / n).alias("support"),
        (F.col("freq") / F.col("freq_a")).alias("confidence"),
        (exact_product(F.col("freq"), F.col("n_baskets")) / exact_product(F.col("freq_a"), F.col("freq_c"))).alias("lift"),
    )


def rule_metrics(rules: DataFrame) -> DataFrame:
    """Adds leverage, conviction, Zhang's metric, Jaccard, certainty and Kulczynski."""
    a, c, s = F.col("antecedent_support"), F.col("consequent_support"), F.col("support")
    conf = F.col("confidence")
    leverage = s - a * c
    zhang_div = F.greatest(s * (1 - a), a * (c - s))
    return rules.select(
        "antecedent", "consequent", "support", "confidence", "lift",
        leverage.alias("leverage"),
        F.when(conf >= 1.0, F.lit(float("inf"))).otherwise((1 - c) / (1 - conf)).alias("conviction"),
        F.when(zhang_div == 0, F.lit(0.0)).otherwise(leverage / zhang_div).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(c >= 1.0, F.lit(0.0)).otherwise((conf - c) / (1 - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"),
    )


def rule_summary(rules: DataFrame, baseline_count: int = 100, baseline_lift: float = 1.0) -> DataFrame:
    """Rule count, mean and largest lift, and their distance from the display baselines."""
    return rules.agg(
        F.count(F.lit(1)).alias("rule_count"), F.avg("lift").alias("mean_lift"), F.max("lift").alias("max_lift")
    ).select(
        "rule_count", "mean_lift", "max_lift",
        (F.col("rule_count") - baseline_count).cast("long").alias("count_vs_baseline"),
        (F.col("mean_lift") - baseline_lift).alias("mean_lift_vs_baseline"),
    )


def rule_order() -> list[Column]:
    """The total rule order: lift desc, confidence desc, antecedent, consequent.

    Arrays compare element by element in binary string order, a prefix first.
    """
    return [F.desc("lift"), F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]


def rule_position() -> Column:
    """A struct that grows along ``rule_order``: ``max_by`` over it picks the latest rule."""
    return F.struct(
        (-F.col("lift")).alias("l"), (-F.col("confidence")).alias("c"),
        F.col("antecedent").alias("a"), F.col("consequent").alias("q"),
    )


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rules in ``rule_order`` with their rank (a top-k, not a full sort)."""
    top = rules.orderBy(*rule_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*rule_order())).cast("int").alias("rank"), *top.columns)


def format_rules(rules: DataFrame) -> DataFrame:
    """Rules as display text: sides joined by ``', '``, metrics to three decimals."""
    return rules.select(
        join_items("antecedent").alias("antecedents"),
        join_items("consequent").alias("consequents"),
        fixed_decimals("support", 3).alias("support_text"),
        fixed_decimals("confidence", 3).alias("confidence_text"),
        fixed_decimals("lift", 3).alias("lift_text"),
    )
