"""Approximate answers from sketches for very large tables.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  registers merge map-side, so no distinct key ever crosses the network.
* Basket-size quantiles use a KLL sketch built over per-basket sizes.
* The most frequent items come from a frequent-items sketch of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.baskets import basket_sizes


def approx_transaction_count(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-null transaction ids (HyperLogLog++)."""
    return lines.agg(F.approx_count_distinct("txn_id", rsd).cast("long").alias("transactions_estimate"))


def approx_daily_transactions(dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct transactions per observed sale date."""
    return (
        dated.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("txn_id", rsd).cast("long").alias("transactions_estimate"))
    )


def approx_basket_size_quantiles(lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Sizes at the given ranks from a KLL sketch over per-transaction sizes."""
    sketch = basket_sizes(lines).agg(F.kll_sketch_agg_bigint("size", 800).alias("k"))
    rows = [
        F.struct(
            F.lit(q).alias("quantile"),
            F.kll_sketch_get_quantile_bigint("k", F.lit(float(q))).cast("long").alias("size"),
        )
        for q in quantiles
    ]
    return sketch.select(F.explode(F.array(*rows)).alias("q")).select("q.*")


def approx_top_items(lines: DataFrame, n: int = 20, tracked: int = 1 << 14) -> DataFrame:
    """The ``n`` items with most estimated lines, from one pass over the lines.

    Each task keeps a table of at most ``tracked`` items, and these tables merge. Estimates are
    exact while the items fit in; beyond that, none is off by more than ``3.5 / tracked`` of all lines.
    """
    sketch = lines.where(F.col("item").isNotNull()).agg(F.expr(f"approx_top_k(item, {2 * n}, {tracked})").alias("top"))
    order = F.desc("lines_estimate"), F.asc("item")
    found = sketch.select(F.explode("top").alias("t")).select("t.item", F.col("t.count").alias("lines_estimate"))
    ranked = found.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))  # 2n rows
    return ranked.where(F.col("rank") <= n).select("rank", "item", "lines_estimate")
