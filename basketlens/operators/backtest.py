"""Tests of forecasts and recommendations on sales that they have not seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.baskets import top_items
from basketlens.operators.forecast import fit_models, forecast


def cut_date(dated: DataFrame, days: int) -> dt.date:
    """The last day of history when the latest ``days`` days are held out."""
    last = dated.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    return last - dt.timedelta(days=days)


def forecast_backtest(series: DataFrame, key: str = "shop_id", horizon: int = 30) -> DataFrame:
    """``key, days, model_error, naive_error``: mean absolute errors over the held-out days.

    The naive forecast repeats the last value of the history.
    """
    cut = F.lit(cut_date(series, horizon))
    models = fit_models(series.where(F.col("date") <= cut), [key])
    ahead = forecast(models, [key], horizon).join(models.select(key, "last_sales"), key)
    return ahead.join(series.where(F.col("date") > cut), [key, "date"]).groupBy(key).agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("forecast") - F.col("sales"))).alias("model_error"),
        F.avg(F.abs(F.col("last_sales") - F.col("sales"))).cast("double").alias("naive_error"),
    )


def recommendation_hits(recommended: DataFrame, earlier: DataFrame, later: DataFrame, k: int = 5) -> DataFrame:
    """``rank, cards, hits, hit_rate, top_item_hits`` of cards that bought something later.

    ``recommended`` has ``card_id, rank, consequent``. A hit is a card that later bought an item
    recommended at that rank; for comparison, ``top_item_hits`` recommends everyone the item of
    that rank among the best sellers of the earlier lines.
    """
    bought = later.where("card_id IS NOT NULL AND item IS NOT NULL").select("card_id", "item").distinct()
    asked = recommended.join(bought.select("card_id").distinct(), "card_id", "left_semi").select("card_id", "rank", "consequent")
    best = F.broadcast(top_items(earlier, k).select("rank", "item"))  # k rows
    offered = asked.select("card_id", "rank", F.explode("consequent").alias("item"), F.lit(False).alias("best")).unionByName(
        asked.join(best, "rank").select("card_id", "rank", "item", F.lit(True).alias("best"))
    )
    hits = offered.join(bought, ["card_id", "item"], "left_semi").select("card_id", "rank", "best").distinct()
    hits = hits.groupBy("rank").agg(F.count_if(~F.col("best")).alias("hits"), F.count_if("best").alias("top_item_hits"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return asked.groupBy("rank").agg(F.count("*").alias("cards")).join(hits, "rank", "left").select(
        "rank", "cards", zero("hits").alias("hits"), (zero("hits") / F.col("cards")).alias("hit_rate"), zero("top_item_hits").alias("top_item_hits")
    )
