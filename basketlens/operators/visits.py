"""What loyalty cards buy on one visit and on the next, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.rules import exact_product


def visit_steps(timed: DataFrame) -> DataFrame:
    """``card_id, txn_id, next_txn_id``: every visit of a card and its next one.

    A visit is a card's receipt with a sale time, at the earliest one. Visits are ordered
    within each day, and a day's last visit is followed by the first one of the card's next
    day. So the longest list that one task orders is a day of one card, or a card's days.
    """
    known = timed.where("card_id IS NOT NULL AND txn_id IS NOT NULL AND ts IS NOT NULL")
    visits = known.groupBy("card_id", "txn_id").agg(F.min("ts").alias("time")).withColumn("day", F.to_date("time"))
    in_day = visits.withColumn("next", F.lead("txn_id").over(Window.partitionBy("card_id", "day").orderBy("time", "txn_id")))
    days = visits.groupBy("card_id", "day").agg(F.min_by("txn_id", F.struct("time", "txn_id")).alias("first"))
    after = days.select("card_id", "day", F.lead("first").over(Window.partitionBy("card_id").orderBy("day")).alias("first"))
    steps = in_day.join(after, ["card_id", "day"]).select("card_id", "txn_id", F.coalesce("next", "first").alias("next_txn_id"))
    return steps.where("next_txn_id IS NOT NULL")


def next_visit_rules(timed: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """``item, next_item, support, confidence, lift`` over all steps from a visit to the next.

    Both limits are inclusive. Items too rare on their side of a step for any rule leave before
    pairs are built, so a catering receipt of hundreds of items brings only its common ones.
    """
    steps = visit_steps(timed).checkpoint()
    total = steps.count()
    held = timed.where("card_id IS NOT NULL AND txn_id IS NOT NULL AND item IS NOT NULL").select("card_id", "txn_id", "item").distinct()

    def common(side: str, item: str, freq: str) -> DataFrame:
        on = held.select("card_id", F.col("txn_id").alias(side), F.col("item").alias(item))
        sold = steps.join(on, ["card_id", side])
        counts = sold.groupBy(item).agg(F.count("*").alias(freq)).where(F.col(freq) / total >= min_support)
        return sold.join(counts, item)

    first, after = common("txn_id", "item", "n_first"), common("next_txn_id", "next_item", "n_next")
    both = first.join(after, ["card_id", "txn_id", "next_txn_id"]).groupBy("item", "next_item", "n_first", "n_next").agg(F.count("*").alias("n"))
    support, confidence = F.col("n") / total, F.col("n") / F.col("n_first")
    lift = exact_product(F.col("n"), F.lit(total)) / exact_product(F.col("n_first"), F.col("n_next"))
    return both.where((support >= min_support) & (confidence >= min_confidence)).select(
        "item", "next_item", support.alias("support"), confidence.alias("confidence"), lift.alias("lift")
    )


def card_retention(timed: DataFrame) -> DataFrame:
    """``start_month, months_after, cards, active_cards, retention`` by the month of a card's first purchase."""
    month = F.trunc("ts", "month").alias("month")
    active = timed.where("card_id IS NOT NULL AND ts IS NOT NULL").select("card_id", month).distinct()
    starts = active.groupBy("card_id").agg(F.min("month").alias("start_month"), F.collect_list("month").alias("months"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    seen = starts.select("start_month", F.explode("months").alias("month")).groupBy("start_month", "month").agg(F.count("*").alias("active_cards"))
    seen = seen.select("start_month", (number("month") - number("start_month")).alias("months_after"), "active_cards")
    last = active.agg(F.max(number("month"))).scalar()
    cards = starts.groupBy("start_month").agg(F.count("*").alias("cards"))
    calendar = cards.select("*", F.explode(F.sequence(F.lit(0), last - number("start_month"))).alias("months_after"))
    count = F.coalesce("active_cards", F.lit(0).cast("long"))
    return calendar.join(seen, ["start_month", "months_after"], "left").select(
        "start_month", "months_after", "cards", count.alias("active_cards"), (count / F.col("cards")).alias("retention")
    )
