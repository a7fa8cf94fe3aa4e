"""Hand-written expected values: time zones, thresholds, pairs, segments and odd prices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from basketlens.operators import itemsets
from basketlens.operators.ingest import with_reason
from basketlens.operators.itemsets import frequent_itemsets
from basketlens.operators.pairs import pair_rules
from basketlens.operators.quality import date_range, numeric_outliers
from basketlens.operators.segments import Z_FEATURES, kmeans_segments, purchase_rates
from basketlens.plans import mining
from basketlens.sources.exports import csv_ready, epoch_millis, json_ready
from tests import brute


@pytest.fixture()
def berlin(spark):
    """A session zone whose clocks went forward on 2024-03-31 at 02:00."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_ignore_the_session_zone(berlin):
    times = berlin.sql(
        "SELECT 2L AS total_items, TIMESTAMP_NTZ'2024-03-30 14:30:00' AS first_purchase, "
        "TIMESTAMP_NTZ'2024-03-31 02:30:00' AS last_purchase"
    )
    assert purchase_rates(times).first()["purchase_frequency"] == 0.5
    days = berlin.sql("SELECT EXPLODE(ARRAY(TIMESTAMP_NTZ'2024-03-30 12:00:00', TIMESTAMP_NTZ'2024-03-31 12:00:00')) AS ts")
    assert date_range(days).first()["span_days"] == 1
    gap = berlin.sql("SELECT TIMESTAMP_NTZ'2024-03-31 02:30:00.5' AS t")
    assert csv_ready(gap).first()["t"] == "2024-03-31 02:30:00.500000"
    expected = (dt.datetime(2024, 3, 31, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds() * 1000 + 500
    assert json_ready(gap).first()["t_ms"] == expected
    early = berlin.sql("SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.9995' AS t")
    assert early.select(epoch_millis("t")).first()[0] == -1


def test_pair_rules_by_month(spark):
    transactions = spark.createDataFrame([(1, "jan"), (2, "jan"), (3, "jan"), (4, "feb")], "txn_id long, month string")
    items = spark.createDataFrame([(1, "tea"), (1, "bun"), (2, "tea"), (4, "tea"), (4, "bun")], "txn_id long, item string")
    got = {tuple(r) for r in pair_rules(transactions, items, "month", 0.3, 0.6).collect()}
    assert got == {
        ("jan", "bun", "tea", 1 / 3, 1.0, 1.5), ("feb", "bun", "tea", 1.0, 1.0, 1.0), ("feb", "tea", "bun", 1.0, 1.0, 1.0),
    }


def test_thresholds_reach_everything_made_from_rules(spark, sf0001):
    loose = mining.rule_graph_all_edges(spark, sf0001, min_support=0.01, min_confidence=0.2).count()
    strict = mining.rule_graph_all_edges(spark, sf0001, min_support=0.03, min_confidence=0.5).count()
    assert strict < loose
    assert all(r["confidence"] >= 0.5 for r in mining.top_rules(spark, sf0001, min_support=0.01, min_confidence=0.5).collect())


def test_four_distinct_points_make_four_segments(spark):
    points = [(i, float(x), 0.0, 0.0, 0.0) for i, x in enumerate([0, 0, 0, 0, 0, 0.1, 5, 5.1])]
    scaled = spark.createDataFrame(points, ["txn_id", *Z_FEATURES])
    rows = kmeans_segments(scaled).collect()
    assert {(r[Z_FEATURES[0]], r["segment"]) for r in rows} == {(0.0, 0), (0.1, 1), (5.0, 2), (5.1, 3)}


def test_an_infinite_price_flags_no_row(spark):
    prices = spark.createDataFrame([(float(x),) for x in range(20)] + [(float("inf"),)], "price double")
    assert numeric_outliers(prices).first()["outliers"] == 0


def test_no_break_space_is_a_missing_item(spark):
    line = spark.createDataFrame([(1, " ", "01-02-2024 10:00")], "txn_id long, item string, date_time string")
    assert with_reason(line).first()["reason"] == "missing_item"


def test_long_baskets_that_share_few_items_are_mined(spark):
    shared = [f"s{i:02}" for i in range(5)]
    baskets = spark.createDataFrame([([*shared, *(f"{b}-{i}" for i in range(40))],) for b in range(3)], "items array<string>")
    assert frequent_itemsets(baskets, 1.0)[0].count() == 2**5 - 1
    with pytest.raises(PythonException, match="subsets"):
        same = baskets.limit(1).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))).select("items")
        frequent_itemsets(same, 1.0)


def test_a_group_of_many_blocks_has_the_same_itemsets(spark, monkeypatch):
    # Made-up baskets: half of them equal, the others with two of 12 items besides "a" and "b".
    other = [(["a", "b", f"i{i % 12:02}", f"j{i % 7}"],) for i in range(300)]
    baskets = spark.createDataFrame(other + [(["a", "c", "d"],)] * 300, "items array<string>")
    want = brute.frequent([frozenset(r["items"]) for r in baskets.collect()], 0.02)
    monkeypatch.setattr(itemsets, "BLOCK_BASKETS", 10)
    found, n = frequent_itemsets(baskets, 0.02)
    assert n == 600 and found.count() == len(want)
    assert {frozenset(r["items"]): r["freq"] for r in found.collect()} == want
