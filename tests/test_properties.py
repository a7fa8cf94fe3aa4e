"""Property tests: mining equals brute force on random invented baskets."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.operators.baskets import basket_sets
from basketlens.operators.itemsets import frequent_itemsets, grouped_itemsets
from basketlens.operators.rules import association_rules
from basketlens.plans.mining import grouped_rules
from tests import brute
from tests.fixtures import lines_df

ITEMS = ["Bun", "Tart", "Latte", "Scone", "Roll", "Pie"]

baskets_strategy = st.lists(st.lists(st.sampled_from(ITEMS), min_size=0, max_size=5), min_size=1, max_size=40)


def _lines(spark, baskets, group_of=None):
    rows = []
    for t, items in enumerate(baskets):
        shop = group_of(t) if group_of else 1
        if not items:
            rows.append((t, None, "01-01-2024 10:00", shop))
        for i in items:
            rows.append((t, i, "01-01-2024 10:00", shop))
    return lines_df(spark, rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_strategy, support=st.sampled_from([0.05, 0.1, 0.25]), confidence=st.sampled_from([0.2, 0.6]))
def test_rules_equal_brute_force(spark, baskets, support, confidence):
    lines = _lines(spark, baskets)
    found, n = frequent_itemsets(basket_sets(lines), support)
    sets = [frozenset(b) for b in baskets]
    want_sets = brute.frequent(sets, support)
    assert {frozenset(r["items"]): r["freq"] for r in found.collect()} == want_sets
    # Support never rises when an item is added.
    for s, f in want_sets.items():
        for t, g in want_sets.items():
            if s < t:
                assert g <= f
    want = brute.rules(want_sets, len(sets), confidence)
    if n:
        got = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in association_rules(found, n, confidence).collect()}
        assert set(got) == set(want)
        for k, v in want.items():
            assert got[k] == pytest.approx(v[4], rel=1e-12)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(small=baskets_strategy, large=st.lists(st.lists(st.sampled_from(ITEMS), min_size=1, max_size=4), min_size=60, max_size=120))
def test_grouped_mining_uses_each_groups_own_threshold(spark, small, large):
    # Two invented shops of very different sizes have different least counts.
    baskets = small + large
    lines = _lines(spark, baskets, group_of=lambda t: 1 if t < len(small) else 2)
    sets = lines.filter(F.col("txn_id").isNotNull()).groupBy("shop_id", "txn_id").agg(
        F.array_sort(F.collect_set("item")).alias("items")
    ).select("shop_id", "items")
    got = {}
    for r in grouped_itemsets(sets, "shop_id", 0.1).collect():
        got[(r["shop_id"], frozenset(r["items"]))] = r["freq"]
    want = {}
    for shop, part in ((1, small), (2, large)):
        for s, f in brute.frequent([frozenset(b) for b in part], 0.1).items():
            want[(shop, s)] = f
    assert got == want
    rules = grouped_rules(sets, "shop_id", 0.1, 0.5).collect()
    for r in rules:
        assert r["confidence"] >= 0.5 and r["support"] >= 0.1
