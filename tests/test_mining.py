"""Itemsets, rules, recommendations and the graph on invented and real baskets."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from basketlens.operators.baskets import basket_sets
from basketlens.operators.graph import graph_edges, graph_nodes
from basketlens.operators.itemsets import frequent_itemsets, min_count
from basketlens.operators.recommend import recommend
from basketlens.operators.rules import association_rules, format_rules, rule_metrics, rule_summary, top_rules
from basketlens.plans import mining
from tests import brute
from tests.fixtures import GOLDEN, lines_df


@pytest.fixture(scope="module")
def golden(spark):
    return lines_df(spark, GOLDEN)


def mined(lines, min_support, min_confidence):
    found, n = frequent_itemsets(basket_sets(lines), min_support)
    return found, association_rules(found, n, min_confidence)


def test_min_count_is_inclusive():
    assert min_count(100, 0.07) == 7
    assert min_count(5, 0.4) == 2
    assert min_count(3, 0.5) == 2


def test_golden_itemsets(golden):
    found, _ = mined(golden, 0.4, 0.2)
    got = {tuple(r["items"]): r["freq"] for r in found.collect()}
    assert got == {
        ("Coffee",): 4, ("Bread",): 3, ("Cake",): 2, ("Bread", "Coffee"): 3,
        ("Bread", "Cake"): 2, ("Cake", "Coffee"): 2, ("Bread", "Cake", "Coffee"): 2,
    }


GOLDEN_RULES = {
    (("Cake",), ("Bread",)): (0.4, 1.0, 1.6667, 0.16, math.inf),
    (("Cake",), ("Bread", "Coffee")): (0.4, 1.0, 1.6667, 0.16, math.inf),
    (("Cake", "Coffee"), ("Bread",)): (0.4, 1.0, 1.6667, 0.16, math.inf),
    (("Bread",), ("Cake",)): (0.4, 0.6667, 1.6667, 0.16, 1.8),
    (("Bread",), ("Cake", "Coffee")): (0.4, 0.6667, 1.6667, 0.16, 1.8),
    (("Bread", "Coffee"), ("Cake",)): (0.4, 0.6667, 1.6667, 0.16, 1.8),
    (("Bread",), ("Coffee",)): (0.6, 1.0, 1.25, 0.12, math.inf),
    (("Bread", "Cake"), ("Coffee",)): (0.4, 1.0, 1.25, 0.08, math.inf),
    (("Cake",), ("Coffee",)): (0.4, 1.0, 1.25, 0.08, math.inf),
    (("Coffee",), ("Bread",)): (0.6, 0.75, 1.25, 0.12, 1.6),
    (("Coffee",), ("Bread", "Cake")): (0.4, 0.5, 1.25, 0.08, 1.2),
    (("Coffee",), ("Cake",)): (0.4, 0.5, 1.25, 0.08, 1.2),
}


def test_golden_rules_and_metrics(golden):
    _, rules = mined(golden, 0.4, 0.2)
    got = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"], r["leverage"], r["conviction"])
        for r in rule_metrics(rules).collect()
    }
    assert set(got) == set(GOLDEN_RULES)
    for key, want in GOLDEN_RULES.items():
        for g, w in zip(got[key], want):
            assert g == w if math.isinf(w) else abs(g - w) < 1e-4, (key, got[key], want)
    summary = rule_summary(rules).first()
    assert summary["rule_count"] == 12 and summary["count_vs_baseline"] == -88
    assert abs(summary["mean_lift"] - 1.4583) < 1e-4 and abs(summary["max_lift"] - 5 / 3) < 1e-12


def test_lift_is_symmetric(golden):
    _, rules = mined(golden, 0.4, 0.2)
    lifts = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["lift"] for r in rules.collect()}
    for (a, c), lift in lifts.items():
        if (c, a) in lifts:
            assert lifts[(c, a)] == lift


def test_support_boundary_is_inclusive(spark):
    rows = [(i, "Scone" if i < 7 else "Roll", "01-01-2024 09:00") for i in range(100)]
    found, _ = frequent_itemsets(basket_sets(lines_df(spark, rows)), 0.07)
    assert ("Scone",) in {tuple(r["items"]) for r in found.collect()}


def test_empty_input_gives_typed_empty_result(spark):
    found, n = frequent_itemsets(basket_sets(lines_df(spark, [])), 0.01)
    assert n == 0 and found.count() == 0 and found.columns == ["items", "freq", "support"]


def test_recommendations_golden(golden):
    _, rules = mined(golden, 0.4, 0.2)
    recs = recommend(basket_sets(golden), rules, "txn_id", 5)
    five = recs.filter(F.col("txn_id") == 5).orderBy("rank").collect()
    assert len(five) == 5
    assert all("Coffee" in r["antecedent"] for r in five)
    assert (tuple(five[0]["antecedent"]), tuple(five[0]["consequent"])) == (("Cake", "Coffee"), ("Bread",))
    assert recs.filter(F.col("txn_id") == 3).count() == 0


def test_format_and_top_rules(golden):
    _, rules = mined(golden, 0.4, 0.2)
    texts = {(r["antecedents"], r["consequents"]): r["lift_text"] for r in format_rules(rules).collect()}
    assert texts[("Cake", "Bread, Coffee")] == "1.667"
    top = top_rules(rules, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert [(tuple(r["antecedent"]), tuple(r["consequent"])) for r in top] == [
        (("Cake",), ("Bread",)), (("Cake",), ("Bread", "Coffee")), (("Cake", "Coffee"), ("Bread",)),
    ]


def test_graph_keeps_latest_rule(golden):
    _, rules = mined(golden, 0.4, 0.2)
    edges = {(r["src"], r["dst"]): r["weight"] for r in graph_edges(rules).collect()}
    # Bread -> Cake (lift 5/3) comes before Bread -> Coffee (1.25) in rule order; both map to distinct edges.
    assert edges[("Bread", "Coffee")] == pytest.approx(1.25)
    nodes = {r["node"]: r["node_type"] for r in graph_nodes(rules).collect()}
    assert set(nodes) == {"Bread", "Cake", "Coffee"}


def _baskets_from_duckdb(tables_dir):
    con = duckdb.connect()
    path = os.path.join(tables_dir, "basket_lines.parquet")
    rows = con.execute(
        f"SELECT txn_id, list(DISTINCT item) FILTER (WHERE item IS NOT NULL) FROM '{path}' "
        "WHERE txn_id IS NOT NULL GROUP BY txn_id"
    ).fetchall()
    return {t: frozenset(items or []) for t, items in rows}


def test_rules_equal_brute_force(spark, sf001):
    baskets = _baskets_from_duckdb(sf001)
    sets = list(baskets.values())
    want_sets = brute.frequent(sets, 0.01)
    got_sets = {frozenset(r["items"]): r["freq"] for r in mining.frequent_itemsets(spark, sf001).collect()}
    assert got_sets == want_sets
    want = brute.rules(want_sets, len(sets), 0.2)
    got = {
        (tuple(r["antecedent"]), tuple(r["consequent"])): tuple(r[c] for c in ["antecedent_support", "consequent_support", "support", "confidence", "lift"])
        for r in mining.association_rules(spark, sf001).collect()
    }
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-12)


def test_pruned_recommendations_equal_brute_force(spark, sf0001):
    baskets = _baskets_from_duckdb(sf0001)
    rules = mining.association_rules(spark, sf0001).collect()
    order = sorted(rules, key=lambda r: (-r["lift"], -r["confidence"], list(r["antecedent"]), list(r["consequent"])))
    want = {}
    for txn, items in baskets.items():
        chosen = [r for r in order if items & set(r["antecedent"])][:5]
        for rank, r in enumerate(chosen, 1):
            want[(txn, rank)] = (tuple(r["antecedent"]), tuple(r["consequent"]))
    got = {
        (r["txn_id"], r["rank"]): (tuple(r["antecedent"]), tuple(r["consequent"]))
        for r in mining.recommendations(spark, sf0001).collect()
    }
    assert got == want
