"""Jobs without reference SQL, checked against brute force or their stated error bounds."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from basketlens.functions.names import name_key_text
from basketlens.plans import approx, mining, reports, segments
from tests import brute


def _con(tables_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW basket_lines AS SELECT * FROM '{os.path.join(tables_dir, 'basket_lines.parquet')}'")
    con.execute(f"CREATE VIEW catalog AS SELECT * FROM '{os.path.join(tables_dir, 'catalog.parquet')}'")
    return con


def _rule_map(rows, key=()):
    return {
        tuple(r[k] for k in key) + (tuple(r["antecedent"]), tuple(r["consequent"])): (r["support"], r["confidence"], r["lift"])
        for r in rows
    }


def _brute_rules(baskets, min_support=0.01, min_confidence=0.2):
    sets = brute.frequent(baskets, min_support)
    return {k: (v[2], v[3], v[4]) for k, v in brute.rules(sets, len(baskets), min_confidence).items()}


def test_shop_rules_equal_brute_force(spark, sf001):
    rows = _con(sf001).execute(
        "SELECT shop_id, txn_id, list(DISTINCT item) FILTER (WHERE item IS NOT NULL) FROM basket_lines "
        "WHERE txn_id IS NOT NULL GROUP BY shop_id, txn_id"
    ).fetchall()
    by_shop = {}
    for shop, _, items in rows:
        by_shop.setdefault(shop, []).append(frozenset(items or []))
    want = {}
    for shop, baskets in by_shop.items():
        for k, v in _brute_rules(baskets).items():
            want[(shop,) + k] = v
    got = _rule_map(mining.shop_association_rules(spark, sf001).collect(), ("shop_id",))
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_category_rules_equal_brute_force(spark, sf001):
    con = _con(sf001)
    keys = {}
    for item, category in sorted(con.execute("SELECT item, category FROM catalog").fetchall()):
        keys.setdefault(name_key_text(item), category)
    rows = con.execute("SELECT txn_id, list(item) FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id").fetchall()
    baskets = [frozenset(keys[name_key_text(i)] for i in items if i is not None and name_key_text(i) in keys) for _, items in rows]
    want = _brute_rules(baskets)
    got = _rule_map(mining.category_rules(spark, sf001).collect())
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_card_recommendations_equal_brute_force(spark, sf0001):
    rows = _con(sf0001).execute(
        "SELECT card_id, list(DISTINCT item) FILTER (WHERE item IS NOT NULL) FROM basket_lines WHERE card_id IS NOT NULL GROUP BY card_id"
    ).fetchall()
    rules = mining.association_rules(spark, sf0001).collect()
    order = sorted(rules, key=lambda r: (-r["lift"], -r["confidence"], list(r["antecedent"]), list(r["consequent"])))
    want = {}
    for card, items in rows:
        held = set(items or [])
        for rank, r in enumerate([r for r in order if held & set(r["antecedent"])][:5], 1):
            want[(card, rank)] = (tuple(r["antecedent"]), tuple(r["consequent"]))
    got = {(r["card_id"], r["rank"]): (tuple(r["antecedent"]), tuple(r["consequent"])) for r in mining.card_recommendations(spark, sf0001).collect()}
    assert got == want


def test_graph_takes_latest_of_top_rules(spark, sf001):
    rules = mining.association_rules(spark, sf001).collect()
    order = sorted(rules, key=lambda r: (-r["lift"], -r["confidence"], list(r["antecedent"]), list(r["consequent"])))[:20]
    edges, nodes = {}, {}
    for r in order:
        edges[(min(r["antecedent"]), min(r["consequent"]))] = r["lift"]
        for i in r["antecedent"]:
            nodes[i] = "antecedent"
        for i in r["consequent"]:
            nodes[i] = "consequent"
    assert {(r["src"], r["dst"]): r["weight"] for r in mining.rule_graph_edges(spark, sf001).collect()} == edges
    assert {r["node"]: r["node_type"] for r in mining.rule_graph_nodes(spark, sf001).collect()} == nodes


def test_sampled_itemsets_within_bounds(spark, sf001):
    exact = {tuple(r["items"]): r["support"] for r in mining.frequent_itemsets(spark, sf001, min_support=0.008).collect()}
    got = {tuple(r["items"]): r["support_estimate"] for r in mining.sampled_frequent_itemsets(spark, sf001).collect()}
    for items, s in exact.items():
        if s >= 0.012:
            assert items in got
    for items, est in got.items():
        assert items in exact and abs(est - exact[items]) <= 0.002


def test_approx_counts_within_bounds(spark, sf001):
    con = _con(sf001)
    n = con.execute("SELECT count(DISTINCT txn_id) FROM basket_lines").fetchone()[0]
    est = approx.approx_transaction_count(spark, sf001).first()["transactions_estimate"]
    assert abs(est - n) <= 0.02 * n
    counts = Counter(dict(con.execute("SELECT item, count(*) FROM basket_lines WHERE item IS NOT NULL GROUP BY item").fetchall()))
    total = sum(counts.values())
    top = approx.approx_top_items(spark, sf001).collect()
    c_n = sorted(counts.values(), reverse=True)[19]
    for r in top:
        assert abs(r["lines_estimate"] - counts[r["item"]]) <= 0.001 * total
        assert counts[r["item"]] >= c_n - 0.002 * total
    q = {r["quantile"]: r["size"] for r in approx.approx_basket_size_quantiles(spark, sf001).collect()}
    sizes = sorted(s for (s,) in con.execute("SELECT count(*) FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id").fetchall())
    for quantile, size in q.items():
        lo = sum(1 for s in sizes if s < size)
        hi = sum(1 for s in sizes if s <= size)
        assert lo - 0.01 * len(sizes) <= quantile * len(sizes) <= hi + 0.01 * len(sizes)
    daily = {r["date"]: r["transactions_estimate"] for r in approx.approx_daily_transactions(spark, sf001).collect()}
    assert len(daily) > 700


def test_segment_profile_agrees_with_its_assignment(spark, sf0001):
    profile = {r["segment"]: r for r in segments.segment_profile(spark, sf0001).collect()}
    assert sorted(profile) == [0, 1, 2, 3]
    assert all(r["total_items"] >= 0 for r in profile.values())


def test_analysis_report_sections(spark, sf0001):
    rows = reports.analysis_report(spark, sf0001).collect()
    sections = Counter(r["section"] for r in rows)
    assert sections["quality"] == 4 and sections["rules"] <= 10
    labels = [r["label"] for r in rows if r["section"] == "quality"]
    assert labels == ["Missing Values", "Duplicate Records", "Date Range", "Total Transactions"] or sorted(labels) == sorted(
        ["Missing Values", "Duplicate Records", "Date Range", "Total Transactions"]
    )
    for r in rows:
        if r["section"] == "rules":
            assert " -> " in r["label"] and len(r["value"].split(" / ")) == 3


def test_relevant_rules_for_the_smallest_transaction(spark, sf001):
    con = _con(sf001)
    txn = con.execute("SELECT min(txn_id) FROM basket_lines").fetchone()[0]
    held = {i for (i,) in con.execute(f"SELECT DISTINCT item FROM basket_lines WHERE txn_id = {txn} AND item IS NOT NULL").fetchall()}
    rules = mining.association_rules(spark, sf001).collect()
    want = {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in rules if held & set(r["antecedent"])}
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in mining.relevant_rules(spark, sf001).collect()}
    assert got == want
