"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from basketlens.operators import baskets as B
from basketlens.operators import recommend as R
from basketlens.operators.curate import curated_sales, sales_rollup
from basketlens.operators.ingest import clean_lines, with_reason
from basketlens.operators.segments import Z_FEATURES, _nearest, purchase_features
from basketlens.plans import anomalies, quality
from basketlens.plans.common import catalog, lines, rules_of, timed_lines
from basketlens.sources.tables import shops_of


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_counts_reads_one_column(spark, sf0001):
    plan = plan_of(quality.item_counts(spark, sf0001))
    assert "ReadSchema: struct<item:string>" in plan or "struct<item:string>" in plan
    assert "PushedFilters: [IsNotNull(item)]" in plan


def test_transaction_history_pushes_its_filter(spark, sf0001):
    plan = plan_of(quality.transaction_history(spark, sf0001, txn=100000001))
    assert "EqualTo(txn_id,100000001)" in plan


def test_recommendations_shuffle_lines_once(spark, sf0001):
    df = lines(spark, sf0001)
    rules = rules_of(df)
    recs = R.recommend(R.histories(df, rules), rules, "txn_id", 5)
    plan = recs._jdf.queryExecution().executedPlan().toString()
    # One hash exchange groups the lines by transaction; the rule side is broadcast.
    assert plan.count("Exchange hashpartitioning(txn_id") == 1
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan


def test_zscores_use_a_scalar_subquery(spark, sf0001):
    plan = plan_of(anomalies.unusual_baskets(spark, sf0001))
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_items_is_a_top_k(spark, sf0001):
    plan = plan_of(B.top_items(lines(spark, sf0001), 20))
    assert "TakeOrderedAndProject" in plan


def test_baskets_rank_places_not_whole_rules(spark, sf0001):
    df = lines(spark, sf0001)
    rules = rules_of(df)
    plan = plan_of(R.recommend(R.histories(df, rules), rules, "txn_id", 5))
    assert "windowspecdefinition(txn_id" not in plan


def test_rollup_shuffles_lines_once(spark, sf0001):
    clean = clean_lines(with_reason(lines(spark, sf0001)))
    plan = plan_of(sales_rollup(curated_sales(clean, catalog(spark, sf0001), shops_of(spark, sf0001))))
    assert plan.count("Exchange hashpartitioning(txn_id") == 1
    assert "Expand" not in plan


def test_features_of_transactions_collect_no_items(spark, sf0001):
    plan = plan_of(purchase_features(timed_lines(spark, sf0001)))
    assert "collect_set" not in plan and plan.count("Exchange hashpartitioning(txn_id") == 1


def test_validation_parses_each_sale_time_once(spark, sf0001):
    plan = plan_of(with_reason(lines(spark, sf0001)))
    assert plan.count("as timestamp_ntz") == 1


def test_nearest_segment_needs_no_power_function(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (9.0, 9.0, 9.0, 9.0)], Z_FEATURES)
    nearest = points.select(_nearest([[1.0] * 4, [8.0] * 4]).alias("segment"))
    assert "POWER" not in plan_of(nearest).upper()
    assert sorted(r["segment"] for r in nearest.collect()) == [0, 1]
