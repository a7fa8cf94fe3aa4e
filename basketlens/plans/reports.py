"""Report and dashboard jobs that combine many results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.text import fixed_decimals, join_items
from basketlens.operators import anomalies as A
from basketlens.operators import baskets as B
from basketlens.operators import forecast as T
from basketlens.operators import graph as G
from basketlens.operators import quality as Q
from basketlens.operators import recommend as R
from basketlens.operators import rules as M
from basketlens.operators import sales as D
from basketlens.operators import segments as S
from basketlens.plans.common import lines, rules_of, timed_lines
from basketlens.plans.segments import segment
from basketlens.sources.runs import publish, table_dir


def report_tables(lines_df: DataFrame, timed: DataFrame, rules: DataFrame) -> DataFrame:
    """``section, position, label, value`` rows: quality, fired anomalies, top ten rules."""
    quality = Q.quality_report(lines_df).select(
        F.lit("quality").alias("section"), F.col("position").cast("int"),
        F.col("metric").alias("label"), "value",
    )
    fired = A.anomaly_summary(lines_df, timed)
    anomalies = fired.select(
        F.lit("anomalies").alias("section"),
        F.row_number().over(Window.orderBy("position")).cast("int").alias("position"),
        F.col("type").alias("label"), F.col("details").alias("value"),
    )
    top = M.top_rules(rules, 10)
    value = F.concat_ws(
        " / ", fixed_decimals("support", 3), fixed_decimals("confidence", 3), fixed_decimals("lift", 3)
    )
    ranked = top.select(
        F.lit("rules").alias("section"), F.col("rank").alias("position"),
        F.concat(join_items("antecedent"), F.lit(" -> "), join_items("consequent")).alias("label"),
        value.alias("value"),
    )
    return quality.unionByName(anomalies).unionByName(ranked)


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis report's tables as labelled text rows."""
    df = lines(spark, tables_dir)
    return report_tables(df, timed_lines(spark, tables_dir), rules_of(df, 0.01, 0.2))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute and store every dashboard result; one ``(result, rows)`` row per stored table.

    Rules are mined once and shared by the report, the recommendations and
    the graph; segments are stored before their profile is taken.
    """
    path = out_dir or table_dir(spark, "dashboard", tables_dir)
    df = lines(spark, tables_dir)
    timed = timed_lines(spark, tables_dir)
    rules = rules_of(df, 0.01, 0.2)
    rates = S.purchase_rates(S.purchase_features(timed))
    segmented = segment(rates, "txn_id", 4, os.path.join(path, "segments"))
    edges, nodes = G.top_rule_graph(rules, 20)
    results = {
        "quality": Q.quality_report(df).select("metric", "value"),
        "anomalies": A.anomaly_summary(df, timed).select("type", "count", "details"),
        "rules": rules.select(*M.RULE_COLUMNS),
        "rule_summary": M.rule_summary(rules),
        "segment_profile": S.segment_profile(segmented),
        "forecast": T.forecast(T.fit_models(D.daily_sales(timed), []), [], 30),
        "recommendations": R.recommend(R.histories(df, rules), rules, "txn_id", 5).select(
            "txn_id", "rank", "antecedent", "consequent", "confidence", "lift"
        ),
        "top_items": B.top_items(df, 20),
        "graph_edges": edges,
        "graph_nodes": nodes,
    }
    counts = [("segments", segmented.count())]
    for name, result in results.items():
        counts.append((name, publish(result, os.path.join(path, name)).count()))
    return spark.createDataFrame(counts, "result string, rows bigint")
