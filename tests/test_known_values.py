"""Operators against values worked out by hand. All till lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import anomalies as A
from basketlens.operators import baskets as B
from basketlens.operators import quality as Q
from basketlens.operators import sales as D
from basketlens.operators import segments as S
from basketlens.plans import ingest, mining, quality
from basketlens.sources.exports import export_tables, read_csv
from basketlens.sources.lines import sale_lines
from basketlens.sources.runs import newest
from basketlens.sources.tables import LINES_SCHEMA
from tests.fixtures import GOLDEN, lines_df
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def till(spark):
    return lines_df(spark, GOLDEN)


def tuples(df):
    return sorted(tuple(r) for r in df.collect())


def save(spark, folder, rows):
    lines_df(spark, rows).write.parquet(os.path.join(folder, "basket_lines.parquet"))
    return str(folder)


def test_transactions_and_items(till):
    assert tuples(B.transaction_history(till, 2).select("item")) == [("Bread",), ("Coffee",), ("Coffee",)]
    assert tuples(B.transaction_ids(till)) == [(1,), (2,), (3,), (4,), (5,)]
    assert tuples(B.item_counts(till)) == [("Bread", 3), ("Cake", 2), ("Coffee", 5), ("Tea", 1)]
    assert tuples(B.top_items(till, 2)) == [(1, "Coffee", 5), (2, "Bread", 3)]
    assert (2, ["Bread", "Coffee", "Coffee"]) in tuples(B.baskets(till))


def test_daily_series(spark):
    timed = sale_lines(lines_df(spark, [*GOLDEN, (None, "Tea", "31-10-2016 11:00"), (3, None, "31-10-2016 11:00"), (3, None, "31-10-2016 11:00")]))
    day = lambda month, d: dt.date(2016, month, d)
    assert tuples(D.daily_sales(timed)) == [(day(10, 30), 6), (day(10, 31), 3), (day(11, 1), 3), (day(11, 3), 1)]
    assert tuples(D.daily_stats(timed)) == [(day(10, 30), 6, 6), (day(10, 31), 3, 2), (day(11, 1), 3, 3), (day(11, 3), 1, 1)]


def test_features_and_their_scale(till):
    features = S.purchase_features(sale_lines(till))
    four = {r["txn_id"]: r for r in features.collect()}[4]
    assert tuple(four) == (4, 3, 3, dt.datetime(2016, 11, 1, 8), dt.datetime(2016, 11, 1, 20))
    scaled = {r["txn_id"]: r for r in S.standardize_features(S.purchase_rates(features)).collect()}
    # 3, 3, 1, 3 and 1 items: mean 2.2, variance 0.96
    assert [scaled[t]["z_total_items"] for t in range(1, 6)] == pytest.approx([0.8 / 0.96**0.5 if t in (1, 2, 4) else -1.2 / 0.96**0.5 for t in range(1, 6)])
    # spans of one day but for transaction 4, half a day: mean 0.9, variance 0.04
    assert scaled[4]["z_purchase_frequency"] == pytest.approx(-2) and scaled[1]["z_purchase_frequency"] == pytest.approx(0.5)


def test_segment_means(spark):
    rows = [(1, 2, 1, 1.0, 2.0, 0), (2, 5, 2, 1.0, 5.0, 0), (3, 9, 9, 3.0, 3.0, 1), (4, 8, 8, 1.0, 8.0, None)]
    segmented = spark.createDataFrame(rows, "txn_id long, total_items long, unique_items long, purchase_frequency double, avg_basket_size double, segment int")
    assert tuples(S.segment_profile(segmented)) == [(0, 3.5, 1.5, 1.0, 3.5), (1, 9.0, 9.0, 3.0, 3.0)]


def test_one_value_and_one_hour_stand_out(spark):
    prices = spark.createDataFrame([(1.0,)] * 20 + [(1000.0,), (None,)], "price double")
    assert Q.numeric_outliers(prices).first()["outliers"] == 1
    hours = [(h, "Tea", f"01-02-2024 {h:02}:00") for h in range(8, 20)] + [(99, "Tea", "01-02-2024 17:30")] * 50
    assert [r["hour"] for r in A.unusual_hours(sale_lines(lines_df(spark, hours))).collect()] == [17]


def test_recommendations_as_sentences(spark, tmp_path):
    at = "01-02-2024 10:00"
    folder = save(spark, tmp_path, [(1, "Bun", at), (1, "Tea", at), (2, "Bun", at), (2, "Tea", at), (3, "Bun", at)])
    said = mining.recommendation_text(spark, folder, min_support=0.5, min_confidence=0.9)
    assert tuples(said) == [(t, 1, "If you bought Tea, you might like Bun (Confidence: 1.00)") for t in (1, 2)]


def test_exported_tables_read_back(spark, till, tmp_path):
    out = str(tmp_path / "export")
    assert tuples(export_tables({"lines": till, "some": till.limit(2)}, out, "csv")) == [("lines", "csv", 11), ("some", "csv", 2)]
    assert rows_of(read_csv(spark, os.path.join(out, "lines"), LINES_SCHEMA)) == rows_of(till)


def test_a_second_run_replaces_lines_quarantine_and_report(spark, tmp_path):
    odd = [(None, "Tea", "01-02-2024 10:00"), (7, " ", "01-02-2024 10:00"), (7, "Tea", "31-02-2024 10:00"), (7, None, None)]
    folder, out = save(spark, tmp_path / "in", [*GOLDEN, *odd]), str(tmp_path / "out")
    for _ in range(2):
        clean = ingest.ingest_lines(spark, folder, out)
        assert clean.count() == len(GOLDEN)
    runs = newest(spark, out)
    assert tuples(runs.groupBy("outcome").count()) == [("clean", len(GOLDEN)), ("quarantine", 4)]
    assert tuples(runs.where("outcome = 'quarantine'").groupBy("reason").count()) == [("bad_time", 1), ("missing_item", 2), ("missing_txn", 1)]

    report = str(tmp_path / "report")
    first, second = (ingest.nightly_daily_report(spark, folder, report) for _ in range(2))
    assert rows_of(first) == rows_of(second) and first.count() == 5
    assert newest(spark, report, "csv", header="true").count() == 5


def test_quality_report_reads_the_lines_once(spark, tmp_path):
    folder = save(spark, tmp_path, [*GOLDEN, (None, "Tea", "31-02-2024 10:00", 2)])
    report = quality.quality_report(spark, folder)
    # card_id and price are null on all 12 lines, one transaction id is null: 25 of 84 cells
    assert [tuple(r) for r in report.collect()] == [
        ("Missing Values", "25 (29.76%)"), ("Duplicate Records", "1 (8.33%)"), ("Date Range", "3 days"), ("Total Transactions", "6"),
    ]
    by_shop = quality.shop_quality_metrics(spark, folder)
    assert tuples(by_shop) == [(1, 11, 22, 1, 0, 5), (2, 1, 3, 0, 1, 0)]
    for df in (report, by_shop):
        plan = df.select(F.struct(*df.columns))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") + plan.count("Relation[") == 1
