"""Quality measures, anomaly checks and sale-time parsing on invented lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.functions.text import fixed_text
from basketlens.operators import anomalies as A
from basketlens.operators import quality as Q
from basketlens.operators.baskets import basket_sizes
from basketlens.functions.stats import outlier_rows
from basketlens.operators.ingest import quarantine_report, with_reason
from basketlens.sources.lines import sale_lines, with_sale_time
from tests.fixtures import GOLDEN, lines_df


def test_golden_quality(spark):
    lines = lines_df(spark, GOLDEN)
    timed = sale_lines(lines)
    assert Q.duplicate_rows(lines).first()["duplicates"] == 1
    assert Q.transaction_count(lines).first()["transactions"] == 5
    span = Q.date_range(timed).first()
    assert span["span_days"] == 3
    stats = Q.basket_size_stats(lines).first()
    assert (stats["avg_items"], stats["max_items"], stats["min_items"]) == (2.2, 3, 1)
    report = {r["metric"]: r["value"] for r in Q.quality_report(lines).collect()}
    # shop_id is filled; card_id and price are null on all 11 rows: 22 of 77 cells.
    assert report["Missing Values"] == "22 (28.57%)"
    assert report["Duplicate Records"] == "1 (9.09%)"
    assert report["Date Range"] == "3 days"
    assert report["Total Transactions"] == "5"


def test_nulls_fixture(spark):
    lines = lines_df(spark, [(1, "a", "01-01-2024 10:00"), (1, "a", "01-01-2024 10:00"), (None, "b", "01-01-2024 10:00"), (2, None, "01-01-2024 10:00")])
    assert Q.transaction_count(lines).first()["transactions"] == 3
    assert Q.duplicate_rows(lines).first()["duplicates"] == 1
    sizes = {r["txn_id"]: r["size"] for r in basket_sizes(lines).collect()}
    assert sizes == {1: 2, 2: 1}


def test_zscore_population_and_threshold(spark):
    # Ten baskets of one line and one of twelve: z = sqrt(10) > 3 with the population deviation.
    rows = [(i, "x", "01-01-2024 10:00") for i in range(10)] + [(99, f"i{j}", "01-01-2024 10:00") for j in range(12)]
    flagged = A.unusual_baskets(lines_df(spark, rows)).collect()
    assert [r["txn_id"] for r in flagged] == [99]
    assert flagged[0]["z_score"] == pytest.approx(3.1623, abs=1e-4)
    rows = [(i, "x", "01-01-2024 10:00") for i in range(8)] + [(99, f"i{j}", "01-01-2024 10:00") for j in range(12)]
    assert A.unusual_baskets(lines_df(spark, rows)).count() == 0


def test_zero_variance_flags_nothing(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0)], "k int, v double")
    assert outlier_rows(df, "v").count() == 0


@pytest.mark.parametrize(
    "text,want",
    [
        ("30-10-2016 09:58", dt.datetime(2016, 10, 30, 9, 58)),
        ("2024-01-11 10:00:05", dt.datetime(2024, 1, 11, 10, 0, 5)),
        ("31-02-2024 10:00", None),
        ("12-13-2024 10:00", None),
        ("01-01-2024 25:00", None),
        ("2024-01-01 10:00:60", None),
        ("12:45", None),
        ("NaT", None),
        ("", None),
        (" 01-01-2024 10:00", None),
        ("01-01-2024 10:00\n", None),
        ("2024/13/45 10:00", None),
        (None, None),
    ],
)
def test_parse_sale_time(spark, text, want):
    got = with_sale_time(lines_df(spark, [(1, "x", text)])).first()["ts"]
    assert got == want


def test_strict_parse_fails_on_bad_text(spark):
    lines = lines_df(spark, [(1, "x", "01-01-2024 10:00"), (2, "y", "bad")])
    with pytest.raises(Exception):
        with_sale_time(lines, strict=True).collect()
    assert with_sale_time(lines_df(spark, [(1, "x", None)]), strict=True).count() == 1


def test_quarantine_reasons_in_order(spark):
    rows = [(None, None, "bad"), (1, "  ", "bad"), (2, "x", "bad"), (3, "x", None), (4, "x", "01-01-2024 10:00")]
    reasons = {r["txn_id"]: r["reason"] for r in with_reason(lines_df(spark, rows)).collect()}
    assert reasons == {None: "missing_txn", 1: "missing_item", 2: "bad_time", 3: "bad_time", 4: None}
    counts = {r["reason"]: r["lines"] for r in quarantine_report(lines_df(spark, rows)).collect()}
    assert counts == {"missing_txn": 1, "missing_item": 1, "bad_time": 2}


def test_fixed_text_rounds_exact_binary_half_even():
    assert fixed_text(0.125, 2) == "0.12"
    assert fixed_text(1.015, 2) == "1.01"
    assert fixed_text(1.6666666, 3) == "1.667"


def test_anomaly_summary_texts(spark):
    rows = [(i, "x", "01-01-2024 10:00") for i in range(10)] + [(99, f"i{j}", "01-01-2024 10:00") for j in range(12)]
    lines = lines_df(spark, rows)
    got = {r["type"]: (r["count"], r["details"]) for r in A.anomaly_summary(lines, sale_lines(lines)).collect()}
    assert got["Unusual Transaction Size"] == (1, "Found 1 transactions with unusually high or low number of items")
    assert got["Rare Items"] == (12, "Found 12 items that appear less than 5 times")
    assert "Unusual Time Pattern" not in got


def test_column_profile_types(spark):
    prof = {r["column_name"]: (r["position"], r["data_type"], r["is_numeric"]) for r in Q.column_profile(lines_df(spark, GOLDEN)).collect()}
    assert prof["txn_id"] == (1, "bigint", True)
    assert prof["date_time"] == (3, "string", False)
    assert prof["arrived_at"] == (7, "timestamp_ntz", False)
