"""Exports round-trip exactly; name keys and catalog matching."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from basketlens.functions.names import name_key_text
from basketlens.operators.catalog_match import item_name_variants, uncatalogued_items
from basketlens.plans import ingest
from basketlens.sources import exports
from basketlens.sources.exports import export_tables, read_csv, write_csv, write_json
from basketlens.sources.tables import LINES_SCHEMA
from tests.fixtures import lines_df
from tests.helpers import rows_of

# Invented awkward texts: quotes, commas, stray spaces, empty text, accents.
AWKWARD = [
    (1, 'Say "cheese", please', "01-01-2024 10:00", 1, None, 2.5),
    (2, "  Croissant ", "", 1, 7300000000001, None),
    (3, "", None, 2, None, 1.0),
    (4, None, "2024-01-01 10:00:00", 2, None, 3.0),
    (5, "Pain d’épice", "01-01-2024 10:00", 3, None, 4.0),
]


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_tables):
    lines = lines_df(spark, AWKWARD)
    path = os.path.join(tmp_tables, "csv")
    write_csv(lines, path)
    assert rows_of(read_csv(spark, path, LINES_SCHEMA)) == rows_of(lines)


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_tables, monkeypatch):
    monkeypatch.setattr(exports, "FILE_ROWS", 2)
    path = os.path.join(tmp_tables, "csv")
    write_csv(lines_df(spark, AWKWARD).coalesce(1), path)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 3


def test_json_export_is_compressed(spark, sf0001, tmp_tables):
    path = os.path.join(tmp_tables, "json")
    assert ingest.export_json(spark, sf0001, path).count() == ingest.read_lines(spark, sf0001).count()
    parts = [name for name in os.listdir(path) if name.startswith("part-")]
    assert parts and all(name.endswith(".json.gz") for name in parts)


def test_read_lines_csv_reads_exported_files(spark, tmp_tables):
    from basketlens.sources.tables import read_lines_csv

    lines = lines_df(spark, AWKWARD)
    path = os.path.join(tmp_tables, "landing")
    write_csv(lines, path)
    assert rows_of(read_lines_csv(spark, path)) == rows_of(lines)


def test_json_round_trip_keeps_nulls_and_epoch_millis(spark, tmp_tables):
    lines = lines_df(spark, AWKWARD)
    path = os.path.join(tmp_tables, "json")
    write_json(lines, path)
    records = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name), encoding="utf-8") as handle:
                records += [json.loads(line) for line in handle if line.strip()]
    assert len(records) == 5
    assert all(set(r) == {"txn_id", "item", "date_time", "shop_id", "card_id", "price", "arrived_at_ms"} for r in records)
    assert sum(r["card_id"] is None for r in records) == 4
    back = spark.read.json(path).collect()
    want = int((dt.datetime(2024, 1, 1) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert {r["arrived_at_ms"] for r in back} == {want}


def test_export_rejects_unknown_format_before_writing(spark, tmp_tables):
    lines = lines_df(spark, AWKWARD)
    target = os.path.join(tmp_tables, "bundle")
    with pytest.raises(ValueError):
        export_tables({"lines": lines}, target, "xlsx")
    assert not os.path.exists(target)
    counts = {r["table_name"]: r["rows"] for r in export_tables({"lines": lines}, target, "parquet").collect()}
    assert counts == {"lines": 5}


def test_export_csv_job_equals_table(spark, sf0001):
    assert rows_of(ingest.export_csv(spark, sf0001)) == rows_of(ingest.read_lines(spark, sf0001))


def test_name_keys():
    assert name_key_text("  Croissant ") == name_key_text("croissant") == "croissant"
    assert name_key_text("Pain  au\tchocolat") == "pain au chocolat"
    assert name_key_text("Crème") == name_key_text("Crème")
    assert name_key_text("STRASSE") == name_key_text("straße")


def test_variants_and_uncatalogued(spark):
    catalog = spark.createDataFrame(
        [("Croissant", "Viennoiserie", 2.0, dt.date(2020, 1, 1), None)],
        "item string, category string, list_price double, introduced_on date, retired_on date",
    )
    lines = lines_df(spark, [(1, "croissant", None), (2, " Croissant", None), (3, "Mystery Cake", None), (4, "mystery cake ", None)])
    variants = {r["item"]: r["catalog_item"] for r in item_name_variants(lines, catalog).collect()}
    assert variants == {"croissant": "Croissant", " Croissant": "Croissant", "Mystery Cake": None, "mystery cake ": None}
    rows = uncatalogued_items(lines, catalog).collect()
    assert [(r["item_key"], r["lines"], r["variants"]) for r in rows] == [("mystery cake", 2, 2)]
