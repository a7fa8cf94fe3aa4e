"""Declared schemas and readers for the till feed, the catalog and the shops."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw till feed: one row per unit sold, as it lands.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("item", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)
LINE_COLUMNS = LINES_SCHEMA.fieldNames()

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("introduced_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

SHOPS_SCHEMA = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan the till feed with its declared schema; nothing is parsed or cleaned."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_shops(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHOPS_SCHEMA).parquet(path)


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "basket_lines"))


def catalog_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(tables_dir, "catalog"))


def shops_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shops(spark, table_path(tables_dir, "shops"))


def read_lines_csv(spark: SparkSession, path: str, schema: T.StructType = LINES_SCHEMA) -> DataFrame:
    """Scan headered CSV till files with a declared schema (no inference).

    Quotes are doubled inside fields, spaces are kept, a quoted empty field is
    an empty string and an unquoted empty field is null - the form written by
    ``exports.write_csv``.
    """
    from basketlens.sources.exports import CSV_READ_OPTIONS

    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
