"""Exports of lines and rules as CSV, JSON Lines or Parquet folders.

CSV keeps text exactly: leading and trailing spaces are not trimmed, quotes
are doubled, empty strings are written quoted so they stay distinct from
nulls (empty fields), and timestamps are written as ``yyyy-MM-dd HH:mm:ss``
with a fraction only when it is not zero. Array columns are joined by
``', '`` in CSV. JSON keeps null fields and writes timestamps as epoch
milliseconds. Every export needs a folder of its own; nothing is replaced.

A CSV file with line breaks in its fields, or a compressed one, is always read by one task. So
files hold a bounded number of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.timestamps import elapsed_micros

FORMATS = ("csv", "json", "parquet")

#: Most rows of one file of a CSV or compressed export.
FILE_ROWS = 1_000_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def _timestamp_text(c) -> F.Column:
    # A cast prints the value itself; date_format would shift it at a clock change.
    text = c.cast("string")
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(F.instr(text, ".") > 0, F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)).otherwise(text)


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns as CSV writes them: arrays joined by ', ', timestamps as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, ", ")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = _timestamp_text(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    csv_ready(df).write.options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


# When reading, an unquoted empty field is the only null: the parser reports
# it as this marker, while a quoted empty field stays an empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the given schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def epoch_millis(c) -> F.Column:
    """Whole milliseconds since 1970-01-01 00:00, rounded toward negative infinity."""
    micros = elapsed_micros(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(c))
    return F.floor(micros / 1000).cast("long")


def json_ready(df: DataFrame) -> DataFrame:
    """Timestamps replaced by ``<name>_ms`` epoch milliseconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(epoch_millis(f.name).alias(f"{f.name}_ms"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_json(df: DataFrame, path: str, compression: str = "none") -> None:
    json_ready(df).write.options(ignoreNullFields="false", compression=compression, maxRecordsPerFile=FILE_ROWS).json(path)


def write_table(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "json":  # columns keep their names; timestamps are text with all their digits
        times = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]
        df = df.withColumns({n: _timestamp_text(F.col(n)) for n in times}) if times else df
        df.write.option("ignoreNullFields", "false").json(path)
    elif fmt == "parquet":
        df.write.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use one of {', '.join(FORMATS)}")


def export_tables(tables: dict[str, DataFrame], path: str, fmt: str = "csv") -> DataFrame:
    """Write each named table to ``path/<name>`` in ``fmt``; one ``(table_name, format, rows)`` row each.

    An unknown format is rejected before anything is written. Row counts
    are read back from the written folders.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {', '.join(FORMATS)}")
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        target = os.path.join(path, name)
        write_table(df, target, fmt)
        reader = spark.read.options(**CSV_READ_OPTIONS) if fmt == "csv" else spark.read
        counts.append((name, fmt, reader.format(fmt).load(target).count()))
    return spark.createDataFrame(counts, "table_name string, format string, rows bigint")
