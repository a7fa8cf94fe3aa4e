"""Data-quality measures of the lines.

Each measure, or report of several, is one aggregation pass; nothing is removed from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.stats import finite, population_stats_of, zscore
from basketlens.functions.text import fixed_decimals
from basketlens.functions.timestamps import is_bad_time, parse_sale_time

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_cells(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Per row: number of null (or NaN) cells over ``columns``."""
    names = columns or df.columns
    return sum((_is_missing(df, n).cast("long") for n in names), F.lit(0).cast("long"))


def missing_values(df: DataFrame) -> DataFrame:
    """Null cells over all columns and their share of all cells, in percent."""
    cells = F.count(F.lit(1)) * F.lit(len(df.columns))
    return df.agg(
        F.sum(null_cells(df)).cast("long").alias("m"), cells.alias("cells")
    ).select(
        F.coalesce("m", F.lit(0).cast("long")).alias("missing_values"),
        F.when(F.col("cells") > 0, F.col("m") * 100.0 / F.col("cells")).alias("missing_percentage"),
    )


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """Copies per distinct full row (nulls equal); identical rows combine map-side."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column to an earlier row (a row seen k times adds k - 1)."""
    copies = distinct_row_counts(df)
    return copies.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicates"),
        F.sum("copies").alias("rows"),
    ).select(
        "duplicates",
        F.when(F.col("rows") > 0, F.col("duplicates") * 100.0 / F.col("rows")).alias("duplicate_percentage"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, numeric flag and null count (NaN counts)."""
    fields = df.schema.fields
    counts = df.agg(
        *[F.count_if(_is_missing(df, f.name)).alias(f"n{i}") for i, f in enumerate(fields)]
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(isinstance(f.dataType, _NUMERIC)).alias("is_numeric"),
            F.col(f"n{i}").cast("long").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def numeric_outliers(df: DataFrame, z: float = 3.0, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: mean, population deviation and values beyond ``z`` deviations.

    Two passes: one aggregate of all means and deviations (a scalar
    subquery), then one aggregate counting the outliers of every column.
    """
    names = columns or numeric_columns(df)
    vals = {n: finite(df, n).cast("double") for n in names}
    stats = population_stats_of(df, vals)
    counted = df.agg(
        *[
            F.count_if(F.abs(zscore(vals[n], stats[n])) > F.lit(z)).alias(f"o{i}")
            for i, n in enumerate(names)
        ],
        *[stats[n].getField("mean").alias(f"m{i}") for i, n in enumerate(names)],
        *[stats[n].getField("sd").alias(f"s{i}") for i, n in enumerate(names)],
    )
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"o{i}").cast("long").alias("outliers"),
        )
        for i, n in enumerate(names)
    ]
    return counted.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def date_range(timed: DataFrame, ts: str = "ts") -> DataFrame:
    """First and last timestamp and the whole days elapsed between them."""
    return timed.agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts")).select(
        "min_ts", "max_ts",
        F.extract(F.lit("DAY"), F.col("max_ts") - F.col("min_ts")).cast("long").alias("span_days"),
    )


def basket_size_stats(lines: DataFrame) -> DataFrame:
    """Mean, largest and smallest number of lines per transaction."""
    from basketlens.operators.baskets import basket_sizes

    return basket_sizes(lines).agg(
        F.avg("size").alias("avg_items"),
        F.max("size").cast("long").alias("max_items"),
        F.min("size").cast("long").alias("min_items"),
    )


def transaction_count(lines: DataFrame) -> DataFrame:
    """Distinct transaction ids, a null id counting as one more value."""
    return lines.agg(
        (F.count_distinct("txn_id") + F.max(F.col("txn_id").isNull().cast("int"))).cast("long").alias(
            "transactions"
        )
    ).select(F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions"))


def _count_with_share(count: Column, pct: Column) -> Column:
    pct_text = F.coalesce(fixed_decimals(pct, 2), F.lit("nan"))
    return F.concat(count.cast("string"), F.lit(" ("), pct_text, F.lit("%)"))


def _line_measures(lines: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The distinct lines with their copies and sale times, and aggregates that measure all lines from them.

    Finding duplicates groups the lines anyway. Every other measure is taken from the same,
    smaller table, so the lines are read once and each distinct time is parsed once.
    """
    distinct = distinct_row_counts(lines).withColumns({"null_cells": null_cells(lines), "ts": parse_sale_time("date_time")})
    return distinct, [
        F.coalesce(F.sum("copies"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.col("copies") * F.col("null_cells")), F.lit(0)).alias("missing_values"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicates"),
        F.count_distinct("txn_id").alias("transactions"),
    ]


def quality_report(lines: DataFrame) -> DataFrame:
    """The four-row metric/value quality table, as formatted text, from one scan of the lines."""
    distinct, measures = _line_measures(lines)
    no_id = F.coalesce(F.max(F.col("txn_id").isNull().cast("long")), F.lit(0))
    one = distinct.agg(*measures, no_id.alias("no_id"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    share = lambda count, cells: _count_with_share(F.col(count), F.when(F.col("lines") > 0, F.col(count) * 100.0 / (F.col("lines") * cells)))
    values = {
        "Missing Values": share("missing_values", len(lines.columns)),
        "Duplicate Records": share("duplicates", 1),
        "Date Range": F.concat(F.extract(F.lit("DAY"), F.col("last") - F.col("first")).cast("string"), F.lit(" days")),
        "Total Transactions": (F.col("transactions") + F.col("no_id")).cast("string"),
    }
    rows = [F.struct(F.lit(i).alias("position"), F.lit(m).alias("metric"), v.alias("value")) for i, (m, v) in enumerate(values.items(), 1)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def shop_quality_metrics(lines: DataFrame) -> DataFrame:
    """Per shop: lines, null cells, duplicate lines, unparsable times, transactions; the lines are read once."""
    distinct, measures = _line_measures(lines)
    bad = F.sum(F.when(is_bad_time("date_time"), F.col("copies")).otherwise(F.lit(0))).alias("bad_times")
    return distinct.groupBy("shop_id").agg(*measures, bad).select(
        "shop_id", "lines", "missing_values", "duplicates", "bad_times", "transactions"
    )
