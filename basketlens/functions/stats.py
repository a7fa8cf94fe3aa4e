"""Whole-column statistics and z-scores.

Statistics over a whole column are computed once as a scalar subquery; the
one-row result reaches every task as a literal, so no row ever moves to a
single task and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null (NaN is no value to score)."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def population_stats(df: DataFrame, value: Column | str) -> Column:
    """Scalar struct ``(mean, sd)`` of a column: population deviation, nulls skipped."""
    v = F.col(value) if isinstance(value, str) else value
    return df.agg(
        F.struct(F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd"))
    ).scalar()


def population_stats_of(df: DataFrame, values: dict[str, Column]) -> dict[str, Column]:
    """``population_stats`` of several columns, all from one aggregation."""
    found = df.agg(
        F.struct(*[
            F.struct(F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd")).alias(f"c{i}")
            for i, v in enumerate(values.values())
        ])
    ).scalar()
    return {name: found.getField(f"c{i}") for i, name in enumerate(values)}


def zscore(value: Column, stats: Column) -> Column:
    """Signed z-score against ``population_stats``; null when the deviation is 0 or not finite."""
    sd = stats.getField("sd")
    return F.when((sd > 0) & (sd < float("inf")), (value - stats.getField("mean")) / sd)


def standardize(value: Column, stats: Column) -> Column:
    """Z-scale a value; 0 when the deviation is 0, null stays null."""
    sd = stats.getField("sd")
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        sd > 0, (value - stats.getField("mean")) / sd
    ).otherwise(F.lit(0.0))


def outlier_rows(df: DataFrame, value: str, z: float = 3.0) -> DataFrame:
    """Rows whose ``value`` lies more than ``z`` population deviations from the mean.

    Adds ``z_score``. A zero deviation flags nothing.
    """
    stats = population_stats(df, value)
    scored = df.withColumn("z_score", zscore(F.col(value).cast("double"), stats))
    return scored.filter(F.abs(F.col("z_score")) > F.lit(z))
