"""Views of the till feed used by most operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.timestamps import parse_sale_time


def with_sale_time(lines: DataFrame, strict: bool = False, source: str = "date_time") -> DataFrame:
    """All columns as given plus ``ts``, the parsed sale time."""
    return lines.withColumn("ts", parse_sale_time(source, strict=strict))


def sale_lines(lines: DataFrame) -> DataFrame:
    """Lines with a parsed ``ts`` and a ``date`` column (sale day)."""
    return with_sale_time(lines).withColumn("date", F.to_date("ts"))
