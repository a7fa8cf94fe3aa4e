"""Display text: fixed decimals and joined item lists.

Fixed-decimal text is rounded half to even on the exact binary value of the
double, as Python's ``format`` does. Java's formatter rounds the shortest
decimal form half up instead (``1.015`` would give ``1.02``, not ``1.01``),
so the text is made by a vectorised pandas UDF. Callers apply it to small
tables (rules, one-row reports) and join the text onward.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fixed_text(value: float | None, decimals: int) -> str | None:
    if value is None:
        return None
    if math.isnan(value):
        return "nan"
    return format(value, f".{decimals}f")


def _fixed_udf(decimals: int):
    @F.pandas_udf(T.StringType())
    def fixed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fixed_text(float(v), decimals))

    return fixed


_FIXED = {}


def fixed_decimals(col: Column | str, decimals: int) -> Column:
    """Text of a double with exactly ``decimals`` decimals (half to even, exact)."""
    if decimals not in _FIXED:
        _FIXED[decimals] = _fixed_udf(decimals)
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), _FIXED[decimals](c.cast("double")))


def join_items(col: Column | str) -> Column:
    """Items of an array joined by ``', '``."""
    return F.array_join(F.col(col) if isinstance(col, str) else col, ", ")
