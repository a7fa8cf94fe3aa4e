"""Small line tables built by the tests (invented data)."""

from __future__ import annotations

import datetime as dt

from basketlens.sources.tables import LINES_SCHEMA

ARRIVED = dt.datetime(2024, 1, 1, 0, 0, 0)

# A tiny invented till feed: five receipts, one repeated unit (receipt 2).
GOLDEN = [
    (1, "Bread", "30-10-2016 09:58"),
    (1, "Coffee", "30-10-2016 09:58"),
    (1, "Cake", "30-10-2016 09:58"),
    (2, "Coffee", "30-10-2016 10:05"),
    (2, "Coffee", "30-10-2016 10:05"),
    (2, "Bread", "30-10-2016 10:05"),
    (3, "Tea", "31-10-2016 10:07"),
    (4, "Bread", "01-11-2016 08:00"),
    (4, "Coffee", "01-11-2016 08:00"),
    (4, "Cake", "01-11-2016 20:00"),
    (5, "Coffee", "03-11-2016 09:00"),
]


def lines_df(spark, rows):
    """Lines from ``(txn_id, item, date_time[, shop_id, card_id, price])`` tuples."""
    full = []
    for r in rows:
        r = tuple(r) + (None,) * (6 - len(r))
        full.append((r[0], r[1], r[2], r[3] if r[3] is not None else 1, r[4], r[5], ARRIVED))
    return spark.createDataFrame(full, LINES_SCHEMA)
