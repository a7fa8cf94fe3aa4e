"""Sale-time parsing.

Tills send the sale time as text. Most send day-first ``dd-MM-yyyy HH:mm``;
one shop sends ISO ``yyyy-MM-dd HH:mm:ss``. A value parses only when the
whole text has one of these two shapes and names a real calendar time, so
31 February, month 13, hour 25 and second 60 all fail. The parse is built
from regular expressions and one cast, so it stays inside generated JVM code
and never applies a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted shapes of the sale time, as whole-text patterns (\z is
# the very end of the text; $ would also accept a trailing line break).
DAY_FIRST = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}\z"
ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _as_iso(text: Column) -> Column:
    """The text in ISO order; null if it has neither shape."""
    # Day-first texts are fixed-width, so each field sits at a fixed position.
    date = [F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)]
    day_first = F.concat(F.concat_ws("-", *date), F.substring(text, 11, 6))
    return F.when(text.rlike(DAY_FIRST), day_first).when(text.rlike(ISO), text)


def parse_sale_time(text: Column | str, strict: bool = False) -> Column:
    """Parse a sale-time text column to ``timestamp_ntz``.

    Null text gives null. Text of neither shape, or not a real calendar
    time, gives null, or fails the query when ``strict`` is true.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = _as_iso(t).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable sale time: "), t)).cast("timestamp_ntz"),
    ).otherwise(parsed)


def is_bad_time(text: Column | str) -> Column:
    """True when the text is present but is no valid sale time."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNotNull() & parse_sale_time(t).isNull()


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds between two timestamps without time zone, whatever the session's zone is."""
    gap = end - start
    part = lambda name: F.extract(F.lit(name), gap)
    whole = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return whole * F.lit(60_000_000).cast("long") + (part("SECOND") * 1_000_000).cast("long")
