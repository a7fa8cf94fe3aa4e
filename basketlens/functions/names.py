"""Item-name keys: the form in which till texts and catalog names are compared.

A key is the Unicode NFC form of the text, trimmed, with every inner run of
white space made one space, then case-folded. Spark has no NFC or full case
folding built in, so this is a vectorised pandas UDF. Operators apply it to
distinct names only, never to every line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_key_text(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


@F.pandas_udf(T.StringType())
def _name_key(texts: pd.Series) -> pd.Series:
    return texts.map(name_key_text, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Column of name keys for a column of item texts."""
    return _name_key(F.col(col) if isinstance(col, str) else col)
