"""Near-duplicate documents by SimHash fingerprints, linked with a pigeonring filter."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm.common import LOWER_ASCII, stored
from basketlens.llm.components import connected_components

#: Hashes whose bits are counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of one text, as a signed long.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle counts as one shingle; a text without words gives zero. A bit is set
    if it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    if len(words) < shingle:
        starts, shingle = [0, len(line) + 1], 1
    ones, total = np.zeros(64, np.int64), len(starts) - shingle
    for low in range(0, total, BLOCK):
        high = min(low + BLOCK, total)
        hashes = np.array(
            [xxh64_intdigest(line[a : b - 1], seed) for a, b in zip(starts[low:high], starts[low + shingle : high + shingle])],
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return column(text)


def similar_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs (a, b) of the distinct longs in ``prints(fp)`` that differ in 1 to ``max_distance`` bits.

    The 64 bits form a ring of m equal segments, m the power of two above the distance.
    Any pair within the distance has a segment from which every chain of l segments
    differs in at most l * distance / m bits. The first segment of the chain is then
    equal and the second differs in one bit at most, so one of its halves is equal too:
    the two together are the join key, and the longer chains prune inside the join.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    m = 1 << max_distance.bit_length()
    width = 64 // m
    half = width // 2
    mask = lambda bits: F.lit((1 << bits) - 1 if bits < 64 else -1).cast("long")
    rings = [
        F.col("fp") if i == 0 else F.shiftleft("fp", 64 - width * i).bitwiseOR(F.shiftrightunsigned("fp", width * i))
        for i in range(m)
    ]
    keys = F.array(*(
        F.struct(
            F.lit(2 * i + j).alias("place"),
            ring.bitwiseAND(mask(width)).alias("first"),
            F.shiftrightunsigned(ring, width + half * j).bitwiseAND(mask(half)).alias("second"),
            ring.alias("ring"),
        )
        for i, ring in enumerate(rings)
        for j in range(2 if m > 1 else 1)
    ))
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")
    left = keyed.select("place", "first", "second", F.col("fp").alias("a"), F.col("ring").alias("ra"))
    right = keyed.select("place", "first", "second", F.col("fp").alias("b"), F.col("ring").alias("rb"))
    chain = F.col("a") < F.col("b")
    for length in range(2, m + 1):
        differing = F.bit_count(F.col("ra").bitwiseXOR(F.col("rb")).bitwiseAND(mask(width * length)))
        chain = chain & (differing <= length * max_distance // m)
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("place", "first", "second")]
    pairs = left.alias("l").join(right.alias("r"), [*same, chain]).select("a", "b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: id, fingerprint (hex), component_id and group.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    component_id is the smallest id that links reach, group a number of the component
    that is never null. Copies share one fingerprint, and only distinct fingerprints are
    compared, so a text that a third of all rows repeat costs no more than any other.
    Null and empty texts have fingerprint zero and are linked like any other. Repeated
    rows each keep their row. A null id is never the smallest; a component without any
    id has a null component_id.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    linked = connected_components(similar_fingerprints(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    groups = distinct.join(linked, "fp", "left").withColumn("group", F.coalesce("component", "fp"))
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    classes = groups.select("fp", "group").join(smallest, "group")
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group"
    )
