"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketlens.llm.common import stored


def _stored_links(links: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct links, written once, and their number and hash, taken while they are written."""
    seen = Observation()
    links = links.distinct().observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("hash"))
    return stored(links, "component_links"), seen.get


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is its smallest node.

    Alternating star contraction: each node hangs its larger neighbours, then its
    smaller ones, below the smallest node it knows, until no link changes. Links
    never outnumber the input, and rounds grow with the logarithm of the path length.
    Links with a null end and links of a node to itself are ignored.
    """
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars, now = _stored_links(links.where("a != b").select(*ends))
    seen = None
    while now != seen:
        seen = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars, now = _stored_links(small.union(lowest))
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(roots)
