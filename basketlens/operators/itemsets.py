"""Frequent itemsets, within any number of groups of baskets at once.

Baskets are ``(items array<string>)`` rows of distinct items; empty baskets count in N.
An itemset is frequent if ``freq / N >= min_support`` in doubles, N being its group's baskets.

Equal baskets are counted once, with their number as weight, and each group is cut into
blocks of a bounded number of different baskets. An itemset that is frequent in its group
reaches an even share of the least count in one block at least. So every block first lists the
itemsets that reach this share, and where a group has several blocks, all of them then count
what any of them listed. Neither pass needs a task that sees a whole group. A basket that
occurs very often is spread over several blocks, or its block would list all its parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.joins import broadcast_if_small
from basketlens.sources.workspace import shared_dir

#: Different baskets that one task holds.
BLOCK_BASKETS = 1 << 18

#: A basket of more frequent items than this has over a billion subsets.
LISTABLE_ITEMS = 30

#: Itemsets that one block may list; more of them mean that the threshold is too low to be of use.
MAX_LISTED = 1 << 22


def min_count(n: int, min_support: float) -> int:
    """Least integer ``c >= 1`` with ``c / n >= min_support`` in double arithmetic."""
    c = max(1, math.ceil(min_support * n))
    while c > 1 and (c - 1) / n >= min_support:
        c -= 1
    while c / n < min_support:
        c += 1
    return c


class Block:
    """Some baskets as pairs of item code and basket number, ordered by code."""

    def __init__(self, table: pa.Table):
        codes, names, weights = (table.column(c).to_numpy() for c in ("code", "basket", "weight"))
        order = np.argsort(codes, kind="stable")
        _, first, rows = np.unique(names, return_index=True, return_inverse=True)
        self.codes, self.rows, self.weights = codes[order], rows[order], weights[first]
        self.chosen = np.zeros(len(first), bool)

    def longest(self, least: int) -> int:
        """Items of the longest basket that occurs ``least`` times: all its subsets are frequent."""
        often = np.bincount(self.rows)[self.weights >= least]
        return int(often.max(initial=0))

    def itemsets(self, wanted: Callable[[tuple, int], bool]) -> Iterator[tuple[tuple, int]]:
        """Itemsets of two or more codes and their counts; only wanted ones are extended."""
        yield from self._extend((), self.codes, self.rows, wanted)

    def _extend(self, prefix: tuple, codes: np.ndarray, rows: np.ndarray, wanted) -> Iterator[tuple[tuple, int]]:
        found, starts = np.unique(codes, return_index=True)
        counts = np.add.reduceat(self.weights[rows], starts)
        ends = np.append(starts[1:], len(codes))
        for code, start, end, count in zip(found.tolist(), starts.tolist(), ends.tolist(), counts.tolist()):
            longer = (*prefix, code)
            if not wanted(longer, count):
                continue
            if prefix:
                yield longer, count
            holders = rows[start:end]
            self.chosen[holders] = True
            rest = end + np.flatnonzero(self.chosen[rows[end:]])
            self.chosen[holders] = False
            if len(rest):
                yield from self._extend(longer, codes[rest], rows[rest], wanted)


def _table(key: pa.Scalar, found: list[tuple[tuple, int]]) -> pa.Table:
    sets, counts = [s for s, _ in found], [c for _, c in found]
    return pa.table(
        {"grp": pa.array([key.as_py()] * len(found), key.type), "codes": pa.array(sets, pa.list_(pa.int32())), "freq": pa.array(counts, pa.int64())}
    )


def _list_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Itemsets of one block that reach its share of the least count."""
    least = table.column("share")[0].as_py()
    block = Block(table)
    size, found = block.longest(least), []
    if size <= LISTABLE_ITEMS:
        for one in block.itemsets(lambda _, count: count >= least):
            found.append(one)
            if len(found) > MAX_LISTED:
                break
    if size > LISTABLE_ITEMS or len(found) > MAX_LISTED:
        many = f"all 2^{size} subsets of one basket" if size > LISTABLE_ITEMS else f"over {MAX_LISTED} itemsets"
        raise ValueError(f"at a minimum count of {least}, {many} are frequent; raise min_support")
    return _table(key[0], found)


def _count_block(key: tuple[pa.Scalar, ...], table: pa.Table, listed: pa.Table) -> pa.Table:
    """Counts within one block of all itemsets that any block of the group listed."""
    if not (table.num_rows and listed.num_rows):
        return _table(key[0], [])
    # With an itemset, a block lists all its parts, so every listed itemset is reached from its first code.
    sets = {tuple(s) for s in listed.column("codes").to_pylist()}
    return _table(key[0], list(Block(table).itemsets(lambda s, _: len(s) == 1 or s in sets)))


def grouped_itemsets(baskets: DataFrame, group: str, min_support: float = 0.01, items: str = "items") -> DataFrame:
    """Frequent itemsets within each value of ``group``: ``group, items, freq, n_baskets, support``.

    Items are sorted. Rows with a null group take no part. Raises an error if a basket of over
    30 items, or a block of baskets, has too many frequent itemsets to list.
    """
    spark = baskets.sparkSession
    shared_dir(spark)
    kind = baskets.schema[group].dataType.simpleString()
    sets = baskets.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("grp"), F.col(items).alias("items"))
    sets = sets.agg(F.count("*").alias("weight")).persist()
    sizes = sets.groupBy("grp").agg(F.sum("weight").alias("n"), F.count("*").alias("different"))
    singles = sets.select("grp", F.explode("items").alias("item"), "weight").groupBy("grp", "item").agg(F.sum("weight").alias("freq"))
    singles = singles.join(sizes, "grp").where(F.col("freq") / F.col("n") >= min_support)
    # A group has at most (items of a basket, on average) / min_support frequent items.
    groups = singles.groupBy("grp", "n", "different").agg(F.array_sort(F.collect_list(F.struct("item", "freq"))).alias("frequent")).persist()

    # The least count is the first of three neighbours that reaches the threshold in doubles.
    guess = F.ceil(F.col("n") * F.lit(float(min_support)))
    least = F.greatest(F.lit(1), *(F.when((guess + i - 1) / F.col("n") < min_support, guess + i) for i in (-1, 0, 1)))
    blocks = F.ceil(F.col("different") / BLOCK_BASKETS)
    codes = groups.select("grp", blocks.alias("blocks"), F.ceil(least / blocks).alias("share"), F.posexplode("frequent.item").alias("code", "item"))
    pairs = sets.where(F.size("items") > 1).select("grp", "weight", F.xxhash64("items").alias("basket"), F.explode("items").alias("item"))
    pieces = F.least("blocks", F.ceil(8 * F.col("weight") / F.col("share")))
    pairs = pairs.join(broadcast_if_small(codes), ["grp", "item"]).withColumn("pieces", pieces)
    pairs = pairs.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).select(
        "grp", F.pmod(F.pmod("basket", "blocks") + F.col("piece"), "blocks").alias("block"), "basket", "code", "share",
        F.expr("weight div pieces + int(piece < weight % pieces)").alias("weight"),
    )
    result = f"grp {kind}, codes array<int>, freq long"
    found = pairs.groupBy("grp", "block").applyInArrow(_list_block, result)
    if (groups.agg(F.max("different")).first()[0] or 0) > BLOCK_BASKETS:
        listed = found.select("grp", "codes").distinct().join(groups.select("grp", blocks.alias("blocks")), "grp")
        listed = listed.select("grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "codes")
        counted = pairs.groupBy("grp", "block").cogroup(listed.groupBy("grp", "block")).applyInArrow(_count_block, result)
        found = counted.groupBy("grp", "codes").agg(F.sum("freq").alias("freq"))
    named = found.join(broadcast_if_small(groups), "grp").where(F.col("freq") / F.col("n") >= min_support)
    named = named.select("grp", F.transform("codes", lambda c: F.get("frequent.item", c)).alias("items"), "freq", "n")
    single = groups.select("grp", "n", F.explode("frequent").alias("f")).select("grp", F.array("f.item").alias("items"), "f.freq", "n")
    # Rules read the itemsets several times; they are stored once.
    done = single.unionByName(named).select(
        F.col("grp").alias(group), "items", "freq", F.col("n").alias("n_baskets"), (F.col("freq") / F.col("n")).alias("support")
    ).checkpoint(eager=True)
    groups.unpersist()
    sets.unpersist()
    return done


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, items: str = "items") -> tuple[DataFrame, int]:
    """Frequent itemsets and N: ``(items, freq, support)`` rows with ``support >= min_support``."""
    baskets = baskets.select(F.lit(0).alias("all"), F.col(items).alias("items")).persist()
    n = baskets.count()
    found = grouped_itemsets(baskets, "all", min_support).select("items", "freq", "support")
    baskets.unpersist()
    return found, n


def sample_size(eps: float, failure: float = 1e-6) -> int:
    """Baskets needed so one support estimate is within ``eps`` with the given failure odds (Hoeffding)."""
    return math.ceil(math.log(2.0 / failure) / (2.0 * eps * eps))


def sampled_lines(lines: DataFrame, eps: float = 0.002, seed: int = 42, key: str = "txn_id") -> DataFrame:
    """All lines of a random share of the transactions, enough to tell any support within ``eps``.

    Each estimate is that close with probability ``1 - 1e-6``. Whole transactions are chosen by a
    hash of their id, before lines are grouped. Tables with fewer transactions are kept whole.
    """
    named = lines.where(F.col(key).isNotNull())
    n = named.agg(F.approx_count_distinct(key, 0.01)).first()[0]
    share = 1.5 * sample_size(eps) / max(n, 1)
    if share >= 1:
        return named
    return named.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < int(share * (1 << 30)))
