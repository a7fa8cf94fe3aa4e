"""Balanced shards by sampled splitters over a hashed key range."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import stored

#: Key ranges, and sampled keys per range: both stay fixed however large the input is.
RANGES, DRAWS = 2048, 16

#: A group of equal texts over so many ranges' worth of bytes gets several ranges, so that no task numbers all its rows.
OVERFULL = 10


def choose_splitters(sample: list[tuple[int, float]]) -> list[int]:
    """First keys of all ranges but the lowest, at even steps of the sampled weight.

    The upper 32 bits of a key name its group. Splitters stand before whole groups, but
    for groups that are overfull.
    """
    sample = sorted(sample)
    total = sum(weight for _, weight in sample)
    inside: dict[int, list[int]] = {}
    passed, step = 0.0, 1
    for key, weight in sample:
        passed += weight
        while step < RANGES and passed >= total * step / RANGES:
            inside.setdefault(key >> 32, []).append(key)
            step += 1
    cuts: set[int] = set()
    for group, keys in inside.items():
        cuts.add(group << 32)
        if len(keys) > OVERFULL:
            cuts.update([*keys, (group + 1) << 32])
    return sorted(cuts)


def deal_ranges(sizes: list[tuple[int, int, int]], splitters: list[int], shards: int) -> dict[int, tuple[int, int]]:
    """(shard, first slot) per range; (range, bytes, rows) go, largest first, to the lightest shard.

    The ranges of one group of equal texts go together, unless the group no longer fits into
    a shard of even size: then they are dealt one by one.
    """
    heap = [(0, s) for s in range(shards)]
    rows = [0] * shards
    dealt = {}

    def place(ranges: list[tuple[int, int, int]]) -> None:
        load, shard = heap[0]
        for which, size, n in ranges:
            dealt[which] = shard, rows[shard]
            rows[shard] += n
            load += size
        heapq.heapreplace(heap, (load, shard))

    groups: dict[int | None, list[tuple[int, int, int]]] = {}
    for one in sorted(sizes):
        groups.setdefault(splitters[one[0] - 1] >> 32 if one[0] else None, []).append(one)
    even = sum(size for _, size, _ in sizes) / shards
    single = []
    for ranges in sorted(groups.values(), key=lambda g: -sum(size for _, size, _ in g)):
        if len(ranges) > 1 and heap[0][0] + sum(size for _, size, _ in ranges) <= even:
            place(ranges)
        else:
            single += ranges
    for one in sorted(single, key=lambda r: (-r[1], r[0])):
        place([one])
    return dealt


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot, with near equal bytes per shard.

    size is the text's UTF-8 bytes plus one. Records are ordered by a hash of the text,
    then of the id, so equal texts lie together. They share a shard, unless they are too many
    for one of even size: only then is a group divided.
    Keys are drawn in proportion to size and give the splitters; the exact size of every
    range then decides its shard. A slot is the place in the shard, from 0 without gaps.
    Null texts count as empty. Null ids and repeated rows are placed like any others; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    low = F.xxhash64(F.col(id_col), F.monotonically_increasing_id()).bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    records = stored(
        docs.select(
            F.col(id_col), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftleft(F.xxhash64(text), 32).bitwiseOR(low).alias("key"),
        ),
        "shard_records",
    )
    total = records.agg(F.sum("size")).first()[0]
    output = [id_col, "size", "text_crc32", "shard", "slot"]
    if not total:
        return records.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).select(*output)
    expected = F.col("size") * F.lit(RANGES * DRAWS / total)
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = records.where(chance < expected).select("key", F.greatest(expected, F.lit(1.0)))
    splitters = choose_splitters([tuple(r) for r in drawn.collect()])

    # binary search: each step moves on if the splitter there isn't above the key
    steps = [1 << b for b in range(len(splitters).bit_length() - 1, -1, -1)]
    bounds = F.lit([*splitters, *[2**63 - 1] * (2 * steps[0] - len(splitters))] if splitters else [2**63 - 1]).cast("array<bigint>")
    found = F.aggregate(
        F.lit(steps).cast("array<int>"), F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("key"), at + step).otherwise(at),
    )
    ranged = records.withColumn("range", found)
    sizes = ranged.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    dealt = deal_ranges([tuple(r) for r in sizes], splitters, shards)
    places = [dealt.get(r, (0, 0)) for r in range(len(splitters) + 1)]
    shard = F.get(F.lit([p[0] for p in places]).cast("array<int>"), F.col("range"))
    first = F.get(F.lit([p[1] for p in places]).cast("array<bigint>"), F.col("range"))
    order = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return ranged.select("*", shard.alias("shard"), (first + order - 1).alias("slot")).select(*output)
