"""Jaccard join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order: ordinary ones by hash, then the frequent ones by how
often they occur. Cut into fragments, this order also cuts every document's n-gram set.
The overlap of a pair is counted fragment by fragment and added up, so no task ever holds
two whole sets.

Which pairs are worth counting follows from the order too. Two sets that are similar enough
share an n-gram among the first few of both, their heads. Frequent n-grams stand last, so
a passage that half of all documents share brings no pairs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from basketlens.llm.common import LOWER_ASCII, stored
from basketlens.llm.components import connected_components
from basketlens.operators.joins import broadcast_if_small

#: Fragments of ordinary n-grams (a power of two); frequent ones form one more.
FRAGMENTS = 4

#: Longs of a set's parity sketch: bit i tells whether an odd number of its hashes end in i.
SKETCH = 8

#: Frequent n-grams that every task holds, the most frequent ones. The order decides what a
#: join costs, never what it finds.
FREQUENT = 1 << 20

#: An n-gram is frequent if the documents holding it leave fewer than so many of 64 random
#: bits unset: some 20 documents.
UNSET_BITS = 48

#: Sets that may share an n-gram of their heads; where more do, it moves back and heads are read again.
LONGEST_LIST = 2000

#: Centres drawn for each n-gram. Every round of them joins more of a large group of near copies.
CENTRES = 3

#: Bytes of row numbers, as text, that may be sent to every task; more of them are joined by a shuffle.
MAX_SENT = 64 << 20

SKETCHES = [f"s{i}" for i in range(SKETCH)]

#: Bits of an n-gram's hash. Sorted sets of such numbers pack into six bytes an n-gram, and two
#: n-grams of the same pair of documents still never meet in practice.
HASH_BITS = 52


def ngram_hashes(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text; fewer words count as one n-gram."""
    words = (text or b"").translate(LOWER_ASCII).split()
    if not words:
        return np.zeros(0, np.int64)
    line, starts = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
    if len(words) < size:
        starts, size = [0, len(line) + 1], 1
    hashes = np.fromiter((xxh64_intdigest(line[a : b - 1]) for a, b in zip(starts, starts[size:])), np.uint64, len(starts) - size)
    return np.unique((hashes >> np.uint64(64 - HASH_BITS)).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of longs as one Arrow column of lists."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays) if arrays else np.zeros(0, np.int64))


def _sketch(grams: np.ndarray) -> np.ndarray:
    odd = np.bincount(grams & (64 * SKETCH - 1), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _sets(size: int):
    """Each text's n-gram set, with a 128-bit name that equal sets share."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [ngram_hashes(t, size) for t in batch.column("text").to_pylist()]
            sketches = np.array([_sketch(g) for g in grams], np.int64).reshape(-1, SKETCH)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("row", "id")), pa.array([xxh3_128_digest(g) for g in grams], pa.binary()),
                    pa.array([len(g) for g in grams], pa.int64()), _lists(grams), *(pa.array(sketches[:, i]) for i in range(SKETCH)),
                ],
                ["row", "id", "node", "n", "grams", *SKETCHES],
            )

    return build


class Order:
    """The global order of n-grams: by hash, frequent ones last by count."""

    def __init__(self, counts: dict[int, int]):
        self.frequent = np.array(sorted(counts), np.int64)
        self.counts = np.array([counts[g] for g in self.frequent.tolist()], np.int64)

    def split(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sorted set's ordinary and frequent n-grams, each in order."""
        if not len(self.frequent):
            return grams, grams[:0]
        at = np.minimum(np.searchsorted(self.frequent, grams), len(self.frequent) - 1)
        late = self.frequent[at] == grams
        return grams[~late], grams[late][np.argsort(self.counts[at[late]], kind="stable")]

    def head(self, grams: np.ndarray, percent: int) -> np.ndarray:
        """The first n-grams of a set, one more than a similar enough set may lack."""
        length = len(grams) + (-len(grams) * percent) // 100 + 1
        first, last = self.split(grams)
        return np.concatenate((first[:length], last[: max(length - len(first), 0)]))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, bits, count) for each n-gram that over two sets of a batch hold, with random bits of these sets."""
    for batch in batches:
        flat = batch.column("grams").flatten().to_numpy()
        if len(flat):
            bits = np.array([1 << (name[0] & 63) for name in batch.column("node").to_pylist()], np.uint64).view(np.int64)
            at = np.argsort(flat)
            flat, bits = flat[at], np.repeat(bits, batch.column("n").to_numpy())[at]
            first = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
            count = np.diff(np.append(first, len(flat)))
            often = count > 2
            yield pa.RecordBatch.from_pydict(
                {"gram": flat[first][often], "bits": np.bitwise_or.reduceat(bits, first)[often], "count": count[often]}
            )


def global_order(sets: DataFrame) -> Order:
    """The order with the most frequent n-grams last, told from repeats within each batch of all sets."""
    found = sets.mapInArrow(_repeats, "gram long, bits long, count long").groupBy("gram")
    found = found.agg(F.bit_or("bits").alias("bits"), F.sum("count").alias("count"))
    many = found.where(F.bit_count("bits") > 64 - UNSET_BITS).orderBy(F.desc("count"), "gram").limit(FREQUENT)
    return Order({r["gram"]: r["count"] for r in many.select("gram", "count").collect()})


def _heads(order: Order, percent: int):
    """(gram, row, n, pos) for every n-gram in the head of every set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [order.head(one.values.to_numpy(), percent) for one in batch.column("grams")]
            if heads:
                sizes = [len(h) for h in heads]
                rows, n = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("row", "n"))
                pos = np.concatenate([np.arange(len(h), dtype=np.int32) for h in heads])
                yield pa.RecordBatch.from_pydict({"gram": np.concatenate(heads), "row": rows, "n": n, "pos": pos})

    return read


def _fragments(order: Order):
    """(row, part, grams): every set cut at the same places of the global order."""
    ends = np.arange(1, FRAGMENTS, dtype=np.int64) << (HASH_BITS - FRAGMENTS.bit_length() + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, grams = [], [], []
            for i, one in enumerate(batch.column("grams")):
                first, last = order.split(one.values.to_numpy())
                for part, some in enumerate([*np.split(first, np.searchsorted(first, ends)), last]):
                    if len(some):
                        rows.append(i)
                        parts.append(part)
                        grams.append(some)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows, pa.int64())), pa.array(parts, pa.int32()), _lists(grams)], ["row", "part", "grams"]
            )

    return cut


def _sizes_fit(percent: int) -> Column:
    """Whether the sizes of sets a and b, and the n-grams left after one that both heads hold, allow a link."""
    na, nb = F.col("a.n"), F.col("b.n")
    left = F.least(na - F.col("a.pos"), nb - F.col("b.pos"))
    return (F.least(na, nb) * 100 >= F.greatest(na, nb) * percent) & (left * (100 + percent) >= (na + nb) * percent)


def _sketches_fit(na: Column, nb: Column, percent: int) -> Column:
    """Whether sets a and b can be near enough: they differ in as many n-grams as their sketches in bits, at least."""
    differ = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in SKETCHES), F.lit(0))
    return differ * (100 + percent) <= (na + nb) * (100 - percent)


def _pairs(met: DataFrame) -> DataFrame:
    """Each met pair (a, b, na, nb) once, the smaller row first."""
    ends = [F.struct(F.col(f"{t}.row").alias("row"), F.col(f"{t}.n").alias("n")) for t in "ab"]
    both = met.select(F.least(*ends).alias("x"), F.greatest(*ends).alias("y"))
    return both.select(F.col("x.row").alias("a"), F.col("y.row").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb")).distinct()


def _paired(heads: DataFrame, percent: int) -> DataFrame:
    """Rows of an n-gram's list in which another set is near enough in size."""
    by_size = Window.partitionBy("gram").orderBy("n", "row")
    fits = (F.lag("n").over(by_size) * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.lead("n").over(by_size) * percent)
    return heads.select("*", F.coalesce(fits, F.lit(False)).alias("fits")).where("fits").drop("fits")


def _similar(pairs: DataFrame, sets: DataFrame, order: Order, percent: int) -> DataFrame:
    """The pairs (a, b, na, nb) whose overlaps, counted per fragment and summed, reach the limit.

    After the first fragment, pairs leave if the rest of their sets can't make up for what it lacks.
    """
    enough = (F.col("shared") + F.col("left")) * (100 + percent) >= (F.col("na") + F.col("nb")) * percent
    pairs = stored(pairs.withColumn("shared", F.lit(0).cast("long")), "ngram_pairs")
    for parts in ("part = 0", "part > 0"):
        compared = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), MAX_SENT)
        cut = sets.select("row", "grams").join(compared, "row", "left_semi").mapInArrow(_fragments(order), "row long, part int, grams array<long>")
        fragments = stored(cut.where(parts), "ngram_fragments")
        left = fragments.select(F.col("row").alias("a"), "part", F.col("grams").alias("ga"))
        right = fragments.select(F.col("row").alias("b"), "part", F.col("grams").alias("gb"))
        both = pairs.select("a", "b").join(left, "a").join(right, ["b", "part"])
        more = both.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("ga", "gb"))).alias("more"))
        pairs = pairs.join(more, ["a", "b"], "left").withColumn("shared", F.col("shared") + F.coalesce("more", F.lit(0))).drop("more")
        if parts == "part = 0":
            sizes = fragments.select("row", F.size("grams").alias("size"))
            for end in "ab":
                pairs = pairs.join(sizes.select(F.col("row").alias(end), F.col("size").alias(f"s{end}")), end, "left")
            rest = F.least(*(F.col(f"n{e}") - F.coalesce(f"s{e}", F.lit(0)) for e in "ab"))
            pairs = pairs.withColumn("left", rest).where(enough).select("a", "b", "na", "nb", "shared")
        else:
            pairs = pairs.withColumn("left", F.lit(0)).where(enough).select("a", "b")
        pairs = stored(pairs, "ngram_pairs")
    return pairs


def _joined(links: DataFrame, before: DataFrame | None) -> DataFrame:
    """(node, component) after more links.

    Links found later are taken between the components so far, each pair of them once. So they are
    few, though many sets of a large group may link to one other, and no earlier link is read again.
    """
    if before is None:
        return stored(connected_components(links), "ngram_components")
    for end in "ab":
        of = before.select(F.col("node").alias(end), F.col("component").alias("c"))
        links = links.join(of, end, "left").withColumn(end, F.coalesce("c", end)).drop("c")
    merged = stored(connected_components(links.select("a", "b")), "ngram_components")
    moved = before.join(merged.select(F.col("node").alias("component"), F.col("component").alias("c")), "component", "left")
    new = merged.join(before.select("node"), "node", "left_anti")
    return stored(moved.select("node", F.coalesce("c", "component").alias("component")).union(new), "ngram_components")


def similar_documents(
    docs: DataFrame, size: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, n_shingles (its distinct word n-grams) and component_id.

    A to Z are lower-cased, words end at ASCII white space, and a text with fewer than
    ``size`` words is one n-gram. Two documents link if their n-gram sets have a Jaccard
    similarity of at least ``percent`` hundredths; component_id is the smallest id that links
    reach. Equal sets are one node, so copies are never paired.

    Links are found in two steps. First every set is compared with a few other sets per n-gram of
    its head, which joins large groups of near copies at a cost that grows with their size.
    Then every two sets that share an n-gram of their heads, but no component yet, are
    compared. So no link between components is lost, and no group is paired off in full.

    Null and empty texts have no n-grams and link with nothing. Repeated rows each keep their
    row. A null id is never the smallest; a component without any id has a null component_id.
    """
    row = F.monotonically_increasing_id().alias("row")
    kind = docs.schema[id_col].dataType.simpleString()
    sketches = ", ".join(f"{s} long" for s in SKETCHES)
    texts = docs.select(row, F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    columns = f"row long, id {kind}, node binary, n long, grams array<long>, {sketches}"
    sets = stored(texts.mapInArrow(_sets(size), columns), "ngram_sets", **{"parquet.writer.version": "v2"})
    some = sets.where("n > 0")
    order = global_order(some.select("node", "n", "grams"))

    # Equal sets are told by one row each. Of their heads, only n-grams count that another set shares.
    light = some.groupBy("node").agg(F.min_by(F.struct("row", *SKETCHES), "row").alias("r"), F.min("id").alias("first_id"))
    single = stored(light.select("node", "r.*", "first_id"), "distinct_sets")
    sketch = single.select("row", *SKETCHES)
    drawn = [F.min_by(F.struct("row", "n", "pos"), F.xxhash64("gram", "row", F.lit(i))).over(Window.partitionBy("gram")) for i in range(CENTRES)]
    while True:
        heads = some.select("row", "n", "grams").mapInArrow(_heads(order, percent), "gram long, row long, n long, pos int")
        heads = _paired(_paired(heads, percent).join(single.select("row"), "row", "left_semi"), percent)
        shared = stored(heads.withColumns({f"centre{i}": c for i, c in enumerate(drawn)}), "shared_ngrams")
        long = shared.groupBy("gram").count().where(F.col("count") > LONGEST_LIST).orderBy(F.desc("count"), "gram")
        known = dict(zip(order.frequent.tolist(), order.counts.tolist()))
        new = {r["gram"]: r["count"] for r in long.limit(max(FREQUENT - len(known), 0)).collect() if r["gram"] not in known}
        if not new:
            break
        order = Order(known | new)

    # A set meets one other per n-gram and round, drawn at random. Sets of one component need not meet again.
    joined = None
    for i in range(CENTRES):
        met = shared.select(F.struct("row", "n", "pos").alias("a"), F.col(f"centre{i}").alias("b")).where((F.col("a.row") != F.col("b.row")) & _sizes_fit(percent))
        near = _pairs(met)
        if joined is not None:
            for end in "ab":
                of = joined.select(F.col("node").alias(end), F.col("component").alias(f"c{end}"))
                near = near.join(of, end, "left").withColumn(f"c{end}", F.coalesce(f"c{end}", end))
            near = near.where("ca != cb").select("a", "b", "na", "nb")
        near = near.alias("p").join(sketch.alias("a"), F.col("p.a") == F.col("a.row")).join(sketch.alias("b"), F.col("p.b") == F.col("b.row"))
        found = _similar(near.where(_sketches_fit(F.col("na"), F.col("nb"), percent)).select("p.*"), some, order, percent)
        if joined is None or not found.isEmpty():
            joined = _joined(found, joined)

    # Sets of different components: at least one of the two lies outside the first centre's component.
    main = joined.select(F.col("node").alias("middle"), F.col("component").alias("main"))
    lists = shared.select("gram", "row", "n", "pos", F.col("centre0.row").alias("middle")).join(main, "middle", "left")
    lists = lists.join(joined.withColumnRenamed("node", "row"), "row", "left").join(sketch, "row").withColumns(
        {"component": F.coalesce("component", "row"), "main": F.coalesce("main", "middle")}
    ).drop("middle")
    apart = (F.col("a.component") != F.col("b.component")) & ((F.col("a.component") == F.col("a.main")) | (F.col("a.row") < F.col("b.row")))
    fits = apart & _sizes_fit(percent) & _sketches_fit(F.col("a.n"), F.col("b.n"), percent)
    met = lists.alias("a").join(lists.where("component != main").alias("b"), (F.col("a.gram") == F.col("b.gram")) & fits)
    rest = _similar(_pairs(met), some, order, percent)
    if not rest.isEmpty():
        joined = _joined(rest, joined)

    classes = single.join(joined.withColumnRenamed("node", "row"), "row", "left").select(
        "node", "first_id", F.coalesce("component", "row").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(smallest, "component").select("node", "component_id")
    return sets.select("id", "n", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
