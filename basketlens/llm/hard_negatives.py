"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import is_whole, stored

#: Anchors that one task holds at once, and candidates that it reads for them at most.
ANCHORS, CANDIDATES = 2048, 1 << 20

#: Tasks of one search at most; beyond it, a task takes several groups and parts in turn.
TASKS = 100_000

#: A score window without limits.
LEAST, MOST = -(1 << 62), 1 << 62


class Anchor:
    """One anchor and the best candidates found for each of its score windows."""

    def __init__(self, row, k: int):
        self.id, self.vector, self.k = row.id, np.asarray(row.vector, np.int64), k
        self.low, self.high = np.asarray(row.low, np.int64), np.asarray(row.high, np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.low]

    def needed(self) -> int:
        """The lowest score that may still enter a window."""
        ends = (scores[-1] if len(scores) == self.k else low for (scores, _), low in zip(self.best, self.low))
        return min(ends, default=MOST)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for w, (held, names) in enumerate(self.best):
            floor = held[-1] if len(held) == self.k else self.low[w]
            fits = (scores >= floor) & (scores <= self.high[w])
            if fits.any():
                held, names = np.concatenate((held, scores[fits])), np.concatenate((names, ids[fits]))
                order = np.lexsort((names, -held))[: self.k]
                self.best[w] = held[order], names[order]

    def search(self, ids: np.ndarray, exact: np.ndarray, order: np.ndarray, ranked: np.ndarray) -> None:
        """Threshold algorithm over one list of candidates per dimension.

        ``order[:, d]`` numbers the candidates by falling component d and ``ranked`` holds
        these components. Each list is read from the end that adds most to the inner
        product. The components last read bound the score of every candidate not seen yet.
        """
        used = np.flatnonzero(self.vector) if self.vector.any() else np.arange(min(1, len(self.vector)))
        weight = self.vector[used]
        total, at, step = len(ids), 0, 8
        done, seen = np.zeros(total, bool), np.zeros(total, bool)
        while at < total:
            end = min(at + step, total)
            top, bottom = order[at:end, used[weight >= 0]], order[total - end : total - at, used[weight < 0]]
            seen[top.ravel()] = seen[bottom.ravel()] = True
            new = np.flatnonzero(seen & ~done)
            done[new] = True
            new = new[ids[new] != self.id]
            self.offer(ids[new], exact[new] @ self.vector)
            last = np.where(weight >= 0, ranked[end - 1, used], ranked[total - end, used])
            if weight @ last < self.needed():
                return
            at, step = end, 2 * step


def _search(k: int, same_label: bool):
    """The best ``k`` of every anchor's windows over the candidates that follow it in a task."""

    def found(anchors: list[Anchor]) -> pd.DataFrame:
        rows = [(a.id, w, i, s) for a in anchors for w, (scores, ids) in enumerate(a.best) for s, i in zip(scores, ids)]
        return pd.DataFrame(rows, columns=["anchor_id", "window", "id", "score"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, anchors = None, {}
        for batch in batches:
            size = batch["vector"].map(len)
            for (group, part, candidate, label, dims), rows in batch.groupby(["group", "part", "candidate", "label", size], sort=False):
                if cell != (group, part):
                    yield found([a for some in anchors.values() for a in some])
                    cell, anchors = (group, part), {}
                if not candidate:
                    anchors.setdefault((label, dims), []).extend(Anchor(row, k) for row in rows.itertuples())
                    continue
                asked = [a for (own, d), some in anchors.items() if d == dims and (own == label) == same_label for a in some]
                if asked:
                    ids, exact = rows["id"].to_numpy(np.int64), np.stack(rows["vector"]).astype(np.int64)
                    order = np.argsort(-exact, axis=0, kind="stable")
                    ranked = np.take_along_axis(exact, order, 0)
                    for anchor in asked:
                        anchor.search(ids, exact, order, ranked)
        yield found([a for some in anchors.values() for a in some])

    return scan


def best_in_windows(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool, groups: int, parts: int) -> DataFrame:
    """(anchor_id, window, rank, id, score): the ``k`` highest scores within each score window.

    ``anchors`` have id, label, vector and arrays low and high, the ends of their windows;
    ``candidates`` have id, label and vector. Only candidates of the anchor's label count, or
    only those of other labels. Anchors lie in ``groups``, candidates in ``parts``, and each
    group meets each part in one task: it holds the anchors and reads the candidates as a
    stream, sorted by label. So neither side has to fit into memory or be broadcast.
    """
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.array().cast("array<bigint>")
    asked = anchors.select(
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), every(parts).alias("part"),
        F.lit(False).alias("candidate"), "id", "label", "vector", "low", "high",
    )
    read = candidates.select(
        every(groups).alias("group"), F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias("part"),
        F.lit(True).alias("candidate"), "id", "label", "vector", none.alias("low"), none.alias("high"),
    )
    cells = asked.unionByName(read).repartitionById(min(groups * parts, TASKS), (F.col("group") * parts + F.col("part")) % TASKS)
    ordered = cells.sortWithinPartitions("group", "part", "candidate", "label")
    found = ordered.mapInPandas(_search(k, same_label), "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
    label: str | Column = "label", id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose id is divisible by ``every``, their positives the
    ``positives`` other rows of the same label with the highest scores. A score is the inner
    product with the anchor after components became floor(scale * x). The negatives of a
    positive are the ``negatives`` highest rows of other labels that score between ``low``
    and ``high`` percent of it. Equal scores rank by smaller id.

    Rows without an id or a label and vectors that are null, empty or hold a null or non-finite
    component take no part. Vectors of unlike length never meet. Repeated rows are separate
    candidates; of anchor rows that share an id, the smallest label and vector ask. A
    positive of negative score has no negatives, as its window is empty.
    """
    own = F.col(label) if isinstance(label, str) else label
    whole = vectors.where(is_whole(vector_col) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), own.alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    ).where("id IS NOT NULL AND label IS NOT NULL")
    asks = F.col("id") % every == 0
    rows, asking = whole.agg(F.count("*"), F.count_if(asks)).first()
    groups = -(-asking // ANCHORS) or 1
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(-(-rows // CANDIDATES), -(-tasks // groups))
    anchors = whole.where(asks).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    open_window = F.array(F.lit(LEAST)).alias("low"), F.array(F.lit(MOST)).alias("high")
    same = best_in_windows(anchors.select("*", *open_window), whole, positives, True, groups, parts)
    # Scores s with low * p <= 100 * s <= high * p, for positives p in falling order.
    ends = F.expr(f"(score * {low} + 99) div 100").alias("low"), F.expr(f"score * {high} div 100").alias("high")
    kept = stored(
        same.where("score >= 0").select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), "score", *ends),
        "positives",
    ).withColumnRenamed("score", "positive_score")
    windows = kept.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("w"))
    bounded = anchors.join(windows, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "w.low", "w.high")
    others = best_in_windows(bounded, whole, negatives, False, groups, parts)
    return others.join(kept, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
