"""Toxicity scores learned from confirmed examples and unlabelled text (nnPU)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import fold_remainder

#: Hashed features: runs of 5 and 6 bytes of the lower-cased text, spaces at word ends included.
BITS = 20
CHUNKS = 64
#: Keeps ASCII letters and all bytes beyond ASCII; everything else becomes a space.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
BLOCK = 1 << 20


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """The hashed features of a text, repeats included, a bounded part at a time."""
    line = b" " + b" ".join((text or "").lower().encode().translate(LETTERS).split()) + b" "
    for low in range(0, max(len(line) - 4, 0), BLOCK):
        raw = np.frombuffer(line[low : low + BLOCK + 5], np.uint8).astype(np.uint64)
        if len(raw) < 5:
            break
        five = raw[:-4].copy()
        for i in range(1, 5):
            five |= raw[i : len(raw) - 4 + i] << np.uint64(8 * i)
        six = five[:-1] | raw[5:] << np.uint64(40)
        both = np.concatenate((five, six)) * np.uint64(0x9E3779B97F4A7C15)
        yield (both >> np.uint64(64 - BITS)).astype(np.int32)


def fit_nnpu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights (none negative) and bias of a logistic classifier under the non-negative PU risk.

    The risk is prior * E_P[loss(+)] + max(0, E_U[loss(-)] - prior * E_P[loss(-)]): what
    positives add to the unlabelled loss is taken off again, and where that overshoots
    below zero the step goes back instead.
    """
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    weights, bias = np.zeros(positive.shape[1], np.float32), float(np.log(prior / (1 - prior)))
    moment, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        p, u = sigmoid(positive @ weights + bias), sigmoid(unlabelled @ weights + bias)
        negative_risk = np.mean(-np.log(1 - u + 1e-12)) - prior * np.mean(-np.log(1 - p + 1e-12))
        on_positive, on_negative = prior * (p - 1) / len(p), (u / len(u), -prior * p / len(p))
        if negative_risk < 0:
            grad_p, grad_u = -on_negative[1], -on_negative[0]
        else:
            grad_p, grad_u = on_positive + on_negative[1], on_negative[0]
        slope = np.append(grad_p @ positive + grad_u @ unlabelled + decay * weights, grad_p.sum() + grad_u.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights = np.maximum(weights - change[:-1], 0).astype(np.float32)
        bias -= float(change[-1])
    return weights, bias


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    folds: int = 5, max_positive: int = 4000, max_unlabelled: int = 12000, max_features: int = 1024,
) -> tuple[np.ndarray, np.ndarray, float]:
    """(buckets, weights, bias), learned from labelled rows outside fold 0.

    At most ``max_positive`` confirmed examples and ``max_unlabelled`` rows whose labels
    stay hidden are read, chosen by a hash of the id; the class prior comes from all labels
    outside fold 0. Features are the hashed runs found far more often in the examples than
    the rest of the unlabelled text would explain.
    """
    none = np.zeros(0, np.int32), np.zeros(0, np.float32), -30.0
    known = labels.where((fold_remainder(F.col(id_col), folds) != 0) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col)).alias("label"))
    positives, judged = known.agg(F.count_if(F.col("label") == 1), F.count("label")).first()
    if not positives:
        return none
    prior = min(positives / judged, 0.9)
    order = F.xxhash64("id")
    chosen = known.where("label = 1").orderBy(order).limit(max_positive).select("id", F.lit(True).alias("confirmed"))
    chosen = chosen.union(known.orderBy(order, "id").limit(max_unlabelled).select("id", F.lit(False)))
    # at most max_positive + max_unlabelled ids
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = sample.select("text", "confirmed")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, rows = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            for text, confirmed in zip(batch["text"], batch["confirmed"]):
                rows[int(confirmed)] += 1
                for part in buckets(text):
                    totals[int(confirmed), np.unique(part)] += 1
        if rows.any():
            parts = np.split(totals, CHUNKS, axis=1)
            yield pd.DataFrame({"chunk": range(CHUNKS), "counts": [p.tobytes() for p in parts], "u": rows[0], "p": rows[1]})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in rows["counts"]).reshape(2, -1)
        u, p = int(rows["u"].sum()), int(rows["p"].sum())
        in_p, in_u = total[1] / max(p, 1), total[0] / max(u, 1)
        clean = np.maximum(in_u - prior * in_p, 0) / (1 - prior)
        gain = np.where(total[1] >= min(3, max(p // 4, 1)), in_p * np.log((in_p + 0.5 / max(p, 1)) / (clean + 2 / max(u, 1))), 0)
        best = np.argsort(-gain, kind="stable")[:max_features]
        best = best[gain[best] > 0]
        return pd.DataFrame({"bucket": best + key[0] * total.shape[1], "gain": gain[best]})

    sums = sample.mapInPandas(count, "chunk int, counts binary, u long, p long")
    gains = sums.groupBy("chunk").applyInPandas(add, "bucket int, gain double")
    features = np.array(sorted(r[0] for r in gains.orderBy(F.desc("gain"), "bucket").limit(max_features).collect()), np.int32)
    if not len(features):
        return none

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([hits(t, features) for t in texts])

    rows = sample.select("confirmed", found("text").alias("at")).toPandas()  # a bounded sample, a few numbers a row
    matrix = np.zeros((len(rows), len(features)), np.float32)
    for i, at in enumerate(rows["at"]):
        matrix[i, at] = 1
    confirmed = rows["confirmed"].to_numpy(bool)
    if not confirmed.any() or confirmed.all():
        return none
    return features, *fit_nnpu(matrix[confirmed], matrix[~confirmed], prior)


@lru_cache(maxsize=4)
def _places(features: bytes) -> np.ndarray:
    """Place of each bucket among the features, -1 for all others."""
    table, chosen = np.full(1 << BITS, -1, np.int16), np.frombuffer(features, np.int32)
    table[chosen] = np.arange(len(chosen))
    return table


def hits(text: str | None, features: np.ndarray) -> np.ndarray:
    """Places of the features that a text has, each once."""
    table = _places(features.tobytes())
    found = [table[part] for part in buckets(text)]
    return np.unique(np.concatenate([f[f >= 0] for f in found])) if found else np.zeros(0, np.int16)


def scores(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Probability that each text is toxic; a text without features gets the bias alone."""
    features, weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([bias + float(weights[hits(t, features)].sum()) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 5) -> DataFrame:
    """(id, held_out, score, predicted) per document, from its whole text alone.

    held_out marks fold 0, whose labels are never read; predicted is 1 from a score of 0.5
    on. Null and empty texts get the score of a text without any evidence. Without a
    confirmed example all scores are near zero. Repeated rows are scored alike.
    """
    model = train(docs, labels, id_col, text_col, folds=folds)
    scored = docs.select(
        F.col(id_col), (fold_remainder(F.col(id_col), folds) == 0).alias("held_out"), scores(F.col(text_col), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
