"""Log-probabilities of texts under a log-bilinear model that finds each word by decisions down a tree."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, islice, repeat
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm.common import LOWER_ASCII, fold_remainder, stored

#: Context words are told apart as symbols: one of so many frequent words, the end of the text,
#: or one of the word-ending classes that all other words fall into.
FREQUENT, CLASSES = 512, 256
END = FREQUENT
SYMBOLS = END + 1 + CLASSES

#: Besides the frequent words, each word with so many training tokens is predicted by itself.
LEARNED = 5
#: Words whose counts every task knows, at most; all others are looked up with a join.
SHARED_COUNTS = 131_072
#: Words that a task remembers before it starts afresh.
MEMORY = 400_000
#: Vector length, words of context, and tokens per batch, whose vectors fit into a processor's cache.
WIDTH, CONTEXT, BATCH = 16, 24, 8192
#: Groups that the first decision chooses from, and the second one within a group.
GROUPS = 32
#: Parameters per row when the tasks' models are averaged.
PART = 4096
#: Documents of the warm start that all tasks continue from.
WARM_DOCUMENTS = 2000

LN10 = np.log(10)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER_ASCII).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words, repeat(42)), np.uint64, len(words)).view(np.int64)


def ending_classes(words: list[bytes]) -> np.ndarray:
    """Classes of words by their last three bytes, which tell languages apart and give classes of similar size."""
    gap = bytes(3)  # before each word, so that shorter ones count as if they began with zeros
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 3)
    last = np.frombuffer(gap + gap.join(words), np.uint8).astype(np.int64)
    value = last[ends - 3] << 16 | last[ends - 2] << 8 | last[ends - 1]
    return (value * 0x9E3779B1 >> 16) % CLASSES


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def flushed() -> pd.DataFrame:
        words = [*counts]
        frame = pd.DataFrame({"word": word_hashes(words), "ending": ending_classes(words), "n": [*counts.values()]})
        counts.clear()
        return frame

    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text))
            if len(counts) > MEMORY:
                yield flushed()
    if counts:
        yield flushed()


@dataclass
class Vocabulary:
    """What tasks know of the training counts: shared words, and totals of each ending class.

    Outputs are numbered: frequent words, the end, then class by class its rare words as
    one output and each of its learned words.
    """

    hashes: np.ndarray  # sorted
    counts: np.ndarray
    outputs: np.ndarray  # of the shared words: a frequent or learned word's own, else -1
    class_sizes: np.ndarray  # tokens plus distinct words plus one, of rare words only
    noise: np.ndarray  # share of each symbol among training tokens
    blocks: np.ndarray  # first output of each class, and the number of outputs
    within: np.ndarray  # share of each output after the end among its class's tokens
    index: dict[bytes, int] = field(default_factory=dict)
    columns: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self):
        return self.__dict__ | {"index": {}, "columns": []}

    def look_up(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Places of each text's words in ``columns``: hash, output, count (-1: not shared) and class size (1: not rare)."""
        if len(self.index) > MEMORY or not self.columns:
            self.index = defaultdict(count().__next__)  # numbers each new word
            self.columns = [np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.float64)]
        places = [np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)) for words in texts]
        new = [*islice(self.index, len(self.columns[0]), None)]
        if new:
            hashes, endings = word_hashes(new), ending_classes(new)
            outputs, counts = np.full(len(new), -1), np.full(len(new), -1, np.int64)
            if len(self.hashes):
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                known = self.hashes[at] == hashes
                outputs, counts = np.where(known, self.outputs[at], -1), np.where(known, self.counts[at], -1)
            sizes = np.where(outputs >= 0, 1.0, self.class_sizes[endings])
            added = hashes, np.where(outputs >= 0, outputs, self.blocks[endings]).astype(np.int32), counts, sizes
            self.columns = [np.concatenate(pair) for pair in zip(self.columns, added)]
        return places


class Tree:
    """Decisions that lead to each output: a group, a group within it, then halves of what is left.

    Groups and halves are runs of outputs with near equal shares of all tokens, so the more
    frequent an output, the fewer its decisions. A split bears the number of the first output
    of its right half. ``next`` holds the split after each split's left and right half, or 0.
    """

    def __init__(self, shares: np.ndarray):
        size, ends = len(shares), np.concatenate(([0.0], np.cumsum(shares)))
        cuts = np.minimum(np.searchsorted(ends, ends[-1] * np.arange(GROUPS**2) / GROUPS**2), size - 1)
        outer, inner = (np.append(np.unique(c), size) for c in (cuts[::GROUPS], cuts))
        # rows of the groups' vectors: outer groups, then the inner ones of each
        self.rows = np.append(0, len(outer) - 1 + np.searchsorted(inner, outer))
        self.group, self.inner = (np.repeat(np.arange(len(c) - 1), np.diff(c)) for c in (outer, inner))
        self.inner += len(outer) - 1
        self.group_odds = np.log(np.concatenate((np.diff(ends[outer]), np.diff(ends[inner]))))
        self.next, self.odds, self.first = np.zeros(2 * size, np.int64), np.zeros(size), None
        low, high, before = inner[:-1], inner[1:], None
        while len(low):
            half = (ends[low] + ends[high]) / 2
            split = np.searchsorted(ends, half)
            split = np.clip(split - (half - ends[split - 1] < ends[split] - half), low + 1, high - 1)
            split = np.where(high - low > 1, split, 0)
            if before is None:
                self.first = np.repeat(split, high - low)  # of each output
            else:
                self.next[before] = split
            low, high, split = low[split > 0], high[split > 0], split[split > 0]
            self.odds[split] = np.log((ends[high] - ends[split]) / (ends[split] - ends[low]))
            low, high, before = np.concatenate((low, split)), np.concatenate((split, high)), np.concatenate((2 * split, 2 * split + 1))

    def choices(self, targets: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Choices among groups that lead to the sorted targets: which targets, the groups' rows, and the places chosen."""
        group, inner = self.group.take(targets), self.inner.take(targets)
        yield slice(None), slice(0, self.rows[1]), group
        ends = np.searchsorted(group, np.arange(len(self.rows) - 1))
        for low, high, first, last in zip(ends, ends[1:], self.rows[1:], self.rows[2:]):
            if low < high and last - first > 1:
                yield slice(low, high), slice(first, last), inner[low:high] - first


class LogBilinear:
    """Scores of decisions: their vectors times a linear mix of the context's vectors.

    The context is the last symbol and the mean of the last ``CONTEXT`` symbols, each with
    its own weight per dimension. An output's probability is the product of those of the
    decisions that lead to it, so all outputs add up to one. Before training, it is the
    output's share of all tokens.
    """

    NAMES = ("context", "near", "far", "groups", "splits")

    def __init__(self, noise: np.ndarray, blocks: np.ndarray | None = None, within: np.ndarray | None = None, seed: int = 7):
        draw = np.random.default_rng(seed)
        blocks = np.arange(END + 1, SYMBOLS + 1) if blocks is None else blocks
        within = np.ones(CLASSES) if within is None else within
        self.symbols = np.concatenate((np.arange(END + 1), END + 1 + np.repeat(np.arange(CLASSES), np.diff(blocks))))
        self.tree = Tree(noise[self.symbols] * np.concatenate((np.ones(END + 1), within)))
        self.context = draw.normal(0, 0.3, (SYMBOLS, WIDTH)).astype(np.float32)
        self.near, self.far = np.full((1, WIDTH), 0.1, np.float32), np.ones((1, WIDTH), np.float32)
        # the last column is the bias
        self.groups, self.splits = (np.pad(odds[:, None], ((0, 0), (WIDTH, 0))).astype(np.float32) for odds in (self.tree.group_odds, self.tree.odds))
        self.squares = {n: np.full(getattr(self, n).shape[:-1], 1.0 if n in ("groups", "splits") else 1e-6, np.float32) for n in self.NAMES}

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, n).ravel() for n in self.NAMES])

    def load(self, flat: np.ndarray) -> None:
        for n in self.NAMES:
            old = getattr(self, n)
            part, flat = flat[: old.size], flat[old.size :]
            setattr(self, n, part.reshape(old.shape).astype(np.float32))

    def move(self, name: str, slope: np.ndarray, rate: float, rows: np.ndarray | slice = slice(None)) -> None:
        """An AdaGrad step of some rows, each with one rate."""
        squares = self.squares[name][rows] + np.einsum("...i,...i->...", slope, slope) / slope.shape[-1]
        self.squares[name][rows] = squares
        getattr(self, name)[rows] -= slope * (rate / np.sqrt(squares))[..., None]

    def step(self, outputs: np.ndarray, noise: np.ndarray | None = None, draw: np.random.Generator | None = None, rate: float = 0.05) -> None:
        """One AdaGrad step on the tokens after the first ``CONTEXT`` ones.

        Every decision is trained on its exact slope; ``noise`` and ``draw``, once used to sample
        wrong words, are still accepted and change nothing.
        """
        past = self.symbols.take(outputs[:-1])
        n = len(outputs) - CONTEXT
        vectors = self.context.take(past, 0)
        sums = np.concatenate((np.zeros((1, WIDTH), np.float32), np.cumsum(vectors, 0, dtype=np.float64).astype(np.float32)))
        mean, last = (sums[CONTEXT:] - sums[:-CONTEXT]) / CONTEXT, vectors[CONTEXT - 1 :]
        # in order of outputs, the tokens that meet at a split stand together
        order = np.argsort(outputs[CONTEXT:])
        to_hidden = np.empty((n, WIDTH), np.float32)
        to_hidden[order] = self.step_down(outputs[CONTEXT:][order], (mean * self.far + last * self.near)[order], 4 * rate)
        # a vector is in the mean of the next CONTEXT targets
        spread = np.concatenate((np.zeros((1, WIDTH)), np.cumsum(to_hidden * (self.far / CONTEXT), 0, dtype=np.float64)))
        place = np.arange(len(past))
        to_vectors = spread.take(np.minimum(place + 1, n), 0) - spread.take(np.maximum(place + 1 - CONTEXT, 0), 0)
        to_vectors[CONTEXT - 1 :] += to_hidden * self.near
        slopes = {"near": (to_hidden * last).sum(0, keepdims=True), "far": (to_hidden * mean).sum(0, keepdims=True), "context": scatter(past, to_vectors)}
        for name, slope in slopes.items():
            self.move(name, slope / n, rate)

    def step_down(self, targets: np.ndarray, hidden: np.ndarray, rate: float) -> np.ndarray:
        """Train all decisions that lead to the sorted targets; gives the slopes of ``hidden``."""
        hidden = with_ones(hidden)
        slopes = np.zeros_like(hidden)
        for some, rows, chosen in self.tree.choices(targets):
            error = normalised(self.groups[rows] @ hidden[some].T, chosen)[1]
            error[chosen, np.arange(len(chosen))] -= 1
            slopes[some] += error.T @ self.groups[rows]
            self.move("groups", error @ hidden[some], rate, rows)
        result, at, split = np.empty_like(slopes), np.arange(len(targets)), self.tree.first.take(targets)
        while True:
            on = np.flatnonzero(split)
            if len(on) < 0.8 * len(at) or not len(on):  # tokens that reached their output leave, many at a time
                result[at] = slopes
                if not len(on):
                    return result[:, :WIDTH]
                at, split, targets, hidden, slopes = at[on], split[on], targets[on], hidden.take(on, 0), slopes.take(on, 0)
            right, vectors = targets >= split, self.splits.take(split, 0)
            error = (sigmoid(np.einsum("ij,ij->i", vectors, hidden)) - right) * (split > 0)
            error = error.astype(np.float32)[:, None]
            vectors *= error
            slopes += vectors
            last = np.flatnonzero(np.diff(split, append=-1))
            sums = np.cumsum(np.multiply(hidden, error, out=vectors), 0, dtype=np.float64).take(last, 0)
            self.move("splits", np.diff(sums, axis=0, prepend=0).astype(np.float32), rate, split[last])
            split = self.tree.next.take(2 * split + right) * (split > 0)

    def log_probabilities(self, outputs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each output given those before it in its text.

        ``starts`` holds the place of each output's text.
        """
        symbols, result = self.symbols.take(outputs), np.empty(len(outputs), np.float32)
        for low in range(0, len(symbols), BATCH):
            lead = max(low - CONTEXT, 0)  # the batch starts with the context of its first symbol
            part, start = symbols[lead : low + BATCH], starts[low : low + BATCH] - lead
            vectors = self.context.take(part, 0)
            sums = np.concatenate((np.zeros((1, WIDTH)), np.cumsum(vectors, 0, dtype=np.float64)))
            at = np.arange(low - lead, len(part))
            since = np.maximum(at - CONTEXT, start)
            hidden = (sums.take(at, 0) - sums.take(since, 0)) / np.maximum(at - since, 1)[:, None] * self.far
            hidden += np.where((at > start)[:, None], vectors.take(at - 1, 0) * self.near, 0)
            order = np.argsort(outputs[low : low + BATCH])
            result[low + order] = self.chances(outputs[low + order], with_ones(hidden[order]))
        return result

    def chances(self, targets: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        """Sums of the log-probabilities of all decisions that lead to the sorted targets."""
        result = np.zeros(len(targets), np.float32)
        for some, rows, chosen in self.tree.choices(targets):
            result[some] += normalised(self.groups[rows] @ hidden[some].T, chosen)[0]
        at, split = np.arange(len(targets)), self.tree.first.take(targets)
        while len(on := np.flatnonzero(split)):
            at, split, targets = at[on], split[on], targets[on]
            right = targets >= split
            score = np.einsum("ij,ij->i", self.splits.take(split, 0), hidden.take(at, 0))
            against = np.where(right, -score, score)
            result[at] -= np.maximum(against, 0) + np.log1p(np.exp(-np.abs(score)))
            split = self.tree.next.take(2 * split + right)
        return result


def with_ones(hidden: np.ndarray) -> np.ndarray:
    """One more column, which biases are multiplied by."""
    return np.column_stack((hidden, np.ones(len(hidden)))).astype(np.float32)


def normalised(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the row chosen in each column, and the probabilities of all rows."""
    scores -= scores.max(0)
    own = scores[chosen, np.arange(len(chosen))]
    np.exp(scores, out=scores)
    total = scores.sum(0)
    scores /= total
    return own - np.log(total), scores


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def scatter(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows that go to each symbol."""
    return np.stack([np.bincount(places, rows[:, d], SYMBOLS) for d in range(rows.shape[1])], 1)


def trainer(vocabulary: Vocabulary, start: np.ndarray | None):
    """Train on all texts of a task, from ``start`` on; gives the parameters in parts, and their weight."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LogBilinear(vocabulary.noise, vocabulary.blocks, vocabulary.within)
        if start is not None:
            model.load(start)
        rest, seen = np.zeros(0, np.int32), 0
        for batch in batches:
            for low in range(0, len(batch), 1000):
                places = vocabulary.look_up([words_of(t) for t in batch["text"].iloc[low : low + 1000]])
                outputs = vocabulary.columns[1]
                stream = np.concatenate([rest, *(x for p in places for x in (outputs[p], [END]))]).astype(np.int32)
                while len(stream) > BATCH:
                    model.step(stream[:BATCH])
                    stream, seen = stream[BATCH - CONTEXT :], seen + BATCH - CONTEXT
                rest = stream
        if len(rest) > CONTEXT + 1:
            model.step(rest)
            seen += len(rest)
        if seen:
            flat = model.flat()
            parts = [flat[low : low + PART].tobytes() for low in range(0, len(flat), PART)]
            yield pd.DataFrame({"part": range(len(parts)), "weight": float(seen), "flat": parts})

    return train


def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weighted mean of each part over all models."""
    sums: dict[int, np.ndarray] = {}
    weights: Counter[int] = Counter()
    for batch in batches:
        for part, weight, flat in zip(batch["part"], batch["weight"], batch["flat"]):
            sums[part] = sums.get(part, 0) + weight * np.frombuffer(flat, np.float32).astype(float)
            weights[part] += weight
    if sums:
        means = [(x / weights[part]).astype(np.float32).tobytes() for part, x in sums.items()]
        yield pd.DataFrame({"part": [*sums], "weight": [weights[part] for part in sums], "flat": means})


def fit(training: DataFrame, vocabulary: Vocabulary) -> np.ndarray | None:
    """Parameters averaged over all tasks' models; each task trains on all of its texts.

    The tasks continue from one warm start on ``WARM_DOCUMENTS`` texts, so that their
    models stay close enough to be averaged.
    """
    schema = "part int, weight double, flat binary"
    start = None
    for texts in (training.limit(WARM_DOCUMENTS).coalesce(1), training):
        trained = texts.mapInPandas(trainer(vocabulary, start), schema)
        means = trained.repartition("part").mapInPandas(average, schema).toPandas()
        if not len(means):
            return start
        start = np.frombuffer(b"".join(means.sort_values("part")["flat"]), np.float32)
    return start


def score_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """One row per document: held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words, with A to Z lower-cased, and one end. Counts and the model come
    from all documents outside the held-out fold. base_score is the add-one unigram log10
    probability of the text. score is the model's, given each word's context. Words with under
    ``LEARNED`` training tokens, or beyond the ``SHARED_COUNTS`` most frequent, are one output
    for each ending class, times a word's add-one share of it. A null or empty text is one end.
    Repeated rows are counted and scored one by one.
    """
    held_out = fold_remainder(F.col(id_col), folds) == held_out_fold
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = training.mapInPandas(count_words, "word long, ending int, n long")
    counts = stored(counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word_counts")

    ends = training.count()
    classes = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()  # one row per class
    total = int(classes["n"].sum()) + ends
    distinct = int(classes["words"].sum()) + (ends > 0)
    least, kept = 1, 0
    spread = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(SHARED_COUNTS)
    for n, words in spread.collect():
        if kept + words > SHARED_COUNTS:
            least = n + 1
            break
        kept += words
    shared = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    top, learned = shared.iloc[:FREQUENT], shared.iloc[FREQUENT:]
    learned = learned[learned["n"] >= LEARNED].sort_values("ending", kind="stable")
    own = pd.concat([top, learned])
    shared["output"] = -1
    shared.loc[top.index, "output"] = np.arange(len(top))
    shared.loc[learned.index, "output"] = END + 2 + learned["ending"] + np.arange(len(learned))
    blocks = END + 1 + np.arange(CLASSES + 1) + np.searchsorted(learned["ending"], np.arange(CLASSES + 1))

    sizes, tokens, rare = np.ones(CLASSES), np.ones(SYMBOLS), np.ones(CLASSES)
    np.add.at(sizes, classes["ending"], classes["n"] + classes["words"])
    np.subtract.at(sizes, own["ending"], own["n"] + 1)
    np.add.at(rare, classes["ending"], classes["n"])
    np.subtract.at(rare, own["ending"], own["n"])
    within = np.zeros(blocks[-1] - END - 1)
    within[blocks[:-1] - END - 1] = rare
    within[shared.loc[learned.index, "output"] - END - 1] = learned["n"]
    totals = np.add.reduceat(within, blocks[:-1] - END - 1)
    tokens[: len(top)] += top["n"]
    tokens[END] += ends
    tokens[END + 1 :] = totals
    shared = shared.sort_values("word")
    vocabulary = Vocabulary(
        shared["word"].to_numpy(np.int64), shared["n"].to_numpy(np.int64), shared["output"].to_numpy(np.int32), sizes,
        tokens / tokens.sum(), blocks, within / np.repeat(totals, np.diff(blocks)),
    )
    parameters = fit(training, vocabulary)
    end_count, smoothing = log10(ends + 1), log10(total + distinct + 1)

    @F.pandas_udf("n_tokens long, known long, counts double, model double, others array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        model, result = LogBilinear(vocabulary.noise, vocabulary.blocks, vocabulary.within), []
        if parameters is not None:
            model.load(parameters)
        for low in range(0, len(texts), 500):
            places = vocabulary.look_up([words_of(t) for t in texts.iloc[low : low + 500]])
            hashes, outputs, known, class_sizes = vocabulary.columns
            lengths = np.array([len(p) + 1 for p in places])
            first = np.cumsum(lengths) - lengths
            stream = np.concatenate([x for p in places for x in (outputs[p], [END])]).astype(np.int32)
            chances = np.add.reduceat(model.log_probabilities(stream, np.repeat(first, lengths)), first) / LN10
            for p, length, chance in zip(places, lengths, chances):
                n, rare = known[p], class_sizes[p] > 1
                logs = np.log10(np.maximum(n, 0) + 1.0)
                result.append((
                    length, int((n > 0).sum()) + (ends > 0), logs.sum() + end_count,
                    chance + logs[rare].sum() - np.log10(class_sizes[p]).sum(), hashes[p[n < 0]],
                ))
        return pd.DataFrame(result, columns=["n_tokens", "known", "counts", "model", "others"])

    scored = rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", score("text").alias("s"))
    scored = stored(scored.select("row", "id", "held_out", "s.*"), "text_scores")
    others = scored.select("row", F.explode("others").alias("word")).join(counts.where(F.col("n") < least), "word")
    found = others.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("more_known"))
    more = F.coalesce(F.col("more"), F.lit(0.0))
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce(F.col("more_known"), F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * F.lit(smoothing)).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
