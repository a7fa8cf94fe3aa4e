"""The n-gram join, whitening and hard negatives against brute force. All texts and vectors are made up here."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest

from basketlens.llm import hard_negatives, ngram_join, whitening

DOCS = "doc_id long, text string, gram string, node int, component string"
VECTORS = "vec_id long, embedding array<float>, label int, id string, window int, x string"


def ngrams(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size, percent):
    """(n-grams, smallest linked id) of every text, from all pairs."""
    sets, least = {i: ngrams(t, size) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {i: (len(s), least[i]) for i, s in sets.items()}


def joined(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "g", 1, "c") for i, t in texts.items()], DOCS)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs, **options).collect()}


def test_ngram_join_finds_every_link(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    passage = draw.choices(words, k=40)  # stands in most texts, so its n-grams are frequent
    texts = [None, "", " \t", "one", "One", "two words", "word " * 3000, " ".join(draw.choices(words, k=20_000))]
    for _ in range(150):
        texts.append(" ".join(draw.choices(words, k=draw.randint(3, 60)) + passage))
    base = draw.choices(words, k=120)
    for _ in range(150):  # one large group of near copies, many of them just short of a link
        copy = list(base)
        for at in draw.sample(range(120), draw.randint(0, 6)):
            copy[at] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 40
    texts = dict(enumerate(texts, 5))
    want = components(texts, 4, 85)
    assert len({c for _, c in want.values()}) < len(want) - 100
    assert joined(spark, texts) == want
    assert joined(spark, texts, size=2, percent=60) == components(texts, 2, 60)


def test_later_links_are_taken_between_components(spark, monkeypatch):
    star = spark.createDataFrame([(10, i) for i in range(11, 40)] + [(50, 51)], "a long, b long")
    before = ngram_join._joined(star, None)
    read, components = [], ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "connected_components", lambda links: read.append(links.distinct().count()) or components(links))
    later = spark.createDataFrame([(i, 51) for i in range(11, 40)] + [(5, 50), (60, 61)], "a long, b long")
    found = {r["node"]: r["component"] for r in ngram_join._joined(later, before).collect()}
    assert found == {5: 5, 50: 5, 51: 5, 60: 60, 61: 60} | {i: 5 for i in range(10, 40)}
    assert read == [3]  # 29 links between the same two components are one


def test_ngram_join_of_no_rows_and_of_repeated_rows(spark):
    assert joined(spark, {}) == {}
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "f")], "doc_id long, text string")
    found = ngram_join.similar_documents(docs).collect()
    assert sorted(map(str, ((r["doc_id"], r["component_id"]) for r in found))) == ["(1, 1)", "(1, 1)", "(None, 1)", "(None, None)"]


def odd_vectors(count, dims, seed):
    """Random rows with ties, copies, and rows that take no part."""
    draw = np.random.default_rng(seed)
    rows = [(i, draw.normal(size=dims).round(1).tolist(), int(draw.integers(3)), "a", 1, "b") for i in range(count)]
    rows += [(count + i, rows[i][1], rows[i][2], "a", 1, "b") for i in range(20)]
    rows.append((count + 20, [0.0] * dims, 1, "a", 1, "b"))
    out = [None, [], [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1)]
    return rows, [(count + 100 + i, v, 1, "a", 1, "b") for i, v in enumerate(out)]


def usable(rows):
    return [(r[0], np.array(r[1], np.float32).astype(float), r[2]) for r in rows]


def test_whitening_equals_a_direct_decomposition(spark):
    rows, out = odd_vectors(300, 6, 1)
    found = whitening.whiten(spark.createDataFrame(rows + out + [(999, [1.0], 1, "a", 1, "b")], VECTORS), components=4).collect()
    x = {i: np.floor(v * 64).astype(int) + 1_000_000 for i, v, _ in usable(rows)}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    value, vector = np.linalg.eigh(np.cov(fit.T, bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    assert {r["vec_id"] for r in found} == set(x) and {r["n"] for r in found} == {n}
    want = np.array([(x[r["vec_id"]] - total / n) @ vector[:, :4] / np.sqrt(value[:4]) for r in found])
    got = np.array([r["whitened"] for r in found])
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
    assert np.allclose(found[0]["explained"], value[:4] / value.sum(), rtol=1e-10)
    assert found[0]["identity_error"] < 1e-10
    for r in found:
        assert int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], total))


def test_whitening_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).collect() == []
    same = spark.createDataFrame([(i, [0.5, 0.25], 1, "a", 1, "b") for i in range(3)], VECTORS)
    assert [(r["whitened"], r["n"], int(r["deviation"])) for r in whitening.whiten(same).collect()] == [([], 1, 0)] * 3


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0], [1e6, 1, 1e-3, 1e-3, 0]])
def test_refined_eigenvectors_of_close_and_equal_values(values):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(5, 5)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    value, vector = whitening.refined_eigenvectors(matrix)
    assert np.allclose(value, values, atol=1e-14 * max(values))
    assert np.abs(vector.T @ vector - np.eye(5)).max() < 1e-14
    assert np.abs(matrix @ vector - vector * value).max() < 1e-14 * max(values)


def best_negatives(rows, every, positives, negatives, low, high, scale):
    vectors = [(i, np.floor(v * scale).astype(int), label) for i, v, label in usable(rows)]
    found = set()
    for anchor, vector, own in vectors:
        if anchor % every == 0:
            ranked = sorted((-int(v @ vector), i, label) for i, v, label in vectors if i != anchor)
            for p, positive, _ in [r for r in ranked if r[2] == own][:positives]:
                fits = [(i, -s) for s, i, label in ranked if label != own and low * -p <= 100 * -s <= high * -p]
                found |= {(anchor, positive, k, i, -p, s) for k, (i, s) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("dims", [1, 5])
def test_hard_negatives_equal_brute_force(spark, dims):
    rows, out = odd_vectors(400, dims, 2)
    table = spark.createDataFrame(rows + out + [(1000, [1.0] * dims, None, "a", 1, "b"), (None, [1.0] * dims, 1, "a", 1, "b")], VECTORS)
    found = [tuple(r) for r in hard_negatives.mine(table, every=20).collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == best_negatives(rows, 20, 5, 3, 50, 95, 256)


def test_hard_negatives_over_several_groups_and_parts(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 50)
    rows, _ = odd_vectors(300, 4, 3)
    found = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), every=10)
    assert set(map(tuple, found.collect())) == best_negatives(rows, 10, 5, 3, 50, 95, 256)
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS)).collect() == []
