"""Brute-force mining in plain Python, to check the Spark jobs against."""

from __future__ import annotations

from itertools import combinations


def frequent(baskets: list[frozenset], min_support: float) -> dict[frozenset, int]:
    n = len(baskets)
    counts: dict[frozenset, int] = {}
    for b in baskets:
        for i in b:
            counts[frozenset([i])] = counts.get(frozenset([i]), 0) + 1
    level = {s: c for s, c in counts.items() if c / n >= min_support}
    found = dict(level)
    k = 1
    while level:
        items = sorted({i for s in level for i in s})
        cands = set()
        for s in level:
            for i in items:
                if i not in s:
                    t = s | {i}
                    if all(frozenset(x) in level for x in combinations(t, k)):
                        cands.add(frozenset(t))
        nxt = {}
        for c in cands:
            f = sum(1 for b in baskets if c <= b)
            if f / n >= min_support:
                nxt[c] = f
        found.update(nxt)
        level = nxt
        k += 1
    return found


def rules(itemsets: dict[frozenset, int], n: int, min_confidence: float) -> dict[tuple, tuple]:
    out = {}
    for s, fs in itemsets.items():
        if len(s) < 2:
            continue
        for r in range(1, len(s)):
            for a in combinations(sorted(s), r):
                a = frozenset(a)
                c = s - a
                fa, fc = itemsets[a], itemsets[c]
                if fs / fa >= min_confidence:
                    key = (tuple(sorted(a)), tuple(sorted(c)))
                    out[key] = (fa / n, fc / n, fs / n, fs / fa, (fs * n) / (fa * fc))
    return out
