"""ARIMA fits and forecasts, and k-means segments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import forecast as T
from basketlens.operators import segments as S


def _arma_series(n, phi, theta, seed=7):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 3.0, n + 1)
    w = np.zeros(n)
    prev_w, prev_e = 0.0, e[0]
    for t in range(n):
        w[t] = phi * prev_w + e[t + 1] + theta * prev_e
        prev_w, prev_e = w[t], e[t + 1]
    return 100 + np.concatenate([[0.0], np.cumsum(w)])


def _dense_loglik(w, phi, theta, sigma2):
    n = len(w)
    g = np.zeros(n)
    g[0] = sigma2 * (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    if n > 1:
        g[1] = sigma2 * (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    for k in range(2, n):
        g[k] = phi * g[k - 1]
    cov = np.array([[g[abs(i - j)] for j in range(n)] for i in range(n)])
    sign, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * np.log(2 * np.pi) + logdet + w @ np.linalg.solve(cov, w))


def test_innovations_likelihood_matches_dense_solve():
    w = np.diff(_arma_series(40, 0.6, 0.3))
    phi, theta, sigma2 = 0.5, 0.2, 7.0
    obj, s2, _ = T._profile(w, np.array([phi]), np.array([theta]))
    n = len(w)
    # Rebuild the log-likelihood at sigma2 from the recursion's terms.
    p, r, sse, slog = 0.0, (1 + 2 * phi * theta + theta**2) / (1 - phi**2), 0.0, 0.0
    for x in w:
        e = x - p
        sse += e * e / r
        slog += np.log(r)
        p = phi * x + theta * e / r
        r = 1 + theta**2 - theta**2 / r
    ours = -0.5 * (n * np.log(2 * np.pi * sigma2) + slog + sse / sigma2)
    assert ours == pytest.approx(_dense_loglik(w, phi, theta, sigma2), rel=1e-9)
    assert s2[0] == pytest.approx(sse / n)


def test_fit_recovers_parameters():
    y = _arma_series(1500, 0.6, 0.3)
    phi, theta, sigma2, _ = T.fit_arima111(y)
    assert phi == pytest.approx(0.6, abs=0.1)
    assert theta == pytest.approx(0.3, abs=0.12)
    assert sigma2 == pytest.approx(9.0, rel=0.15)


def test_short_and_constant_series_repeat_last_value():
    assert T.fit_arima111(np.array([5.0])) == (0.0, 0.0, 0.0, 0.0)
    assert T.fit_arima111(np.array([5.0, 5.0, 5.0, 5.0])) == (0.0, 0.0, 0.0, 0.0)
    assert list(T.forecast_path(5.0, 0.0, 0.0, 3)) == [5.0, 5.0, 5.0]


def test_forecast_per_key_dates_and_values(spark):
    y = _arma_series(200, 0.6, 0.3)
    start = dt.date(2024, 1, 1)
    rows = [("a", start + dt.timedelta(days=i), int(round(v))) for i, v in enumerate(y)]
    rows += [("b", start, 4)]
    series = spark.createDataFrame(rows, "k string, date date, sales bigint")
    models = T.fit_models(series, ["k"])
    fc = T.forecast(models, ["k"], 30)
    b = fc.filter(F.col("k") == "b").orderBy("date").collect()
    assert len(b) == 30 and all(r["forecast"] == 4.0 for r in b)
    assert b[0]["date"] == dt.date(2024, 1, 2)
    a = fc.filter(F.col("k") == "a").orderBy("date").collect()
    m = models.filter(F.col("k") == "a").first()
    want = T.forecast_path(m["last_sales"], m["phi"], m["next_diff"], 30)
    assert [r["forecast"] for r in a] == pytest.approx(list(want))
    assert a[0]["date"] == start + dt.timedelta(days=len(y))


def _fixed_point(rows):
    pts = np.array([[r[z] for z in S.Z_FEATURES] for r in rows])
    labels = np.array([r["segment"] for r in rows])
    centers = {s: pts[labels == s].mean(axis=0) for s in set(labels)}
    for p, s in zip(pts, labels):
        own = ((p - centers[s]) ** 2).sum()
        for c in centers.values():
            assert own <= ((p - c) ** 2).sum() + 1e-9
    return centers


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, center in enumerate([(0, 0, 0, 0), (10, 0, 0, 0), (0, 10, 0, 0), (0, 0, 10, 10)]):
        for i in range(50):
            v = np.array(center) + rng.normal(0, 0.3, 4)
            rows.append((g * 100 + i, *map(float, v)))
    scaled = spark.createDataFrame(rows, "txn_id long, z_total_items double, z_unique_items double, z_purchase_frequency double, z_avg_basket_size double")
    out = S.kmeans_segments(scaled, 4).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["txn_id"] // 100, set()).add(r["segment"])
    assert all(len(s) == 1 for s in groups.values())
    assert len({next(iter(s)) for s in groups.values()}) == 4
    centers = _fixed_point(out)
    ordered = [tuple(centers[s]) for s in sorted(centers)]
    assert ordered == sorted(ordered)


def test_kmeans_on_transactions_is_a_fixed_point(spark, sf0001):
    from basketlens.plans import segments as P

    rows = P.kmeans_segments(spark, sf0001).collect()
    scaled = {r["txn_id"]: r for r in P.standardize_features(spark, sf0001).collect()}
    joined = [dict(scaled[r["txn_id"]].asDict(), segment=r["segment"]) for r in rows if r["segment"] is not None]
    _fixed_point(joined)
    assert len({r["segment"] for r in joined}) == 4
