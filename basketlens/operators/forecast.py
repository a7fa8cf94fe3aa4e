"""ARIMA(1,1,1) fits and forecasts, one model per series key.

Spark builds the daily series (one row per key and observed date) and fits
all keys in parallel with ``applyInPandas``: one group is one series, whose
length is bounded by the number of observed days, never by the data size.
Series too short to fit (fewer than three points) or with constant
differences never reach Python; they repeat their last value.

The model: ``w_t = y_t - y_(t-1)``, ``w_t = phi w_(t-1) + e_t + theta e_(t-1)``,
no constant. The exact Gaussian likelihood comes from the innovations
recursion: starting from ``p = 0`` and ``r = (1 + 2 phi theta + theta^2) /
(1 - phi^2)``, each ``w`` gives ``e = w - p``, then ``p = phi w + theta e / r``
and ``r = 1 + theta^2 - theta^2 / r``. With ``sigma2`` profiled out the fit
minimises ``log(mean(e^2 / r)) + mean(log r)`` over the open square
``(-1, 1)^2`` by a vectorised grid search refined around the best point.
The h-step forecast is ``y_n + p (1 - phi^h) / (1 - phi)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE = 0.9995


def _profile(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Profile objective, sigma2 and last one-step forecast for arrays of (phi, theta)."""
    p = np.zeros_like(phi)
    r = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    sse = np.zeros_like(phi)
    slog = np.zeros_like(phi)
    th2 = theta**2
    for x in w:
        e = x - p
        sse += e * e / r
        slog += np.log(r)
        p = phi * x + theta * e / r
        r = 1 + th2 - th2 / r
    n = len(w)
    sigma2 = sse / n
    with np.errstate(divide="ignore"):
        obj = np.log(sigma2) + slog / n
    return obj, sigma2, p


def fit_arima111(y: np.ndarray) -> tuple[float, float, float, float]:
    """Maximum-likelihood ``(phi, theta, sigma2, next_diff)`` for one series."""
    w = np.diff(np.asarray(y, dtype=float))
    if len(y) < 3 or np.all(w == w[0]):
        return 0.0, 0.0, 0.0, 0.0
    # Two passes of a 41 x 41 grid: steps of 0.05, then 0.0025 around the
    # best point. Near the optimum the log-likelihood changes by about
    # n * step^2 / 8, well under 0.01 for a few years of daily data.
    bp, bt, half = 0.0, 0.0, EDGE
    for _ in range(2):
        gp = np.clip(np.linspace(bp - half, bp + half, 41), -EDGE, EDGE)
        gt = np.clip(np.linspace(bt - half, bt + half, 41), -EDGE, EDGE)
        phi, theta = np.meshgrid(gp, gt, indexing="ij")
        phi, theta = phi.ravel(), theta.ravel()
        obj, _, _ = _profile(w, phi, theta)
        i = int(np.nanargmin(obj))
        bp, bt = phi[i], theta[i]
        half = 0.05
    _, sigma2, p = _profile(w, np.array([bp]), np.array([bt]))
    return float(bp), float(bt), float(sigma2[0]), float(p[0])


def forecast_path(last: float, phi: float, next_diff: float, horizon: int) -> np.ndarray:
    h = np.arange(1, horizon + 1, dtype=float)
    if next_diff == 0.0:
        return np.full(horizon, float(last))
    return last + next_diff * (1 - phi**h) / (1 - phi)


def _model_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(
        keys
        + [
            T.StructField("phi", T.DoubleType()),
            T.StructField("theta", T.DoubleType()),
            T.StructField("sigma2", T.DoubleType()),
            T.StructField("next_diff", T.DoubleType()),
            T.StructField("n_obs", T.LongType()),
            T.StructField("last_date", T.DateType()),
            T.StructField("last_sales", T.LongType()),
        ]
    )


def fit_models(series: DataFrame, keys: list[str], value: str = "sales") -> DataFrame:
    """One ARIMA(1,1,1) model per key of a ``keys..., date, value`` series.

    Returns ``keys..., phi, theta, sigma2, next_diff, n_obs, last_date, last_sales``.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = _model_schema(key_fields)
    if not keys:
        # A single series is one group; short and constant cases are handled in Python.
        to_fit, group_keys, simple = series.withColumn("_all", F.lit(0)), ["_all"], None
    else:
        # Series that cannot be fitted are answered in the JVM; only the rest go to Python.
        by_key = Window.partitionBy(*keys).orderBy("date")
        diffs = (
            series.withColumn("w", F.col(value) - F.lag(value).over(by_key))
            .groupBy(*keys)
            .agg(
                F.min("w").alias("w_lo"), F.max("w").alias("w_hi"), F.count(F.lit(1)).alias("n_obs"),
                F.max_by(F.col(value), F.col("date")).alias("last_sales"), F.max("date").alias("last_date"),
            )
        )
        short = (F.col("n_obs") < 3) | (F.col("w_lo") == F.col("w_hi"))
        simple = diffs.filter(short).select(
            *keys, F.lit(0.0).alias("phi"), F.lit(0.0).alias("theta"), F.lit(0.0).alias("sigma2"),
            F.lit(0.0).alias("next_diff"), F.col("n_obs").cast("long"), "last_date",
            F.col("last_sales").cast("long"),
        )
        to_fit = series.join(diffs.filter(~short).select(*keys), keys, "left_semi")
        group_keys = keys

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf[value].to_numpy(dtype=float)
        phi, theta, sigma2, p = fit_arima111(y)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(
            phi=phi, theta=theta, sigma2=sigma2, next_diff=p, n_obs=len(y),
            last_date=pdf["date"].iloc[-1], last_sales=int(y[-1]),
        )
        return pd.DataFrame([row], columns=schema.fieldNames())

    # Fitting is CPU-heavy and the series table is small, so adaptive
    # execution would coalesce it into one task; an explicit partition count
    # by key keeps the fits spread over the cluster.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    fitted = to_fit.repartition(parts, *group_keys).groupBy(*group_keys).applyInPandas(fit_group, schema)
    return fitted if simple is None else fitted.unionByName(simple)


def forecast(models: DataFrame, keys: list[str], horizon: int = 30) -> DataFrame:
    """``keys..., date, forecast`` for ``h = 1..horizon`` after each key's last date."""
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    steps = models.select(*keys, "phi", "next_diff", "last_date", "last_sales", h)
    phi = F.col("phi")
    path = F.when(F.col("next_diff") == 0, F.col("last_sales").cast("double")).otherwise(
        F.col("last_sales") + F.col("next_diff") * (1 - F.pow(phi, F.col("h"))) / (1 - phi)
    )
    return steps.select(*keys, F.date_add("last_date", F.col("h")).alias("date"), path.alias("forecast"))
