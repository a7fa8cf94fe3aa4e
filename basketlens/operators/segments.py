"""Behaviour segments: purchase features, z-scaling and k-means.

Features per key (a transaction, or a loyalty card): lines with an item,
distinct items, first and last sale time, the span in fractional days (0
replaced by 1) and items per day of span. They are z-scaled with the
population deviation and clustered by MLlib k-means (k-means|| start).
MLlib stops on a tolerance, so its final centres may not be the means of
its final assignment; exact Lloyd steps, each one distributed pass, continue
until the assignment is a fixed point. An empty segment starts anew at the
point farthest from its centre. Segments are then numbered
by ascending centroid.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.stats import standardize
from basketlens.functions.timestamps import elapsed_micros

FEATURES = ["total_items", "unique_items", "purchase_frequency", "avg_basket_size"]
Z_FEATURES = [f"z_{f}" for f in FEATURES]

MICROS_PER_DAY = 86_400_000_000.0


def purchase_features(timed: DataFrame, key: str = "txn_id", bounded: bool | None = None) -> DataFrame:
    """Per non-null key: lines with an item, distinct items, first and last ``ts``.

    Lines are counted per key and item, then per key, so no key ever collects
    its items. A transaction is a bounded group (at most a catering order), so
    its lines are brought together once for both counts. Other keys, such as a
    loyalty card that may hold a large share of all lines, are combined map-side.
    """
    if bounded is None:
        bounded = key == "txn_id"
    keyed = timed.filter(F.col(key).isNotNull())
    if bounded:
        keyed = keyed.repartition(key)
    per_item = keyed.groupBy(key, "item").agg(
        F.count("item").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    return per_item.groupBy(key).agg(
        F.sum("n").cast("long").alias("total_items"),
        F.count("item").alias("unique_items"),
        F.min("lo").alias("first_purchase"),
        F.max("hi").alias("last_purchase"),
    )


def purchase_rates(features: DataFrame) -> DataFrame:
    """Adds the span in fractional days (0 made 1) and items per day of span."""
    span = elapsed_micros(F.col("first_purchase"), F.col("last_purchase")) / F.lit(MICROS_PER_DAY)
    freq = F.when(span == 0, F.lit(1.0)).otherwise(span)
    return features.withColumn("purchase_frequency", freq).withColumn(
        "avg_basket_size", F.col("total_items") / F.col("purchase_frequency")
    )


def standardize_features(rates: DataFrame, key: str = "txn_id", keep: bool = False) -> DataFrame:
    """``z_<feature>`` for each feature over all rows; deviation 0 gives 0, null stays null."""
    # One scalar subquery holds the mean and deviation of every feature.
    allstats = rates.agg(
        F.struct(
            *[
                F.struct(F.avg(F.col(f).cast("double")).alias("mean"), F.stddev_pop(F.col(f).cast("double")).alias("sd")).alias(f)
                for f in FEATURES
            ]
        )
    ).scalar()
    zs = [standardize(F.col(f).cast("double"), allstats.getField(f)).alias(f"z_{f}") for f in FEATURES]
    return rates.select("*", *zs) if keep else rates.select(key, *zs)


def _sq_dist(center: list[float]) -> Column:
    gaps = [F.col(z) - F.lit(float(c)) for z, c in zip(Z_FEATURES, center)]
    return sum((gap * gap for gap in gaps), F.lit(0.0))


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre (the first on a tie)."""
    dists = F.array(*[F.struct(_sq_dist(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)])
    return F.array_min(dists).getField("i")


def _means(points: DataFrame, label: str) -> list[tuple[int, list[float]]]:
    rows = points.groupBy(label).agg(*[(F.sum(F.col(z) * F.col("weight")) / F.sum("weight")).alias(z) for z in Z_FEATURES]).collect()
    return sorted((int(r[label]), [float(r[z]) for z in Z_FEATURES]) for r in rows)


def _farthest(points: DataFrame, centers: list[list[float]]) -> list[float] | None:
    """The point farthest from its nearest centre; None if every point lies on one."""
    gap = F.least(*[_sq_dist(c) for c in centers]) if len(centers) > 1 else _sq_dist(centers[0])
    row = points.select(*Z_FEATURES, gap.alias("gap")).orderBy(F.desc("gap"), *Z_FEATURES).first()
    return [float(row[z]) for z in Z_FEATURES] if row["gap"] > 1e-18 else None


def kmeans_segments(scaled: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Adds ``segment`` (0..k-1, by ascending centroid) to rows with all four z-features.

    Rows with a null z-feature get a null segment. Equal points count once, with
    their number as weight. Only the k centroids reach the driver.
    """
    complete = F.lit(True)
    for z in Z_FEATURES:
        complete = complete & F.col(z).isNotNull()
    points = scaled.filter(complete).groupBy(*Z_FEATURES).agg(F.count("*").cast("double").alias("weight")).persist()
    if points.limit(1).count() == 0:
        points.unpersist()
        return scaled.withColumn("segment", F.lit(None).cast("int"))
    vectors = VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6, featuresCol="features", weightCol="weight").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    # Lloyd steps to an exact fixed point: take the means of the current
    # assignment; stop once assigning to those means moves no point.
    # Rounding may make the last means alternate, so a repeated set ends it too.
    seen: set[str] = set()
    while repr(centers) not in seen:
        seen.add(repr(centers))
        means = [c for _, c in _means(points.withColumn("segment", _nearest(centers)), "segment")]
        reseeded = False
        while len(means) < k and (far := _farthest(points, means)) is not None:
            means, reseeded = [*means, far], True
        settled = not reseeded and len(means) == len(centers)
        settled = settled and not points.filter(_nearest(centers) != _nearest(means)).limit(1).count()
        centers = means
        if settled:
            break
    points.unpersist()
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    return scaled.withColumn("segment", F.when(complete, _nearest([centers[i] for i in order])).cast("int"))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Mean unscaled features per segment, rounded half to even to two decimals."""
    return (
        segmented.filter(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(*[(F.bround(F.avg(f) * 100, 0) / 100).alias(f) for f in FEATURES])
    )
