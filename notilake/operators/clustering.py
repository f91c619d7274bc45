"""k-means of points in the plane, run to a fixed point.

Seeds come from Spark ML's k-means (k-means|| initialisation); Lloyd
rounds then continue until the centres stop moving, so each centre is the
mean of its members and each point lies nearest its own centre.  Only the
``k`` centres travel to the driver between rounds.  An empty cluster is
re-seeded with the point farthest from its centre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notilake.sources import storage


def _nearest(centres: list[tuple[float, float]], x: Column, y: Column) -> Column:
    """Index of the nearest centre (lowest index on ties), as a JVM expression."""
    cands = [
        F.struct(((x - F.lit(cx)) ** 2 + (y - F.lit(cy)) ** 2).alias("d"), F.lit(i).alias("i"))
        for i, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*cands))["i"]


def _seed(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-12).fit(vec)
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def _farthest(assigned: DataFrame, centres: list[tuple[float, float]], n: int) -> list[tuple[float, float]]:
    """The ``n`` points farthest from their own centre (a distributed top-n)."""
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    far = assigned.select("x", "y", ((F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2).alias("d")).distinct()
    return [(r["x"], r["y"]) for r in far.orderBy(F.col("d").desc(), "x", "y").limit(n).collect()]


def kmeans(points: DataFrame, k: int, seed: int = 7, tol: float = 1e-12) -> DataFrame:
    """Assign each (x, y) point a cluster in 0..k-1 with the cluster's centre.

    With at least ``k`` distinct positions all ``k`` clusters are
    non-empty.  Returns the input columns plus ``cluster``, ``centre_x``
    and ``centre_y``.
    """
    storage.checkpoint_root(points.sparkSession)
    pts = points.checkpoint()
    target = pts.select("x", "y").distinct().limit(k).count()
    centres = _seed(pts.select("x", "y"), target, seed)[:target] if target else []
    while True:
        if len(centres) < target:
            assigned = pts.withColumn("cluster", _nearest(centres, F.col("x"), F.col("y")))
            centres = centres + _farthest(assigned, centres, target - len(centres))
        assigned = pts.withColumn("cluster", _nearest(centres, F.col("x"), F.col("y")))
        stats = assigned.groupBy("cluster").agg(F.avg("x").alias("mx"), F.avg("y").alias("my")).collect()
        means = {r["cluster"]: (r["mx"], r["my"]) for r in stats}
        empty = [i for i in range(len(centres)) if i not in means]
        new = [means.get(i, centres[i]) for i in range(len(centres))]
        if empty:
            spots = _farthest(assigned, centres, len(empty))
            for i, spot in zip(empty, spots):
                new[i] = spot
        moved = max((abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(new, centres)), default=0.0)
        centres = new
        if not empty and moved <= tol:
            break
    cx = F.array(*[F.lit(c[0]) for c in centres])
    cy = F.array(*[F.lit(c[1]) for c in centres])
    out = pts.withColumn("cluster", _nearest(centres, F.col("x"), F.col("y")))
    return out.withColumn("centre_x", F.element_at(cx, F.col("cluster") + 1)).withColumn(
        "centre_y", F.element_at(cy, F.col("cluster") + 1)
    )
