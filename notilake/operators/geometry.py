"""Planar measures of city shapes and a distance-bounded neighbour join.

Ring measures use Spark's higher-order array functions (``zip_with``,
``aggregate``), so each ring is measured inside the JVM in one pass over
its points, and shapes are summed with an ordinary grouped aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notilake.sources import storage


def _sum(arr: Column, field: str) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, s: acc + s[field])


def ring_measures(rings: DataFrame) -> DataFrame:
    """Per ring: absolute shoelace area, length and centroid.

    Rings repeat their first point last and may run either way round; the
    signed area makes the centroid formula orientation-free.
    """
    n = F.size("points")
    segs = F.zip_with(
        F.slice("points", 1, n - 1),
        F.slice("points", 2, n - 1),
        lambda p, q: F.struct(
            (p["x"] * q["y"] - q["x"] * p["y"]).alias("cross"),
            F.sqrt((q["x"] - p["x"]) ** 2 + (q["y"] - p["y"]) ** 2).alias("len"),
            ((p["x"] + q["x"]) * (p["x"] * q["y"] - q["x"] * p["y"])).alias("cx"),
            ((p["y"] + q["y"]) * (p["x"] * q["y"] - q["x"] * p["y"])).alias("cy"),
        ),
    )
    has_null = F.exists("points", lambda p: p.isNull() | p["x"].isNull() | p["y"].isNull())
    measured = rings.select(
        "shape_id", "ring_no", "is_hole", has_null.alias("has_null"), segs.alias("segs")
    ).select(
        "shape_id", "ring_no", "is_hole", "has_null",
        _sum(F.col("segs"), "cross").alias("a2"),
        _sum(F.col("segs"), "len").alias("length"),
        _sum(F.col("segs"), "cx").alias("sx"),
        _sum(F.col("segs"), "cy").alias("sy"),
    )
    nonzero = F.when(F.col("a2") != 0, F.col("a2"))
    return measured.select(
        "shape_id", "ring_no", "is_hole", "has_null",
        (F.abs("a2") / 2).alias("area"),
        F.col("length"),
        (F.col("sx") / (3 * nonzero)).alias("cx"),
        (F.col("sy") / (3 * nonzero)).alias("cy"),
    )


def polygon_measures(rings: DataFrame) -> DataFrame:
    """Per shape: area (holes subtract), perimeter (all rings) and centroid.

    The centroid is the area-weighted mean of ring centroids, holes
    weighted negatively; NULL for a shape of zero area or with a ring that
    has a missing point (whose measures are then unknown as well).
    """
    r = ring_measures(rings)
    w = F.when(F.col("is_hole"), -F.col("area")).otherwise(F.col("area"))
    agg = r.groupBy("shape_id").agg(
        F.max(F.col("has_null").cast("int")).alias("bad"),
        F.sum(w).alias("area"),
        F.sum("length").alias("perimeter"),
        F.sum(F.coalesce(w * F.col("cx"), F.lit(0.0))).alias("mx"),
        F.sum(F.coalesce(w * F.col("cy"), F.lit(0.0))).alias("my"),
    )
    ok = F.col("bad") == 0
    area = F.when(ok, F.col("area"))
    return agg.select(
        "shape_id",
        area.alias("area"),
        F.when(ok, F.col("perimeter")).alias("perimeter"),
        F.try_divide(F.col("mx"), F.when(area != 0, area)).alias("centroid_x"),
        F.try_divide(F.col("my"), F.when(area != 0, area)).alias("centroid_y"),
    )


def pairs_within(points: DataFrame, d: float, id_col: str = "id", x: str = "x", y: str = "y") -> DataFrame:
    """Pairs of points at planar distance at most ``d``, first id below second.

    Points are bucketed into square cells of side ``d``; each point is
    matched only against points of its own and the eight neighbouring
    cells through an equi-join on the cell, so the work grows with the
    number of close pairs, not with the square of the points.
    """
    cells = points.select(
        F.col(id_col).alias("a_id"), F.col(x).alias("ax"), F.col(y).alias("ay"),
        F.floor(F.col(x) / d).alias("cx"), F.floor(F.col(y) / d).alias("cy"),
    )
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = cells.select(
        F.col("a_id").alias("b_id"), F.col("ax").alias("bx"), F.col("ay").alias("by"),
        F.explode(offsets).alias("o"), "cx", "cy",
    ).select("b_id", "bx", "by", (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"))
    joined = cells.join(probes, ["cx", "cy"]).where(F.col("a_id") < F.col("b_id"))
    dist = F.sqrt((F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2)
    return joined.select("a_id", "b_id", dist.alias("distance")).where(F.col("distance") <= d)


def crossings(points: Column, x: Column, y: Column) -> Column:
    """How many sides of a ring a ray from (x, y) to the right crosses; odd inside."""
    sides = F.arrays_zip(points.alias("a"), F.concat(F.slice(points, 2, F.size(points)), F.slice(points, 1, 1)).alias("b"))

    def crossed(side: Column) -> Column:
        a, b = side["a"], side["b"]
        at = a["x"] + F.try_divide((y - a["y"]) * (b["x"] - a["x"]), b["y"] - a["y"])
        return F.coalesce(((a["y"] > y) != (b["y"] > y)) & (x < at), F.lit(False))

    return F.size(F.filter(sides, crossed))


def shapes_holding(points: DataFrame, rings: DataFrame, cell: float = 0.5) -> DataFrame:
    """Each point (x, y) with every shape in which it lies: inside an outer ring and in no hole.

    Rings are listed under the grid cells that their bounding box touches, so a point is
    tested only against rings near it.  Rings with a missing coordinate are ignored.
    """
    whole = rings.where(F.forall("points", lambda p: p["x"].isNotNull() & p["y"].isNotNull()) & (F.size("points") > 0))
    box = {f"{f}_{c}": getattr(F, f"array_{f}")(F.col("points")[c]) for f in ("min", "max") for c in ("x", "y")}
    for c in ("x", "y"):
        box[f"cell_{c}"] = F.explode(F.sequence(F.floor(F.col(f"min_{c}") / cell), F.floor(F.col(f"max_{c}") / cell)))
    near = whole
    for name, value in box.items():
        near = near.withColumn(name, value)
    probes = points.select("x", "y").distinct().withColumns({f"cell_{c}": F.floor(F.col(c) / cell) for c in ("x", "y")})
    inside = near.join(probes, ["cell_x", "cell_y"]).where("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y").where(
        crossings(F.col("points"), F.col("x"), F.col("y")) % 2 == 1)
    return inside.groupBy("x", "y", "shape_id").agg(F.bool_or("is_hole").alias("in_hole")).where("NOT in_hole").drop("in_hole")


EARTH_RADIUS_KM = 6371.0
FIRST_REACH = 1 / 64  # of the earth's radius, about 100 km


def _on_unit_sphere(points: DataFrame) -> DataFrame:
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return points.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two points in degrees."""
    a, b = F.radians(lat_a.cast("double")), F.radians(lat_b.cast("double"))
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * (
        F.sin(F.radians(lon_b.cast("double") - lon_a.cast("double")) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_on_sphere(points: DataFrame, targets: DataFrame, id_col: str) -> DataFrame:
    """Each point's nearest target (``nearest``, the least id if equally near) and its ``distance_km``.

    Both frames have ``id_col``, ``latitude`` and ``longitude``.  Points look
    for targets in the cubes around them; those that find none within the
    cubes' side look again with the side doubled, until it spans the sphere.
    Both results are NULL when there are no targets.
    """
    storage.checkpoint_root(points.sparkSession)
    targets = _on_unit_sphere(targets).select(
        F.col(id_col).alias("t_id"), F.col("latitude").alias("t_lat"), F.col("longitude").alias("t_lon"),
        *[F.col(c).alias(f"t{c}") for c in ("_x", "_y", "_z")]).checkpoint()
    left = _on_unit_sphere(points).checkpoint()
    axes, around = ("_x", "_y", "_z"), F.array(*[F.lit(i) for i in (-1, 0, 1)])
    found, reach = [], FIRST_REACH
    while reach <= 4 and not left.isEmpty():
        probes = left
        for c in axes:
            probes = probes.withColumn("_step", F.explode(around)).withColumn(
                f"cell{c}", F.floor(F.col(c) / reach) + F.col("_step"))
        cells = targets.withColumns({f"cell{c}": F.floor(F.col(f"t{c}") / reach) for c in axes})
        apart = sum((F.col(c) - F.col(f"t{c}")) ** 2 for c in axes)
        km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("t_lat"), F.col("t_lon"))
        keys = [id_col, "latitude", "longitude"]
        hits = probes.join(cells, [f"cell{c}" for c in axes]).where(apart <= reach ** 2).groupBy(*keys).agg(
            F.min(F.struct(km.alias("km"), "t_id")).alias("best")).checkpoint()
        found.append(hits.select(*keys, F.col("best.t_id").alias("nearest"), F.col("best.km").alias("distance_km")))
        left = left.join(hits, keys, "left_anti").checkpoint()
        reach *= 2
    none = left.select(id_col, "latitude", "longitude", F.lit(None).cast("string").alias("nearest"),
                       F.lit(None).cast("double").alias("distance_km"))
    return reduce(DataFrame.unionByName, found, none)
