"""Spatial jobs: shape measures, neighbour pairs, clusters, catchment graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import lenient_int
from notilake.operators import clustering, geometry, graph
from notilake.plans.model import Lake


def polygon_measures(spark: SparkSession, root: str) -> DataFrame:
    """Area, perimeter and centroid of each city shape from its boundary rings."""
    return geometry.polygon_measures(Lake(spark, root).raw("city_rings"))


def centroid_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Distance between exported and computed centroids, and the area ratio."""
    lake = Lake(spark, root)
    shapes = geometry.polygon_measures(lake.raw("city_rings"))
    coords = lake.raw("coordinates").select("CODIGO_MUN", "xcoord", "ycoord", "area_perimeter_area").distinct()
    joined = coords.join(shapes, coords["CODIGO_MUN"] == shapes["shape_id"].cast("double"))
    dist = F.sqrt((F.col("xcoord") - F.col("centroid_x")) ** 2 + (F.col("ycoord") - F.col("centroid_y")) ** 2)
    base = F.when(F.col("area_perimeter_area") != 0, F.col("area_perimeter_area"))
    return joined.select(
        "shape_id", "xcoord", "ycoord", "area_perimeter_area", dist.alias("distance"),
        F.try_divide(F.col("area"), base).alias("area_ratio"),
    )


def _city_points(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).city_lookup.select("key_3", "latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).distinct()


def nearby_city_pairs(spark: SparkSession, root: str, d: float = 0.1) -> DataFrame:
    """City pairs whose centroids lie within ``d`` degrees (grid-bucketed join)."""
    pts = _city_points(spark, root).select(
        "key_3", F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y")
    )
    pairs = geometry.pairs_within(pts, d, id_col="key_3")
    return pairs.select(F.col("a_id").alias("key_3_a"), F.col("b_id").alias("key_3_b"), "distance")


def city_kmeans_clusters(spark: SparkSession, root: str, k: int = 12) -> DataFrame:
    """Cities grouped into ``k`` geographic clusters around their mean centres."""
    pts = _city_points(spark, root).select(
        "key_3", "latitude", "longitude",
        F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y"),
    )
    out = clustering.kmeans(pts, k)
    return out.select("key_3", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster"),
                      "centre_x", "centre_y")


def unit_city_components(spark: SparkSession, root: str) -> DataFrame:
    """Cities linked through health units that notify patients from both."""
    notes = Lake(spark, root).raw("notifications")
    edges = notes.select(
        lenient_int("CO_MUN_NOT").alias("city_code"), lenient_int("CO_UNI_NOT").alias("unit")
    ).where(F.col("city_code").isNotNull() & F.col("unit").isNotNull())
    comps = graph.bipartite_components(edges, "city_code", "unit")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("n_cities_in_component"))
    return comps.join(sizes, "component").select(
        F.col("city_code").cast("int").alias("city_code"), F.col("component").cast("int").alias("component"),
        "n_cities_in_component",
    )


def locate_city_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Each centroid of the map export with the city shapes in which it lies, NULL if in none."""
    lake = Lake(spark, root)
    points = lake.raw("coordinates").select("CODIGO_MUN", "xcoord", "ycoord").distinct()
    held = geometry.shapes_holding(points.toDF("id", "x", "y"), lake.raw("city_rings"))
    same = (F.col("xcoord") == F.col("x")) & (F.col("ycoord") == F.col("y"))
    return points.join(held, same, "left").select(
        "CODIGO_MUN", "xcoord", "ycoord", "shape_id",
        F.coalesce(F.col("shape_id").cast("double") == F.col("CODIGO_MUN"), F.lit(False)).alias("is_own"))
