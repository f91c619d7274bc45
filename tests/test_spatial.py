"""Shape measures, neighbour pairs, clusters and catchment components."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from notilake.operators import clustering, geometry, graph
from notilake.plans import spatial

RING = "shape_id bigint, ring_no int, is_hole boolean, points array<struct<x: double, y: double>>"


def pts(*xy):
    return [(float(x), float(y)) for x, y in xy]


def test_triangle_either_direction(spark):
    tri = pts((0, 0), (4, 0), (0, 3), (0, 0))
    rings = spark.createDataFrame([(1, 1, False, tri), (2, 1, False, list(reversed(tri)))], RING)
    for r in geometry.polygon_measures(rings).collect():
        assert r.area == pytest.approx(6) and r.perimeter == pytest.approx(12)
        assert r.centroid_x == pytest.approx(4 / 3) and r.centroid_y == pytest.approx(1)


def test_square_with_hole(spark):
    outer = pts((0, 0), (4, 0), (4, 4), (0, 4), (0, 0))
    hole = pts((1, 1), (1, 3), (3, 3), (3, 1), (1, 1))
    rings = spark.createDataFrame([(7, 1, False, outer), (7, 2, True, hole)], RING)
    r = geometry.polygon_measures(rings).first()
    assert (r.area, r.perimeter) == (pytest.approx(12), pytest.approx(24))
    assert (r.centroid_x, r.centroid_y) == (pytest.approx(2), pytest.approx(2))


def test_zero_area_gives_null_centroid(spark):
    flat = pts((0, 0), (2, 0), (0, 0))
    r = geometry.polygon_measures(spark.createDataFrame([(3, 1, False, flat)], RING)).first()
    assert r.area == 0 and r.perimeter == pytest.approx(4) and r.centroid_x is None


def test_centroid_consistency(spark, tmp_path):
    # Made-up shapes: a 2 x 2 square whose exported centre is off by (3, 4), a code without shape, a repeated row.
    square = pts((0, 0), (2, 0), (2, 2), (0, 2), (0, 0))
    spark.createDataFrame([(1, 1, False, square), (2, 1, False, square)], RING).write.parquet(f"{tmp_path}/city_rings.parquet")
    places = [(1.0, 4.0, 5.0, 8.0), (1.0, 4.0, 5.0, 8.0), (2.0, None, 1.0, 0.0), (3.0, 1.0, 1.0, 1.0)]
    columns = "CODIGO_MUN double, xcoord double, ycoord double, area_perimeter_area double"
    others = [F.lit("a").alias(c) for c in ("GRANDES_RE", "NOME_UF", "NOME_MESOR", "NOME_MICRO", "NOME_MUNIC")]
    numbers = [F.lit(1.0).alias(c) for c in ("CODIGO_UF", "area_perimeter_perimeter")]
    spark.createDataFrame(places, columns).select("*", *others, *numbers).write.parquet(f"{tmp_path}/coordinates.parquet")
    got = {tuple(r) for r in spatial.centroid_consistency(spark, str(tmp_path)).collect()}
    assert got == {(1, 4.0, 5.0, 8.0, 5.0, 0.5), (2, None, 1.0, 0.0, None, None)}


def test_pairs_within_matches_brute_force(spark):
    rng = random.Random(5)
    points = [(f"p{i:03d}", rng.uniform(-1, 1), rng.uniform(-1, 1)) for i in range(300)]
    points += [("p000", points[0][1], points[0][2]), ("dup", points[1][1], points[1][2])]  # odd rows: repeats
    d = 0.1
    want = sorted(
        (a, b, math.dist((ax, ay), (bx, by)))
        for a, ax, ay in points for b, bx, by in points
        if a < b and math.dist((ax, ay), (bx, by)) <= d
    )
    df = spark.createDataFrame(points, "id string, x double, y double")
    got = sorted(tuple(r) for r in geometry.pairs_within(df, d).collect())
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert all(math.isclose(g[2], w[2]) for g, w in zip(got, want))


def test_kmeans_fixed_point(spark):
    rng = random.Random(3)
    centres = [(0, 0), (5, 5), (-5, 4)]
    rows = [(i, cx + rng.gauss(0, 1), cy + rng.gauss(0, 1)) for i in range(300) for cx, cy in [centres[i % 3]]]
    rows += [(900, 0.0, 0.0), (901, 0.0, 0.0)]  # odd rows: a repeated position
    df = spark.createDataFrame(rows, "id int, x double, y double")
    out = clustering.kmeans(df, 4).collect()
    cl = {}
    for r in out:
        cl.setdefault(r.cluster, []).append(r)
    assert len(cl) == 4
    cents = {}
    for c, members in cl.items():
        mx = sum(m.x for m in members) / len(members)
        my = sum(m.y for m in members) / len(members)
        assert members[0].centre_x == pytest.approx(mx, abs=1e-6)
        assert members[0].centre_y == pytest.approx(my, abs=1e-6)
        cents[c] = (mx, my)
    for r in out:
        own = (r.x - cents[r.cluster][0]) ** 2 + (r.y - cents[r.cluster][1]) ** 2
        assert all(own <= (r.x - cx) ** 2 + (r.y - cy) ** 2 + 1e-6 for cx, cy in cents.values())


def union_find_components(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for city, unit in edges:
        parent[find(("c", city))] = find(("u", unit))
    groups = {}
    for city, _ in edges:
        groups.setdefault(find(("c", city)), set()).add(city)
    return {c: min(g) for g in groups.values() for c in g}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(60), rng.randrange(40)) for _ in range(70)]
    edges += [(100 + i, 500 + i) for i in range(10)] + [(100 + i + 1, 500 + i) for i in range(10)]  # a chain
    edges += edges[:5]  # odd rows: repeated edges
    df = spark.createDataFrame(edges, "city int, unit int")
    got = {r.city: r.component for r in graph.bipartite_components(df, "city", "unit").collect()}
    assert got == union_find_components(edges)


def test_unit_city_components_on_tables(spark, small_root):
    out = spatial.unit_city_components(spark, small_root)
    sizes = out.groupBy("component").agg(F.count("*").alias("n"), F.max("n_cities_in_component").alias("m"))
    assert sizes.where(F.col("n") != F.col("m")).count() == 0
    assert out.where(F.col("component") > F.col("city_code")).count() == 0
