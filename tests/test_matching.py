"""Joins in time and space, similar names and stored summaries, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from conftest import duck, rows_of
from pyspark.sql import functions as F

from notilake.functions import lenient_int, parse_day_first_date
from notilake.operators import geometry
from notilake.operators.similar_text import nearest_texts
from notilake.operators.temporal import latest_before, latest_covering
from notilake.plans import approx, diagnostics, spatial
from notilake.plans.lake_sql import day_rule, int_rule
from notilake.plans.model import Lake
from notilake.streaming import jobs

START = dt.date(2020, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def timed(spark):
    """Made-up rows: one very frequent key, ties, missing keys and days, a stay of several thousand years."""
    rnd = random.Random(2)
    keys, days = [1] * 8 + [2, 3, None], [None, *range(60)]
    rows = [(rnd.choice(keys), day(rnd.choice(days))) for _ in range(600)]
    stays = [(rnd.choice(keys), day(a := rnd.choice(days)), day(None if a is None else a + rnd.choice([-1, 0, 0, 1, 5, 40, 300])))
             for _ in range(60)]
    stays.append((3, dt.date(1, 1, 1), dt.date(9999, 12, 31)))
    return (rows, spark.createDataFrame(rows, "k int, d date")), (stays, spark.createDataFrame(stays, "k int, first date, last date"))


def test_latest_before(timed):
    (rows, df), (stays, stays_df) = timed
    events = stays_df.select("k", F.col("first").alias("d"))

    def want(k, d):
        found = [a for j, a, _ in stays if None not in (k, d, a) and j == k and 1 <= (d - a).days <= 10]
        return k, d, max(found, default=None)

    assert rows_of(latest_before(df, events, "k", "d", 10, "found").select("k", "d", "found")) == sorted(
        [want(*r) for r in rows], key=lambda t: tuple((x is None, str(x)) for x in t))


def test_latest_covering(timed):
    (rows, df), (stays, stays_df) = timed

    def want(k, d):
        found = [a for j, a, b in stays if None not in (k, d, a, b) and j == k and a <= d <= b]
        return k, d, max(found, default=None)

    assert rows_of(latest_covering(df, stays_df, "k", "d", "first", "last", "found").select("k", "d", "found")) == sorted(
        [want(*r) for r in rows], key=lambda t: tuple((x is None, str(x)) for x in t))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts(spark):
    rnd = random.Random(4)
    made = {(g, "".join(rnd.choices("abcé", k=rnd.randint(0, 6)))) for g in "xy" for _ in range(60)}
    names, targets = [m for m in made if rnd.random() < 0.5], [m for m in made if rnd.random() < 0.3]
    got = nearest_texts(*[spark.createDataFrame(r, "g string, t string") for r in (names, targets)], "g", "t", 2)
    want = set()
    for g, t in names:
        near = {b: edits(t, b) for h, b in targets if h == g}
        least = min(near.values(), default=9)
        want |= {(g, t, b, n) for b, n in near.items() if n == least <= 2}
    assert {(r.g, r.t, r.nearest, r.distance) for r in got.collect()} == want


def test_misspelled_cities_find_their_city(spark, mid_root):
    """Errors of one or two letters planted in city names; the city meant is always among those found."""
    found = diagnostics.match_misspelled_cities(spark, mid_root).collect()
    reported = diagnostics.unmatched_notification_cities(spark, mid_root).where(
        "sg_uf_not IS NOT NULL AND id_municip IS NOT NULL AND NOT matches_when_folded")
    assert {(r.sg_uf_not, r.id_municip) for r in found} == {(r.sg_uf_not, r.id_municip) for r in reported.collect()}
    assert all((r.key_3 is None) == (r.distance is None) == (r.n_ties == 0) for r in found)
    rnd = random.Random(6)
    cities = sorted(tuple(r) for r in Lake(spark, mid_root).geographic_info.select(
        F.lower("fed_unit"), F.substring("key_3", F.length("fed_unit") + 1, F.length("key_3"))).distinct().collect())
    meant = {}
    for state, name in rnd.sample(cities, 300):
        wrong = list(name)
        for _ in range(rnd.randint(1, 2)):
            at = rnd.randrange(len(wrong))
            wrong[at : at + 1] = rnd.choice([[], [rnd.choice("aeiou")], [wrong[at], wrong[at]]])
        meant[state, "".join(wrong)] = name
    near = nearest_texts(spark.createDataFrame(list(meant), "g string, t string"), spark.createDataFrame(cities, "g string, t string"), "g", "t", 2)
    best = defaultdict(dict)
    for r in near.collect():
        best[r.g, r.t][r.nearest] = r.distance
    assert best.keys() == meant.keys()
    assert all(name in best[key] or min(best[key].values()) < edits(key[1], name) for key, name in meant.items())


def inside(ring, x, y):
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def test_shapes_holding_points(spark):
    rnd = random.Random(8)
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    rings = [(1, False, square), (1, True, [(1.0, 1.0), (1.0, 3.0), (3.0, 3.0), (3.0, 1.0), (1.0, 1.0)]),
             (1, False, [(6.0, 6.0), (7.0, 6.0), (6.5, 8.0), (6.0, 6.0)]), (2, False, [(2.0, -1.0), (5.0, 2.0), (2.0, 5.0), (3.0, 2.0), (2.0, -1.0)]),
             (3, False, [(0.0, 0.0), (None, 4.0), (4.0, 4.0), (0.0, 0.0)])]
    points = [(rnd.uniform(-1, 8), rnd.uniform(-2, 8)) for _ in range(400)] + [(None, 1.0)]
    frame = spark.createDataFrame([(s, h, [{"x": a, "y": b} for a, b in p]) for s, h, p in rings],
                                  "shape_id bigint, is_hole boolean, points array<struct<x double, y double>>")
    want = set()
    for x, y in points[:-1]:
        for shape in (1, 2):
            held = {h for s, h, ring in rings if s == shape and inside(ring, x, y)}
            want |= {(x, y, shape)} if held == {False} else set()
    got = geometry.shapes_holding(spark.createDataFrame(points, "x double, y double"), frame)
    assert {tuple(r) for r in got.select("x", "y", "shape_id").collect()} == want


def test_centroids_lie_in_their_cities(spark, small_root):
    got = spatial.locate_city_centroids(spark, small_root)
    points = spark.read.parquet(f"{small_root}/coordinates.parquet").select("CODIGO_MUN", "xcoord", "ycoord").distinct()
    assert got.select(*points.columns).distinct().count() == points.count()
    assert got.where("is_own").count() > 0.8 * points.count()


def test_units_to_date(spark, mid_root, tmp_path):
    got = {(r.state, r.month): (r.n_units_month, r.n_units_to_date)
           for r in approx.notifying_units_to_date(spark, mid_root, str(tmp_path / "s")).collect()}
    rows = duck(mid_root).execute(
        f"SELECT DISTINCT upper(NULLIF(trim(SG_UF_NOT), '')), {day_rule('DT_NOTIFIC')}, {int_rule('CO_UNI_NOT')} FROM notifications").fetchall()
    months = defaultdict(set)
    for state, when, unit in rows:
        if when and unit is not None:
            months[state, when.replace(day=1)].add(unit)
    assert got.keys() == months.keys()
    for (state, month), units in months.items():
        upto = set().union(*[u for (s, m), u in months.items() if s == state and m <= month])
        assert got[state, month] == (pytest.approx(len(units), rel=0.05), pytest.approx(len(upto), rel=0.05))


def plain_alerts(days, silent):
    last, out = max(d for _, d in days), set()
    for unit, d in days:
        alert = d + dt.timedelta(days=silent)
        if alert <= last and not any((unit, d + dt.timedelta(days=i)) in days for i in range(1, silent + 1)):
            out.add((unit, d, alert))
    return out


def test_silent_units_over_batches_and_restarts(spark, small_root, tmp_path):
    notes = spark.read.parquet(f"{small_root}/notifications.parquet")
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    seen = None
    for part in notes.randomSplit([0.5, 0.5], seed=1):  # the second half holds rows that disprove alerts
        part.write.mode("append").parquet(source)
        seen = part if seen is None else seen.union(part)
        days = {tuple(r) for r in seen.select(lenient_int("CO_UNI_NOT"), parse_day_first_date("DT_NOTIFIC")).toDF("unit", "day").dropna().collect()}
        got = [tuple(r) for r in jobs.stream_silent_units(spark, source, out, checkpoint).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_alerts(days, 7)
    again = jobs.stream_silent_units(spark, source, out, checkpoint)
    assert {tuple(r) for r in again.collect()} == set(got)
