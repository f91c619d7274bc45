"""Jobs over the written lake and the surveillance jobs, against plain Python or DuckDB over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from notilake.functions import age_band
from notilake.operators import geometry
from notilake.plans import analytics, lake, published


@pytest.fixture(scope="module")
def lake_root(spark, small_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("published"))
    lake.build_lake(spark, small_root, out)
    return out


def facts_of(spark, root):
    return lake.read_lake_table(spark, root, "characteristics")


def test_bulletins_agree_with_the_single_questions(spark, small_root, lake_root):
    got = published.state_bulletins(spark, small_root, output_root=lake_root).cache()
    cities = got.where("question = 'city'").select("state", "answer", "n_notifications", "n_flagged", "n_known", "flagged_rate")
    assert rows_of(cities) == rows_of(analytics.notifications_by_city(spark, small_root))
    women = got.where("question = 'pregnancy'").agg(F.sum("n_notifications")).first()[0]
    assert women == facts_of(spark, lake_root).where("cod_sex = 'F'").count()
    state = got.first().state
    alone = published.state_bulletins(spark, small_root, state, lake_root)
    assert rows_of(alone) == rows_of(got.where(F.col("state") == state))


QUESTIONS = [
    (analytics.by_state, analytics.notifications_by_state), (analytics.by_city, analytics.notifications_by_city),
    (analytics.by_pregnancy, analytics.flagged_rate_by_pregnancy),
    (analytics.by_schooling, analytics.flagged_rate_by_schooling),
    (analytics.by_profession, analytics.flagged_rate_by_profession), (analytics.by_age, analytics.flagged_rate_by_age),
    (analytics.against_geography, analytics.notifications_vs_geography),
]


@pytest.mark.parametrize("question,job", QUESTIONS, ids=[q.__name__ for q, _ in QUESTIONS])
def test_written_lake_answers_like_the_raw_inputs(spark, small_root, lake_root, question, job):
    assert rows_of(question(facts_of(spark, lake_root))) == rows_of(job(spark, small_root))


def test_written_lake_answers_per_unit(spark, small_root, lake_root):
    units = lake.read_lake_table(spark, lake_root, "health_units")
    got = analytics.by_health_unit(facts_of(spark, lake_root), units)
    assert rows_of(got) == rows_of(analytics.notifications_by_health_unit(spark, small_root))


def test_audit_counts_broken_rules(spark):
    t = {
        "illness": spark.createDataFrame([(1,), (2,), (2,), (None,)], "notification_id bigint"),
        "health_units": spark.createDataFrame([(7,), (8,)], "id_health_unit int"),
        "geographic_info": spark.createDataFrame([("a", "a", "a"), ("a", "b", None)], "key string, key_2 string, key_3 string"),
        "characteristics": spark.createDataFrame(
            [(1, 7, "a"), (3, 9, "b"), (4, 9, None)], "notification_id bigint, id_health_unit int, key_city_not string"),
    }
    got = {tuple(r)[:3]: tuple(r)[3:] for r in published.audit_keys(t).collect()}
    assert len(got) == 9
    assert got[("illness", "notification_id", "unique")] == (4, 1, 2, False)
    assert got[("health_units", "id_health_unit", "unique")] == (2, 0, 0, True)
    assert got[("geographic_info", "key", "unique")] == (2, 0, 2, False)
    assert got[("characteristics", "notification_id", "reference")] == (3, 0, 2, False)
    assert got[("characteristics", "id_health_unit", "reference")] == (3, 0, 2, False)
    assert got[("characteristics", "key_city_not", "reference")] == (3, 1, 1, False)


@pytest.mark.parametrize("k", [1, 3, 5])
def test_anonymous_rows(spark, lake_root, k):
    facts = facts_of(spark, lake_root)
    rows = [tuple(r) for r in facts.select(
        "nm_fed_unit_not", "nm_city_not", "cod_sex", age_band("dt_birth", "dt_notification"), "fl_covid19",
        "res_covid19_test").collect()]
    fine = Counter(r[:4] for r in rows)
    rest = Counter((r[0], r[2], r[3]) for r in rows if fine[r[:4]] < k)
    want = [r if fine[r[:4]] >= k else (r[0], None, *r[2:]) for r in rows
            if fine[r[:4]] >= k or rest[(r[0], r[2], r[3])] >= k]
    got = [tuple(r) for r in published.anonymous_rows(facts, k).collect()]
    assert Counter(got) == Counter(want)
    assert min(Counter(r[:4] for r in got).values()) >= k


def test_recovered_rows_keep_the_named_ones(spark, small_root, lake_root):
    got = published.recover_lost_notifications(spark, small_root, output_root=lake_root).cache()
    named = got.where("matched_by = 'name'").drop("matched_by")
    facts = facts_of(spark, lake_root)
    assert named.exceptAll(facts).count() == 0 and facts.exceptAll(named).count() == 0
    assert got.where("matched_by = 'folded'").count() > 0 and got.where("matched_by = 'code'").count() > 0
    assert got.where("matched_by <> 'name'").join(facts, "notification_id", "left_semi").count() == 0


def test_nearest_on_sphere(spark):
    # Made-up places, some on either side of the date line and at equal distances.
    places = [("a", 0.0, 0.0), ("b", 0.0, 179.9), ("c", 0.0, -179.9), ("d", 10.0, 10.0), ("e", -80.0, 5.0), ("f", 1.0, 0.0)]
    schema = "id string, latitude float, longitude float"
    points = spark.createDataFrame(places, schema)
    for ids in (["c", "d"], ["a"], ["e", "f", "d"], []):
        targets = [p for p in places if p[0] in ids]

        def km(p, q):
            (a, b), (c, d) = [tuple(math.radians(x) for x in r[1:]) for r in (p, q)]
            dot = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)
            return 6371 * math.acos(max(-1, min(1, dot)))

        got = {r.id: (r.nearest, r.distance_km) for r in geometry.nearest_on_sphere(
            points, spark.createDataFrame(targets, schema), "id").collect()}
        assert set(got) == {p[0] for p in places}
        for p in places:
            want = min(((km(p, t), t[0]) for t in targets), default=None)
            assert got[p[0]] == ((want[1], pytest.approx(want[0], abs=0.01)) if want else (None, None))
