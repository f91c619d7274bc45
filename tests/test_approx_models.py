"""Approximate aggregates within their bounds, and models on planted signals."""

from __future__ import annotations

import random

from conftest import duck
from pyspark.sql import functions as F

from notilake.functions import clean_text, lenient_int
from notilake.operators import models
from notilake.operators.relational import add_surrogate_id
from notilake.plans import approx, clinical
from notilake.plans.lake_sql import with_lake
from notilake.plans.model import Lake
from notilake.sources.inputs import NOTIFICATION_COLUMNS


def test_distinct_units_within_five_percent(spark, mid_root):
    notes = Lake(spark, mid_root).raw("notifications")
    exact = {r.state: r.n for r in notes.groupBy(F.upper(clean_text("SG_UF_NOT")).alias("state")).agg(
        F.count_distinct(lenient_int("CO_UNI_NOT")).alias("n")).collect()}
    for r in approx.approx_distinct_units_by_state(spark, mid_root).collect():
        assert abs(r.n_units_approx - exact[r.state]) <= 0.05 * exact[r.state]


def test_delay_quantiles_within_rank_error(spark, mid_root):
    rows = clinical.typing_delays(Lake(spark, mid_root).raw("notifications")).select("state", "delay_days").collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.state, []).append(r.delay_days)
    for r in approx.approx_reporting_delay_quantiles(spark, mid_root).collect():
        values = sorted(by_state[r.state])
        n = len(values)
        assert r.n_rows == n
        for q, got in ((0.5, r.delay_p50), (0.9, r.delay_p90), (0.99, r.delay_p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_age_quantiles_within_rank_error(spark, mid_root):
    ages = {}
    for state, age in duck(mid_root).execute(with_lake(
            "SELECT nm_fed_unit_not, age FROM characteristics WHERE age >= 0 AND nm_fed_unit_not IS NOT NULL")).fetchall():
        ages.setdefault(state, []).append(age)
    got = approx.approx_age_quantiles_by_state(spark, mid_root).collect()
    assert {r.nm_fed_unit_not: r.n_rows for r in got} == {s: len(v) for s, v in ages.items()}
    for r in got:
        values = sorted(ages[r.nm_fed_unit_not])
        for q, age in ((0.25, r.age_p25), (0.5, r.age_p50), (0.75, r.age_p75)):
            ranks = [i for i, v in enumerate(values, 1) if v == age]
            assert ranks and min(abs(k - q * r.n_rows) for k in ranks) <= 0.01 * r.n_rows + 1


def test_top_cities_exact_threshold(spark, small_root):
    facts = Lake(spark, small_root).characteristics
    total = facts.count()
    counts = {r.key_city_not: r.n for r in facts.groupBy("key_city_not").agg(F.count("*").alias("n")).collect()}
    got = {r.key_city_not: r.n_approx for r in approx.approx_top_cities(spark, small_root).collect()}
    assert got == {k: float(v) for k, v in counts.items() if k is not None and v >= 0.01 * total}


def planted_notifications(spark, n=4000):
    """Made-up notifications for the test: fever and age drive the outcome."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        fever = rng.random() < 0.5
        old = rng.random() < 0.5
        p = 0.1 + 0.6 * fever + 0.25 * old
        positive = rng.random() < p
        rec = dict.fromkeys(NOTIFICATION_COLUMNS)
        rec.update({
            "DT_NOTIFIC": "10/06/2020", "DT_NASC": "01/01/1940" if old else "01/01/1995",
            "CS_SEXO": rng.choice(["M", "F", "I", None]), "FEBRE": "1" if fever else "2",
            "TOSSE": "1", "CLASSI_FIN": "5" if positive else "4", "UTI": "1" if positive else "2",
            "FATOR_RISC": rng.choice(["1", "2", "S", None]),
        })
        if i % 50 == 0:
            rec["CLASSI_FIN"] = None  # odd rows: unknown label
        rows.append(tuple(rec[c] for c in NOTIFICATION_COLUMNS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in NOTIFICATION_COLUMNS))
    return add_surrogate_id(df)


def test_case_classifier_learns_planted_signal(spark):
    model = models.case_classifier(planted_notifications(spark))
    assert model.auc_holdout > 0.75
    scored = model.scored
    assert scored.count() == 4000
    assert scored.where(F.col("split") == "unlabelled").count() == 80
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_icu_model_scores_every_row(spark):
    model = models.icu_risk_model(planted_notifications(spark))
    assert model.auc_holdout > 0.75
    assert model.scored.select("notification_id").distinct().count() == 4000


def test_features_decode_each_flag_once(spark):
    rows = models._decoded(planted_notifications(spark, 10), ["fl_fever"])
    features = rows.select(*[c.alias(n) for n, c in models._flag_features(["fl_fever"]).items()])
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # the two patterns of one integer rule, not of one for each feature
