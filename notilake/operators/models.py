"""Risk models over notifications with Spark ML.

Features are Spark expressions over the decoded notification: each flag
becomes a "present" and a "known" indicator, age is completed years
(clipped, with a missing indicator), sex is one-hot.  Training and
scoring are distributed (``LogisticRegression`` aggregates gradients
with tree aggregation); only the fitted coefficients reach the driver.
Rows are split into training and held-out sets by a hash of their id, so
the split is repeatable and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notilake.functions import SYMPTOM_FLAGS, completed_years, lenient_int
from notilake.operators.facts import decode_notifications
from notilake.sources import storage

MAX_AGE = 110
HOLDOUT_BUCKETS = 5  # one bucket in five is held out
# Optimiser steps of the first fit; a fit that uses them all is repeated with twice as many.
FIRST_STEPS = 100


def _decoded(notifications: DataFrame, flags: list[str], carry: list[str] | None = None) -> DataFrame:
    """Notifications with these flags, the patient's sex and their age in years, each decoded once per row."""
    rows = decode_notifications(notifications, flags, patient=True, carry=carry)
    return rows.withColumn("years", completed_years("dt_birth", "dt_notification"))


def _flag_features(flags: list[str]) -> dict[str, Column]:
    out = {}
    for f in flags:
        v = F.col(f)
        out[f"{f}_yes"] = F.coalesce(v.cast("double"), F.lit(0.0))
        out[f"{f}_known"] = v.isNotNull().cast("double")
    return out


def _person_features() -> dict[str, Column]:
    age = F.col("years")
    ok = (age >= 0) & (age <= MAX_AGE)
    sex = F.col("cod_sex")
    return {
        "age": F.when(ok, age.cast("double") / MAX_AGE).otherwise(0.0),
        "age_known": F.coalesce(ok.cast("double"), F.lit(0.0)),
        "sex_f": F.coalesce((sex == "F").cast("double"), F.lit(0.0)),
        "sex_m": F.coalesce((sex == "M").cast("double"), F.lit(0.0)),
    }


@dataclass
class RiskModel:
    """A fitted model, its held-out quality and all rows scored."""

    scored: DataFrame
    auc_holdout: float
    accuracy_holdout: float
    n_train: int


def fit_and_score(rows: DataFrame, label: Column, features: dict[str, Column], reg: float = 0.01) -> RiskModel:
    """Fit a logistic regression on labelled rows and score every row.

    ``rows`` must carry ``notification_id``.  Output columns:
    ``notification_id``, ``label`` (NULL when unknown), ``split``
    (train, holdout or unlabelled), ``probability`` and ``prediction``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    storage.checkpoint_root(rows.sparkSession)
    names = list(features)
    bucket = F.pmod(F.xxhash64("notification_id"), F.lit(HOLDOUT_BUCKETS))
    data = rows.select(
        "notification_id", label.cast("double").alias("label"), *[e.alias(n) for n, e in features.items()]
    ).withColumn(
        "split", F.when(F.col("label").isNull(), "unlabelled").when(bucket == 0, "holdout").otherwise("train")
    )
    with storage.compiled_methods(rows.sparkSession):
        vec = VectorAssembler(inputCols=names, outputCol="features").transform(data).checkpoint()
    train = vec.where(F.col("split") == "train")
    steps = FIRST_STEPS
    while (model := LogisticRegression(regParam=reg, maxIter=steps).fit(train)).summary.totalIterations >= steps:
        steps *= 2
    scored = model.transform(vec).select(
        "notification_id", "label", "split",
        vector_to_array("probability")[1].alias("probability"), "prediction",
    )
    hold = model.transform(vec.where(F.col("split") == "holdout"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(hold)
    acc = hold.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return RiskModel(scored, float(auc), float(acc or 0.0), train.count())


def case_classifier(notifications: DataFrame) -> RiskModel:
    """Predict whether the final classification is the illness (code 5)."""
    rows = _decoded(notifications, SYMPTOM_FLAGS, ["CLASSI_FIN"])
    label = lenient_int("CLASSI_FIN") == 5
    return fit_and_score(rows, label, {**_flag_features(SYMPTOM_FLAGS), **_person_features()})


def icu_risk_model(notifications: DataFrame) -> RiskModel:
    """Predict intensive care from age, sex, symptoms and the risk-factor flag."""
    flags = [*SYMPTOM_FLAGS, "fl_risc"]
    rows = _decoded(notifications, [*flags, "fl_icu"])
    return fit_and_score(rows, F.col("fl_icu"), {**_flag_features(flags), **_person_features()})
