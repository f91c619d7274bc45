"""Model jobs: train on the published notifications and score every one of them.

Scores carry the lake's ``notification_id``, so each joins to one row of ``illness``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notilake.operators import models
from notilake.plans import lake


def _published(spark: SparkSession, root: str, output_root: str | None) -> DataFrame:
    return lake.open_lake(spark, root, output_root, ["illness"]).read(lake.SOURCE_TABLE)


def case_classifier(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Each notification's probability that its final classification is the illness."""
    return models.case_classifier(_published(spark, root, output_root)).scored


def icu_risk_model(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Each notification's predicted probability of intensive care."""
    return models.icu_risk_model(_published(spark, root, output_root)).scored
