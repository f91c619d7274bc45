"""Physical plans: pruned scans, broadcast lookups, no Python evaluation, no self-join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from notilake.plans import analytics, clinical, diagnostics, timeseries
from notilake.plans.model import Lake
from notilake.sources.inputs import NOTIFICATION_COLUMNS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_few_columns_and_broadcasts(spark, small_root):
    plan = plan_of(analytics.notifications_by_state(spark, small_root))
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "notifications.parquet" in line or "FileScan" in line]
    notes_scan = [line for line in scan if "SURTO_SG" in line]
    assert notes_scan and "DT_NASC" not in notes_scan[0]


@pytest.mark.parametrize("job", [
    analytics.notifications_by_state, analytics.notifications_by_city, clinical.symptom_prevalence,
    clinical.icu_rate_by_age_band, timeseries.daily_moving_average_by_state,
], ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_root, job):
    plan = plan_of(job(spark, small_root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_patient_fact_scans_notifications_once(spark, small_root):
    plan = plan_of(Lake(spark, small_root).characteristics)
    assert plan.count("notifications.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_windows_are_partitioned(spark, small_root):
    for job in (timeseries.daily_moving_average_by_state, timeseries.cumulative_notifications_by_state,
                analytics.top_cities_by_rate_per_state):
        plan = plan_of(job(spark, small_root))
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and all("nm_fed_unit_not" in line for line in windows)


@pytest.mark.parametrize("job", [
    analytics.notifications_by_health_unit, diagnostics.unit_join_fanout,
    timeseries.week_over_week_growth_by_state, timeseries.daily_moving_average_by_state,
], ids=lambda j: j.__name__)
def test_notifications_are_read_once(spark, small_root, job):
    assert plan_of(job(spark, small_root)).count("notifications.parquet") == 1


def test_duplicates_are_counted_by_digest(spark, tmp_path):
    # Rows that differ only in NULL against empty text, or in where one value ends, are not copies.
    pairs = [("a", "bc"), ("ab", "c"), ("ab", "c"), (None, "c"), ("", "c"), ("c", None), (None, None), (None, None)]
    spark.createDataFrame(pairs, "DT_NOTIFIC string, SEM_NOT string").select(
        "DT_NOTIFIC", "SEM_NOT", *[F.lit(None).cast("string").alias(c) for c in NOTIFICATION_COLUMNS[2:]]
    ).write.parquet(f"{tmp_path}/notifications.parquet")
    found = diagnostics.duplicate_notifications(spark, str(tmp_path))
    assert tuple(found.first()) == (8, 6, 2, 2)
    assert "hashpartitioning(DT_NOTIFIC" not in plan_of(found)
