"""Streaming jobs equal their batch versions, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from notilake.functions import clean_text, parse_day_first_date
from notilake.operators import facts
from notilake.operators.relational import add_surrogate_id
from notilake.plans import clinical
from notilake.sources import storage
from notilake.sources.inputs import load_input
from notilake.streaming import jobs


def fresh(prefix):
    base = tempfile.mkdtemp(prefix=prefix, dir="/tmp")
    return f"{base}/src", f"{base}/out", f"{base}/ckpt"


@pytest.fixture(scope="module")
def notes(spark, small_root):
    return load_input(spark, small_root, "notifications")


def deliver(df, src, parts, mode="append"):
    """Write rows as several files into a stream's source folder."""
    df.repartition(parts).write.mode(mode).parquet(src)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counts_by_state_survive_restart(spark, notes):
    src, out, ckpt = fresh("st-state-")
    first, second = notes.randomSplit([0.6, 0.4], seed=3)
    deliver(first, src, 3)
    jobs.stream_notifications_by_state(spark, src, out, ckpt)
    deliver(second, src, 2)
    got = jobs.stream_notifications_by_state(spark, src, out, ckpt)
    want = jobs.state_counts(notes)
    assert rows(got) == rows(want)


def test_distinct_rows_once_across_restarts(spark, notes):
    src, out, ckpt = fresh("st-distinct-")
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    deliver(notes, src, 3)
    jobs.stream_distinct_notifications(spark, src, out, ckpt)
    deliver(notes.limit(200), src, 1)  # the same rows delivered again
    got = jobs.stream_distinct_notifications(spark, src, out, ckpt)
    assert got.count() == notes.distinct().count()
    assert got.exceptAll(notes.distinct()).count() == 0
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == cached


def test_distinct_rows_are_known_by_digest(spark, notes):
    # The state then holds 32 bytes a row, and no aggregation gathers whole rows in memory.
    plan = jobs.first_seen(notes)._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate [_row" in plan and "Aggregate" not in plan


def test_late_rows_once(spark, notes):
    src, out, ckpt = fresh("st-late-")
    first, second = notes.randomSplit([0.5, 0.5], seed=4)
    deliver(first, src, 2)
    jobs.stream_late_notifications(spark, src, out, ckpt)
    deliver(second, src, 2)
    got = jobs.stream_late_notifications(spark, src, out, ckpt)
    want = clinical.late_rows(clinical.typing_delays(notes), 30)
    assert rows(got) == rows(want)


def test_illness_append_unique_ids(spark, notes):
    src, out, ckpt = fresh("st-illness-")
    first, second = notes.randomSplit([0.5, 0.5], seed=5)
    deliver(first, src, 3)
    jobs.stream_illness_append(spark, src, out, ckpt)
    deliver(second, src, 2)
    got = jobs.stream_illness_append(spark, src, out, ckpt)
    assert got.select("notification_id").distinct().count() == notes.count()
    want = facts.build_illness(add_surrogate_id(notes)).drop("notification_id")
    assert rows(got.drop("notification_id")) == rows(want)


def test_weekly_counts_close_weeks(spark, notes):
    src, out, ckpt = fresh("st-weekly-")
    deliver(notes, src, 4)
    with storage.setting(spark, "spark.sql.session.timeZone", "America/Sao_Paulo"):
        got = rows(jobs.stream_weekly_counts_watermark(spark, src, out, ckpt, lateness_days=7))
    typed = [(r.state, r.day) for r in notes.select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"), parse_day_first_date("DT_DIGITA").alias("day")).collect() if r.day]
    closed = max(day for _, day in typed) - dt.timedelta(days=7)
    counts = Counter((state, day - dt.timedelta(days=(day.weekday() + 1) % 7)) for state, day in typed)
    want = [(*k, n) for k, n in counts.items() if k[1] + dt.timedelta(days=7) <= closed]
    assert got == sorted(want, key=str)
