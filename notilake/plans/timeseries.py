"""Notifications over time per state.

Facts are first reduced to one row per (state, day) or (state, week);
windows then run partitioned by state over those few hundred rows per
state, never over individual notifications.  Missing days or
weeks are generated with ``sequence`` from one that is present to the next,
so a day without notifications costs one row and no second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notilake.functions import week_start_sunday
from notilake.operators.relational import count_true, ratio
from notilake.plans.lake_sql import with_lake
from notilake.plans.model import Lake


def _dated_facts(spark: SparkSession, root: str, require_state: bool) -> DataFrame:
    facts = Lake(spark, root).characteristics.where(F.col("dt_notification").isNotNull())
    if require_state:
        facts = facts.where(F.col("nm_fed_unit_not").isNotNull())
    return facts


def weekly_notifications_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Notifications and flagged notifications per state per Sunday-started week."""
    facts = _dated_facts(spark, root, require_state=False)
    return facts.groupBy("nm_fed_unit_not", week_start_sunday("dt_notification").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_notifications"), count_true("fl_covid19").alias("n_flagged")
    )


def _daily(facts: DataFrame) -> DataFrame:
    return facts.groupBy("nm_fed_unit_not", F.col("dt_notification").alias("day")).agg(
        F.count(F.lit(1)).alias("n_day")
    )


def _fill_gaps(counts: DataFrame, time_col: str, step_days: int, count_col: str) -> DataFrame:
    """``counts`` with a row of 0 for each missing day (or week) between a state's first and last."""
    following = F.lead(time_col).over(Window.partitionBy("nm_fed_unit_not").orderBy(time_col))
    gap = counts.withColumn("_until", F.coalesce(F.date_sub(following, step_days), time_col))
    days = F.sequence(time_col, "_until", F.expr(f"INTERVAL {step_days} DAYS"))
    return gap.select("nm_fed_unit_not", count_col, F.posexplode(days).alias("_after", time_col)).select(
        "nm_fed_unit_not", time_col, F.when(F.col("_after") == 0, F.col(count_col)).otherwise(0).alias(count_col))


def daily_moving_average_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per state, zero days included, with a trailing 7-day average."""
    daily = _daily(_dated_facts(spark, root, require_state=True))
    filled = _fill_gaps(daily, "day", 1, "n_day")
    w = Window.partitionBy("nm_fed_unit_not").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.sum("n_day").over(w) / F.lit(7.0))


def cumulative_notifications_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per state and notification date: that day's count and the running total."""
    daily = _daily(_dated_facts(spark, root, require_state=False)).withColumnRenamed("day", "dt_notification")
    w = Window.partitionBy("nm_fed_unit_not").orderBy("dt_notification").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.withColumn("n_cumulative", F.sum("n_day").over(w).cast("bigint"))


def week_over_week_growth_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Weekly counts per state, zero weeks included, with change from the week before."""
    facts = _dated_facts(spark, root, require_state=True)
    weekly = facts.groupBy("nm_fed_unit_not", week_start_sunday("dt_notification").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_week")
    )
    filled = _fill_gaps(weekly, "week_start", 7, "n_week")
    w = Window.partitionBy("nm_fed_unit_not").orderBy("week_start")
    prev = F.lag("n_week").over(w)
    return filled.withColumn("n_prev_week", prev).withColumn(
        "growth",
        ratio(F.col("n_week") - F.col("n_prev_week"), F.when(F.col("n_prev_week") != 0, F.col("n_prev_week"))),
    )


def peak_week_by_state(spark: SparkSession, root: str) -> DataFrame:
    """First and last dates, total and busiest week (earliest on ties) of each state."""
    facts = _dated_facts(spark, root, require_state=True)
    weekly = facts.groupBy("nm_fed_unit_not", week_start_sunday("dt_notification").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("dt_notification").alias("lo"), F.max("dt_notification").alias("hi")
    )
    busiest = F.struct(F.col("n"), -F.unix_date("week_start"))
    return weekly.groupBy("nm_fed_unit_not").agg(
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
        F.sum("n").cast("bigint").alias("n_total"),
        F.max_by("week_start", busiest).alias("peak_week"),
        F.max("n").cast("bigint").alias("peak_count"),
    )


# Reference SQL (DuckDB) of the jobs above, over the raw inputs.  DuckDB's
# dayofweek counts Sunday as 0.
WEEKLY_NOTIFICATIONS_BY_STATE_SQL = with_lake("""
SELECT nm_fed_unit_not, CAST(dt_notification - CAST(dayofweek(dt_notification) AS INTEGER) AS DATE) AS week_start,
       count(*)::BIGINT AS n_notifications, count_if(fl_covid19)::BIGINT AS n_flagged
FROM characteristics WHERE dt_notification IS NOT NULL GROUP BY 1, 2
""")

DAILY_MOVING_AVERAGE_BY_STATE_SQL = with_lake("""
SELECT s.nm_fed_unit_not, s.day, coalesce(c.n, 0)::BIGINT AS n_day,
       sum(coalesce(c.n, 0)) OVER (PARTITION BY s.nm_fed_unit_not ORDER BY s.day
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM (SELECT nm_fed_unit_not, CAST(unnest(generate_series(min(dt_notification), max(dt_notification),
             INTERVAL 1 DAY)) AS DATE) AS day
      FROM characteristics WHERE dt_notification IS NOT NULL AND nm_fed_unit_not IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT nm_fed_unit_not, dt_notification AS day, count(*) AS n FROM characteristics
           WHERE dt_notification IS NOT NULL AND nm_fed_unit_not IS NOT NULL GROUP BY 1, 2) c
  ON c.nm_fed_unit_not = s.nm_fed_unit_not AND c.day = s.day
""")

CUMULATIVE_NOTIFICATIONS_BY_STATE_SQL = with_lake("""
SELECT nm_fed_unit_not, dt_notification, n_day,
       sum(n_day) OVER (PARTITION BY nm_fed_unit_not ORDER BY dt_notification)::BIGINT AS n_cumulative
FROM (SELECT nm_fed_unit_not, dt_notification, count(*)::BIGINT AS n_day FROM characteristics
      WHERE dt_notification IS NOT NULL GROUP BY 1, 2)
""")

WEEK_OVER_WEEK_GROWTH_BY_STATE_SQL = with_lake("""
SELECT nm_fed_unit_not, week_start, n_week, n_prev_week,
       CASE WHEN n_prev_week <> 0 THEN (n_week - n_prev_week) / n_prev_week END AS growth
FROM (SELECT s.nm_fed_unit_not, s.week_start, coalesce(c.n, 0)::BIGINT AS n_week,
             lag(coalesce(c.n, 0)) OVER (PARTITION BY s.nm_fed_unit_not ORDER BY s.week_start)::BIGINT AS n_prev_week
      FROM (SELECT nm_fed_unit_not, CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_start
            FROM wk GROUP BY 1) s
      LEFT JOIN (SELECT nm_fed_unit_not, w AS week_start, count(*) AS n FROM wk GROUP BY 1, 2) c
        ON c.nm_fed_unit_not = s.nm_fed_unit_not AND c.week_start = s.week_start)
""".replace("FROM wk", "FROM (SELECT nm_fed_unit_not, CAST(dt_notification - CAST(dayofweek(dt_notification) AS INTEGER) "
            "AS DATE) AS w FROM characteristics WHERE dt_notification IS NOT NULL AND nm_fed_unit_not IS NOT NULL)"))

PEAK_WEEK_BY_STATE_SQL = with_lake("""
SELECT t.nm_fed_unit_not, t.first_date, t.last_date, t.n_total, p.w AS peak_week, p.n AS peak_count
FROM (SELECT nm_fed_unit_not, min(dt_notification) AS first_date, max(dt_notification) AS last_date,
             count(*)::BIGINT AS n_total FROM wk GROUP BY 1) t
JOIN (SELECT nm_fed_unit_not, w, n, row_number() OVER (PARTITION BY nm_fed_unit_not ORDER BY n DESC, w) AS r
      FROM (SELECT nm_fed_unit_not, w, count(*)::BIGINT AS n FROM wk GROUP BY 1, 2)) p
  ON p.nm_fed_unit_not = t.nm_fed_unit_not AND p.r = 1
""".replace("FROM wk", "FROM (SELECT nm_fed_unit_not, dt_notification, CAST(dt_notification - "
            "CAST(dayofweek(dt_notification) AS INTEGER) AS DATE) AS w FROM characteristics "
            "WHERE dt_notification IS NOT NULL AND nm_fed_unit_not IS NOT NULL)"))

SQL_CASES = [
    "weekly_notifications_by_state", "daily_moving_average_by_state", "cumulative_notifications_by_state",
    "week_over_week_growth_by_state", "peak_week_by_state",
]
