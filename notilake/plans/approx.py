"""Approximate aggregates with stated error bounds.

Sketches keep per-group state small and mergeable, so these jobs run in
one pass with map-side partial aggregation however skewed the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import clean_text, completed_years, lenient_int, parse_day_first_date
from notilake.plans.clinical import typing_delays
from notilake.plans.model import Lake
from notilake.sources import storage
from notilake.sources.files import write_parquet

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# relative error bound lies five standard deviations out.
DISTINCT_RSD = 0.01
# Size of the stored sketches: 2^14 registers, a relative standard deviation of 0.8%.
SKETCH_SIZE = 14
# Accuracy of the quantile sketch: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_units_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and estimated distinct units per reporting state (HyperLogLog++)."""
    notes = Lake(spark, root).raw("notifications")
    rows = notes.select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"), lenient_int("CO_UNI_NOT").alias("unit")
    )
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("unit", DISTINCT_RSD).cast("double").alias("n_units_approx"),
    )


def approx_age_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles of kept notifications per state."""
    facts = Lake(spark, root).characteristics
    rows = facts.select(
        "nm_fed_unit_not", completed_years("dt_birth", "dt_notification").alias("age")
    ).where(F.col("age").isNotNull() & (F.col("age") >= 0) & F.col("nm_fed_unit_not").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("nm_fed_unit_not").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "nm_fed_unit_not", "n_rows",
        F.col("q")[0].cast("int").alias("age_p25"),
        F.col("q")[1].cast("int").alias("age_p50"),
        F.col("q")[2].cast("int").alias("age_p75"),
    )


def approx_reporting_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of typing delay per state."""
    rows = typing_delays(Lake(spark, root).raw("notifications"))
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "state", "n_rows",
        F.col("q")[0].cast("int").alias("delay_p50"),
        F.col("q")[1].cast("int").alias("delay_p90"),
        F.col("q")[2].cast("int").alias("delay_p99"),
    )


def approx_top_cities(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of kept notifications.

    The number of cities is bounded by the place dimension, so per-city
    counts are exact and cheap: one partially aggregated shuffle.  The
    total is a one-row aggregate joined on a constant key.
    """
    facts = Lake(spark, root).characteristics
    per_city = facts.groupBy("key_city_not").agg(F.count(F.lit(1)).alias("n"))
    total = per_city.agg(F.sum("n").alias("total")).withColumn("_k", F.lit(1))
    joined = per_city.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.where(
        F.col("key_city_not").isNotNull() & (F.col("n") >= F.lit(share) * F.col("total"))
    ).select("key_city_not", F.col("n").cast("double").alias("n_approx"))


def unit_sketches(notifications: DataFrame) -> DataFrame:
    """One small summary of the notifying units per reporting state and day: (state, day, units)."""
    rows = notifications.select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"), parse_day_first_date("DT_NOTIFIC").alias("day"),
        lenient_int("CO_UNI_NOT").alias("unit")).where("day IS NOT NULL AND unit IS NOT NULL")
    return rows.groupBy("state", "day").agg(F.hll_sketch_agg("unit", SKETCH_SIZE).alias("units"))


def units_in_months(sketches: DataFrame) -> DataFrame:
    """Distinct units per state and month, and from the state's first day to the month's end."""
    months = sketches.groupBy("state", F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("units").alias("units"))
    earlier = months.select(F.col("state").alias("_state"), F.col("month").alias("_month"), F.col("units").alias("_units"))
    # A state has one row per month, so a month meets few others.
    upto = months.join(earlier, F.col("state").eqNullSafe(F.col("_state")) & (F.col("_month") <= F.col("month")))
    return upto.groupBy("state", "month").agg(
        F.max(F.when(F.col("_month") == F.col("month"), F.hll_sketch_estimate("_units"))).cast("double").alias("n_units_month"),
        F.hll_sketch_estimate(F.hll_union_agg("_units")).cast("double").alias("n_units_to_date"))


def notifying_units_to_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the daily summaries at ``out`` and answer from them alone."""
    target = out or storage.scratch_dir(spark, "unit-sketches")
    write_parquet(unit_sketches(Lake(spark, root).raw("notifications")), target)
    return units_in_months(spark.read.parquet(target))
