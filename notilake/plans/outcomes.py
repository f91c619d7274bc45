"""What becomes of patients: by how full their hospital was, by day of stay, and by state at equal ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notilake.functions import age_band, clean_text, decode_yes_no, lenient_int, parse_day_first_date
from notilake.operators.relational import ratio
from notilake.plans.lake_sql import with_lake
from notilake.plans.model import Lake


def _stays(spark: SparkSession, root: str) -> DataFrame:
    """Hospital stays with both days known: unit, first, last, outcome, icu."""
    return Lake(spark, root).raw("notifications").select(
        lenient_int("CO_UNI_NOT").alias("unit"), parse_day_first_date("DT_INTERNA").alias("first"),
        parse_day_first_date("DT_EVOLUCA").alias("last"), lenient_int("EVOLUCAO").alias("outcome"),
        decode_yes_no("UTI").alias("icu")).where("first <= last")


def _count(test: str) -> Column:
    return F.count_if(F.coalesce(F.expr(test), F.lit(False)))


def fatality_by_unit_load(spark: SparkSession, root: str, min_peak: int = 4) -> DataFrame:
    """Fatality by how full the unit was on the day of admission, in quarters of its own peak.

    Units that never had ``min_peak`` patients at once are left out.
    """
    stays = _stays(spark, root).where("unit IS NOT NULL")
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("step")),
                   F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))
    days = stays.select("unit", "outcome", F.inline(ends)).groupBy("unit", "day").agg(
        F.sum("step").alias("change"), _count("step = 1").alias("n_stays"),
        _count("step = 1 AND outcome IN (1, 2, 3)").alias("n_known"), _count("step = 1 AND outcome = 2").alias("n_deaths"))
    unit = Window.partitionBy("unit")
    levels = days.withColumn("patients", F.sum("change").over(unit.orderBy("day"))).withColumn(
        "peak", F.max("patients").over(unit)).where((F.col("peak") >= min_peak) & (F.col("n_stays") > 0))
    band = F.ceil(4 * F.col("patients") / F.col("peak")).cast("int")
    totals = levels.groupBy(band.alias("load_band")).agg(*[F.sum(c).alias(c) for c in ("n_stays", "n_known", "n_deaths")])
    return totals.withColumn("fatality", ratio(F.col("n_deaths"), F.col("n_known")))


def death_risk_by_hospital_day(spark: SparkSession, root: str) -> DataFrame:
    """Risk of having died by each day after admission, with and without intensive care.

    Discharge competes with death, and patients of unknown outcome count while they were observed.
    """
    day = F.datediff("last", "first").alias("day")
    ended = _stays(spark, root).groupBy("icu", day).agg(
        F.count("*").alias("n"), _count("outcome IN (2, 3)").alias("n_deaths"), _count("outcome = 1").alias("n_discharged"))
    # Over one row per group and day of stay.
    days = Window.partitionBy("icu").orderBy("day")
    at_risk = F.sum("n").over(Window.partitionBy("icu").orderBy(F.desc("day")))
    staying = F.product(1 - (F.col("n_deaths") + F.col("n_discharged")) / F.col("at_risk")).over(days)
    levels = ended.withColumn("at_risk", at_risk).withColumn("in_hospital", staying)
    levels = levels.withColumn("before", F.lag("in_hospital", 1, 1.0).over(days))
    return levels.select(
        "icu", "day", "at_risk", "n_deaths", "n_discharged", (F.col("n") - F.col("n_deaths") - F.col("n_discharged")).alias("n_unknown"),
        "in_hospital", F.sum(F.col("n_deaths") / F.col("at_risk") * F.col("before")).over(days).alias("death_risk"))


def age_adjusted_fatality_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Fatality per state as reported, and as it would be if all states had patients of the same ages."""
    notes = Lake(spark, root).raw("notifications").select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"), lenient_int("EVOLUCAO").alias("outcome"),
        age_band(parse_day_first_date("DT_NASC"), parse_day_first_date("DT_NOTIFIC")).alias("age_band"))
    bands = notes.where("age_band IS NOT NULL AND outcome IN (1, 2, 3)").groupBy("state", "age_band").agg(
        F.count("*").alias("n"), _count("outcome = 2").alias("deaths"))
    weighted = bands.withColumn("weight", F.sum("n").over(Window.partitionBy("age_band")))
    return weighted.groupBy("state").agg(
        F.sum("n").alias("n_known"), F.sum("deaths").alias("n_deaths"), (F.sum("deaths") / F.sum("n")).alias("crude_fatality"),
        (F.sum(F.col("weight") * F.col("deaths") / F.col("n")) / F.sum("weight")).alias("adjusted_fatality"))


SQL_CASES = ["fatality_by_unit_load", "death_risk_by_hospital_day", "age_adjusted_fatality_by_state"]

_STAYS_SQL = """
, stays AS (SELECT * FROM (SELECT id_health_unit AS unit, DAY_RULE(DT_INTERNA) AS first, DAY_RULE(DT_EVOLUCA) AS last,
                                  INT_RULE(EVOLUCAO) AS outcome, fl_icu AS icu FROM notes) WHERE first <= last)
"""

FATALITY_BY_UNIT_LOAD_SQL = with_lake(_STAYS_SQL + """
, loads AS (SELECT unit, outcome, (SELECT count(*) FROM stays o WHERE o.unit = s.unit AND s.first BETWEEN o.first AND o.last) AS patients
            FROM stays s WHERE unit IS NOT NULL)
, peaks AS (SELECT unit, max(patients) AS peak FROM loads GROUP BY unit)
SELECT CAST(ceil(4 * patients / peak) AS INTEGER) AS load_band, count(*)::BIGINT AS n_stays,
       count_if(outcome IN (1, 2, 3))::BIGINT AS n_known, count_if(outcome = 2)::BIGINT AS n_deaths,
       CASE WHEN count_if(outcome IN (1, 2, 3)) > 0 THEN count_if(outcome = 2) / count_if(outcome IN (1, 2, 3)) END AS fatality
FROM loads JOIN peaks USING (unit) WHERE peak >= 4 GROUP BY 1
""")

DEATH_RISK_BY_HOSPITAL_DAY_SQL = with_lake(_STAYS_SQL + """
, ended AS (SELECT icu, CAST(last - first AS INTEGER) AS day, count(*) AS n, count_if(outcome IN (2, 3)) AS deaths,
                   count_if(outcome = 1) AS discharged FROM stays GROUP BY 1, 2)
, risk AS (SELECT *, sum(n) OVER (PARTITION BY icu ORDER BY day DESC) AS at_risk FROM ended)
, staying AS (SELECT *, product(1 - (deaths + discharged) / at_risk) OVER (PARTITION BY icu ORDER BY day) AS in_hospital FROM risk)
, before AS (SELECT *, lag(in_hospital, 1, 1.0) OVER (PARTITION BY icu ORDER BY day) AS was FROM staying)
SELECT icu, day, at_risk::BIGINT AS at_risk, deaths::BIGINT AS n_deaths, discharged::BIGINT AS n_discharged,
       (n - deaths - discharged)::BIGINT AS n_unknown, in_hospital,
       sum(deaths / at_risk * was) OVER (PARTITION BY icu ORDER BY day) AS death_risk
FROM before
""")

AGE_ADJUSTED_FATALITY_BY_STATE_SQL = with_lake("""
, known AS (SELECT upper(NULLIF(trim(SG_UF_NOT), '')) AS state, INT_RULE(EVOLUCAO) AS outcome,
                   (year(dt_notification) * 10000 + month(dt_notification) * 100 + day(dt_notification))
                 - (year(dt_birth) * 10000 + month(dt_birth) * 100 + day(dt_birth)) AS age FROM notes)
, bands AS (SELECT state, floor(age / 100000) AS band, count(*) AS n, count_if(outcome = 2) AS deaths
            FROM known WHERE age >= 0 AND outcome IN (1, 2, 3) GROUP BY 1, 2)
, weights AS (SELECT band, sum(n) AS weight FROM bands GROUP BY band)
SELECT state, sum(n)::BIGINT AS n_known, sum(deaths)::BIGINT AS n_deaths, sum(deaths) / sum(n) AS crude_fatality,
       sum(weight * deaths / n) / sum(weight) AS adjusted_fatality
FROM bands JOIN weights USING (band) GROUP BY state
""")
