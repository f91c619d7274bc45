"""Who may have infected whom: cases acquired in hospital, and open cases near a confirmed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import lenient_int, parse_day_first_date
from notilake.operators.temporal import latest_before, latest_covering
from notilake.plans.lake_sql import with_lake
from notilake.plans.model import Lake


def hospital_acquired_cases(spark: SparkSession, root: str) -> DataFrame:
    """Patients who fell ill after admission, with the latest-admitted confirmed patient in the unit that day.

    A confirmed patient was already ill when admitted, so nobody is their own source.
    """
    notes = Lake(spark, root).raw("notifications").select(
        lenient_int("CO_UNI_NOT").alias("id_health_unit"), parse_day_first_date("DT_INTERNA").alias("dt_admitted"),
        parse_day_first_date("DT_SIN_PRI").alias("dt_onset"), parse_day_first_date("DT_EVOLUCA").alias("dt_end"),
        lenient_int("PCR_SARS2").alias("pcr"))
    cases = notes.where("dt_onset > dt_admitted AND (dt_end IS NULL OR dt_onset <= dt_end)").drop("dt_end", "pcr")
    sources = notes.where("pcr = 1 AND dt_onset <= dt_admitted").select(
        "id_health_unit", F.col("dt_admitted").alias("first"), "dt_end")
    return latest_covering(cases, sources, "id_health_unit", "dt_onset", "first", "dt_end", "dt_source_admitted").select(
        "id_health_unit", "dt_admitted", "dt_onset", "dt_source_admitted")


def link_open_cases(spark: SparkSession, root: str, max_days: int = 14) -> DataFrame:
    """Notifications without final classification, each with the latest confirmed onset before it in the same unit."""
    notes = Lake(spark, root).raw("notifications").select(
        lenient_int("CO_UNI_NOT").alias("id_health_unit"), parse_day_first_date("DT_SIN_PRI").alias("dt_onset"),
        F.coalesce(lenient_int("PCR_SARS2") == 1, F.lit(False)).alias("confirmed"), lenient_int("CLASSI_FIN").alias("class"))
    open_cases = notes.where("NOT confirmed AND class IS NULL").select("id_health_unit", "dt_onset")
    linked = latest_before(open_cases, notes.where("confirmed"), "id_health_unit", "dt_onset", max_days, "dt_linked")
    return linked.select("id_health_unit", "dt_onset", "dt_linked", F.datediff("dt_onset", "dt_linked").alias("days_between"))


SQL_CASES = ["hospital_acquired_cases", "link_open_cases"]

HOSPITAL_ACQUIRED_CASES_SQL = with_lake("""
, stays AS (SELECT id_health_unit, DAY_RULE(DT_INTERNA) AS dt_admitted, DAY_RULE(DT_SIN_PRI) AS dt_onset,
                   DAY_RULE(DT_EVOLUCA) AS dt_end, INT_RULE(PCR_SARS2) AS pcr FROM notes)
SELECT id_health_unit, dt_admitted, dt_onset,
       (SELECT max(s.dt_admitted) FROM stays s
        WHERE s.id_health_unit = c.id_health_unit AND s.pcr = 1 AND s.dt_onset <= s.dt_admitted
          AND c.dt_onset BETWEEN s.dt_admitted AND s.dt_end) AS dt_source_admitted
FROM stays c WHERE dt_onset > dt_admitted AND (dt_end IS NULL OR dt_onset <= dt_end)
""")

LINK_OPEN_CASES_SQL = with_lake("""
, cases AS (SELECT id_health_unit, DAY_RULE(DT_SIN_PRI) AS dt_onset, coalesce(INT_RULE(PCR_SARS2) = 1, FALSE) AS confirmed,
                   INT_RULE(CLASSI_FIN) AS class FROM notes)
SELECT id_health_unit, dt_onset, dt_linked, CAST(dt_onset - dt_linked AS INTEGER) AS days_between
FROM (SELECT id_health_unit, dt_onset,
             (SELECT max(s.dt_onset) FROM cases s WHERE s.confirmed AND s.id_health_unit = c.id_health_unit
              AND c.dt_onset - s.dt_onset BETWEEN 1 AND 14) AS dt_linked
      FROM cases c WHERE NOT confirmed AND class IS NULL)
""")
