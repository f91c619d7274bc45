"""Clinical questions over notifications and the clinical fact.

Jobs that scan every notification use one aggregation pass with many
aggregates (for example all fifteen flags at once) and reshape the single
small result, instead of one pass per flag.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notilake.functions import (
    FLAG_SOURCES,
    SYMPTOM_FLAGS,
    age_band,
    clean_text,
    completed_years,
    decode_yes_no,
    lenient_int,
    parse_day_first_date,
)
from notilake.operators.relational import count_true, ratio
from notilake.plans.lake_sql import with_lake
from notilake.plans.model import Lake


def _rows_from_struct_array(one_row: DataFrame, structs) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def symptom_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """True, false and unknown counts of each of the fifteen flags."""
    ill = Lake(spark, root).illness
    flags = [f for f, _ in FLAG_SOURCES]
    aggs = []
    for f in flags:
        aggs += [
            F.count_if(F.col(f)).alias(f"{f}__t"),
            F.count_if(~F.col(f)).alias(f"{f}__f"),
            F.count_if(F.col(f).isNull()).alias(f"{f}__n"),
        ]
    one = ill.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("flag_name"),
            F.col(f"{f}__t").alias("n_true"),
            F.col(f"{f}__f").alias("n_false"),
            F.col(f"{f}__n").alias("n_null"),
            ratio(F.col(f"{f}__t"), F.col(f"{f}__t") + F.col(f"{f}__f")).alias("share_true"),
        )
        for f in flags
    ]
    return _rows_from_struct_array(one, structs)


def symptom_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Both-present and either-present counts of every pair of the ten symptoms."""
    ill = Lake(spark, root).illness
    pairs = list(combinations(sorted(SYMPTOM_FLAGS), 2))
    true = {f: F.coalesce(F.col(f), F.lit(False)) for f in SYMPTOM_FLAGS}
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [F.count_if(true[a] & true[b]).alias(f"b{i}"), F.count_if(true[a] | true[b]).alias(f"e{i}")]
    one = ill.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"),
            F.col(f"b{i}").alias("n_both"), F.col(f"e{i}").alias("n_either"),
            ratio(F.col(f"b{i}"), F.col(f"e{i}")).alias("jaccard"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return _rows_from_struct_array(one, structs)


def symptom_prevalence_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each symptom among rows where it is known, per state."""
    patients = Lake(spark, root).patients
    cols = [F.count(F.lit(1)).alias("n_notifications")]
    cols += [ratio(count_true(f), F.count(f)).alias(f[3:]) for f in SYMPTOM_FLAGS]
    return patients.groupBy("nm_fed_unit_not").agg(*cols)


def _with_band(df: DataFrame, width: int = 10) -> DataFrame:
    return df.withColumn("age_band", age_band("dt_birth", "dt_notification", width))


def icu_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Hospital admission and intensive-care share per ten-year band."""
    patients = _with_band(Lake(spark, root).patients)
    return patients.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("n_notifications"),
        count_true("fl_hospitalized").alias("n_hospitalized"),
        count_true("fl_icu").alias("n_icu"),
        F.count("fl_icu").alias("n_icu_known"),
        ratio(count_true("fl_icu"), F.count("fl_icu")).alias("icu_rate"),
    )


def icu_by_sex_age_cube(spark: SparkSession, root: str) -> DataFrame:
    """Counts for every (sex, band), per sex, per band and overall."""
    patients = _with_band(Lake(spark, root).patients)
    return patients.cube("cod_sex", "age_band").agg(
        (F.grouping("cod_sex") == 1).alias("all_sex"),
        (F.grouping("age_band") == 1).alias("all_ages"),
        F.count(F.lit(1)).alias("n_notifications"),
        count_true("fl_icu").alias("n_icu"),
    )


def pregnancy_outcome_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Hospital, intensive-care and flagged shares of women aged 15-49 by pregnancy code."""
    patients = Lake(spark, root).patients
    age = completed_years("dt_birth", "dt_notification")
    women = patients.where((F.col("cod_sex") == "F") & age.between(15, 49))
    return women.groupBy("qrt_pregnant").agg(
        F.count(F.lit(1)).alias("n_notifications"),
        ratio(count_true("fl_icu"), F.count("fl_icu")).alias("icu_rate"),
        ratio(count_true("fl_hospitalized"), F.count("fl_hospitalized")).alias("hospital_rate"),
        ratio(count_true("fl_covid19"), F.count("fl_covid19")).alias("flagged_rate"),
    )


def flagged_vs_final_classification(spark: SparkSession, root: str) -> DataFrame:
    """Suspicion flag against final classification, with the share within each flag value.

    The window runs over the grouped result (a few rows per flag value).
    """
    notes = Lake(spark, root).raw("notifications")
    grouped = notes.groupBy(
        decode_yes_no("SURTO_SG").alias("fl_covid19"), lenient_int("CLASSI_FIN").alias("classi_fin")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("fl_covid19"))
    return grouped.withColumn("share_of_flag", ratio(F.col("n_rows"), total))


def fatality_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Share of known outcomes that were deaths from the illness, per ten-year band."""
    notes = Lake(spark, root).raw("notifications")
    rows = notes.select(
        age_band(parse_day_first_date("DT_NASC"), parse_day_first_date("DT_NOTIFIC"), 10).alias("age_band"),
        lenient_int("EVOLUCAO").alias("outcome"),
    )
    known = F.col("outcome").isin(1, 2, 3)
    n_known = F.count_if(F.coalesce(known, F.lit(False)))
    n_deaths = F.count_if(F.coalesce(F.col("outcome") == 2, F.lit(False)))
    return rows.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("n_rows"), n_known.alias("n_known"), n_deaths.alias("n_deaths"),
        ratio(n_deaths, n_known).alias("fatality"),
    )


def typing_delays(notes: DataFrame) -> DataFrame:
    """Per notification: state (upper case), unit, both dates and the delay in days."""
    return notes.select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"),
        lenient_int("CO_UNI_NOT").alias("id_health_unit"),
        parse_day_first_date("DT_NOTIFIC").alias("dt_notification"),
        parse_day_first_date("DT_DIGITA").alias("dt_typed"),
    ).where(F.col("dt_notification").isNotNull() & F.col("dt_typed").isNotNull()).withColumn(
        "delay_days", F.datediff("dt_typed", "dt_notification")
    )


def reporting_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean and maximum typing delay per state, and the share later than 30 days."""
    rows = typing_delays(Lake(spark, root).raw("notifications"))
    n_late = F.count_if(F.col("delay_days") > 30)
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("delay_days").alias("mean_delay"),
        F.max("delay_days").alias("max_delay"),
        n_late.alias("n_late"),
        ratio(n_late, F.count(F.lit(1))).alias("share_late"),
        F.count_if(F.col("delay_days") < 0).alias("n_negative"),
    )


def late_typed_notifications(spark: SparkSession, root: str, threshold_days: int = 30) -> DataFrame:
    """Every notification typed more than ``threshold_days`` after its date."""
    rows = typing_delays(Lake(spark, root).raw("notifications"))
    return late_rows(rows, threshold_days)


def late_rows(delays: DataFrame, threshold_days: int = 30) -> DataFrame:
    return delays.where(F.col("delay_days") > threshold_days).select(
        "state", "id_health_unit", "dt_notification", "dt_typed", "delay_days"
    )


def region_state_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether each health region code keeps one name and one state."""
    notes = Lake(spark, root).raw("notifications")
    rows = notes.select(
        lenient_int("CO_REGIONA").alias("region"),
        clean_text("ID_REGIONA").alias("name"),
        F.upper(clean_text("SG_UF_NOT")).alias("state"),
    ).where(F.col("region").isNotNull())
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("name").alias("n_names"),
        F.count_distinct("state").alias("n_states"),
    )
    return agg.withColumn("consistent", (F.col("n_names") <= 1) & (F.col("n_states") <= 1))


def units_reporting_many_cities(spark: SparkSession, root: str) -> DataFrame:
    """Units notifying patients from two or more city codes, with their top city.

    Rows are first reduced to (unit, city) counts with a map-side partial
    aggregate, so a unit with a large share of the rows costs one small
    row per city.
    """
    notes = Lake(spark, root).raw("notifications")
    pairs = notes.select(
        lenient_int("CO_UNI_NOT").alias("id_health_unit"), lenient_int("CO_MUN_NOT").alias("city")
    ).where(F.col("id_health_unit").isNotNull()).groupBy("id_health_unit", "city").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = F.struct(F.col("n"), -F.col("city"))
    known = F.col("city").isNotNull()
    per_unit = pairs.groupBy("id_health_unit").agg(
        F.sum("n").alias("n_rows"),
        F.count("city").alias("n_cities"),
        F.max_by(F.when(known, F.col("city")), F.when(known, order)).alias("top_city"),
        F.max(F.when(known, order)).alias("top"),
    )
    return per_unit.where(F.col("n_cities") >= 2).select(
        "id_health_unit", F.col("n_rows").cast("bigint").alias("n_rows"), "n_cities", "top_city",
        ratio(F.col("top.n"), F.col("n_rows")).alias("top_city_share"),
    )


# Reference SQL (DuckDB) of the jobs above, over the raw inputs.
def _flag_union(template: str, names: list[str]) -> str:
    return "\nUNION ALL\n".join(template.format(f=f) for f in names)


SYMPTOM_PREVALENCE_SQL = with_lake(_flag_union(
    "SELECT '{f}' AS flag_name, count_if({f})::BIGINT AS n_true, count_if(NOT {f})::BIGINT AS n_false, "
    "count_if({f} IS NULL)::BIGINT AS n_null, "
    "CASE WHEN count({f}) > 0 THEN count_if({f}) / count({f}) END AS share_true FROM notes",
    [f for f, _ in FLAG_SOURCES],
))

SYMPTOM_COOCCURRENCE_SQL = with_lake("\nUNION ALL\n".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, count_if({a} AND {b})::BIGINT AS n_both, "
    f"count_if(coalesce({a}, FALSE) OR coalesce({b}, FALSE))::BIGINT AS n_either, "
    f"CASE WHEN count_if(coalesce({a}, FALSE) OR coalesce({b}, FALSE)) > 0 THEN count_if({a} AND {b}) / "
    f"count_if(coalesce({a}, FALSE) OR coalesce({b}, FALSE)) END AS jaccard FROM notes"
    for a, b in combinations(sorted(SYMPTOM_FLAGS), 2)
))

SYMPTOM_PREVALENCE_BY_STATE_SQL = with_lake(
    "SELECT nm_fed_unit_not, count(*)::BIGINT AS n_notifications, "
    + ", ".join(f"CASE WHEN count({f}) > 0 THEN count_if({f}) / count({f}) END AS {f[3:]}" for f in SYMPTOM_FLAGS)
    + " FROM characteristics GROUP BY nm_fed_unit_not"
)

ICU_RATE_BY_AGE_BAND_SQL = with_lake("""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*)::BIGINT AS n_notifications,
       count_if(fl_hospitalized)::BIGINT AS n_hospitalized, count_if(fl_icu)::BIGINT AS n_icu,
       count(fl_icu)::BIGINT AS n_icu_known,
       CASE WHEN count(fl_icu) > 0 THEN count_if(fl_icu) / count(fl_icu) END AS icu_rate
FROM characteristics GROUP BY 1
""")

ICU_BY_SEX_AGE_CUBE_SQL = with_lake("""
SELECT cod_sex, band AS age_band, grouping(cod_sex) = 1 AS all_sex, grouping(band) = 1 AS all_ages,
       count(*)::BIGINT AS n_notifications, count_if(fl_icu)::BIGINT AS n_icu
FROM (SELECT *, CAST(floor(age / 10) * 10 AS INTEGER) AS band FROM characteristics)
GROUP BY CUBE (cod_sex, band)
""")

PREGNANCY_OUTCOME_COMPARISON_SQL = with_lake("""
SELECT qrt_pregnant, count(*)::BIGINT AS n_notifications,
       CASE WHEN count(fl_icu) > 0 THEN count_if(fl_icu) / count(fl_icu) END AS icu_rate,
       CASE WHEN count(fl_hospitalized) > 0 THEN count_if(fl_hospitalized) / count(fl_hospitalized) END AS hospital_rate,
       CASE WHEN count(fl_covid19) > 0 THEN count_if(fl_covid19) / count(fl_covid19) END AS flagged_rate
FROM characteristics WHERE cod_sex = 'F' AND age BETWEEN 15 AND 49 GROUP BY qrt_pregnant
""")

FLAGGED_VS_FINAL_CLASSIFICATION_SQL = with_lake("""
SELECT fl_covid19, classi_fin, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY fl_covid19) AS share_of_flag
FROM (SELECT fl_covid19, INT_RULE(CLASSI_FIN) AS classi_fin, count(*)::BIGINT AS n_rows FROM notes GROUP BY 1, 2)
""")

FATALITY_BY_AGE_BAND_SQL = with_lake("""
SELECT band AS age_band, count(*)::BIGINT AS n_rows, count_if(outcome IN (1, 2, 3))::BIGINT AS n_known,
       count_if(outcome = 2)::BIGINT AS n_deaths,
       CASE WHEN count_if(outcome IN (1, 2, 3)) > 0 THEN count_if(outcome = 2) / count_if(outcome IN (1, 2, 3)) END
         AS fatality
FROM (SELECT INT_RULE(EVOLUCAO) AS outcome,
             CASE WHEN d >= 0 THEN CAST(floor(floor(d / 10000) / 10) * 10 AS INTEGER) END AS band
      FROM (SELECT EVOLUCAO, (year(dt_notification) * 10000 + month(dt_notification) * 100 + day(dt_notification))
                 - (year(dt_birth) * 10000 + month(dt_birth) * 100 + day(dt_birth)) AS d FROM notes))
GROUP BY 1
""")

REPORTING_DELAY_BY_STATE_SQL = with_lake("""
SELECT state, count(*)::BIGINT AS n_rows, avg(delay) AS mean_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       count_if(delay > 30)::BIGINT AS n_late, count_if(delay > 30) / count(*) AS share_late,
       count_if(delay < 0)::BIGINT AS n_negative
FROM (SELECT upper(NULLIF(trim(SG_UF_NOT), '')) AS state, dt_typed - dt_notification AS delay FROM notes
      WHERE dt_typed IS NOT NULL AND dt_notification IS NOT NULL)
GROUP BY state
""")

LATE_TYPED_NOTIFICATIONS_SQL = with_lake("""
SELECT upper(NULLIF(trim(SG_UF_NOT), '')) AS state, id_health_unit, dt_notification, dt_typed,
       CAST(dt_typed - dt_notification AS INTEGER) AS delay_days
FROM notes WHERE dt_typed - dt_notification > 30
""")

REGION_STATE_CONSISTENCY_SQL = with_lake("""
SELECT region, count(*)::BIGINT AS n_rows, count(DISTINCT name)::BIGINT AS n_names,
       count(DISTINCT state)::BIGINT AS n_states,
       count(DISTINCT name) <= 1 AND count(DISTINCT state) <= 1 AS consistent
FROM (SELECT INT_RULE(CO_REGIONA) AS region, NULLIF(trim(ID_REGIONA), '') AS name,
             upper(NULLIF(trim(SG_UF_NOT), '')) AS state FROM notifications)
WHERE region IS NOT NULL GROUP BY region
""")

UNITS_REPORTING_MANY_CITIES_SQL = with_lake("""
SELECT u.id_health_unit, u.n_rows, u.n_cities, t.city AS top_city, t.n / u.n_rows AS top_city_share
FROM (SELECT id_health_unit, sum(n)::BIGINT AS n_rows, count(city)::BIGINT AS n_cities FROM pairs
      GROUP BY 1 HAVING count(city) >= 2) u
JOIN (SELECT id_health_unit, city, n,
             row_number() OVER (PARTITION BY id_health_unit ORDER BY n DESC, city) AS r
      FROM pairs WHERE city IS NOT NULL) t ON t.id_health_unit = u.id_health_unit AND t.r = 1
""".replace("FROM pairs", "FROM (SELECT INT_RULE(CO_UNI_NOT) AS id_health_unit, INT_RULE(CO_MUN_NOT) AS city, "
            "count(*) AS n FROM notifications WHERE INT_RULE(CO_UNI_NOT) IS NOT NULL GROUP BY 1, 2)"))

SQL_CASES = [
    "symptom_prevalence", "symptom_cooccurrence", "symptom_prevalence_by_state", "icu_rate_by_age_band",
    "icu_by_sex_age_cube", "pregnancy_outcome_comparison", "flagged_vs_final_classification",
    "fatality_by_age_band", "reporting_delay_by_state", "late_typed_notifications",
    "region_state_consistency", "units_reporting_many_cities",
]


def reporting_delay_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Typing delay per health unit: mean, maximum and share later than 30 days.

    Finds the units whose late typing makes periodic refreshes miss rows.
    Rows with a missing date or unit code are left out.
    """
    rows = typing_delays(Lake(spark, root).raw("notifications")).where(F.col("id_health_unit").isNotNull())
    n_late = F.count_if(F.col("delay_days") > 30)
    return rows.groupBy("id_health_unit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("delay_days").alias("mean_delay"),
        F.max("delay_days").alias("max_delay"),
        n_late.alias("n_late"),
        ratio(n_late, F.count(F.lit(1))).alias("share_late"),
    )


REPORTING_DELAY_BY_UNIT_SQL = with_lake("""
SELECT id_health_unit, count(*)::BIGINT AS n_rows, avg(delay) AS mean_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       count_if(delay > 30)::BIGINT AS n_late, count_if(delay > 30) / count(*) AS share_late
FROM (SELECT id_health_unit, dt_typed - dt_notification AS delay FROM notes
      WHERE dt_typed IS NOT NULL AND dt_notification IS NOT NULL AND id_health_unit IS NOT NULL)
GROUP BY id_health_unit
""")

SQL_CASES.append("reporting_delay_by_unit")


def lab_confirmation_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Suspected, laboratory-confirmed and finally classified rows per state.

    The lake's flag records suspicion only. This job sets it beside the
    laboratory finding (``PCR_SARS2`` code 1) and the final classification
    (``CLASSI_FIN`` code 5), and gives the share of suspected rows that a
    laboratory confirmed. One pass with partial aggregation, so a state that
    holds a large share of the rows is reduced before the shuffle.
    """
    notes = Lake(spark, root).raw("notifications")
    rows = notes.select(
        F.upper(clean_text("SG_UF_NOT")).alias("state"),
        F.coalesce(decode_yes_no("SURTO_SG"), F.lit(False)).alias("flagged"),
        F.coalesce(lenient_int("PCR_SARS2") == 1, F.lit(False)).alias("lab_positive"),
        F.coalesce(lenient_int("CLASSI_FIN") == 5, F.lit(False)).alias("final_illness"),
    )
    n_flagged = F.count_if("flagged")
    n_both = F.count_if(F.col("flagged") & F.col("lab_positive"))
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_flagged.alias("n_flagged"),
        F.count_if("lab_positive").alias("n_lab_positive"),
        F.count_if("final_illness").alias("n_final_illness"),
        n_both.alias("n_flagged_lab_positive"),
        ratio(n_both, n_flagged).alias("lab_share_of_flagged"),
    )


LAB_CONFIRMATION_BY_STATE_SQL = with_lake("""
SELECT state, count(*)::BIGINT AS n_rows, count_if(flagged)::BIGINT AS n_flagged,
       count_if(lab)::BIGINT AS n_lab_positive, count_if(final)::BIGINT AS n_final_illness,
       count_if(flagged AND lab)::BIGINT AS n_flagged_lab_positive,
       CASE WHEN count_if(flagged) > 0 THEN count_if(flagged AND lab) / count_if(flagged) END AS lab_share_of_flagged
FROM (SELECT upper(NULLIF(trim(SG_UF_NOT), '')) AS state, coalesce(fl_covid19, false) AS flagged,
             coalesce(INT_RULE(PCR_SARS2) = 1, false) AS lab, coalesce(INT_RULE(CLASSI_FIN) = 5, false) AS final
      FROM notes)
GROUP BY state
""")

SQL_CASES.append("lab_confirmation_by_state")


def symptom_prevalence_by_lab_result(spark: SparkSession, root: str) -> DataFrame:
    """Share of each symptom among laboratory-confirmed rows and among the rest.

    Shows which symptoms mark confirmed cases: ``lift`` is the share among
    confirmed rows (``PCR_SARS2`` code 1) over the share among all other rows,
    each share taken over rows where the symptom is known. One global
    aggregation pass (partial counts per task, one small final merge), then
    reshaped to a row per symptom.
    """
    notes = Lake(spark, root).raw("notifications")
    sources = dict(FLAG_SOURCES)
    rows = notes.select(
        F.coalesce(lenient_int("PCR_SARS2") == 1, F.lit(False)).alias("lab"),
        *[decode_yes_no(sources[f]).alias(f) for f in SYMPTOM_FLAGS],
    )
    lab = F.col("lab")
    aggs = []
    for i, f in enumerate(SYMPTOM_FLAGS):
        c = F.col(f)
        aggs += [
            F.count_if(lab & c).alias(f"tl{i}"),
            F.count_if(lab & c.isNotNull()).alias(f"kl{i}"),
            F.count_if(~lab & c).alias(f"to{i}"),
            F.count_if(~lab & c.isNotNull()).alias(f"ko{i}"),
        ]
    one = rows.agg(*aggs)
    structs = []
    for i, f in enumerate(SYMPTOM_FLAGS):
        share_lab = ratio(F.col(f"tl{i}"), F.col(f"kl{i}"))
        share_other = ratio(F.col(f"to{i}"), F.col(f"ko{i}"))
        structs.append(F.struct(
            F.lit(f).alias("flag_name"),
            F.col(f"tl{i}").alias("n_true_lab_positive"),
            F.col(f"kl{i}").alias("n_known_lab_positive"),
            share_lab.alias("share_lab_positive"),
            F.col(f"to{i}").alias("n_true_other"),
            F.col(f"ko{i}").alias("n_known_other"),
            share_other.alias("share_other"),
            F.try_divide(share_lab, share_other).alias("lift"),
        ))
    return _rows_from_struct_array(one, structs)


SYMPTOM_PREVALENCE_BY_LAB_RESULT_SQL = with_lake(_flag_union(
    "SELECT '{f}' AS flag_name, tl AS n_true_lab_positive, kl AS n_known_lab_positive, "
    "CASE WHEN kl > 0 THEN tl / kl END AS share_lab_positive, to_ AS n_true_other, ko AS n_known_other, "
    "CASE WHEN ko > 0 THEN to_ / ko END AS share_other, "
    "CASE WHEN kl > 0 AND ko > 0 AND to_ > 0 THEN (tl / kl) / (to_ / ko) END AS lift "
    "FROM (SELECT count_if(lab AND {f})::BIGINT AS tl, count_if(lab AND {f} IS NOT NULL)::BIGINT AS kl, "
    "count_if(NOT lab AND {f})::BIGINT AS to_, count_if(NOT lab AND {f} IS NOT NULL)::BIGINT AS ko "
    "FROM (SELECT coalesce(INT_RULE(PCR_SARS2) = 1, false) AS lab, {f} FROM notes))",
    SYMPTOM_FLAGS,
))

SQL_CASES.append("symptom_prevalence_by_lab_result")
