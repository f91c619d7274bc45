"""Counts and rates over the patient fact (``characteristics``).

Every grouped job aggregates with a map-side partial step, so a state or
city holding a large share of the rows is reduced inside each task before
the shuffle.  "Flagged" means the outbreak-suspicion flag ``fl_covid19``,
a suspected case, never a confirmed one.

The functions of ``facts`` take the patient fact of a written lake
(``lake.read_lake_table``), where a filter on state reads that state's files
only; the jobs below them define the same fact over the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import age_band
from notilake.operators.relational import count_true, flagged_summary, ratio
from notilake.plans.lake_sql import FLAGGED_SUMMARY_SQL, with_lake
from notilake.plans.model import Lake


BY_UNIT_COLUMNS = ["id_health_unit", "nm_health_unit", "n_notifications", "n_flagged", "n_known", "flagged_rate"]


def by_state(facts: DataFrame) -> DataFrame:
    """Notifications, flagged count and flagged share per state."""
    return facts.groupBy("nm_fed_unit_not").agg(*flagged_summary())


def by_city(facts: DataFrame) -> DataFrame:
    """Per state and city (city names repeat across states)."""
    return facts.groupBy("nm_fed_unit_not", "nm_city_not").agg(*flagged_summary())


def by_health_unit(facts: DataFrame, health_units: DataFrame) -> DataFrame:
    """Per health unit, labelled with the least of its spellings in ``health_units``."""
    names = health_units.groupBy("id_health_unit").agg(F.min("nm_health_unit").alias("nm_health_unit"))
    counts = facts.groupBy("id_health_unit").agg(*flagged_summary())
    return counts.join(names, "id_health_unit", "left").select(*BY_UNIT_COLUMNS)


def by_pregnancy(facts: DataFrame) -> DataFrame:
    """Flagged share among women (``cod_sex`` exactly ``F``) by pregnancy code."""
    return facts.where(F.col("cod_sex") == "F").groupBy("qrt_pregnant").agg(*flagged_summary())


def by_schooling(facts: DataFrame) -> DataFrame:
    """Flagged share per raw schooling code."""
    return facts.groupBy("cod_schooling").agg(*flagged_summary())


def by_profession(facts: DataFrame) -> DataFrame:
    """Flagged share per profession as reported (each spelling its own group)."""
    return facts.groupBy("cod_profession").agg(*flagged_summary())


def by_age(facts: DataFrame, width: int = 10) -> DataFrame:
    """Flagged share per band of completed years of age at notification."""
    return facts.groupBy(age_band("dt_birth", "dt_notification", width).alias("age_band")).agg(*flagged_summary())


def _sample_corr(x, y):
    """Pearson correlation over rows where both are set; NULL, never an error,
    for fewer than two rows or a side without variance."""
    xs = F.when(y.isNotNull(), x)
    ys = F.when(x.isNotNull(), y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def against_geography(facts: DataFrame) -> DataFrame:
    """Correlation of notifications per city with population, area and perimeter."""
    cities = facts.groupBy("key_city_not", "pop_est", "location_area", "location_perimeter").agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    return cities.agg(
        F.count(F.lit(1)).alias("n_cities"),
        _sample_corr(F.col("n"), F.col("pop_est").cast("double")).alias("corr_population"),
        _sample_corr(F.col("n"), F.col("location_area").cast("double")).alias("corr_area"),
        _sample_corr(F.col("n"), F.col("location_perimeter").cast("double")).alias("corr_perimeter"),
    )


def notifications_by_state(spark: SparkSession, root: str) -> DataFrame:
    """:func:`by_state` over the raw inputs."""
    return by_state(Lake(spark, root).characteristics)


def notifications_by_city(spark: SparkSession, root: str) -> DataFrame:
    """:func:`by_city` over the raw inputs."""
    return by_city(Lake(spark, root).characteristics)


def notifications_by_health_unit(spark: SparkSession, root: str) -> DataFrame:
    """:func:`by_health_unit` over the raw inputs, read once for counts and names."""
    totals = [F.sum(c).alias(c) for c in ("n_notifications", "n_flagged", "n_known")]
    units = Lake(spark, root).unit_activity.groupBy("id_health_unit").agg(
        F.min("nm_health_unit").alias("nm_health_unit"), *totals)
    return units.where("n_notifications > 0").withColumn(
        "flagged_rate", ratio(F.col("n_flagged"), F.col("n_known"))).select(*BY_UNIT_COLUMNS)


def flagged_rate_by_pregnancy(spark: SparkSession, root: str) -> DataFrame:
    """:func:`by_pregnancy` over the raw inputs."""
    return by_pregnancy(Lake(spark, root).characteristics)


def flagged_rate_by_schooling(spark: SparkSession, root: str) -> DataFrame:
    """:func:`by_schooling` over the raw inputs."""
    return by_schooling(Lake(spark, root).characteristics)


def flagged_rate_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """:func:`by_profession` over the raw inputs."""
    return by_profession(Lake(spark, root).characteristics)


def flagged_rate_by_age(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """:func:`by_age` over the raw inputs."""
    return by_age(Lake(spark, root).characteristics, width)


def notifications_vs_geography(spark: SparkSession, root: str) -> DataFrame:
    """:func:`against_geography` over the raw inputs."""
    return against_geography(Lake(spark, root).characteristics)


def notification_rate_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Notifications per 100,000 estimated inhabitants of each notified city."""
    facts = Lake(spark, root).characteristics
    return rate_by_city(facts)


def rate_by_city(facts: DataFrame) -> DataFrame:
    grouped = facts.groupBy("key_city_not", "nm_fed_unit_not", "nm_city_not", "pop_est").agg(
        F.count(F.lit(1)).alias("n_notifications"), count_true("fl_covid19").alias("n_flagged")
    )
    pop = F.when(F.col("pop_est") > 0, F.col("pop_est"))
    return grouped.select(
        "*",
        ratio(F.col("n_notifications") * F.lit(100000), pop).alias("per_100k"),
        ratio(F.col("n_flagged") * F.lit(100000), pop).alias("flagged_per_100k"),
    )


def notification_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Notifications and flagged notifications per 100,000 inhabitants per state.

    State population sums the city lookup (each city row once); counts come
    from the facts; a full outer join keeps states present on one side only.
    """
    lake = Lake(spark, root)
    counts = lake.characteristics.where(F.col("nm_fed_unit_not").isNotNull()).groupBy("nm_fed_unit_not").agg(
        F.count(F.lit(1)).alias("n_notifications"), count_true("fl_covid19").alias("n_flagged")
    )
    pops = lake.city_lookup.where(F.col("fed_unit").isNotNull()).groupBy(
        F.col("fed_unit").alias("nm_fed_unit_not")
    ).agg(F.sum("pop_est").cast("bigint").alias("pop_total"))
    joined = counts.join(pops, "nm_fed_unit_not", "full_outer")
    pop = F.when(F.col("pop_total") != 0, F.col("pop_total"))
    n = F.coalesce(F.col("n_notifications"), F.lit(0)).cast("bigint")
    nf = F.coalesce(F.col("n_flagged"), F.lit(0)).cast("bigint")
    return joined.select(
        "nm_fed_unit_not", "pop_total", n.alias("n_notifications"), nf.alias("n_flagged"),
        ratio(n * F.lit(100000), pop).alias("per_100k"),
        ratio(nf * F.lit(100000), pop).alias("flagged_per_100k"),
    )


def top_cities_by_rate_per_state(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest rate within each state, ties kept.

    The window runs over per-city rows (one per notified city), never over
    notifications, so a large state does not make a large window.
    """
    from pyspark.sql.window import Window

    facts = Lake(spark, root).characteristics
    cities = rate_by_city(facts).where(F.col("per_100k").isNotNull() & F.col("nm_fed_unit_not").isNotNull())
    w = Window.partitionBy("nm_fed_unit_not").orderBy(F.col("per_100k").desc())
    return (
        cities.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("nm_fed_unit_not", "key_city_not", "nm_city_not", "pop_est", "per_100k", "rank")
    )


def top_health_units(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` units with most notifications, ties kept.

    ``rank`` is 1 + the number of units with strictly more notifications.
    A distributed top-k finds the k-th largest distinct count; only units
    at or above it are kept, and ranks come from a running sum over those
    (at most ``k``) distinct counts, so no step sees all units at once.
    """
    from pyspark.sql.window import Window

    units = notifications_by_health_unit(spark, root)
    cutoff = (
        units.select("n_notifications").distinct()
        .orderBy(F.col("n_notifications").desc()).limit(k)
        .agg(F.min("n_notifications").alias("cutoff"))
    )
    kept = units.join(F.broadcast(cutoff), F.col("n_notifications") >= F.col("cutoff"), "left_semi")
    per_count = kept.groupBy("n_notifications").agg(F.count(F.lit(1)).alias("c"))
    before = Window.orderBy(F.col("n_notifications").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select(
        "n_notifications", (F.coalesce(F.sum("c").over(before), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return (
        kept.join(F.broadcast(ranks), "n_notifications")
        .where(F.col("rank") <= k)
        .select("id_health_unit", "nm_health_unit", "n_notifications", "rank")
    )


def state_city_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts per city, subtotals per state and a grand total in one result."""
    facts = Lake(spark, root).characteristics
    rolled = facts.rollup("nm_fed_unit_not", "nm_city_not").agg(
        F.count(F.lit(1)).alias("n_notifications"),
        count_true("fl_covid19").alias("n_flagged"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "nm_fed_unit_not", "nm_city_not", "n_notifications", "n_flagged")


def spatial_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Notifications, flagged notifications and cities per one-degree cell."""
    facts = Lake(spark, root).characteristics.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return facts.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("n_notifications"),
        count_true("fl_covid19").alias("n_flagged"),
        F.count_distinct("key_city_not").alias("n_cities"),
    )


def cities_without_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Cities of the place dimension that no kept notification refers to."""
    lake = Lake(spark, root)
    keys = lake.characteristics.select(F.col("key_city_not").alias("key_3")).where(F.col("key_3").isNotNull()).distinct()
    return lake.city_lookup.join(keys, "key_3", "left_anti").select("key_3", "fed_unit", "city_name", "pop_est")


def match_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per reporting state: notifications, those matching a city, those kept.

    A notification is kept when its city matches and its unit code is set
    (the unit dimension holds every set unit code), computed per row with
    one semi-join flag instead of joining the fact back by id.
    """
    from notilake.functions import clean_text, lenient_int, notification_city_key

    lake = Lake(spark, root)
    known = lake.city_lookup.select(F.col("key_3")).distinct().withColumn("matched", F.lit(True))
    rows = lake.raw("notifications").select(
        clean_text("SG_UF_NOT").alias("state"),
        notification_city_key(clean_text("SG_UF_NOT"), clean_text("ID_MUNICIP")).alias("key_city_not"),
        lenient_int("CO_UNI_NOT").alias("unit"),
    )
    flagged = rows.join(known, rows["key_city_not"] == known["key_3"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    agg = flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(matched).alias("n_city_matched"),
        F.count_if(matched & F.col("unit").isNotNull()).alias("n_kept"),
    )
    return agg.withColumn("kept_share", ratio(F.col("n_kept"), F.col("n_rows")))


# Reference SQL (DuckDB) of the jobs above, over the raw inputs.
NOTIFICATIONS_BY_STATE_SQL = with_lake(f"""
SELECT nm_fed_unit_not, {FLAGGED_SUMMARY_SQL} FROM characteristics GROUP BY nm_fed_unit_not
""")

NOTIFICATIONS_BY_CITY_SQL = with_lake(f"""
SELECT nm_fed_unit_not, nm_city_not, {FLAGGED_SUMMARY_SQL} FROM characteristics GROUP BY ALL
""")

NOTIFICATIONS_BY_HEALTH_UNIT_SQL = with_lake(f"""
SELECT c.id_health_unit, (SELECT min(u.nm_health_unit) FROM health_units u WHERE u.id_health_unit = c.id_health_unit)
       AS nm_health_unit, c.n_notifications, c.n_flagged, c.n_known, c.flagged_rate
FROM (SELECT id_health_unit, {FLAGGED_SUMMARY_SQL} FROM characteristics GROUP BY id_health_unit) c
""")

FLAGGED_RATE_BY_PREGNANCY_SQL = with_lake(f"""
SELECT qrt_pregnant, {FLAGGED_SUMMARY_SQL} FROM characteristics WHERE cod_sex = 'F' GROUP BY qrt_pregnant
""")

FLAGGED_RATE_BY_SCHOOLING_SQL = with_lake(f"""
SELECT cod_schooling, {FLAGGED_SUMMARY_SQL} FROM characteristics GROUP BY cod_schooling
""")

FLAGGED_RATE_BY_PROFESSION_SQL = with_lake(f"""
SELECT cod_profession, {FLAGGED_SUMMARY_SQL} FROM characteristics GROUP BY cod_profession
""")

FLAGGED_RATE_BY_AGE_SQL = with_lake(f"""
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, {FLAGGED_SUMMARY_SQL}
FROM characteristics GROUP BY 1
""")

NOTIFICATION_RATE_BY_CITY_SQL = with_lake("""
SELECT key_city_not, nm_fed_unit_not, nm_city_not, pop_est, count(*)::BIGINT AS n_notifications,
       count_if(fl_covid19)::BIGINT AS n_flagged,
       CASE WHEN pop_est > 0 THEN count(*) * 100000.0 / pop_est END AS per_100k,
       CASE WHEN pop_est > 0 THEN count_if(fl_covid19) * 100000.0 / pop_est END AS flagged_per_100k
FROM characteristics GROUP BY key_city_not, nm_fed_unit_not, nm_city_not, pop_est
""")

NOTIFICATION_RATE_BY_STATE_SQL = with_lake("""
SELECT coalesce(c.s, p.s) AS nm_fed_unit_not, p.pop_total, coalesce(c.n, 0)::BIGINT AS n_notifications,
       coalesce(c.f, 0)::BIGINT AS n_flagged,
       CASE WHEN p.pop_total <> 0 THEN coalesce(c.n, 0) * 100000.0 / p.pop_total END AS per_100k,
       CASE WHEN p.pop_total <> 0 THEN coalesce(c.f, 0) * 100000.0 / p.pop_total END AS flagged_per_100k
FROM (SELECT nm_fed_unit_not AS s, count(*) AS n, count_if(fl_covid19) AS f FROM characteristics
      WHERE nm_fed_unit_not IS NOT NULL GROUP BY 1) c
FULL OUTER JOIN (SELECT fed_unit AS s, sum(pop_est)::BIGINT AS pop_total FROM city_lookup
      WHERE fed_unit IS NOT NULL GROUP BY 1) p ON c.s = p.s
""")

TOP_CITIES_BY_RATE_PER_STATE_SQL = with_lake("""
SELECT * FROM (
  SELECT nm_fed_unit_not, key_city_not, nm_city_not, pop_est, per_100k,
         CAST(rank() OVER (PARTITION BY nm_fed_unit_not ORDER BY per_100k DESC) AS INTEGER) AS rank
  FROM (SELECT key_city_not, nm_fed_unit_not, nm_city_not, pop_est,
               count(*) * 100000.0 / pop_est AS per_100k
        FROM characteristics WHERE pop_est > 0 AND nm_fed_unit_not IS NOT NULL
        GROUP BY key_city_not, nm_fed_unit_not, nm_city_not, pop_est))
WHERE rank <= 5
""")

TOP_HEALTH_UNITS_SQL = with_lake("""
SELECT * FROM (
  SELECT id_health_unit,
         (SELECT min(u.nm_health_unit) FROM health_units u WHERE u.id_health_unit = c.id_health_unit) AS nm_health_unit,
         n_notifications, CAST(rank() OVER (ORDER BY n_notifications DESC) AS INTEGER) AS rank
  FROM (SELECT id_health_unit, count(*)::BIGINT AS n_notifications FROM characteristics GROUP BY 1) c)
WHERE rank <= 10
""")

STATE_CITY_ROLLUP_SQL = with_lake("""
SELECT CASE grouping(nm_fed_unit_not, nm_city_not) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       nm_fed_unit_not, nm_city_not, count(*)::BIGINT AS n_notifications, count_if(fl_covid19)::BIGINT AS n_flagged
FROM characteristics GROUP BY ROLLUP (nm_fed_unit_not, nm_city_not)
""")

SPATIAL_GRID_DENSITY_SQL = with_lake("""
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*)::BIGINT AS n_notifications, count_if(fl_covid19)::BIGINT AS n_flagged,
       count(DISTINCT key_city_not)::BIGINT AS n_cities
FROM characteristics WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
""")

CITIES_WITHOUT_NOTIFICATIONS_SQL = with_lake("""
SELECT key_3, fed_unit, city_name, pop_est FROM city_lookup
WHERE key_3 NOT IN (SELECT key_city_not FROM characteristics WHERE key_city_not IS NOT NULL)
""")

MATCH_RATE_BY_STATE_SQL = with_lake("""
SELECT NULLIF(trim(SG_UF_NOT), '') AS state, count(*)::BIGINT AS n_rows,
       count_if(key_city_not IN (SELECT key_3 FROM city_lookup))::BIGINT AS n_city_matched,
       count_if(key_city_not IN (SELECT key_3 FROM city_lookup) AND id_health_unit IS NOT NULL)::BIGINT AS n_kept,
       count_if(key_city_not IN (SELECT key_3 FROM city_lookup) AND id_health_unit IS NOT NULL) / count(*) AS kept_share
FROM notes GROUP BY 1
""")

NOTIFICATIONS_VS_GEOGRAPHY_SQL = with_lake("""
SELECT count(*)::BIGINT AS n_cities,
       CASE WHEN stddev_samp(n) FILTER (WHERE pop_est IS NOT NULL) > 0 AND stddev_samp(pop_est) > 0
            THEN corr(n, pop_est) END AS corr_population,
       CASE WHEN stddev_samp(n) FILTER (WHERE location_area IS NOT NULL) > 0 AND stddev_samp(location_area) > 0
            THEN corr(n, location_area) END AS corr_area,
       CASE WHEN stddev_samp(n) FILTER (WHERE location_perimeter IS NOT NULL) > 0 AND stddev_samp(location_perimeter) > 0
            THEN corr(n, location_perimeter) END AS corr_perimeter
FROM (SELECT key_city_not, pop_est, location_area, location_perimeter, count(*)::DOUBLE AS n
      FROM characteristics GROUP BY ALL)
""")


def notifications_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Kept notifications and flagged share per health region code.

    The region is the notification's ``CO_REGIONA`` code (decimal text
    truncated toward zero), the grain between health unit and state.
    """
    from notilake.functions import lenient_int
    from notilake.operators import facts as fact_ops

    lake = Lake(spark, root)
    notes = lake.notifications.withColumn("id_region", lenient_int("CO_REGIONA"))
    rows = fact_ops.patient_rows(notes, lake.city_lookup, carry=["id_region"])
    return rows.groupBy("id_region").agg(*flagged_summary())


NOTIFICATIONS_BY_REGION_SQL = with_lake(f"""
SELECT INT_RULE(n.CO_REGIONA) AS id_region, {FLAGGED_SUMMARY_SQL.replace("fl_covid19", "n.fl_covid19")}
FROM notes n JOIN city_lookup l ON n.key_city_not = l.key_3
WHERE n.id_health_unit IS NOT NULL
GROUP BY 1
""")
