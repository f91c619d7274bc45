"""Data-quality diagnostics: what the sources hold and where joins lose rows.

Column profiles unpivot the notifications into (column, value) pairs and
aggregate once, so all columns are profiled in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import (
    FLAG_SOURCES,
    city_key_folded,
    city_key_letters,
    city_key_state_name,
    clean_text,
    decode_yes_no,
    fold_accents,
    lenient_int,
    notification_city_key,
    parse_day_first_date,
)
from notilake.operators import geography
from notilake.operators.quality import table_shape
from notilake.operators.relational import preview_rows as take_first
from notilake.operators.relational import row_digest
from notilake.operators.similar_text import nearest_texts
from notilake.plans.lake_sql import with_lake
from notilake.plans.model import Lake
from notilake.sources.inputs import INPUT_TABLES, NOTIFICATION_COLUMNS

DATE_COLUMNS = ["DT_NOTIFIC", "DT_SIN_PRI", "DT_NASC", "DT_INTERNA", "DT_EVOLUCA", "DT_DIGITA"]


def _long(notes: DataFrame, columns: list[str], value) -> DataFrame:
    """Unpivot to (column_name, value) rows with ``value(col)`` per column.

    Spark's ``unpivot`` plans a code-generated ``Expand``, cheaper than
    exploding an array of structs.
    """
    wide = notes.select(*[value(c).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "value")


def duplicate_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and extra copies of the notifications."""
    notes = Lake(spark, root).raw("notifications")
    groups = notes.groupBy(row_digest(NOTIFICATION_COLUMNS).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("n") > 1).alias("n_groups"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_extra"),
    )


def invalid_dates_report(spark: SparkSession, root: str) -> DataFrame:
    """Blank, unparseable and parsed counts and parsed range of each date column."""
    notes = Lake(spark, root).raw("notifications")
    long = _long(notes, DATE_COLUMNS, lambda c: F.struct(
        clean_text(c).alias("text"), parse_day_first_date(c).alias("day")))
    blank = F.col("value.text").isNull()
    parsed = F.col("value.day").isNotNull()
    return long.groupBy("column_name").agg(
        F.count_if(blank).alias("n_blank"),
        F.count_if(~blank & ~parsed).alias("n_unparseable"),
        F.count_if(parsed).alias("n_parsed"),
        F.min("value.day").alias("min_date"),
        F.max("value.day").alias("max_date"),
    )


def notification_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blanks, distinct values and longest value of every notification column.

    Distinct values are counted exactly: (column, value) pairs are reduced
    map-side first, then counted per column.
    """
    notes = Lake(spark, root).raw("notifications")
    long = _long(notes, NOTIFICATION_COLUMNS, clean_text)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_blank"),
        F.count("value").alias("n_distinct"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def flag_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw codes of the fifteen flag columns with their counts and decoded value."""
    notes = Lake(spark, root).raw("notifications")
    long = _long(notes, [src for _, src in FLAG_SOURCES], clean_text)
    counted = long.groupBy(F.col("column_name").alias("source_column"), F.col("value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counted.select("source_column", "raw_value", decode_yes_no("raw_value").alias("decoded"), "n_rows")


def city_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """The three city match keys of every population data row."""
    lake = Lake(spark, root)
    rows = geography.population_rows(lake.raw("population"))
    states = lake.raw("states").select(F.col("uf").alias("st_uf"), "uf_name")
    joined = rows.join(states, rows["uf"] == F.col("st_uf"), "left")
    return joined.select(
        F.col("sheet_row").cast("int").alias("sheet_row"),
        city_key_letters("uf", "nome_municipio").alias("key"),
        city_key_state_name("uf_name", "nome_municipio").alias("key_2"),
        city_key_folded("uf", "nome_municipio").alias("key_3"),
    )


def geographic_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """City keys in the map export or the population sheet but not in both."""
    lake = Lake(spark, root)
    geo = geography.complete_coordinates(lake.raw("coordinates")).select(
        city_key_letters("NOME_UF", "NOME_MICRO").alias("key"),
        F.col("NOME_MICRO").alias("name"),
        F.col("CODIGO_UF").try_cast("int").alias("fu"),
    ).where(F.col("fu").isNotNull()).groupBy("key").agg(F.min("name").alias("geometry_name"))
    pop_rows = geography.population_rows(lake.raw("population"))
    pop = pop_rows.select(
        city_key_letters("uf", "nome_municipio").alias("key"),
        F.col("nome_municipio").alias("name"),
        lenient_int("cod_munic").alias("code"),
        lenient_int("populacao_estimada").alias("pop"),
    ).where(F.col("code").isNotNull() & F.col("pop").isNotNull()).groupBy("key").agg(
        F.min("name").alias("population_name")
    )
    both = geo.join(pop, "key", "full_outer")
    in_geo = F.col("geometry_name").isNotNull()
    in_pop = F.col("population_name").isNotNull()
    return both.where(in_geo != in_pop).select(
        "key", in_geo.alias("in_geometry"), in_pop.alias("in_population"), "geometry_name", "population_name"
    )


def population_load_issues(spark: SparkSession, root: str) -> DataFrame:
    """Population rows whose estimate is unreadable or loses a fraction."""
    rows = geography.population_rows(Lake(spark, root).raw("population"))
    number = F.col("populacao_estimada").try_cast("decimal(38,18)")
    pop_est = number.try_cast("int")
    issue = F.when(pop_est.isNull(), "unreadable").when(number != F.floor(number), "truncated")
    return rows.select(
        F.col("sheet_row").cast("int").alias("sheet_row"),
        F.col("uf").alias("fed_unit"),
        F.col("nome_municipio").alias("city_name"),
        F.col("populacao_estimada").alias("raw_population"),
        pop_est.alias("pop_est"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def district_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Districts per matched city when matching on state and code versus code alone."""
    lake = Lake(spark, root)
    cities = geography.matched_cities(lake.raw("coordinates"), lake.raw("population"), lake.raw("states")).select(
        "key", "fed_unit", "fu_code", "city_code"
    ).distinct()
    d = geography.project_districts(lake.raw("districts"))
    per_state = d.groupBy("district_uf", "cod_city").agg(F.count(F.lit(1)).alias("n_state"))
    per_code = d.groupBy("cod_city").agg(F.count(F.lit(1)).alias("n_code"))
    out = cities.join(
        per_state, (cities["fu_code"] == per_state["district_uf"]) & (cities["city_code"] == per_state["cod_city"]),
        "left",
    ).drop("cod_city").join(per_code, cities["city_code"] == per_code["cod_city"], "left")
    return out.select(
        "key", "fed_unit", "fu_code", "city_code",
        F.coalesce("n_state", F.lit(0)).cast("bigint").alias("n_districts_state"),
        F.coalesce("n_code", F.lit(0)).cast("bigint").alias("n_districts_code_only"),
    )


def unit_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Units with several spellings and the rows a plain join on them would repeat."""
    units = Lake(spark, root).unit_activity.groupBy("id_health_unit").agg(
        F.count(F.lit(1)).alias("n_unit_rows"), F.sum("n_notifications").alias("n_facts"))
    return units.where("n_unit_rows > 1").withColumn("n_facts_joined", F.col("n_facts") * F.col("n_unit_rows"))


def unmatched_notification_cities(spark: SparkSession, root: str) -> DataFrame:
    """Reported state and city pairs that match no city, and whether folding would."""
    lake = Lake(spark, root)
    known = lake.city_lookup.select("key_3").distinct()
    notes = lake.raw("notifications").select(
        clean_text("SG_UF_NOT").alias("sg_uf_not"), clean_text("ID_MUNICIP").alias("id_municip")
    )
    pairs = notes.groupBy("sg_uf_not", "id_municip").agg(F.count(F.lit(1)).alias("n_notifications"))
    pairs = pairs.select(
        "*",
        notification_city_key("sg_uf_not", "id_municip").alias("k"),
        F.lower(F.concat("sg_uf_not", fold_accents("id_municip"))).alias("kf"),
    )
    kb = known
    exact = kb.select(F.col("key_3").alias("k"), F.lit(True).alias("hit"))
    folded = kb.select(F.col("key_3").alias("kf"), F.lit(True).alias("fold_hit"))
    out = pairs.join(exact, "k", "left").join(folded, "kf", "left")
    return out.where(F.col("hit").isNull()).select(
        "sg_uf_not", "id_municip", "n_notifications",
        F.coalesce("fold_hit", F.lit(False)).alias("matches_when_folded"),
    )


def match_misspelled_cities(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """The cities meant by reported names that are up to ``max_distance`` letters off, all of them if several are as near."""
    cities = Lake(spark, root).geographic_info.select(F.lower("fed_unit").alias("state"), "key_3", "city_name").distinct()
    reported = unmatched_notification_cities(spark, root).where(
        "sg_uf_not IS NOT NULL AND id_municip IS NOT NULL AND NOT matches_when_folded").drop("matches_when_folded")
    # Both keys begin with the state, which takes no part in the comparison.
    names = reported.withColumns({"state": F.lower("sg_uf_not"), "name": F.lower(fold_accents("id_municip"))})
    cities = cities.withColumn("name", F.substring("key_3", F.length("state") + 1, F.length("key_3")))
    near = nearest_texts(names, cities, "state", "name", max_distance)
    found = near.join(cities.withColumnRenamed("name", "nearest"), ["state", "nearest"])
    ties = found.groupBy("state", "name").agg(F.count("*").alias("n_ties"))
    return names.join(found, ["state", "name"], "left").join(ties, ["state", "name"], "left").select(
        "sg_uf_not", "id_municip", "key_3", "city_name", "distance", F.coalesce("n_ties", F.lit(0)).cast("long").alias("n_ties"),
        "n_notifications")


def city_name_homonyms(spark: SparkSession, root: str) -> DataFrame:
    """City names shared by two or more states."""
    rows = geography.population_rows(Lake(spark, root).raw("population"))
    named = rows.select(F.lower(fold_accents("nome_municipio")).alias("name"), F.upper("uf").alias("state"))
    grouped = named.groupBy("name").agg(F.array_sort(F.collect_set("state")).alias("states"))
    return grouped.select("name", F.size("states").alias("n_states"), "states").where(F.col("n_states") >= 2)


def health_unit_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Unit codes reported under two or more names, with every spelling."""
    units = Lake(spark, root).health_units
    names = units.select("id_health_unit", "nm_health_unit").where(F.col("nm_health_unit").isNotNull()).distinct()
    grouped = names.groupBy("id_health_unit").agg(F.array_sort(F.collect_list("nm_health_unit")).alias("names"))
    return grouped.select("id_health_unit", F.size("names").alias("n_names"), "names").where(F.col("n_names") >= 2)


def city_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The place dimension collapsed to one row per city."""
    return Lake(spark, root).city_lookup


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the place dimension by key_3, district code, key."""
    geo = Lake(spark, root).geographic_info
    order = [F.col(c).asc_nulls_first() for c in ("key_3", "cod_district_full", "key")]
    return take_first(geo, n, order)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each input table and each lake table."""
    lake = Lake(spark, root)
    tables = {name: lake.raw_whole(name) for name in INPUT_TABLES}
    tables.update({
        "geographic_info": lake.geographic_info, "health_units": lake.health_units,
        "illness": lake.illness, "characteristics": lake.characteristics,
    })
    return table_shape(tables).select("table_name", "n_rows", F.col("n_columns").cast("int").alias("n_columns"))


# Reference SQL (DuckDB) of the duplicate measure.
DUPLICATE_NOTIFICATIONS_SQL = """
WITH g AS (SELECT count(*) AS n FROM notifications GROUP BY ALL_COLUMNS)
SELECT sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct,
       count_if(n > 1)::BIGINT AS n_groups, (sum(n) - count(*))::BIGINT AS n_extra FROM g
""".replace("ALL_COLUMNS", ", ".join(NOTIFICATION_COLUMNS))

# Reference SQL (DuckDB) of the city lookup.
CITY_LOOKUP_SQL = with_lake("SELECT * FROM city_lookup")

# Reference SQL (DuckDB) of the jobs above, over the raw inputs.
INVALID_DATES_REPORT_SQL = with_lake("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if(NULLIF(trim({c}), '') IS NULL)::BIGINT AS n_blank, "
    f"count_if(NULLIF(trim({c}), '') IS NOT NULL AND DAY_RULE({c}) IS NULL)::BIGINT AS n_unparseable, "
    f"count(DAY_RULE({c}))::BIGINT AS n_parsed, min(DAY_RULE({c})) AS min_date, max(DAY_RULE({c})) AS max_date "
    f"FROM notifications"
    for c in DATE_COLUMNS
))

NOTIFICATION_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if(NULLIF(trim({c}), '') IS NULL)::BIGINT AS n_blank, "
    f"count(DISTINCT NULLIF(trim({c}), ''))::BIGINT AS n_distinct, "
    f"CAST(max(length(NULLIF(trim({c}), ''))) AS INTEGER) AS max_length FROM notifications"
    for c in NOTIFICATION_COLUMNS
)

FLAG_CODE_PROFILE_SQL = with_lake("\nUNION ALL\n".join(
    f"SELECT '{src}' AS source_column, NULLIF(trim({src}), '') AS raw_value, "
    f"CASE INT_RULE({src}) WHEN 1 THEN TRUE WHEN 2 THEN FALSE END AS decoded, count(*)::BIGINT AS n_rows "
    f"FROM notifications GROUP BY 2, 3"
    for _, src in FLAG_SOURCES
))

POPULATION_LOAD_ISSUES_SQL = """
SELECT CAST(sheet_row AS INTEGER) AS sheet_row, uf AS fed_unit, city_name, raw_pop AS raw_population,
       TRY_CAST(trunc(num) AS INTEGER) AS pop_est,
       CASE WHEN TRY_CAST(trunc(num) AS INTEGER) IS NULL THEN 'unreadable' ELSE 'truncated' END AS issue
FROM (SELECT *, TRY_CAST(raw_pop AS DECIMAL(38,18)) AS num FROM (
        SELECT sheet_row, NULLIF(trim(uf), '') AS uf, NULLIF(trim(cod_uf), '') AS cod_uf,
               NULLIF(trim(cod_munic), '') AS cod_munic, NULLIF(trim(nome_municipio), '') AS city_name,
               NULLIF(trim(populacao_estimada), '') AS raw_pop FROM population)
      WHERE uf IS NOT NULL AND cod_uf IS NOT NULL AND cod_munic IS NOT NULL AND city_name IS NOT NULL
        AND raw_pop IS NOT NULL)
WHERE TRY_CAST(trunc(num) AS INTEGER) IS NULL OR num <> trunc(num)
"""

CITY_MATCH_KEYS_SQL = with_lake("""
SELECT CAST(p.sheet_row AS INTEGER) AS sheet_row,
       lower(regexp_replace(p.uf || p.city_name, '[^A-Za-z]', '', 'g')) AS key,
       lower(regexp_replace(s.uf_name, '[^A-Za-z]', '', 'g') || regexp_replace(p.city_name, '[^A-Za-z]', '', 'g'))
         AS key_2,
       lower(p.uf || strip_accents(p.city_name)) AS key_3
FROM poprows p LEFT JOIN states s ON s.uf = p.uf
WHERE p.uf IS NOT NULL AND p.cod_uf IS NOT NULL AND p.cod_munic IS NOT NULL AND p.city_name IS NOT NULL
  AND p.raw_pop IS NOT NULL
""")

GEOGRAPHIC_COVERAGE_GAPS_SQL = with_lake("""
SELECT coalesce(g.key, p.key) AS key, g.key IS NOT NULL AS in_geometry, p.key IS NOT NULL AS in_population,
       g.name AS geometry_name, p.name AS population_name
FROM (SELECT lower(regexp_replace(trim(NOME_UF) || trim(NOME_MICRO), '[^A-Za-z]', '', 'g')) AS key,
             min(trim(NOME_MICRO)) AS name
      FROM coordinates
      WHERE NULLIF(trim(GRANDES_RE), '') IS NOT NULL AND NULLIF(trim(NOME_UF), '') IS NOT NULL
        AND NULLIF(trim(NOME_MESOR), '') IS NOT NULL AND NULLIF(trim(NOME_MICRO), '') IS NOT NULL
        AND NULLIF(trim(NOME_MUNIC), '') IS NOT NULL AND CODIGO_UF IS NOT NULL AND CODIGO_MUN IS NOT NULL
        AND xcoord IS NOT NULL AND ycoord IS NOT NULL AND area_perimeter_area IS NOT NULL
        AND area_perimeter_perimeter IS NOT NULL AND TRY_CAST(trunc(CODIGO_UF) AS INTEGER) IS NOT NULL
      GROUP BY 1) g
FULL OUTER JOIN (SELECT p.key, min(r.city_name) AS name FROM pop p
      JOIN poprows r ON lower(regexp_replace(r.uf || r.city_name, '[^A-Za-z]', '', 'g')) = p.key
       AND r.city_name = p.city_name AND r.uf = p.fed_unit
      GROUP BY 1) p ON g.key = p.key
WHERE (g.key IS NULL) <> (p.key IS NULL)
""")

DISTRICT_JOIN_FANOUT_SQL = with_lake("""
SELECT c.key, c.fed_unit, c.fu_code, c.city_code,
       (SELECT count(*) FROM dist d WHERE d.d_uf = c.fu_code AND d.cod_city = c.city_code)::BIGINT
         AS n_districts_state,
       (SELECT count(*) FROM dist d WHERE d.cod_city = c.city_code)::BIGINT AS n_districts_code_only
FROM (SELECT DISTINCT key, fed_unit, fu_code, city_code FROM cities) c
""")

UNIT_JOIN_FANOUT_SQL = with_lake("""
SELECT u.id_health_unit, u.n AS n_unit_rows, coalesce(f.n, 0)::BIGINT AS n_facts,
       (coalesce(f.n, 0) * u.n)::BIGINT AS n_facts_joined
FROM (SELECT id_health_unit, count(*)::BIGINT AS n FROM health_units GROUP BY 1 HAVING count(*) > 1) u
LEFT JOIN (SELECT id_health_unit, count(*) AS n FROM characteristics GROUP BY 1) f
  ON f.id_health_unit = u.id_health_unit
""")

UNMATCHED_NOTIFICATION_CITIES_SQL = with_lake("""
SELECT sg, mu AS id_municip, count(*)::BIGINT AS n_notifications,
       coalesce(lower(sg || strip_accents(mu)) IN (SELECT key_3 FROM city_lookup), FALSE) AS matches_when_folded
FROM (SELECT NULLIF(trim(SG_UF_NOT), '') AS sg, NULLIF(trim(ID_MUNICIP), '') AS mu, key_city_not FROM notes)
WHERE key_city_not IS NULL OR key_city_not NOT IN (SELECT key_3 FROM city_lookup)
GROUP BY sg, mu
""")

CITY_NAME_HOMONYMS_SQL = with_lake("""
SELECT name, CAST(count(DISTINCT state) AS INTEGER) AS n_states, list_sort(list(DISTINCT state)) AS states
FROM (SELECT lower(strip_accents(city_name)) AS name, upper(uf) AS state FROM poprows
      WHERE uf IS NOT NULL AND cod_uf IS NOT NULL AND cod_munic IS NOT NULL AND city_name IS NOT NULL
        AND raw_pop IS NOT NULL)
GROUP BY name HAVING count(DISTINCT state) >= 2
""")

HEALTH_UNIT_NAME_CONFLICTS_SQL = with_lake("""
SELECT id_health_unit, CAST(count(DISTINCT nm_health_unit) AS INTEGER) AS n_names,
       list_sort(list(DISTINCT nm_health_unit)) AS names
FROM health_units WHERE nm_health_unit IS NOT NULL
GROUP BY id_health_unit HAVING count(DISTINCT nm_health_unit) >= 2
""")

BUILD_GEOGRAPHIC_INFO_SQL = with_lake("SELECT * FROM geographic_info")

BUILD_HEALTH_UNITS_SQL = with_lake("SELECT * FROM health_units")

SQL_CASES = [
    "duplicate_notifications", "invalid_dates_report", "notification_column_profile", "flag_code_profile",
    "population_load_issues", "city_match_keys", "geographic_coverage_gaps", "district_join_fanout",
    "unit_join_fanout", "unmatched_notification_cities", "city_name_homonyms", "health_unit_name_conflicts",
    "city_lookup",
]
