"""Reference SQL (DuckDB dialect) for the lake's tables, used to test the jobs.

Each constant is a list of ``WITH`` definitions over the raw input views
``notifications``, ``coordinates``, ``population``, ``states`` and
``districts``; a query appends its final ``SELECT``.  Text is trimmed
with empty as NULL, integers are decimal text truncated toward zero, and
dates are day/month/year with a four-digit year.
"""

import re

# Lake tables over the raw inputs, without ids (DuckDB has no stable row id
# for repeated rows, so the SQL carries only the columns other than the id).
LAKE_CTES = r"""
geo AS (
  SELECT DISTINCT
    lower(regexp_replace(NULLIF(trim(NOME_UF), '') || NULLIF(trim(NOME_MICRO), ''), '[^A-Za-z]', '', 'g')) AS key,
    TRY_CAST(trunc(CODIGO_UF) AS INTEGER) AS fu_code,
    CAST(ycoord AS FLOAT) AS latitude, CAST(xcoord AS FLOAT) AS longitude,
    CAST(area_perimeter_area AS FLOAT) AS location_area,
    CAST(area_perimeter_perimeter AS FLOAT) AS location_perimeter
  FROM coordinates
  WHERE NULLIF(trim(GRANDES_RE), '') IS NOT NULL AND NULLIF(trim(NOME_UF), '') IS NOT NULL
    AND NULLIF(trim(NOME_MESOR), '') IS NOT NULL AND NULLIF(trim(NOME_MICRO), '') IS NOT NULL
    AND NULLIF(trim(NOME_MUNIC), '') IS NOT NULL AND CODIGO_UF IS NOT NULL AND CODIGO_MUN IS NOT NULL
    AND xcoord IS NOT NULL AND ycoord IS NOT NULL AND area_perimeter_area IS NOT NULL
    AND area_perimeter_perimeter IS NOT NULL
),
poprows AS (
  SELECT sheet_row, NULLIF(trim(uf), '') AS uf, NULLIF(trim(cod_uf), '') AS cod_uf,
         NULLIF(trim(cod_munic), '') AS cod_munic, NULLIF(trim(nome_municipio), '') AS city_name,
         NULLIF(trim(populacao_estimada), '') AS raw_pop
  FROM population
),
pop AS (
  SELECT * FROM (
    SELECT lower(regexp_replace(uf || city_name, '[^A-Za-z]', '', 'g')) AS key, uf AS fed_unit,
           TRY_CAST(trunc(TRY_CAST(cod_munic AS DECIMAL(38,18))) AS INTEGER) AS city_code, city_name,
           TRY_CAST(trunc(TRY_CAST(raw_pop AS DECIMAL(38,18))) AS INTEGER) AS pop_est
    FROM poprows
    WHERE uf IS NOT NULL AND cod_uf IS NOT NULL AND cod_munic IS NOT NULL AND city_name IS NOT NULL
      AND raw_pop IS NOT NULL)
  WHERE key IS NOT NULL AND city_code IS NOT NULL AND pop_est IS NOT NULL
),
cities AS (
  SELECT pop.key,
    lower(regexp_replace(s.uf_name, '[^A-Za-z]', '', 'g') || regexp_replace(pop.city_name, '[^A-Za-z]', '', 'g')) AS key_2,
    lower(pop.fed_unit || strip_accents(pop.city_name)) AS key_3,
    pop.fed_unit, geo.fu_code, s.uf_name, pop.city_name, pop.city_code, geo.latitude, geo.longitude,
    geo.location_area, geo.location_perimeter, pop.pop_est
  FROM geo JOIN pop ON geo.key = pop.key JOIN states s ON s.code_uf = geo.fu_code
),
dist AS (
  SELECT CAST(uf AS INTEGER) AS d_uf,
    TRY_CAST(trunc(TRY_CAST(microrregiao_geografica AS DECIMAL(38,18))) AS INTEGER) AS cod_microreg,
    TRY_CAST(trunc(TRY_CAST(municipio AS DECIMAL(38,18))) AS INTEGER) AS cod_city,
    TRY_CAST(trunc(TRY_CAST(codigo_municipio_completo AS DECIMAL(38,18))) AS INTEGER) AS cod_city_full,
    TRY_CAST(trunc(TRY_CAST(distrito AS DECIMAL(38,18))) AS INTEGER) AS cod_district,
    TRY_CAST(trunc(TRY_CAST(codigo_distrito_completo AS DECIMAL(38,18))) AS INTEGER) AS cod_district_full
  FROM districts
),
geographic_info AS (
  SELECT DISTINCT c.*, d.cod_microreg, d.cod_city, d.cod_city_full, d.cod_district, d.cod_district_full
  FROM cities c JOIN dist d ON c.city_code = d.cod_city AND c.fu_code = d.d_uf
),
city_lookup AS (
  SELECT DISTINCT key_3, fed_unit, fu_code, city_name, latitude, longitude, location_area,
         location_perimeter, pop_est
  FROM geographic_info
),
notes AS (
  SELECT *,
    INT_RULE(CO_UNI_NOT) AS id_health_unit,
    lower(NULLIF(trim(SG_UF_NOT), '') || NULLIF(trim(ID_MUNICIP), '')) AS key_city_not,
    DAY_RULE(DT_NOTIFIC) AS dt_notification,
    DAY_RULE(DT_NASC) AS dt_birth,
    DAY_RULE(DT_DIGITA) AS dt_typed,
    FLAG_RULES,
    INT_RULE(RES_IGG) AS res_covid19_test
  FROM notifications
),
health_units AS (
  SELECT DISTINCT INT_RULE(CO_UNI_NOT) AS id_health_unit, NULLIF(trim(ID_UNIDADE), '') AS nm_health_unit,
         NULLIF(trim(ID_MUNICIP), '') AS nm_city, INT_RULE(CO_MUN_NOT) AS id_city,
         INT_RULE(CO_REGIONA) AS id_region, NULLIF(trim(ID_REGIONA), '') AS nm_region
  FROM notifications WHERE INT_RULE(CO_UNI_NOT) IS NOT NULL
),
characteristics AS (
  SELECT n.dt_notification, n.res_covid19_test, n.id_health_unit, n.dt_birth, n.key_city_not,
         FLAG_COLUMNS,
         l.fed_unit AS nm_fed_unit_not, l.fu_code AS fu_code_not, l.city_name AS nm_city_not,
         l.latitude, l.longitude, l.location_area, l.location_perimeter, l.pop_est,
         NULLIF(trim(n.CS_SEXO), '') AS cod_sex,
         INT_RULE(n.CS_GESTANT) AS qrt_pregnant,
         INT_RULE(n.CS_RACA) AS cod_race,
         INT_RULE(n.CS_ESCOL_N) AS cod_schooling,
         NULLIF(trim(n.PAC_DSCBO), '') AS cod_profession,
         INT_RULE(n.CO_PAIS) AS cod_country_hab,
         CASE WHEN (year(n.dt_notification) * 10000 + month(n.dt_notification) * 100 + day(n.dt_notification))
                 - (year(n.dt_birth) * 10000 + month(n.dt_birth) * 100 + day(n.dt_birth)) >= 0
              THEN CAST(floor(((year(n.dt_notification) * 10000 + month(n.dt_notification) * 100 + day(n.dt_notification))
                 - (year(n.dt_birth) * 10000 + month(n.dt_birth) * 100 + day(n.dt_birth))) / 10000) AS INTEGER) END AS age
  FROM notes n JOIN city_lookup l ON n.key_city_not = l.key_3
  WHERE n.id_health_unit IS NOT NULL
)
"""


# The fifteen flags and their source columns, in illness-table order.
FLAGS = [
    ("fl_covid19", "SURTO_SG"), ("fl_fever", "FEBRE"), ("fl_dyspnoea", "DISPNEIA"),
    ("fl_breath_probl", "DESC_RESP"), ("fl_o2_sat", "SATURACAO"), ("fl_diarr", "DIARREIA"),
    ("fl_vomit", "VOMITO"), ("fl_abd_pain", "DOR_ABD"), ("fl_fatig", "FADIGA"),
    ("fl_smell_loss", "PERD_OLFT"), ("fl_taste_loss", "PERD_PALA"), ("fl_risc", "FATOR_RISC"),
    ("fl_hospitalized", "HOSPITAL"), ("fl_icu", "UTI"), ("fl_int_trip", "HISTO_VGM"),
]


def int_rule(expr: str) -> str:
    """Decimal text truncated toward zero, else NULL."""
    return f"TRY_CAST(trunc(TRY_CAST(NULLIF(trim({expr}), '') AS DECIMAL(38,18))) AS INTEGER)"


def day_rule(expr: str) -> str:
    """Day/month/year text with a four-digit year, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(trim({expr}), '%d/%m/%Y') AS DATE) END")


def flag_rule(expr: str) -> str:
    return f"CASE {int_rule(expr)} WHEN 1 THEN TRUE WHEN 2 THEN FALSE END"


def zero_count_if(sql: str) -> str:
    """Wrap every ``count_if(...)`` in ``coalesce(..., 0)``: DuckDB's gives NULL
    when all its inputs are NULL, where a count of 0 is meant."""
    out, i = [], 0
    while True:
        j = sql.find("count_if(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, k = 0, j + len("count_if")
        while True:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
            if depth == 0:
                break
        out.append(sql[i:j] + "coalesce(" + sql[j:k] + ", 0)")
        i = k


def _expand(sql: str) -> str:
    sql = sql.replace("FLAG_RULES", ",\n    ".join(f"{flag_rule(src)} AS {name}" for name, src in FLAGS))
    sql = sql.replace("FLAG_COLUMNS", ", ".join(f"n.{name}" for name, _ in FLAGS))
    sql = re.sub(r"INT_RULE\(([^()]*)\)", lambda m: int_rule(m.group(1)), sql)
    sql = re.sub(r"DAY_RULE\(([^()]*)\)", lambda m: day_rule(m.group(1)), sql)
    return zero_count_if(sql)


# Counts and flagged share of a group, as the jobs report them.
FLAGGED_SUMMARY_SQL = """count(*)::BIGINT AS n_notifications, count_if(fl_covid19)::BIGINT AS n_flagged,
       count(fl_covid19)::BIGINT AS n_known,
       CASE WHEN count(fl_covid19) > 0 THEN count_if(fl_covid19) / count(fl_covid19) END AS flagged_rate"""


def with_lake(select: str) -> str:
    """A full query: the lake definitions followed by ``select``."""
    return _expand("WITH " + LAKE_CTES.strip() + "\n" + select)
