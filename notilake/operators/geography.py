"""The place dimension ``geographic_info`` and its parts.

Cities are matched across the map export (``coordinates``) and the
population sheet on the letters-only key, named after their state, then
expanded to their districts.  All inputs are reference tables whose size
is bounded by the number of cities and districts of the country, so the
joins here are small; they are planned by Spark's size estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notilake.functions import (
    city_key_folded,
    city_key_letters,
    city_key_state_name,
    clean_text,
    lenient_int,
)

COORDINATE_TEXT = ["GRANDES_RE", "NOME_UF", "NOME_MESOR", "NOME_MICRO", "NOME_MUNIC"]
COORDINATE_NUMBERS = [
    "CODIGO_UF", "CODIGO_MUN", "xcoord", "ycoord", "area_perimeter_area", "area_perimeter_perimeter",
]
POPULATION_CELLS = ["uf", "cod_uf", "cod_munic", "nome_municipio", "populacao_estimada"]

GEOGRAPHIC_INFO_COLUMNS = [
    ("key", "string"), ("key_2", "string"), ("key_3", "string"), ("fed_unit", "string"),
    ("fu_code", "int"), ("uf_name", "string"), ("city_name", "string"), ("city_code", "int"),
    ("latitude", "float"), ("longitude", "float"), ("location_area", "float"),
    ("location_perimeter", "float"), ("pop_est", "int"), ("cod_microreg", "int"),
    ("cod_city", "int"), ("cod_city_full", "int"), ("cod_district", "int"),
    ("cod_district_full", "int"),
]

CITY_LOOKUP_COLUMNS = [
    "key_3", "fed_unit", "fu_code", "city_name", "latitude", "longitude",
    "location_area", "location_perimeter", "pop_est",
]


def clean_coordinates(coords: DataFrame) -> DataFrame:
    """Name columns trimmed (empty -> NULL); numbers unchanged."""
    return coords.withColumns({c: clean_text(c) for c in COORDINATE_TEXT})


def complete_coordinates(coords: DataFrame) -> DataFrame:
    """Map rows with a value in every column (a NULL anywhere drops the city)."""
    cols = COORDINATE_TEXT + COORDINATE_NUMBERS
    return clean_coordinates(coords).where(
        F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0
    )


def stage_coordinates(coords: DataFrame, name_col: str = "NOME_MICRO") -> DataFrame:
    """Staged map export: names reduced to lower-case letters, ``key`` added.

    Rows with any NULL after cleaning are dropped, repeated rows kept;
    numbers pass through unchanged.
    """
    cleaned = coords.withColumns(
        {c: F.lower(F.regexp_replace(clean_text(c), "[^A-Za-z]", "")) for c in COORDINATE_TEXT}
    )
    keyed = cleaned.withColumn("key", F.concat("NOME_UF", name_col))
    return keyed.dropna(subset=["key"] + COORDINATE_TEXT + COORDINATE_NUMBERS).select(
        "key", "NOME_UF", "CODIGO_UF", "xcoord", "ycoord",
        "area_perimeter_area", "area_perimeter_perimeter",
    )


def project_geometry(coords: DataFrame, name_col: str = "NOME_MICRO") -> DataFrame:
    """Typed geometry per city key: state code, centroid, area, perimeter.

    Longitude is ``xcoord`` and latitude ``ycoord``.  Incomplete rows are
    dropped first and exact repeats removed last.
    """
    return (
        complete_coordinates(coords)
        .select(
            city_key_letters("NOME_UF", name_col).alias("key"),
            lenient_int("CODIGO_UF", numeric=True).alias("fu_code"),
            F.col("ycoord").cast("float").alias("latitude"),
            F.col("xcoord").cast("float").alias("longitude"),
            F.col("area_perimeter_area").cast("float").alias("location_area"),
            F.col("area_perimeter_perimeter").cast("float").alias("location_perimeter"),
        )
        .distinct()
    )


def population_rows(pop: DataFrame) -> DataFrame:
    """Data rows of the population sheet: all five cells set after trimming.

    Titles, blank rows and footnotes leave cells empty and are dropped.
    """
    cleaned = pop.withColumns({c: clean_text(c) for c in POPULATION_CELLS})
    return cleaned.dropna(subset=POPULATION_CELLS)


def stage_population(pop: DataFrame) -> DataFrame:
    """Staged population: data rows renamed, values kept as text."""
    return population_rows(pop).select(
        F.col("uf").alias("fed_unit"),
        F.col("cod_uf").alias("fu_code"),
        F.col("cod_munic").alias("city_code"),
        F.col("nome_municipio").alias("city_name"),
        F.col("populacao_estimada").alias("pop_est"),
    )


def project_population(pop: DataFrame) -> DataFrame:
    """Keyed population: ``key``, state, city code, name, estimate.

    A city code or estimate that fails the integer rule drops the city.
    """
    rows = population_rows(pop)
    return rows.select(
        city_key_letters("uf", "nome_municipio").alias("key"),
        F.col("uf").alias("fed_unit"),
        lenient_int("cod_munic").alias("city_code"),
        F.col("nome_municipio").alias("city_name"),
        lenient_int("populacao_estimada").alias("pop_est"),
    ).dropna()


def project_districts(districts: DataFrame) -> DataFrame:
    """District codes as integers, with the state code kept for the join."""
    return districts.select(
        F.col("uf").try_cast("int").alias("district_uf"),
        lenient_int("microrregiao_geografica").alias("cod_microreg"),
        lenient_int("municipio").alias("cod_city"),
        lenient_int("codigo_municipio_completo").alias("cod_city_full"),
        lenient_int("distrito").alias("cod_district"),
        lenient_int("codigo_distrito_completo").alias("cod_district_full"),
    )


def join_geometry_population(geo: DataFrame, pop: DataFrame) -> DataFrame:
    """Cities found in both sources on ``key``; the sheet's state initials win."""
    return geo.join(pop, "key", "inner")


def join_state_names(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Add the state name where the map's state code equals ``code_uf``."""
    st = states.select(F.col("code_uf"), F.col("uf_name"))
    return cities.join(st, cities["fu_code"] == st["code_uf"], "inner").drop("code_uf")


def matched_cities(coords: DataFrame, population: DataFrame, states: DataFrame,
                   name_col: str = "NOME_MICRO") -> DataFrame:
    """Cities of the geometry, population and state join, keyed three ways."""
    joined = join_state_names(
        join_geometry_population(project_geometry(coords, name_col), project_population(population)),
        states,
    )
    return joined.select(
        "key",
        city_key_state_name("uf_name", "city_name").alias("key_2"),
        city_key_folded("fed_unit", "city_name").alias("key_3"),
        "fed_unit", "fu_code", "uf_name", "city_name", "city_code", "latitude", "longitude",
        "location_area", "location_perimeter", "pop_est",
    )


def join_districts(cities: DataFrame, districts: DataFrame, match_state: bool = True) -> DataFrame:
    """Expand each city to its districts.

    Districts match on the state code and the city code within the state;
    ``match_state=False`` matches on the partial city code alone, which
    also picks up districts of same-coded cities in other states.
    """
    d = project_districts(districts)
    cond = cities["city_code"] == d["cod_city"]
    if match_state:
        cond = cond & (cities["fu_code"] == d["district_uf"])
    return cities.join(d, cond, "inner").drop("district_uf")


def build_geographic_info(coords: DataFrame, population: DataFrame, states: DataFrame,
                          districts: DataFrame, match_state: bool = True,
                          name_col: str = "NOME_MICRO") -> DataFrame:
    """The place dimension: one row per distinct city and district, 18 columns."""
    cities = matched_cities(coords, population, states, name_col)
    return (
        join_districts(cities, districts, match_state)
        .select(*[F.col(c).cast(t).alias(c) for c, t in GEOGRAPHIC_INFO_COLUMNS])
        .distinct()
    )


def city_lookup(geographic_info: DataFrame) -> DataFrame:
    """Districts collapsed back to one row per city: key, state, name, measures."""
    return geographic_info.select(*CITY_LOOKUP_COLUMNS).distinct()
