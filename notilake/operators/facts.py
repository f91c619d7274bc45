"""The notification tables: ``illness``, ``health_units``, ``characteristics``.

All three are projections of one notification set carrying a
``notification_id``.  The patient fact is built from the same projection
as the clinical fact (no self-join on the id), joined to the city lookup
on ``key_city_not = key_3``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notilake.functions import (
    FLAG_SOURCES,
    clean_text,
    decode_yes_no,
    lenient_int,
    notification_city_key,
    parse_day_first_date,
)
from notilake.functions.flags import flag_from_text, short_code_text
from notilake.operators.geography import CITY_LOOKUP_COLUMNS
from notilake.operators.relational import count_true

ILLNESS_COLUMNS = (
    ["notification_id", "dt_notification"] + [f for f, _ in FLAG_SOURCES] + ["res_covid19_test"]
)

HEALTH_UNIT_COLUMNS = ["id_health_unit", "nm_health_unit", "nm_city", "id_city", "id_region", "nm_region"]

CHARACTERISTICS_COLUMNS = [
    "notification_id", "dt_notification", "fl_covid19", "res_covid19_test", "id_health_unit",
    "cod_sex", "dt_birth", "qrt_pregnant", "cod_race", "cod_schooling", "cod_profession",
    "cod_country_hab", "key_city_not", "nm_fed_unit_not", "fu_code_not", "nm_city_not",
    "latitude", "longitude", "location_area", "location_perimeter", "pop_est",
]


# Source text columns of the clinical and patient columns.
PATIENT_SOURCES = ["CO_UNI_NOT", "CS_SEXO", "DT_NASC", "CS_GESTANT", "CS_RACA", "CS_ESCOL_N",
                   "PAC_DSCBO", "CO_PAIS", "SG_UF_NOT", "ID_MUNICIP"]


def decode_notifications(notifications: DataFrame, flags: list[str] | None = None,
                         patient: bool = False, carry: list[str] | None = None,
                         fold: bool = False) -> DataFrame:
    """Decode notifications in two projections: clean text, then typed codes and flags.

    Each source value is trimmed once and each code cast once; Catalyst
    keeps the projections apart because the second uses the first one's
    results more than once.
    ``flags`` picks flag columns (all fifteen by default); ``patient``
    adds the unit, patient codes and ``key_city_not``; ``carry`` names
    columns passed through unchanged; ``fold`` drops accents from
    ``key_city_not``.
    """
    carry = list(carry or [])
    wanted = [(n, src) for n, src in FLAG_SOURCES if flags is None or n in flags]
    sources = [src for _, src in wanted] + ["DT_NOTIFIC", "RES_IGG"] + (PATIENT_SOURCES if patient else [])
    codes = {src for _, src in wanted}
    text = notifications.select("notification_id", *carry, *[
        (short_code_text(c) if c in codes else clean_text(c)).alias(c) for c in dict.fromkeys(sources)])
    typed = [
        F.col("notification_id"),
        *[F.col(c) for c in carry],
        parse_day_first_date("DT_NOTIFIC", cleaned=True).alias("dt_notification"),
        lenient_int("RES_IGG", cleaned=True).alias("res_covid19_test"),
    ]
    if patient:
        typed += [
            lenient_int("CO_UNI_NOT", cleaned=True).alias("id_health_unit"),
            F.col("CS_SEXO").alias("cod_sex"),
            parse_day_first_date("DT_NASC", cleaned=True).alias("dt_birth"),
            lenient_int("CS_GESTANT", cleaned=True).alias("qrt_pregnant"),
            lenient_int("CS_RACA", cleaned=True).alias("cod_race"),
            lenient_int("CS_ESCOL_N", cleaned=True).alias("cod_schooling"),
            F.col("PAC_DSCBO").alias("cod_profession"),
            lenient_int("CO_PAIS", cleaned=True).alias("cod_country_hab"),
            notification_city_key("SG_UF_NOT", "ID_MUNICIP", fold).alias("key_city_not"),
        ]
    return text.select(*typed, *[flag_from_text(src).alias(n) for n, src in wanted])


def build_illness(notifications: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The clinical fact: one row per notification, repeats included.

    ``notifications`` must already carry ``notification_id``.  A pure
    projection: no shuffle, no filter.  Columns named in ``carry`` are passed through.
    """
    return decode_notifications(notifications, carry=carry).select(*ILLNESS_COLUMNS, *(carry or []))


def build_health_units(notifications: DataFrame) -> DataFrame:
    """The unit dimension: each distinct (code, name, city, region) as reported.

    A unit spelled two ways keeps two rows.  The distinct is an aggregate
    with a map-side partial step, so a unit holding a large share of the
    rows is reduced before the shuffle.
    """
    return notifications.select(*_unit_columns()).where(F.col("id_health_unit").isNotNull()).distinct()


def _unit_columns() -> list[Column]:
    return [
        lenient_int("CO_UNI_NOT").alias("id_health_unit"),
        clean_text("ID_UNIDADE").alias("nm_health_unit"),
        clean_text("ID_MUNICIP").alias("nm_city"),
        lenient_int("CO_MUN_NOT").alias("id_city"),
        lenient_int("CO_REGIONA").alias("id_region"),
        clean_text("ID_REGIONA").alias("nm_region"),
    ]


def unit_activity(notifications: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """Each row of ``health_units`` with its rows of the patient fact: n_notifications, n_flagged, n_known.

    Notifications are counted per unit and reported place first, so they are
    read once and the join sees few rows.
    """
    place = notification_city_key(clean_text("SG_UF_NOT"), clean_text("ID_MUNICIP"))
    reported = notifications.select(
        *_unit_columns(), place.alias("key_3"), decode_yes_no("SURTO_SG").alias("flag")
    ).where(F.col("id_health_unit").isNotNull()).groupBy(*HEALTH_UNIT_COLUMNS, "key_3").agg(
        F.count(F.lit(1)).alias("n_notifications"), count_true("flag").alias("n_flagged"), F.count("flag").alias("n_known"))
    known = city_lookup.select("key_3", F.lit(1).alias("known"))
    kept = reported.join(known, "key_3", "left")
    return kept.groupBy(*HEALTH_UNIT_COLUMNS).agg(*[
        F.sum(F.col(c) * F.coalesce("known", F.lit(0))).alias(c) for c in ("n_notifications", "n_flagged", "n_known")])


def lookup_for_facts(city_lookup: DataFrame, key: str = "key_3") -> DataFrame:
    """The city lookup renamed to the fact's column names, with the column to join on."""
    return city_lookup.select(
        F.col(key),
        F.col("fed_unit").alias("nm_fed_unit_not"),
        F.col("fu_code").alias("fu_code_not"),
        F.col("city_name").alias("nm_city_not"),
        *CITY_LOOKUP_COLUMNS[4:],
    )


def join_notification_city(facts: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """Add city attributes where ``key_city_not = key_3``; unmatched rows drop.

    Spark ships the lookup to every task where its measured size allows it,
    and otherwise shuffles both sides and splits keys with many facts.
    """
    lk = lookup_for_facts(city_lookup)
    return facts.join(lk, facts["key_city_not"] == lk["key_3"], "inner").drop("key_3")


def patient_rows(notifications: DataFrame, city_lookup: DataFrame, all_flags: bool = False,
                 carry: list[str] | None = None, fold: bool = False) -> DataFrame:
    """Notifications with a known city and unit, with patient and city columns.

    ``health_units`` holds every non-null unit code of the same
    notifications, so "the unit is known" is exactly "the unit code is not
    NULL": the filter replaces a semi join and no shuffle is needed.  With
    ``all_flags`` the other fourteen clinical flags are carried along for
    analyses that need them.
    """
    flags = None if all_flags else ["fl_covid19"]
    base = decode_notifications(notifications, flags, patient=True, carry=carry, fold=fold)
    base = base.where(F.col("id_health_unit").isNotNull())
    return join_notification_city(base, city_lookup)


def build_characteristics(notifications: DataFrame, city_lookup: DataFrame, fold: bool = False) -> DataFrame:
    """The patient fact, 21 columns."""
    return patient_rows(notifications, city_lookup, fold=fold).select(*CHARACTERISTICS_COLUMNS)
