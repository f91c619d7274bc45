"""Jobs over a lake that is already written.

Each answers from the lake as it is, deliveries and recalls included, and leaves
it unchanged; only tables that it lacks are built first.  The functions that
do the work take the published tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notilake.functions import age_band, clean_text, lenient_int, notification_city_key
from notilake.operators import facts as fact_tables
from notilake.operators import geography
from notilake.operators.relational import flagged_summary
from notilake.plans import lake
from notilake.sources import storage
from notilake.sources.files import write_parquet

# Each question asked per state, with the column of the patient fact that answers it.
QUESTIONS = {
    "city": "nm_city_not", "health_unit": "id_health_unit", "pregnancy": "qrt_pregnant",
    "schooling": "cod_schooling", "profession": "cod_profession", "age": "age_band",
}


def bulletins(facts: DataFrame, state: str | None = None) -> DataFrame:
    """Counts and flagged share for each question and answer per state, in one pass over the patient fact.

    Asking for one state reads that state's partition only.  Pregnancy is asked of women.
    """
    if state is not None:
        facts = facts.where(F.col("nm_fed_unit_not") == state)
    asked = facts.withColumn("age_band", age_band("dt_birth", "dt_notification")).select(
        F.col("nm_fed_unit_not").alias("state"), "fl_covid19", "cod_sex",
        *[F.col(c).cast("string").alias(q) for q, c in QUESTIONS.items()],
    )
    long = asked.unpivot(["state", "fl_covid19", "cod_sex"], list(QUESTIONS), "question", "answer")
    women = F.coalesce(F.col("cod_sex") == "F", F.lit(False))
    return long.where((F.col("question") != "pregnancy") | women).groupBy("state", "question", "answer").agg(
        *flagged_summary())


def state_bulletins(spark: SparkSession, root: str, state: str | None = None,
                    output_root: str | None = None) -> DataFrame:
    """All questions the lake was made for, answered per state from the published patient fact."""
    return bulletins(lake.open_lake(spark, root, output_root, ["characteristics"]).read("characteristics"), state)


def _audit(table_name: str, column: str, rule: str, table: DataFrame, parent: DataFrame | None) -> DataFrame:
    """One rule's result.  Rows are counted per value first, so a frequent value is one row in the join."""
    values = table.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    if parent is None:
        broken = F.col("v").isNotNull() & (F.col("n") > 1)
    else:
        values = values.join(parent.toDF("v").distinct().withColumn("found", F.lit(True)), "v", "left")
        broken = F.col("v").isNotNull() & F.col("found").isNull()

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return values.agg(
        total(F.lit(True)).alias("n_rows"), total(F.col("v").isNull()).alias("n_null"), total(broken).alias("n_broken")
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
             "*", (F.col("n_null") + F.col("n_broken") == 0).alias("passed"))


def audit_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Check the four lake tables against their declared keys and references; a broken rule is reported."""
    geo, chars = tables["geographic_info"], tables["characteristics"]
    unique = [("illness", "notification_id"), ("characteristics", "notification_id"),
              ("health_units", "id_health_unit"), *[("geographic_info", k) for k in ("key", "key_2", "key_3")]]
    references = {"notification_id": tables["illness"].select("notification_id"),
                  "id_health_unit": tables["health_units"].select("id_health_unit"),
                  "key_city_not": geo.select("key_3")}
    parts = [_audit(t, c, "unique", tables[t], None) for t, c in unique]
    parts += [_audit("characteristics", c, "reference", chars, parent) for c, parent in references.items()]
    return reduce(DataFrame.unionByName, parts)


def audit_lake_keys(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Check the published lake against the keys and references of its data model."""
    run = lake.open_lake(spark, root, output_root, lake.LAKE_TABLES)
    return audit_keys({n: run.read(n) for n in lake.LAKE_TABLES})


def anonymous_rows(facts: DataFrame, k: int = 5) -> DataFrame:
    """Patient rows without ids, dates or units, each alike at least ``k`` - 1 others in place, sex and age.

    Groups below ``k`` lose their city; what is still below ``k`` then is withheld.
    """
    rows = facts.select(
        F.col("nm_fed_unit_not").alias("state"), F.col("nm_city_not").alias("city"), "cod_sex",
        age_band("dt_birth", "dt_notification").alias("age_band"), "fl_covid19", "res_covid19_test",
    )
    group = ["state", "city", "cod_sex", "age_band"]
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    # Over one row per group, so no window holds more rows than a state has cities.
    wider = F.sum(F.when(F.col("n") < k, F.col("n"))).over(Window.partitionBy("state", "cod_sex", "age_band"))
    released = sizes.withColumn("n_wider", wider).where((F.col("n") >= k) | (F.col("n_wider") >= k)).select(
        *[F.col(c).alias(f"_{c}") for c in group], (F.col("n") >= k).alias("keeps_city"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return rows.join(released, same).select(
        "state", F.when(F.col("keeps_city"), F.col("city")).alias("city"), "cod_sex", "age_band",
        "fl_covid19", "res_covid19_test")


def publish_anonymous_notifications(spark: SparkSession, root: str, k: int = 5, out: str | None = None,
                                    output_root: str | None = None) -> DataFrame:
    """Write patient rows fit for public use to ``out`` and return them as written."""
    target = out or storage.scratch_dir(spark, "anonymous")
    write_parquet(anonymous_rows(lake.open_lake(spark, root, output_root, ["characteristics"]).read("characteristics"), k), target)
    return spark.read.parquet(target)


def recovered_patients(notifications: DataFrame, geographic_info: DataFrame) -> DataFrame:
    """The patient fact with three ways to find a notification's city, the first that works.

    ``matched_by`` tells which: the reported name, the name without accents,
    or the official city code.
    """
    state, city = clean_text("SG_UF_NOT"), clean_text("ID_MUNICIP")
    notes = notifications.withColumns({
        "place_folded": notification_city_key(state, city, fold=True), "place_code": lenient_int("CO_MUN_NOT")})
    rows = fact_tables.decode_notifications(
        notes, ["fl_covid19"], patient=True, carry=["place_folded", "place_code"]
    ).where(F.col("id_health_unit").isNotNull())
    names = geographic_info.select("key_3").where("key_3 IS NOT NULL").distinct()
    for col in ("key_city_not", "place_folded"):
        rows = rows.join(names.select(F.col("key_3").alias(col), F.lit(True).alias(f"{col}_known")), col, "left")
    by = F.when(F.col("key_city_not_known"), "name").when(F.col("place_folded_known"), "folded").otherwise("code")
    rows = rows.withColumn("matched_by", by).withColumn(
        "place", F.when(F.col("matched_by") == "name", F.col("key_city_not"))
        .when(F.col("matched_by") == "folded", F.col("place_folded"))
        .otherwise(F.concat(F.lit("code "), F.col("place_code").cast("string"))))

    def places(key) -> DataFrame:
        wanted = geographic_info.select(key.alias("place"), *geography.CITY_LOOKUP_COLUMNS).distinct()
        return fact_tables.lookup_for_facts(wanted, "place").where("place IS NOT NULL")

    by_code = F.concat(F.lit("code "), F.col("cod_city_full").cast("string"))
    return rows.join(places(F.col("key_3")).unionByName(places(by_code)), "place").select(
        *fact_tables.CHARACTERISTICS_COLUMNS, "matched_by")


def recover_lost_notifications(spark: SparkSession, root: str, out: str | None = None,
                               output_root: str | None = None) -> DataFrame:
    """Write the patient fact without its known losses to ``out`` and return it as written."""
    run = lake.open_lake(spark, root, output_root, ["geographic_info", "illness"])
    target = out or storage.scratch_dir(spark, "recovered")
    with storage.compiled_methods(spark):
        write_parquet(recovered_patients(run.read(lake.SOURCE_TABLE), run.read("geographic_info")), target)
    return spark.read.parquet(target)
