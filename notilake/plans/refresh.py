"""Incremental refresh: fold a newer delivery into an existing lake.

Notifications carry no id of their own.  A delivered row that copies a
loaded one is already there, copy by copy, so a row typed twice stays two
rows.  Any other delivered row revises a loaded row, which keeps its
``notification_id``, when both have the same natural key (unit,
notification, onset and birth dates, sex, city), no part of the key is
missing and neither side has a second row with it.  All remaining rows are
new and get ids above every existing one.

Only revised and new rows are decoded.  Without revisions their tables just
gain files; with revisions the old rows are dropped as the tables are copied,
the patient fact only in the states that hold such rows.

A delivered file can also be recalled: its rows leave all tables, and again
only the states that held some are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import clean_text
from notilake.operators import facts, geography
from notilake.plans.lake import (
    FILE_TABLES,
    LAKE_TABLES,
    PARTITION_BY,
    SOURCE_TABLE,
    LakeRun,
    build_lake_from_files,
    file_part,
    open_lake,
)
from notilake.sources import lines as line_parser
from notilake.sources import storage
from notilake.sources.inputs import NOTIFICATION_COLUMNS, load_input

NATURAL_KEY = ["CO_UNI_NOT", "DT_NOTIFIC", "DT_SIN_PRI", "DT_NASC", "CS_SEXO", "CO_MUN_NOT"]


def _fingerprint(cols: list[str]) -> Column:
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def _keyed(rows: DataFrame) -> DataFrame:
    """Cleaned values, a whole-row fingerprint ``_fp`` and the natural key ``_nk``, NULL if incomplete."""
    cleaned = rows.withColumns({c: clean_text(c) for c in NOTIFICATION_COLUMNS})
    whole = F.forall(F.array(*NATURAL_KEY), lambda v: v.isNotNull())
    return cleaned.withColumns({
        "_fp": _fingerprint(NOTIFICATION_COLUMNS), "_nk": F.when(whole, _fingerprint(NATURAL_KEY))})


def classify_delivery(source: DataFrame, delivery: DataFrame) -> DataFrame:
    """Each distinct delivered row with what becomes of its copies.

    ``source`` holds the loaded notifications with their ids.  ``n_same``
    copies are loaded already; ``n_changed`` are not: they revise the row
    ``revised_id``, or are new where that is NULL.  Copies are counted with
    partial aggregates, so a row typed very often is reduced in each task.
    """
    storage.checkpoint_root(source.sparkSession)
    loaded = _keyed(source)
    rows = _keyed(delivery).groupBy("_fp").agg(
        F.first("_nk").alias("_nk"), F.count(F.lit(1)).alias("n"),
        *[F.first(c).alias(c) for c in NOTIFICATION_COLUMNS],
    ).checkpoint()
    copies = loaded.join(rows.select("_fp"), "_fp", "left_semi").groupBy("_fp").agg(F.count(F.lit(1)).alias("n_old"))
    n_same = F.least("n", F.coalesce("n_old", F.lit(0)))
    counted = rows.join(copies, "_fp", "left").withColumn("n_same", n_same).withColumn("n_changed", F.col("n") - n_same)

    single = rows.where("_nk IS NOT NULL").groupBy("_nk").agg(F.sum("n").alias("k")).where("k = 1").select("_nk")
    revised = loaded.join(single, "_nk", "left_semi").groupBy("_nk").agg(
        F.count(F.lit(1)).alias("k"), F.max("notification_id").alias("revised_id")
    ).where("k = 1").drop("k")
    return counted.join(revised, "_nk", "left").withColumn(
        "revised_id", F.when(F.col("n_changed") > 0, F.col("revised_id"))
    ).select("n_same", "n_changed", "revised_id", *NOTIFICATION_COLUMNS)


def apply_delivery(spark: SparkSession, output_root: str, delivery: DataFrame) -> DataFrame:
    """Fold ``delivery`` (rows with the notification columns) into the lake at ``output_root``.

    Returns one row per action (unchanged, revised, added) with its row count.
    """
    run = LakeRun(spark, output_root)
    source = run.read(SOURCE_TABLE)
    classified = classify_delivery(source, delivery.select(*NOTIFICATION_COLUMNS)).checkpoint()
    top = source.agg(F.coalesce(F.max("notification_id"), F.lit(-1))).first()[0]
    copies = classified.where("n_changed > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "n_changed")))
    new_id = F.lit(top + 1) + F.monotonically_increasing_id()
    # Written out, since ids made here must be the same in every table.
    changed = copies.select(
        F.coalesce("revised_id", new_id).alias("notification_id"), *NOTIFICATION_COLUMNS).checkpoint()
    revised_ids = classified.where("revised_id IS NOT NULL").select(F.col("revised_id").alias("notification_id"))
    counts = classified.agg(
        F.coalesce(F.sum("n_same"), F.lit(0)).alias("unchanged"), F.count("revised_id").alias("revised"),
        F.coalesce(F.sum(F.when(F.col("revised_id").isNull(), F.col("n_changed"))), F.lit(0)).alias("added"),
    ).first()

    lookup = geography.city_lookup(run.read("geographic_info"))
    new_rows = {
        SOURCE_TABLE: changed,
        "illness": facts.build_illness(changed),
        "characteristics": facts.build_characteristics(changed, lookup),
    }
    for name, rows in new_rows.items():
        if not counts.revised:
            run.write(name, rows, keep=lambda part: True)
        elif name == "characteristics":
            replace_in_states(run, revised_ids, rows)
        else:
            kept = run.read(name).join(revised_ids, "notification_id", "left_anti")
            run.write(name, kept.unionByName(rows, allowMissingColumns=True))
    # Spellings that only revised rows had are gone, so the units come from the merged source.
    run.write("health_units", facts.build_health_units(run.read(SOURCE_TABLE)))
    run.tables[SOURCE_TABLE]["deliveries"] = [*run.tables[SOURCE_TABLE].get("deliveries", []), run.run_id]
    run.check()
    run.publish()
    return spark.createDataFrame(list(counts.asDict().items()), "action string, n_rows bigint")


def replace_in_states(run: LakeRun, dropped_ids: DataFrame, added: DataFrame | None = None) -> dict[str, int]:
    """Take rows out of the patient fact and add others; returns the number taken out per state.

    Files of states without dropped rows stay as they are.
    """
    by = PARTITION_BY["characteristics"]
    facts_now = run.read("characteristics")
    dropped = {r[by]: r.n for r in facts_now.join(dropped_ids, "notification_id", "left_semi").groupBy(by).agg(
        F.count("*").alias("n")).collect()}  # one row per state
    rows = facts_now.where(F.col(by).isin(*dropped)).join(dropped_ids, "notification_id", "left_anti")
    touched = {storage.partition_folder(run.spark, by, state) for state in dropped}
    run.write("characteristics", rows if added is None else rows.unionByName(added), keep=lambda part: part not in touched)
    return dropped


def recall_file(spark: SparkSession, output_root: str, file_name: str) -> DataFrame:
    """Take a delivered file out of the lake as if it had never arrived.

    Returns, per state of the patient fact, its rows before, those removed and
    those left, and whether its files were rewritten.  All other notifications
    keep their ids.  A file that the lake doesn't hold changes nothing.
    """
    run = LakeRun(spark, output_root)
    by = PARTITION_BY["characteristics"]
    before = {r[by]: r.n for r in run.read("characteristics").groupBy(by).agg(F.count("*").alias("n")).collect()}
    source = run.read(SOURCE_TABLE)
    mine = source.where(F.col("file_name") == file_name) if "file_name" in source.columns else source.limit(0)
    removed: dict[str, int] = {}
    if not mine.isEmpty():
        ids = mine.select("notification_id")
        removed = replace_in_states(run, ids)
        part = file_part(spark, file_name)
        for name in FILE_TABLES:
            if part in run.tables[name]["parts"]:
                run.drop_part(name, part)
            else:  # the rows lie among others since a delivery revised some
                run.write(name, run.read(name).join(ids, "notification_id", "left_anti"))
        run.write("health_units", facts.build_health_units(run.read(SOURCE_TABLE)))
        run.write("quarantine", run.read("quarantine").where(F.col("file_name") != file_name))
        run.check()
        run.publish()
    rows = [(state, n, removed.get(state, 0), n - removed.get(state, 0), state in removed) for state, n in before.items()]
    return spark.createDataFrame(
        rows, f"{by} string, n_before bigint, n_removed bigint, n_after bigint, rewritten boolean")


def recall_delivery_file(spark: SparkSession, root: str, file_name: str | None = None,
                         output_root: str | None = None) -> DataFrame:
    """Recall a delivered file, by default the last one by name, from the lake at ``output_root``.

    Without ``output_root`` a new lake of all delivered files is built first.
    """
    if output_root is None:
        output_root = storage.scratch_dir(spark, "lake")
        build_lake_from_files(spark, root, output_root)
    if file_name is None:
        file_name = load_input(spark, root, "notification_lines").agg(F.max("file_name")).first()[0]
    return recall_file(spark, output_root, file_name)


def incremental_refresh(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Fold the delivered files into the lake of ``notifications``.

    The lake is built first only where there is none.  Each file is read with
    its own separator.
    """
    out = open_lake(spark, root, output_root, LAKE_TABLES, "notifications", "notification_lines").root
    delivery = line_parser.ingest_lines(load_input(spark, root, "notification_lines"), sep=None)
    with storage.compiled_methods(spark):
        return apply_delivery(spark, out, delivery.rows)
