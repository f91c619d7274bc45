"""Incremental refresh: revised rows keep their ids, new rows are added, tables agree."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from notilake.operators import facts
from notilake.operators.relational import add_surrogate_id
from notilake.plans import lake, refresh
from notilake.sources.inputs import NOTIFICATION_COLUMNS, load_input


def test_delivery_is_folded_in(spark, small_root):
    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    lake.build_lake(spark, small_root, out)
    raw = load_input(spark, small_root, "notifications")
    key = refresh.NATURAL_KEY
    whole = " AND ".join(f"trim({c}) <> ''" for c in key)  # only a complete key can tell a revision
    single = raw.where(whole).withColumn("_n", F.count("*").over(Window.partitionBy(*key))).where("_n = 1").drop("_n")
    picked = single.orderBy(*NOTIFICATION_COLUMNS).limit(30).cache()
    revised = picked.limit(20).withColumn(
        "EVOLUCAO", F.when(F.col("EVOLUCAO") == "2", F.lit("1")).otherwise(F.lit("2"))
    )
    unchanged = picked.subtract(picked.limit(20))
    # Made-up new cases for the test: copies moved to a date not yet delivered, one typed twice.
    added = picked.limit(3).withColumn("DT_NOTIFIC", F.lit("02/01/2021"))
    added = added.unionByName(added.limit(1))
    delivery = revised.unionByName(unchanged).unionByName(added)

    wanted = {tuple(r[c] for c in key) for r in revised.select(*key).collect()}

    def ids_of(source):
        rows = source.select("notification_id", *key).collect()
        return {k: r.notification_id for r in rows if (k := tuple(r[c] for c in key)) in wanted}

    before = ids_of(lake.read_source(spark, out))
    summary = {r.action: r.n_rows for r in refresh.apply_delivery(spark, out, delivery).collect()}
    assert summary == {"revised": 20, "unchanged": 10, "added": 4}
    after = ids_of(lake.read_source(spark, out))
    assert len(before) == 20 and after == before

    ill = lake.read_lake_table(spark, out, "illness")
    source = lake.read_source(spark, out)
    n_raw = raw.count()
    assert ill.count() == n_raw + 4 and source.count() == n_raw + 4
    assert ill.select("notification_id").distinct().count() == n_raw + 4
    chars = lake.read_lake_table(spark, out, "characteristics")
    assert chars.join(ill, "notification_id", "left_anti").count() == 0

    keep = raw.exceptAll(picked.limit(20))
    merged = keep.unionByName(revised).unionByName(added)
    want = facts.build_illness(add_surrogate_id(merged)).drop("notification_id")
    got = ill.drop("notification_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_equals_full_build_with_missing_keys_and_renamed_units(spark, small_root, tmp_path):
    """Rows with incomplete keys never replace others, and unit names no row has any more are gone."""
    out, merged_root, merged_out = (str(tmp_path / n) for n in ("lake", "merged", "full"))
    lake.build_lake(spark, small_root, out)
    raw = load_input(spark, small_root, "notifications")
    key = refresh.NATURAL_KEY
    whole = " AND ".join(f"trim({c}) <> ''" for c in key)
    single = raw.where(whole).withColumn("_n", F.count("*").over(Window.partitionBy(*key))).where("_n = 1").drop("_n")
    # Made-up deliveries: one unit renamed on its revised row, and two rows of different states without any key.
    old = single.orderBy(*NOTIFICATION_COLUMNS).limit(1).cache()
    renamed = old.withColumn("ID_UNIDADE", F.lit("NOME NOVO"))
    keyless = raw.limit(2).withColumns({c: F.lit(None).cast("string") for c in key if c != "CO_UNI_NOT"})
    delivery = renamed.unionByName(keyless)
    summary = {r.action: r.n_rows for r in refresh.apply_delivery(spark, out, delivery).collect()}
    assert summary == {"unchanged": 0, "revised": 1, "added": 2}
    again = {r.action: r.n_rows for r in refresh.apply_delivery(spark, out, delivery).collect()}
    assert again == {"unchanged": 3, "revised": 0, "added": 0}

    raw.exceptAll(old).unionByName(delivery).write.parquet(f"{merged_root}/notifications.parquet")
    for name in lake.PLACE_INPUTS:
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(f"{merged_root}/{name}.parquet")
    lake.build_lake(spark, merged_root, merged_out)
    for table in lake.LAKE_TABLES:
        got, want = (lake.read_lake_table(spark, o, table).drop("notification_id") for o in (out, merged_out))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, table
