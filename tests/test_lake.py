"""The lake job: written tables, shared ids, checks, reruns and staging."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from conftest import duck
from pyspark.sql import functions as F

from notilake.operators import quality
from notilake.plans import lake
from notilake.plans.lake_sql import with_lake
from notilake.sources import storage

EXPECTED_COLUMNS = {"geographic_info": 18, "health_units": 6, "illness": 18, "characteristics": 21}


@pytest.fixture(scope="module")
def built(spark, small_root):
    out = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    report = lake.build_lake(spark, small_root, out)
    return out, report


def test_report_passes_with_expected_shapes(built):
    _, report = built
    rows = {(r.table_name, r.check_name): r for r in report.collect()}
    assert len(rows) == 9
    assert all(r.passed for r in rows.values())
    for table, n in EXPECTED_COLUMNS.items():
        assert rows[(table, "min_columns")].observed == n
    bound = rows[("characteristics", "row_count_bound")]
    assert bound.observed <= bound.bound


@pytest.mark.parametrize("table", lake.LAKE_TABLES)
def test_tables_match_reference_sql(spark, small_root, built, table):
    out, _ = built
    got = lake.read_lake_table(spark, out, table).drop("notification_id")
    source = "notes" if table == "illness" else table
    want = duck(small_root).execute(with_lake(f"SELECT {', '.join(got.columns)} FROM {source}")).fetchall()
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_ids_unique_and_shared(spark, built):
    out, _ = built
    ill = lake.read_lake_table(spark, out, "illness")
    chars = lake.read_lake_table(spark, out, "characteristics")
    assert ill.select("notification_id").distinct().count() == ill.count()
    orphans = chars.join(ill, "notification_id", "left_anti").count()
    assert orphans == 0
    same_date = chars.join(ill.select("notification_id", F.col("dt_notification").alias("d")), "notification_id")
    assert same_date.where(~F.col("dt_notification").eqNullSafe(F.col("d"))).count() == 0


def test_one_state_reads_its_partition_only(spark, built):
    out, _ = built
    facts = lake.read_lake_table(spark, out, "characteristics")
    state = facts.select("nm_fed_unit_not").first()[0]
    files = facts.where(F.col("nm_fed_unit_not") == state).select(F.input_file_name()).distinct().collect()
    assert files and all(f"nm_fed_unit_not={state}/" in f[0] for f in files)
    plan = facts.where(F.col("nm_fed_unit_not") == state)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(nm_fed_unit_not" in plan


def test_rerun_after_stop_equals_clean_run(spark, small_root, built):
    clean_out, clean_report = built
    out = tempfile.mkdtemp(prefix="lake-rerun-", dir="/tmp")
    report = lake.rerun_lake_after_stop(spark, small_root, out)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, clean_report.collect()))
    for table in ("geographic_info", "health_units"):
        a = lake.read_lake_table(spark, out, table)
        b = lake.read_lake_table(spark, clean_out, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for table in ("illness", "characteristics"):
        a = lake.read_lake_table(spark, out, table).drop("notification_id")
        b = lake.read_lake_table(spark, clean_out, table).drop("notification_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


STEPS = [lake.SOURCE_TABLE, "geographic_info", "health_units", "illness", "characteristics", "checks"]


def test_stop_after_any_step_leaves_the_old_lake(spark, small_root, built):
    out, _ = built
    before = storage.read_manifest(spark, out)
    for step in STEPS:
        def stop(name, step=step):
            if name == step:
                raise InterruptedError(name)
        with pytest.raises(InterruptedError):
            lake.build_lake(spark, small_root, out, on_step=stop)
        assert storage.read_manifest(spark, out) == before
    assert all(lake.read_lake_table(spark, out, t).count() > 0 for t in lake.LAKE_TABLES)


def test_failed_checks_publish_nothing(spark, small_root, tmp_path):
    empty = str(tmp_path / "in")
    for name in ["notifications", *lake.PLACE_INPUTS]:
        rows = spark.read.parquet(f"{small_root}/{name}.parquet")
        (rows.limit(0) if name == "notifications" else rows).write.parquet(f"{empty}/{name}.parquet")
    out = str(tmp_path / "out")
    with pytest.raises(ValueError, match="illness"):
        lake.build_lake(spark, empty, out)
    assert storage.read_manifest(spark, out).tables == {}


def test_two_runs_at_once_do_not_mix(spark, small_root, tmp_path):
    first, second = lake.LakeRun(spark, str(tmp_path)), lake.LakeRun(spark, str(tmp_path))
    first.publish()
    with pytest.raises(RuntimeError, match="another run"):
        second.publish()


def test_single_build_keeps_published_ids(spark, small_root, mid_root, tmp_path):
    out = str(tmp_path)
    lake.build_lake(spark, small_root, out)
    source = storage.read_manifest(spark, out).tables[lake.SOURCE_TABLE]
    lake.build_illness(spark, small_root, out)
    assert storage.read_manifest(spark, out).tables[lake.SOURCE_TABLE] == source
    # Other notifications: everything that carries ids follows.
    n = lake.build_illness(spark, mid_root, out).count()
    assert n == spark.read.parquet(f"{mid_root}/notifications.parquet").count()
    chars, ill = (lake.read_lake_table(spark, out, t) for t in ("characteristics", "illness"))
    same = chars.join(ill, ["notification_id", "dt_notification"], "left_anti").where("dt_notification IS NOT NULL")
    assert same.count() == 0 and chars.count() > n / 2


def test_checks_fail_on_bad_tables(spark):
    empty = spark.createDataFrame([], "a int, b int, c int")
    narrow = spark.createDataFrame([(1, 2)], "a int, b int")
    parent = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    child = spark.createDataFrame([(1, 2, 3), (4, 5, 6)], "a int, b int, c int")
    report = quality.quality_report({"e": empty, "n": narrow, "illness": parent, "characteristics": child})
    failed = {(r.table_name, r.check_name) for r in report.collect() if not r.passed}
    assert failed == {("e", "not_empty"), ("n", "min_columns"), ("characteristics", "row_count_bound")}
    with pytest.raises(ValueError, match="characteristics"):
        quality.enforce(spark, report)


def test_equal_counts_pass_bound(spark):
    t = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    report = quality.quality_report({"illness": t, "characteristics": t})
    assert all(r.passed for r in report.collect())


def test_stage_geodata_round_trip(spark, small_root):
    out = tempfile.mkdtemp(prefix="geodata-", dir="/tmp")
    staged = lake.stage_geodata(spark, small_root, out)
    clean = {c: f"lower(regexp_replace({c}, '[^A-Za-z]', '', 'g'))" for c in
             ("GRANDES_RE", "NOME_UF", "NOME_MESOR", "NOME_MICRO", "NOME_MUNIC")}
    numbers = ["CODIGO_UF", "xcoord", "ycoord", "area_perimeter_area", "area_perimeter_perimeter"]
    con = duck(small_root)
    want = con.execute(
        f"SELECT {clean['NOME_UF']} || {clean['NOME_MICRO']}, {clean['NOME_UF']}, {', '.join(numbers)} FROM coordinates WHERE "
        + " AND ".join([f"{c} <> ''" for c in clean.values()] + [f"{c} IS NOT NULL" for c in [*numbers, "CODIGO_MUN"]])).fetchall()
    assert Counter(map(tuple, staged.collect())) == Counter(want)
    back = spark.read.schema(staged.schema).option("header", "true").csv(f"{out}/geo_info")
    assert Counter(map(tuple, back.collect())) == Counter(want)
    pop = spark.read.option("header", "true").csv(f"{out}/demographic_info")
    assert pop.columns == ["fed_unit", "fu_code", "city_code", "city_name", "pop_est"]
    rows = con.execute(with_lake("SELECT uf, cod_uf, cod_munic, city_name, raw_pop FROM poprows")).fetchall()
    assert Counter(map(tuple, pop.collect())) == Counter(r for r in rows if None not in r)


def test_tables_are_written_with_methods_the_jvm_compiles(spark, small_root, tmp_path):
    """HotSpot interprets methods above 8,000 bytes; the session's own limit is back after the run."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before, during = spark.conf.get(name, None), {}
    lake.build_lake(spark, small_root, str(tmp_path / "lake"), on_step=lambda t: during.update({t: spark.conf.get(name, None)}))
    assert {during[t] for t in ("health_units", "illness", "characteristics")} == {"8000"}
    assert spark.conf.get(name, None) == before
