"""Readers and writers: round trips through files in a fresh folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from notilake.sources import files


def scratch(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_inferred_trims_and_types(spark):
    d = scratch("csv")
    write_text(os.path.join(d, "t.csv"), ["code_uf,uf_name,uf", "11, Rio Taquaré ,RT", "12,Alto Jaruá,AJ"])
    df = files.read_csv_inferred(spark, d)
    assert dict(df.dtypes)["code_uf"] == "int"
    assert [tuple(r) for r in df.orderBy("code_uf").collect()] == [(11, "Rio Taquaré", "RT"), (12, "Alto Jaruá", "AJ")]


def test_drop_malformed_same_rows_for_any_selection(spark):
    d = scratch("malformed")
    write_text(os.path.join(d, "n.csv"), ["a,b,c", "1,2,3", "4,5", "6,7,8,9", "10,11,12"])
    before = spark.conf.get("spark.sql.csv.parser.columnPruning.enabled", None)
    df = files.stage_csv_files(spark, d, os.path.join(scratch("staged"), "t"))
    assert spark.conf.get("spark.sql.csv.parser.columnPruning.enabled", None) == before
    assert df.count() == 2
    assert df.select("a").count() == 2
    assert sorted(r.a for r in df.select("a").collect()) == ["1", "10"]


def test_wrong_separator_gives_one_column(spark):
    d = scratch("semi")
    write_text(os.path.join(d, "n.csv"), ["a;b;c", "1;2;3"])
    assert len(files.read_csv_drop_malformed(spark, d, sep=",").columns) == 1


def test_sheet_export_skips_title_and_notes(spark):
    d = scratch("sheet")
    # Made-up sheet export for the test: a title, the header, two rows, a footnote.
    write_text(os.path.join(d, "pop.csv"), [
        "ESTIMATES OF THE POPULATION,,,,", "UF,COD. UF,COD. MUNIC,NOME,POP",
        "RT,11,00024,Porto,859039", "RT,11,00041,Rupo,61639", "Source: made up,,,,",
    ])
    df = files.read_sheet_export(spark, d, ["UF", "COD. UF", "COD. MUNIC", "NOME", "POP"])
    assert sorted(r.NOME for r in df.collect()) == ["Porto", "Rupo"]
    kept = files.read_sheet_export(spark, d, ["UF", "COD. UF", "COD. MUNIC", "NOME", "POP"], drop_incomplete=False)
    assert kept.count() == 4


def test_partitioned_round_trip_and_leaves(spark):
    d = scratch("parquet")
    df = spark.createDataFrame([(1, "SP", "a"), (2, "RJ", "b"), (3, None, "c")], "id int, state string, v string")
    path = os.path.join(d, "t")
    files.write_parquet_partitioned(df, path, "state")
    back = files.read_parquet_table(spark, path, df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    leaves = files.read_parquet_leaves(spark, f"{path}/*/*.parquet")
    assert "state" not in leaves.columns and leaves.count() == 3
    with_base = files.read_parquet_leaves(spark, f"{path}/*/*.parquet", base_path=path)
    assert "state" in with_base.columns


def test_unpartitioned_and_csv_writes(spark):
    d = scratch("write")
    df = spark.createDataFrame([(1, "x"), (2, None)], "id int, v string")
    files.write_parquet(df, os.path.join(d, "p"))
    assert spark.read.parquet(os.path.join(d, "p")).count() == 2
    files.write_csv(df, os.path.join(d, "c"))
    back = spark.read.option("header", "true").csv(os.path.join(d, "c"))
    assert back.columns == ["id", "v"] and back.where(F.col("v").isNull()).count() == 1
