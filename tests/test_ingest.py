"""Delivered CSV lines parsed by header name, checked against Python's csv module."""

from __future__ import annotations

import csv
import io

from notilake.plans import lake
from notilake.sources.inputs import NOTIFICATION_COLUMNS, load_input

# Made-up delivery lines for the test: a comma file with a byte-order mark,
# a quoted separator and doubled quotes, short, long and blank lines and a
# carriage return; a semicolon file with its own column order and an extra
# column; a file whose header is missing.
COMMA_HEADER = "﻿" + ",".join(["DT_NOTIFIC", "SG_UF_NOT", "ID_MUNICIP", "OUTRO_DES", "EXTRA_COL", "CO_UNI_NOT"])
SEMI_HEADER = ";".join(["CO_UNI_NOT", "SG_UF_NOT", "DT_NOTIFIC", "TOSSE_DT"])
LINES = [
    ("a.csv", 1, COMMA_HEADER),
    ("a.csv", 2, '01/02/2020,RT,CIDADE UM,"tosse, febre",x,2000001'),
    ("a.csv", 3, '1/2/2020,RT, CIDADE DOIS ,"disse ""sim""",,2000002\r'),
    ("a.csv", 4, "02/02/2020,RT,CURTA"),
    ("a.csv", 5, "03/02/2020,RT,LONGA,a,b,c,d"),
    ("a.csv", 6, "   "),
    ("a.csv", 7, ",,,,,"),
    ("b.csv", 1, SEMI_HEADER),
    ("b.csv", 2, "2000003;ST;05/05/2020;01/05/2020"),
    ("b.csv", 3, "2000004;ST"),
    ("c.csv", 2, "01/01/2020,XX,SEM CABECALHO,,,1"),
]


def expected(sep_for):
    rows, bad = {}, set()
    files = {}
    for f, n, line in LINES:
        files.setdefault(f, {})[n] = line
    for f, lines in files.items():
        if 1 not in lines:
            bad.update((f, n) for n in lines)
            continue
        sep = sep_for[f]
        names = [h.strip() for h in lines[1].lstrip("﻿").split(sep)]
        for n, line in lines.items():
            if n == 1 or not line.strip():
                continue
            if len(names) < 3:
                bad.add((f, n))
                continue
            fields = next(csv.reader(io.StringIO(line.rstrip("\r")), delimiter=sep))
            if len(fields) != len(names):
                bad.add((f, n))
                continue
            pick = dict(zip(names, fields))
            rows[(f, n)] = tuple((pick.get(c).strip() or None) if pick.get(c) is not None else None
                                 for c in NOTIFICATION_COLUMNS)
    return rows, bad


def test_lake_from_files_accounts_for_every_line(spark, small_root, tmp_path):
    inputs, out = str(tmp_path / "in"), str(tmp_path / "out")
    note = load_input(spark, small_root, "notifications").where(
        "CO_UNI_NOT IS NOT NULL AND SG_UF_NOT IS NOT NULL AND ID_MUNICIP IS NOT NULL").first()
    # Made-up file with one real city, one unknown city, a short line and a blank one; and one without a header.
    row = f"{note.CO_UNI_NOT};{note.SG_UF_NOT};{note.ID_MUNICIP}"
    lines = [("x.csv", 1, "CO_UNI_NOT;SG_UF_NOT;ID_MUNICIP"), ("x.csv", 2, row), ("x.csv", 3, "1;??;NENHUMA"),
             ("x.csv", 4, "1;2"), ("x.csv", 5, " "), ("y.csv", 2, row), ("z.csv", 1, "A;B"), ("z.csv", 2, "1;2")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(
        f"{inputs}/notification_lines.parquet")
    for name in lake.PLACE_INPUTS:
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(f"{inputs}/{name}.parquet")
    report = {r.file_name: tuple(r)[1:] for r in lake.build_lake_from_files(spark, inputs, out).collect()}
    n_known = lake.read_lake_table(spark, out, "characteristics").count()
    assert n_known >= 1
    assert report == {"x.csv": (";", 4, 1, 1, 2, n_known), "y.csv": (None, 1, 0, 1, 0, 0), "z.csv": (None, 1, 0, 1, 0, 0)}
    assert {r.file_name for r in lake.read_lake_table(spark, out, "refused_files").collect()} == {"y.csv", "z.csv"}
