"""A lake keeps what was delivered to it, loses only what is recalled, and reads files as delivered."""

from __future__ import annotations

import re
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from notilake.plans import deliveries, lake, models, published, refresh
from notilake.sources import storage
from notilake.sources.files import read_sheet_export


def contents(spark, root):
    return {t: Counter(map(tuple, lake.read_lake_table(spark, root, t).collect())) for t in lake.LAKE_TABLES}


def delivered(spark, notes, n, day):
    """Made-up notifications: rows of the given ones on another day."""
    return notes.limit(n).withColumn("DT_NOTIFIC", F.lit(day))


@pytest.fixture(scope="module")
def refreshed(spark, small_root, tmp_path_factory):
    """A lake with two deliveries, and the place where its raw inputs no longer are."""
    raw, out = str(tmp_path_factory.mktemp("raw") / "in"), str(tmp_path_factory.mktemp("lake"))
    shutil.copytree(small_root, raw, copy_function=shutil.copyfile)
    lake.build_lake(spark, raw, out)
    notes = spark.read.parquet(f"{raw}/notifications.parquet")
    before = notes.count()
    for n, day in ((7, "3/3/2021"), (5, "4/4/2021")):
        refresh.apply_delivery(spark, out, delivered(spark, notes, n, day))
    assert lake.read_lake_table(spark, out, "illness").count() > before
    return f"{raw}-gone", out


LAKE_QUERIES = [
    lake.quality_checks, published.state_bulletins, published.audit_lake_keys, published.publish_anonymous_notifications,
    published.recover_lost_notifications, models.case_classifier, models.icu_risk_model,
]


@pytest.mark.parametrize("query", LAKE_QUERIES, ids=lambda q: q.__name__)
def test_lake_queries_answer_from_the_lake_as_it_is(spark, refreshed, query):
    gone, out = refreshed
    manifest, before = storage.read_manifest(spark, out), contents(spark, out)
    assert query(spark, gone, output_root=out).count() > 0
    assert storage.read_manifest(spark, out) == manifest and contents(spark, out) == before


def test_a_second_refresh_keeps_the_first(spark, small_root, tmp_path):
    out = str(tmp_path)
    first = {r.action: r.n_rows for r in refresh.incremental_refresh(spark, small_root, out).collect()}
    n = lake.read_lake_table(spark, out, "illness").count()
    assert first["added"] > 0
    again = {r.action: r.n_rows for r in refresh.incremental_refresh(spark, small_root, out).collect()}
    assert again["added"] == again["revised"] == 0 and lake.read_lake_table(spark, out, "illness").count() == n
    # Writing one table again keeps the delivery as well.
    assert lake.build_illness(spark, small_root, out).count() == n


def test_revisions_rewrite_only_their_states(spark, mid_root, tmp_path):
    out = str(tmp_path)
    lake.build_lake(spark, mid_root, out)
    facts = lake.read_lake_table(spark, out, "characteristics")
    state = facts.groupBy("nm_fed_unit_not").count().orderBy("count").first()[0]
    before = storage.read_manifest(spark, out).tables["characteristics"]["parts"]
    source = lake.read_source(spark, out).join(facts.where(F.col("nm_fed_unit_not") == state), "notification_id", "left_semi")
    refresh.apply_delivery(spark, out, source.withColumn("EVOLUCAO", F.lit("3")))
    after = storage.read_manifest(spark, out).tables["characteristics"]["parts"]
    assert {p for p in before if after[p] != before[p]} == {f"nm_fed_unit_not={state}"}


@pytest.fixture(scope="module")
def of_files(spark, mid_root, tmp_path_factory):
    """Lines of three files, the last with few rows, and the lake built from them."""
    raw, out = str(tmp_path_factory.mktemp("files")), str(tmp_path_factory.mktemp("lake"))
    lines = spark.read.parquet(f"{mid_root}/notification_lines.parquet")
    first = lines.agg(F.min("file_name")).first()[0]
    few = lines.where((F.col("file_name") == first) & (F.col("line_no") <= 6)).withColumn("file_name", F.lit("z last: 100%.csv"))
    lines.union(few).write.parquet(f"{raw}/notification_lines.parquet")
    for name in lake.PLACE_INPUTS:
        spark.read.parquet(f"{mid_root}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")
    lake.build_lake_from_files(spark, raw, out)
    return mid_root, raw, out


def test_recalling_a_file(spark, of_files, tmp_path):
    without, raw, out = of_files
    ids = {r.notification_id for r in lake.read_source(spark, out).where("file_name NOT LIKE 'z%'").collect()}
    parts = storage.read_manifest(spark, out).tables["characteristics"]["parts"]
    nothing = refresh.recall_file(spark, out, "unknown.csv").collect()
    assert nothing and not any(r.rewritten or r.n_removed or r.n_before != r.n_after for r in nothing)
    report = refresh.recall_delivery_file(spark, raw, output_root=out).collect()
    touched = {r.nm_fed_unit_not for r in report if r.rewritten}
    assert 0 < len(touched) < len(report) and sum(r.n_removed for r in report) >= len(touched)
    assert all(r.n_before == r.n_removed + r.n_after and r.rewritten == (r.n_removed > 0) for r in report)
    after = storage.read_manifest(spark, out).tables["characteristics"]["parts"]
    assert {p.removeprefix("nm_fed_unit_not=") for p in parts if after.get(p) != parts[p]} == touched
    lake.build_lake_from_files(spark, without, str(tmp_path))
    for name in lake.LAKE_TABLES:
        got, want = (lake.read_lake_table(spark, root, name).drop("notification_id") for root in (out, str(tmp_path)))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect())), name
    assert {r.notification_id for r in lake.read_lake_table(spark, out, "illness").collect()} == ids
    again = refresh.recall_delivery_file(spark, raw, output_root=out).collect()
    assert not any(r.rewritten for r in again) and contents(spark, out)["illness"]


def test_sheet_columns_are_found_by_their_headings(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('Some title,,\n\nextra,city.name,n\n1,"A, ""b""",5\n,,\n2,C,\nnote: x,,\n')
    got = read_sheet_export(spark, str(tmp_path / "sheet.csv"), ["n", "city.name"])
    assert [tuple(r) for r in got.collect()] == [("5", 'A, "b"')]
    assert read_sheet_export(spark, str(tmp_path / "sheet.csv"), ["n", "city.name"], drop_incomplete=False).count() > 1
    with pytest.raises(ValueError, match="headings"):
        read_sheet_export(spark, str(tmp_path / "sheet.csv"), ["missing"])


def plain_type(values):
    def kind(v):
        if re.fullmatch("[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
            return "long"
        if re.fullmatch("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)", v):
            return "double"
        return "date" if re.fullmatch("(0?[1-9]|[12][0-9])/(0?[1-9]|1[0-2])/[0-9]{4}", v) else "string"

    kinds = {kind(v) for v in values if v}
    return "void" if not kinds else kinds.pop() if len(kinds) == 1 else "double" if kinds == {"long", "double"} else "string"


def test_type_changes(spark):
    # Made-up files: a separator and a type differ, one file is refused, one line is malformed.
    files = {"a": ["x,y,z,", "1,2/3/2020,", "1,2/3/2020,,", "7,4/5/2020,5,9"], "b": ["y;x;w", "1/1/2021;1.5;", "2/2/2021;3;99999999999999999999"],
             "c": ["x,y", "1,2"], "d": ["x;y;z", "w;1/1/2020;"]}
    rows = [(f, i + 1, line) for f, held in files.items() for i, line in enumerate(held)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    values = defaultdict(list)
    for f, sep in (("a", ","), ("b", ";"), ("d", ";")):
        names = files[f][0].split(sep)
        for line in [files[f][0], *files[f][1:]]:
            cells = line.split(sep)
            if len(cells) == len(names):
                for c, v in zip(names, cells):
                    values[c, f] += [v] if line != files[f][0] and c else []
    want = set()
    for c, f in values:
        if c:
            all_values = [v for (d, _), held in values.items() if d == c for v in held]
            types = {plain_type(held) for (d, _), held in values.items() if d == c} - {"void"}
            want.add((c, f, plain_type(values[c, f]), plain_type(all_values), len(types) > 1))
    assert {tuple(r) for r in deliveries.column_types(lines).collect()} == want
    typed = deliveries.typed_rows(lines, {"x": "string", "w": "double", "z": "long", "y": "date"})
    assert dict(typed.dtypes)["y"] == "date" and typed.count() == 5
