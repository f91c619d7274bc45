"""What changed between delivered files: the type of each column per file, and one type for all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.functions import parse_day_first_date
from notilake.functions.casts import INTEGER_TEXT
from notilake.plans.lake import LakeRun
from notilake.sources import lines as line_parser
from notilake.sources import storage
from notilake.sources.inputs import input_path, load_input

NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
TYPES = ["long", "double", "date"]


def named_values(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as (file_name, line_no, values), a map from column name to value.

    Of columns with the same name the first counts; columns without name are left out.
    """
    parsed = line_parser.ingest_lines(lines, sep=None).parsed.where("well_formed")
    first = F.expr("filter(arrays_zip(names, fields), (x, i) -> x.names <> '' AND array_position(names, x.names) = i + 1)")
    return parsed.select("file_name", "line_no", F.map_from_entries(first).alias("values"))


def _kind(value: Column) -> Column:
    """The narrowest type a value has, NULL for a missing one."""
    return F.when(value.isNull(), None).when(value.rlike(INTEGER_TEXT) & value.try_cast("long").isNotNull(), "long").when(
        value.rlike(NUMBER_TEXT), "double").when(parse_day_first_date(value, cleaned=True).isNotNull(), "date").otherwise("string")


def _type_of(n: dict[str, Column]) -> Column:
    """The type that fits values of which ``n`` counts each kind."""
    known = sum(n.values())
    return F.when(known == 0, "void").when(n["long"] == known, "long").when(n["long"] + n["double"] == known, "double").when(
        n["date"] == known, "date").otherwise("string")


def column_types(lines: DataFrame) -> DataFrame:
    """Type of each column in each file that names it, the one that fits all files, and whether files differ."""
    values = named_values(lines).select("file_name", F.explode("values").alias("column_name", "value"))
    kinds = [*TYPES, "string"]
    counted = values.groupBy("file_name", "column_name", _kind(F.col("value")).alias("kind")).agg(F.count("*").alias("n")).groupBy(
        "file_name", "column_name").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n_{k}") for k in kinds])
    named = line_parser.accepted_headers(lines).select("file_name", F.explode(F.array_distinct("names")).alias("column_name")).where(
        "column_name <> ''")
    counts = {k: F.coalesce(f"n_{k}", F.lit(0)) for k in kinds}
    per_file = named.join(counted, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", _type_of(counts).alias("file_type"), *[n.alias(f"n_{k}") for k, n in counts.items()])
    merged = per_file.groupBy("column_name").agg(
        _type_of({k: F.sum(f"n_{k}") for k in kinds}).alias("merged_type"),
        (F.count_distinct(F.when(F.col("file_type") != "void", F.col("file_type"))) > 1).alias("changed"))
    return per_file.join(merged, "column_name").select("column_name", "file_name", "file_type", "merged_type", "changed")


def typed_rows(lines: DataFrame, types: dict[str, str]) -> DataFrame:
    """Well-formed lines of all files as one table: file_name, line_no and the named columns in their types."""

    def value(name: str, kind: str) -> Column:
        text = F.col("values")[name]
        return parse_day_first_date(text, cleaned=True) if kind == "date" else text.try_cast("string" if kind == "void" else kind)

    return named_values(lines).select("file_name", "line_no", *[value(c, t).alias(c) for c, t in sorted(types.items())])


def delivery_type_changes(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Columns whose values changed type between files.

    All files are also written as one table with the merged types, the lake table ``typed_lines``.
    """
    source = input_path(root, "notification_lines")
    run = LakeRun(spark, output_root or storage.lake_root(spark, [source]))
    lines, inputs = load_input(spark, root, "notification_lines"), storage.files_digest(spark, [source])
    run.write("column_types", column_types(lines), inputs)
    types = run.read("column_types")
    merged = {r.column_name: r.merged_type for r in types.select("column_name", "merged_type").distinct().collect()}
    run.write("typed_lines", typed_rows(lines, merged), inputs)
    run.publish()
    return types
