"""The lake job: raw inputs in, four checked Parquet tables out.

A run reads the notifications once, gives each row its
``notification_id`` and writes them as ``notification_source``, so every
table of the run describes the same rows with the same ids.  The new tables
are checked first and then published together (see
:mod:`notilake.sources.storage`): a stopped or failed run leaves the lake
as it was, and a rerun replaces all four tables whole.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notilake.functions.text import WHITESPACE
from notilake.operators import facts, geography, quality
from notilake.operators.relational import add_surrogate_id
from notilake.sources import lines as line_parser
from notilake.sources import storage
from notilake.sources.files import (
    read_csv_inferred,
    read_parquet_leaves,
    read_sheet_export,
    write_csv,
    write_parquet,
    write_parquet_partitioned,
)
from notilake.sources.inputs import DISTRICT_COLUMNS, input_path, load_input

LAKE_TABLES = ["geographic_info", "health_units", "illness", "characteristics"]
# The id-stamped notifications a run loaded, kept beside the tables.
SOURCE_TABLE = "notification_source"

PLACE_INPUTS = ["coordinates", "population", "states", "districts"]

# Partition column of the tables that have one.
PARTITION_BY = {"characteristics": "nm_fed_unit_not"}
# In a lake of delivered files, these tables keep the rows of each file in a part of their own.
FILE_TABLES = [SOURCE_TABLE, "illness"]
FILE_PART = "delivered_in"

_TYPES = {
    "geographic_info": geography.GEOGRAPHIC_INFO_COLUMNS,
    "health_units": list(zip(facts.HEALTH_UNIT_COLUMNS, ["int", "string", "string", "int", "int", "string"])),
    "illness": [("notification_id", "bigint"), ("dt_notification", "date")]
    + [(c, "boolean") for c in facts.ILLNESS_COLUMNS[2:-1]] + [("res_covid19_test", "int")],
    "characteristics": list(zip(facts.CHARACTERISTICS_COLUMNS, [
        "bigint", "date", "boolean", "int", "int", "string", "date", "int", "int", "int", "string",
        "int", "string", "string", "int", "string", "float", "float", "float", "float", "int",
    ])),
}


def table_schema(name: str) -> StructType:
    """The published schema of a lake table, in column order."""
    return StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in _TYPES[name]))


def read_lake_table(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A published lake table, read whole, partition column included."""
    return LakeRun(spark, output_root).read(name)


def read_source(spark: SparkSession, output_root: str) -> DataFrame:
    """The notifications that the published lake was built from, with their ids."""
    return LakeRun(spark, output_root).read(SOURCE_TABLE)


@dataclass(frozen=True)
class Matching:
    """How places and notifications are matched.

    ``match_state`` joins districts on state and city code, not on the
    partial city code alone; ``name_col`` is the map export's column with
    the city's name; ``fold`` drops accents from reported city names.
    """

    match_state: bool = True
    name_col: str = "NOME_MICRO"
    fold: bool = False


class LakeRun:
    """One run over the lake at ``output_root``.

    It starts from the published tables, writes new versions of some and
    ends with :meth:`publish`; until then readers see the lake unchanged.
    """

    def __init__(self, spark: SparkSession, output_root: str):
        self.spark = spark
        self.root = output_root.rstrip("/")
        self.run_id = storage.new_run_id()
        self.base = storage.read_manifest(spark, self.root)
        self.tables = dict(self.base.tables)

    def folder(self, name: str) -> str:
        """This run's own folder for a table."""
        return f"{self.root}/versions/{self.run_id}/{name}"

    def holds(self, name: str, inputs: str) -> bool:
        return name in self.tables and self.tables[name]["inputs"] == inputs

    def write(self, name: str, df: DataFrame, inputs: str | None = None, by: str | None = None,
              keep: Callable[[str], bool] = lambda part: False) -> None:
        """Write a new version of a table.

        Present parts whose folder name passes ``keep`` stay, with their files as they are.
        Without ``inputs`` the table counts as built from the same inputs as before.
        """
        by = by or PARTITION_BY.get(name)
        if by:
            write_parquet_partitioned(df, self.folder(name), by)
        else:
            write_parquet(df, self.folder(name))
        old = self.tables.get(name, {"parts": {}})
        parts = {part: folders for part, folders in old["parts"].items() if keep(part)}
        for part in storage.partition_folders(self.spark, self.folder(name)) if by else [""]:
            parts[part] = [*parts.get(part, []), f"versions/{self.run_id}/{name}"]
        self.tables[name] = {**(old if inputs is None else {"inputs": inputs}), "parts": parts}

    def drop_part(self, name: str, part: str) -> None:
        """Leave a part out of a table; nothing is read or written."""
        table = self.tables[name]
        self.tables[name] = {**table, "parts": {p: f for p, f in table["parts"].items() if p != part}}

    def read(self, name: str) -> DataFrame:
        """A table as this run would publish it."""
        if name not in self.tables:
            raise ValueError(f"the lake at {self.root} has no table {name}")
        schema = table_schema(name) if name in _TYPES else None
        parts_in: dict[str, list[str]] = {}
        for part, folders in self.tables[name]["parts"].items():
            for folder in folders:
                parts_in.setdefault(f"{self.root}/{folder}", []).append(part)
        if not parts_in:
            return self.spark.createDataFrame([], schema or StructType())
        frames = [read_parquet_leaves(self.spark, [f"{folder}/{p}" for p in parts], folder, schema).drop(FILE_PART)
                  for folder, parts in parts_in.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

    def check(self) -> DataFrame:
        """The quality report of the four tables; raises an error that names each failing table."""
        return quality.enforce(self.spark, quality.quality_report({n: self.read(n) for n in LAKE_TABLES}))

    def publish(self) -> None:
        """Switch readers to this run's tables, all at once."""
        storage.commit_manifest(self.spark, self.root, self.base, self.tables)


def _no_step(name: str) -> None:
    pass


def notes_digest(spark: SparkSession, input_root: str) -> str:
    return storage.files_digest(spark, [input_path(input_root, "notifications")])


def places_digest(spark: SparkSession, input_root: str, matching: Matching) -> str:
    return f"{storage.files_digest(spark, [input_path(input_root, n) for n in PLACE_INPUTS])} {matching}"


def locate(spark: SparkSession, input_root: str, output_root: str | None, *notes: str) -> str:
    """The lake's root: the one given, or the default one of these inputs."""
    if output_root:
        return output_root.rstrip("/")
    return storage.lake_root(spark, [input_path(input_root, n) for n in [*(notes or ["notifications"]), *PLACE_INPUTS]])


def write_places(run: LakeRun, places: list[DataFrame], inputs: str, matching: Matching = Matching()) -> None:
    """Write ``geographic_info`` from the four place inputs."""
    geo = geography.build_geographic_info(*places, match_state=matching.match_state, name_col=matching.name_col)
    run.write("geographic_info", geo, inputs)


def load_places(spark: SparkSession, input_root: str) -> list[DataFrame]:
    return [load_input(spark, input_root, n) for n in PLACE_INPUTS]


def write_facts(run: LakeRun, names: list[str], matching: Matching = Matching(),
                on_step: Callable[[str], None] = _no_step) -> None:
    """Write the named tables from the run's ``notification_source`` and ``geographic_info``.

    ``on_step`` is told the name of each table once it is written.
    """

    def write(name: str) -> None:
        source, entry = run.read(SOURCE_TABLE), run.tables[SOURCE_TABLE]
        notes = entry["inputs"]
        if name == "health_units":
            run.write(name, facts.build_health_units(source), notes)
        elif name == "characteristics":
            lookup = geography.city_lookup(run.read("geographic_info"))
            places = run.tables["geographic_info"]["inputs"]
            run.write(name, facts.build_characteristics(source, lookup, matching.fold), f"{notes} {places}")
        elif "" in entry["parts"]:
            run.write(name, facts.build_illness(source), notes)
        else:
            run.write(name, _by_file(facts.build_illness(source, ["file_name"])).drop("file_name"), notes, FILE_PART)
        on_step(name)

    # Independent of each other, so they run as concurrent jobs.
    with storage.compiled_methods(run.spark), ThreadPoolExecutor(max_workers=len(LAKE_TABLES)) as pool:
        list(pool.map(write, [n for n in LAKE_TABLES if n in names and n != "geographic_info"]))


def _by_file(rows: DataFrame) -> DataFrame:
    # With a word in front, no file name is taken for a number or a date.
    return rows.withColumn(FILE_PART, F.concat(F.lit("file "), "file_name"))


def file_part(spark: SparkSession, file_name: str) -> str:
    """The part that holds a delivered file's rows."""
    return storage.partition_folder(spark, FILE_PART, f"file {file_name}")


def write_source(run: LakeRun, input_root: str) -> None:
    """Give every notification its id and write them, the one source of all tables that carry ids."""
    notes = add_surrogate_id(load_input(run.spark, input_root, "notifications"))
    run.write(SOURCE_TABLE, notes, notes_digest(run.spark, input_root))


def build_lake(spark: SparkSession, input_root: str, output_root: str | None = None,
               matching: Matching = Matching(), on_step: Callable[[str], None] = _no_step) -> DataFrame:
    """Build all four tables from the raw inputs, check them, publish them and return the quality report."""
    run = LakeRun(spark, locate(spark, input_root, output_root))
    write_source(run, input_root)
    on_step(SOURCE_TABLE)
    write_places(run, load_places(spark, input_root), places_digest(spark, input_root, matching), matching)
    on_step("geographic_info")
    write_facts(run, LAKE_TABLES, matching, on_step)
    report = run.check()
    on_step("checks")
    run.publish()
    return report


def rerun_lake_after_stop(spark: SparkSession, input_root: str, output_root: str | None = None,
                          stop_after: str = "illness") -> DataFrame:
    """A build that stops once it has written ``stop_after``, then a whole one; returns the second one's report.

    The stopped run publishes nothing, so the result equals one clean run.
    """
    out = locate(spark, input_root, output_root)

    def stop(name: str) -> None:
        if name == stop_after:
            raise InterruptedError(f"stopped after {name}")

    try:
        build_lake(spark, input_root, out, on_step=stop)
    except InterruptedError:
        pass
    return build_lake(spark, input_root, out)


def refresh_tables(spark: SparkSession, input_root: str, output_root: str | None, names: list[str],
                   matching: Matching = Matching()) -> str:
    """Write and publish some of the lake's tables; returns the lake's root.

    If the lake was built from the same notification files, its ids and the
    deliveries folded in since stay.  Otherwise ids are given anew and every
    published table that carries or derives from them is written again, so
    that all tables keep agreeing.
    """
    run = LakeRun(spark, locate(spark, input_root, output_root))
    notes, places = notes_digest(spark, input_root), places_digest(spark, input_root, matching)
    names = set(names)
    if "characteristics" in names and not run.holds("geographic_info", places):
        names |= {"geographic_info"}
    if "geographic_info" in names and not run.holds("geographic_info", places):
        names |= {"characteristics"} & set(run.tables)
    if names != {"geographic_info"} and not run.holds(SOURCE_TABLE, notes):
        write_source(run, input_root)
        names |= {"health_units", "illness", "characteristics"} & set(run.tables)
    if "geographic_info" in names:
        write_places(run, load_places(spark, input_root), places, matching)
    write_facts(run, sorted(names), matching)
    run.publish()
    return run.root


def open_lake(spark: SparkSession, input_root: str, output_root: str | None, names: list[str], *notes: str) -> LakeRun:
    """The published lake, to answer from as it is; the raw inputs aren't read.

    Only tables that it lacks are built first.
    """
    run = LakeRun(spark, locate(spark, input_root, output_root, *notes))
    missing = {n for n in names if n not in run.tables}
    if not missing:
        return run
    if missing != {"geographic_info"} and SOURCE_TABLE not in run.tables:
        write_source(run, input_root)
    if missing & {"geographic_info", "characteristics"} and "geographic_info" not in run.tables:
        write_places(run, load_places(spark, input_root), places_digest(spark, input_root, Matching()))
    write_facts(run, sorted(missing))
    run.publish()
    return LakeRun(spark, run.root)


def _single(spark: SparkSession, input_root: str, output_root: str | None, name: str) -> DataFrame:
    return read_lake_table(spark, refresh_tables(spark, input_root, output_root, [name]), name)


def build_geographic_info(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write ``geographic_info`` and return it as stored."""
    return _single(spark, input_root, output_root, "geographic_info")


def build_health_units(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write ``health_units`` and return it as stored."""
    return _single(spark, input_root, output_root, "health_units")


def build_illness(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write ``illness`` and return it as stored."""
    return _single(spark, input_root, output_root, "illness")


def build_characteristics(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Write ``characteristics`` and return it as stored."""
    return _single(spark, input_root, output_root, "characteristics")


def quality_checks(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Check the published tables; a lake that lacks some gets them first."""
    return open_lake(spark, input_root, output_root, LAKE_TABLES).check()


def load_delivery(run: LakeRun, lines: DataFrame, places: list[DataFrame], inputs: str, place_inputs: str) -> None:
    """Write and check the whole lake from delivered lines (file_name, line_no, line) and the place inputs.

    Each file is read with its own separator.  Malformed lines and refused
    files (no header, or one of fewer than three columns) are published with
    the lake, as the tables ``quarantine`` and ``refused_files``.
    """
    delivery = line_parser.ingest_lines(lines, sep=None)
    with storage.compiled_methods(run.spark):
        run.write(SOURCE_TABLE, _by_file(add_surrogate_id(delivery.rows)), inputs, FILE_PART)
        run.write("quarantine", delivery.quarantine, inputs)
    run.write("refused_files", lines.select("file_name").distinct().join(
        line_parser.accepted_headers(lines), "file_name", "left_anti"), inputs)
    write_places(run, places, place_inputs)
    write_facts(run, LAKE_TABLES)
    run.check()
    run.publish()


def build_lake_from_files(spark: SparkSession, input_root: str, output_root: str | None = None) -> DataFrame:
    """Build the lake from a table of delivered CSV lines and account for every line of every file."""
    run = LakeRun(spark, locate(spark, input_root, output_root, "notification_lines"))
    lines = load_input(spark, input_root, "notification_lines")
    load_delivery(run, lines, load_places(spark, input_root),
                  storage.files_digest(spark, [input_path(input_root, "notification_lines")]),
                  places_digest(spark, input_root, Matching()))

    def per_file(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))

    file_of = run.read(SOURCE_TABLE).select("notification_id", "file_name")
    blank = F.btrim("line", F.lit(WHITESPACE)) == ""
    report = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") != 1).alias("n_lines"),
        F.count_if((F.col("line_no") != 1) & blank).alias("n_blank"),
    )
    parts = {"n_malformed": run.read("quarantine")}
    parts |= {f"n_{t}": run.read(t).select("notification_id").join(file_of, "notification_id")
              for t in ("illness", "characteristics")}
    for name, rows in parts.items():
        report = report.join(per_file(rows, name), "file_name", "left")
    return report.join(line_parser.accepted_headers(lines), "file_name", "left").select(
        "file_name", F.col("sep").alias("separator"), "n_lines", "n_blank",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in parts],
    )


def build_lake_from_folder(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Build the lake from files as delivered and return its patient fact as stored.

    ``folder`` holds the CSV files of notifications in ``notifications``, each with
    its own separator and columns, and one export for each place input: the CSV files
    ``coordinates.csv`` and ``states.csv``, and the sheets ``population.csv`` and
    ``districts.csv``, whose headings may have titles above them.  Malformed lines
    are published as the table ``quarantine``, with their file and line number.
    """
    folder = folder.rstrip("/")
    inputs = storage.files_digest(spark, [folder])
    run = LakeRun(spark, output_root or storage.lake_root(spark, [folder]))
    places = [
        read_csv_inferred(spark, f"{folder}/coordinates.csv"),
        read_sheet_export(spark, f"{folder}/population.csv", geography.POPULATION_CELLS),
        read_csv_inferred(spark, f"{folder}/states.csv"),
        read_sheet_export(spark, f"{folder}/districts.csv", DISTRICT_COLUMNS, drop_incomplete=False),
    ]
    load_delivery(run, line_parser.read_lines(spark, f"{folder}/notifications"), places, inputs, inputs)
    return run.read("characteristics")


def stage_geodata(spark: SparkSession, input_root: str, out: str | None = None) -> DataFrame:
    """Export the staged map rows and population rows as CSV with headers.

    Returns the staged coordinates (names reduced to lower-case letters,
    ``key`` added, incomplete rows dropped, repeats kept).
    """
    target = (out or storage.scratch_dir(spark, "geodata")).rstrip("/")
    coords = geography.stage_coordinates(load_input(spark, input_root, "coordinates"))
    pop = geography.stage_population(load_input(spark, input_root, "population"))
    write_csv(coords, f"{target}/geo_info")
    write_csv(pop, f"{target}/demographic_info")
    return coords
