"""Where jobs write, and how the lake switches from one version to the next.

Every run writes its tables to folders of its own,
``<root>/versions/<run id>/<table>``, which are never changed afterwards.
A manifest, one small numbered file under ``<root>/manifests``, says which
folders make up each part of each table; readers follow the newest one.  A run
ends by adding the next manifest, so all its tables change together, and a run
that stops earlier changes nothing.  Parts that a run doesn't touch keep their
files.  Two runs that end at once are told apart by the file system's
rename; on an object store without one, let a single job write.  Old versions
are never deleted here; prune them as your retention rules say.

Scratch space (stream checkpoints, job output) is always taken from the
shared folder named by the session's ``spark.checkpoint.dir``, never from
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "notilake.lake.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only when it is unset is one set, inside the
    session's warehouse folder, which a cluster keeps on shared storage.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            # The warehouse's path on the cluster's default file system, never a bare local path.
            jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
            shared = jvm.org.apache.hadoop.fs.FileSystem.get(hadoop)
            warehouse = jvm.org.apache.hadoop.fs.Path(spark.conf.get("spark.sql.warehouse.dir"))
            path = jvm.org.apache.hadoop.fs.Path(warehouse.toUri().getPath().rstrip("/") + "/_checkpoints")
            conf = shared.makeQualified(path).toString()
        spark.sparkContext.setCheckpointDir(conf)
        found = spark.sparkContext.getCheckpointDir()
    return str(found).rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/notilake/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the time of one action, then as it was before."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def compiled_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """For actions that work on many columns: keeps Spark's generated methods small enough for the JVM to compile.

    HotSpot only interprets methods above 8,000 bytes, which takes several times as long.
    With this limit Spark splits such code into smaller methods.
    """
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """For jobs of many steps that each checkpoint or write their result: removes a step's shuffle files once it has ended.

    Otherwise they stay on disk until the driver happens to collect garbage, so all steps add up.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def lake_root(spark: SparkSession, inputs: list[str]) -> str:
    """Default lake location: ``notilake.lake.root``, or a folder of its own for each set of input files.

    So lakes of different inputs never stand in for each other.
    """
    conf = spark.conf.get(LAKE_ROOT_CONF, None)
    if conf:
        return conf.rstrip("/")
    name = hashlib.sha256(files_digest(spark, inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/notilake/lakes/{name}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def partition_folders(spark: SparkSession, table: str) -> list[str]:
    """Names of the partition folders of a written table, such as ``state=SP``."""
    fs, p, _ = _fs(spark, table)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory() and "=" in f.getPath().getName())


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """The folder name that Spark gives a partition value."""
    catalog = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog
    return catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


@dataclass
class Manifest:
    """The tables of one version of a lake.

    ``tables`` maps a table's name to ``inputs``, a digest of the files it was
    built from, and to ``parts``: the folders (relative to the lake's root) that
    hold each partition folder, or the whole table under the empty name.
    ``deliveries`` lists what was folded in since.
    """

    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)


def read_manifest(spark: SparkSession, root: str) -> Manifest:
    """The newest manifest of the lake at ``root``; one without tables if there is none."""
    fs, folder, jvm = _fs(spark, f"{root}/manifests")
    if not fs.exists(folder):
        return Manifest()
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
    if not numbers:
        return Manifest()
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{max(numbers):012d}.json"))
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Manifest(max(numbers), json.loads(text))


def commit_manifest(spark: SparkSession, root: str, after: Manifest, tables: dict[str, dict]) -> None:
    """Make ``tables`` the lake's next version.

    Fails, leaving the lake as it is, if another run has published since
    ``after`` was read.
    """
    fs, folder, jvm = _fs(spark, f"{root}/manifests")
    fs.mkdirs(folder)
    written = jvm.org.apache.hadoop.fs.Path(folder, f"{uuid.uuid4().hex}.tmp")
    stream = fs.create(written, False)
    try:
        stream.writeBytes(json.dumps(tables))
    finally:
        stream.close()
    final = jvm.org.apache.hadoop.fs.Path(folder, f"{after.number + 1:012d}.json")
    if fs.exists(final) or not fs.rename(written, final):
        raise RuntimeError(f"the lake at {root} was changed by another run; run again")


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and change times of all files under ``paths``; contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")
    ).first()
    return f"{row.n}:{row.h}"
