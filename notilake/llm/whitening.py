"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

Entries become whole numbers first, so that means and deviations are exact.  The
centred rows get consecutive numbers and form a distributed block matrix.  Its
transpose times itself is the scatter matrix, which is as small as one vector squared and
is decomposed locally; a second block product projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices, Matrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notilake.llm.tables import load
from notilake.sources import storage

COMPONENTS = 32
STEP = 64
SHIFT = 1_000_000
# Larger entries have no exact whole number as a double.
LARGEST = 2.0**46
BLOCK_BYTES = 4_000_000
BLOCKS_PER_TASK = 8
# Variance below this share of the largest is rounding; such components have no direction of their own.
LEAST_SHARE = 1e-12


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, x) of each row whose vector has no null, non-finite or oversized entry; x holds whole numbers.

    Where lengths differ, only vectors of the most frequent length stay, the longest one if several are as frequent.
    """
    vectors = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("c")).where(
        (F.size("c") > 0) & F.forall("c", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c)))
    lengths = vectors.groupBy(F.size("c").alias("size")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max_by("size", F.struct("n", "size")).alias("usual"))
    return vectors.join(F.broadcast(usual), F.size("c") == F.col("usual")).select(
        "vec_id", F.transform("c", lambda c: F.floor(c * STEP) + SHIFT).alias("x"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with consecutive numbers from 0 in ``row``; ``rows`` must be stored, so that each task reads the same again."""
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    part = F.shiftright("_place", 33)
    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    starts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.withColumn("_part", part).join(starts, "_part").withColumn(
        "row", F.col("_before") + F.col("_place").bitwiseAND(F.lit(2**33 - 1))).drop("_part", "_place", "_before")


def product(a: BlockMatrix, b: BlockMatrix) -> BlockMatrix:
    """``a`` times ``b``, the sum over their common side split over tasks that hold a few blocks each."""
    inner = -(-a.numCols() // a.colsPerBlock)
    # The Python method lacks the number of splits, without which all rows of a narrow matrix meet in one task.
    java = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, -(-inner // BLOCKS_PER_TASK))
    return BlockMatrix(java, a.rowsPerBlock, b.colsPerBlock)


def scatter(rows: BlockMatrix) -> np.ndarray:
    """Sum of the outer products of all rows, one row and column per dimension."""
    return product(rows.transpose(), rows).toLocalMatrix().toArray()


def main_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    known = values > max(values[0], 0) * LEAST_SHARE
    return values[known], vectors[:, known]


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector on each main component: (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.  ``n`` counts the
    vectors; ``deviation`` is the squared distance of n times the vector from the sum of all,
    NULL beyond 64 bits; ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the covariance of the result is from the identity.

    Rows with a null, empty or unusable vector are left out (see :func:`whole_vectors`).  Rows
    that repeat an id each give rows.  Components without variance can't be scaled and are
    left out, so equal vectors, a single one or an empty table give no rows.
    """
    spark = rows.sparkSession
    storage.checkpoint_root(spark)
    vectors = numbered(whole_vectors(rows).checkpoint()).checkpoint()
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return spark.createDataFrame([], result)
    n, size = sums[0].n, len(sums)
    total = F.array(*[F.lit(r.s) for r in sums])
    apart = vectors.select("row", "vec_id", F.zip_with("x", total, lambda x, s: x * n - s).alias("apart"))
    square = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"),
                         lambda a, v: (a + v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).cast("decimal(38,0)"))
    ids = apart.select("row", F.col("vec_id").cast("long"), square.try_cast("long").alias("deviation"))
    centred = apart.select("row", array_to_vector(F.transform("apart", lambda v: v / F.lit(float(n)))).alias("vector"))
    height = max(1, BLOCK_BYTES // (8 * size))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(height, size)
    covariance = scatter(matrix) / n
    values, directions = main_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], result)
    scaled = directions / np.sqrt(values)
    local = Matrices.dense(size, len(values), scaled.ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), size, len(values), size, len(values))
    projected = product(matrix, whitening).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(scatter(projected) / n - np.eye(len(values))).max())

    def unpacked(block: tuple[tuple[int, int], Matrix]) -> Iterator[tuple[int, list[float]]]:
        (number, _), values = block
        return ((number * height + i, row) for i, row in enumerate(values.toArray().tolist()))

    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    found = spark.createDataFrame(projected.blocks.flatMap(unpacked), "row long, whitened array<double>")
    return found.join(ids, "row").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first 32 principal components, scaled to unit variance."""
    return whiten(load(spark, root, "embeddings"))
