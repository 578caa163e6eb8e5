"""Embeddings whitened along their principal components, as products of block matrices.

Vectors are centred first and numbered, so that they form one tall matrix dealt out in blocks of
rows. Its transpose times itself is the scatter matrix, small enough for one machine to
decompose, and its product with the scaled eigenvectors is the whitened data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.session import cut_lineage

# Rows and columns of a block.
ROWS, COLUMNS = 1024, 1024
# Blocks of rows whose products are added up in one task before the sums meet.
BLOCKS_PER_TASK = 32
# Components with less than this share of the largest variance count as constant.
FLAT = 1e-12


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, shift: int) -> DataFrame:
    """``id, x`` with ``floor(scale * c) + shift`` for every component ``c``, unsound vectors left out.

    Those are NULL or empty ones, ones with NULL or non-finite components, and ones whose length
    is not the table's most frequent (the greater of two equally frequent ones).
    """
    v = F.col(vector_col).cast("array<double>")
    sound = (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    kept = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(v, lambda c: F.floor(c * scale) + shift).alias("x"))
    lengths = kept.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).limit(1).collect()
    return kept.where(F.size("x") == lengths[0].d) if lengths else kept


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the checkpoint folder with a gapless number from 0 in column ``name``."""
    marked = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = marked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return marked.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        name, F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "place", "start")


def block_matrix(rows: DataFrame, number: str, vector: str) -> BlockMatrix:
    """A tall matrix from numbered rows with an array of doubles each."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(F.col(number).cast("long"), array_to_vector(vector).alias("v")), "v")
    return IndexedRowMatrix(vectors).toBlockMatrix(ROWS, COLUMNS)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself, summed over groups of blocks in parallel."""
    groups = max(1, matrix.numRowBlocks // BLOCKS_PER_TASK)
    # The number of groups is an argument of Spark's method that its Python form leaves out.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def times_local(matrix: BlockMatrix, other: np.ndarray) -> BlockMatrix:
    """A tall matrix times a small one."""
    parts = [((i, 0), DenseMatrix(len(p), p.shape[1], p.ravel(order="F"))) for i, p in
             enumerate(other[at:at + COLUMNS] for at in range(0, len(other), COLUMNS))]
    sc = matrix.blocks.context
    return matrix.multiply(BlockMatrix(sc.parallelize(parts, 1), COLUMNS, other.shape[1], *other.shape))


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024, shift: int = 0) -> DataFrame:
    """Each vector's coordinates on the first principal components, all with variance 1.

    Components count as the integers ``floor(scale * c) + shift``. Returns one row per vector: its
    id, ``n`` (vectors fitted), ``deviation`` (sum over dimensions of ``(n * x - sum of x)`` squared,
    exact, NULL beyond 64 bits), ``whitened`` and ``explained`` (arrays with an entry per component:
    the coordinate, and the component's share of all variance) and ``identity_error`` (greatest
    difference between the coordinates' covariance and the identity).

    Vectors that are NULL, empty, hold NULL or non-finite components or differ from the usual length
    are left out. Repeated rows count each, also without an id. A component along which nothing
    varies has coordinates 0 and does not enter ``identity_error``. An empty table gives no rows.
    """
    rows = number_rows(whole_vectors(vectors, id_col, vector_col, scale, shift), "number")
    sums = [r.s for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    n = rows.count()
    totals = F.array(*map(F.lit, sums)).cast("array<long>")
    rows = cut_lineage(rows.select("number", "id", F.zip_with("x", totals, lambda x, s: x * n - s).alias("off")))
    deviation = F.aggregate("off", F.lit(0).cast("long"), lambda total, o: F.try_add(total, F.try_multiply(o, o)))
    if not n:
        schema = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
        return rows.select("id", F.from_json(F.lit("{}"), schema).alias("none")).select(F.col("id").alias(id_col), "none.*")

    matrix = block_matrix(rows.select("number", F.transform("off", lambda o: o / F.lit(float(n))).alias("v")), "number", "v")
    variances, directions = np.linalg.eigh(scatter(matrix) / n)
    order = np.argsort(-variances)[:components]
    values = variances[order]
    varied = values > FLAT * max(values[0], 0)
    spread = np.where(varied, np.sqrt(np.where(varied, values, 1)), np.inf)
    projected = times_local(matrix, directions[:, order] / spread)
    error = np.abs(scatter(projected) / n - np.eye(len(order)))[np.ix_(varied, varied)].max(initial=0.0)
    explained = values / variances.sum() if varied.any() else np.zeros(len(order))

    coordinates = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    whitened = rows.sparkSession.createDataFrame(coordinates, "number long, whitened array<double>")
    return rows.join(whitened, "number").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), "whitened",
        F.array(*map(F.lit, map(float, explained))).alias("explained"), F.lit(float(error)).alias("identity_error"))
