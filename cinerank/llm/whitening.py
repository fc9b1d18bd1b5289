"""Whitening of embeddings: uncorrelated directions of unit variance, strongest first.

Rows of centred vectors are dealt into the blocks of a distributed matrix. Its transpose times
itself gives the scatter matrix, whose size depends on the length of a vector only, so its
eigenvectors are found on the driver. A second block product projects all rows.

Entries are whole numbers (:func:`fixed_point` makes them), which keeps sums and distances
exact in any order of the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.tables import written

#: Memory of one matrix block, and blocks that one task multiplies at a time.
BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 8
#: Share of the largest variance below which a direction counts as constant.
LEAST_VARIANCE = 1e-10

_RESULT = ("id {id}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")


def fixed_point(vector: Column, steps: int, offset: int = 0) -> Column:
    """Each entry of a vector as a whole number of ``1/steps``, plus ``offset``.

    Null for a vector that is null or holds null or non-finite entries.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.when(vector.isNotNull() & finite,
                  F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long")))


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows of a stored table with ``index`` from 0 without gaps, in the order of their files."""
    rows = written(rows.withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote the table.
    first = rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (rows.withColumn("part", part).join(F.broadcast(first), "part")
            .withColumn("index", F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "first", "place"))


def _blocks(rows: DataFrame, n: int, length: int) -> BlockMatrix:
    """A block matrix of ``index`` and ``vector`` (array of double); blocks span all columns."""
    rows = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(rows, n, length).toBlockMatrix(max(1, BLOCK_BYTES // (8 * length)), length)


def _covariance(centred: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, over the number of rows.

    The product is one small block. Its terms are added up in groups of row blocks, so that no
    task holds more than a few of them; the Python method leaves that argument out.
    """
    n = centred.numRows()
    groups = 1 + n // (centred.rowsPerBlock * BLOCKS_PER_TASK)
    product = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, groups)
    scatter = BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()
    return (scatter + scatter.T) / (2 * n)


def _project(spark: SparkSession, centred: BlockMatrix, directions: np.ndarray) -> DataFrame:
    """index and vector (array of double): each row times ``directions``."""
    length, width = directions.shape
    matrix = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(length, width, directions.ravel(order="F").tolist()))], 1), length, width)
    rows = callMLlibFunc("getIndexedRows", centred.multiply(matrix).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select("index", vector_to_array("vector").alias("vector"))


def _by_place(rows: DataFrame, total: Column) -> list:
    """``total`` of each place of the vectors: as many values as a vector is long."""
    found = rows.select(F.posexplode("vector").alias("place", "entry")).groupBy("place").agg(total.alias("total")).orderBy("place").collect()
    return [r.total for r in found]


def _whiten(rows: DataFrame, length: int, components: int | None) -> DataFrame | None:
    rows = _numbered(rows)
    n = rows.count()
    sums = _by_place(rows, F.sum("entry"))
    # n times the distance from the mean, as whole numbers
    away = rows.select("index", "id", F.zip_with("vector", F.lit(np.array(sums, np.int64)), lambda x, s: x * F.lit(n) - s).alias("away"))
    centred = _blocks(away.select("index", F.transform("away", lambda a: a / F.lit(float(n))).alias("vector")), n, length)
    values, vectors = np.linalg.eigh(_covariance(centred))
    values, vectors = values[::-1], vectors[:, ::-1]
    keep = min(int((values > LEAST_VARIANCE * max(values[0], 0)).sum()), components or length)
    if not keep:
        return None
    white = written(_project(rows.sparkSession, centred, vectors[:, :keep] / np.sqrt(values[:keep])), "whitened")
    means = F.lit(np.array(_by_place(white, F.avg("entry")), np.float64))
    spread = _covariance(_blocks(white.select("index", F.zip_with("vector", means, lambda x, m: x - m).alias("vector")), n, keep))
    error = float(np.abs(spread - np.eye(keep)).max())
    share = F.lit(np.array(values[:keep] / values.sum(), np.float64))
    square = F.aggregate("away", F.lit(0).cast("decimal(38,0)"),
                         lambda total, a: (total + (a.cast("decimal(19,0)") * a.cast("decimal(19,0)"))).cast("decimal(38,0)"))
    return (away.select("index", "id", square.alias("deviation")).join(white, "index")
            .select("id", "deviation", F.posexplode("vector").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(share, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error")))


def whiten_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int | None = None) -> DataFrame:
    """Each vector (array of long) on the ``components`` strongest uncorrelated directions, or all.

    Returns a row for each vector and direction: id, component (from 1, by falling variance), n
    (vectors), deviation (sum of ``(n * entry - total)^2`` over the entries, exact), whitened (the
    vector's place on the direction, in standard deviations), explained (the direction's share of
    all variance) and identity_error (largest distance of the whitened covariance from the identity).

    Null and empty vectors have no rows. Repeated rows and ids count as often as they occur.
    Directions along which all vectors agree are left out, so equal vectors have no rows either.
    Vectors of each length, as different models make them, are whitened among themselves, one
    length after another. Other columns are ignored. An empty table gives an empty one.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(F.size("vector") > 0)
    parts = [_whiten(rows.filter(F.size("vector") == r.length), r.length, components)
             for r in rows.select(F.size("vector").alias("length")).distinct().orderBy("length").collect()]
    result = vectors.sparkSession.createDataFrame([], _RESULT.format(id=rows.schema["id"].dataType.simpleString()))
    for part in parts:
        result = result if part is None else result.unionByName(part)
    return result
