"""Whiten embeddings: rotate and scale them so that their components have variance 1 and no correlation.

Centred vectors become the rows of a distributed block matrix.  Its product with its own
transpose is the scatter matrix, whose eigenvectors are found on the driver, where it
takes 8 bytes for each pair of dimensions.  The product with the whitening matrix projects
all rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.search import usable
from panelfit.operators.ranking import global_position
from panelfit.session import cut_lineage

#: Rows of a block, and the most blocks that rows are cut into before blocks grow.
BLOCK_ROWS, MOST_BLOCKS = 1024, 100_000
BLOCK_COLUMNS = 1024

SCHEMA = "id long, n long, scaled {kind}, whitened array<double>, explained array<double>, identity_error double"


def gram(rows: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself.

    Row blocks are multiplied where they are dealt to and partial products are added up:
    without its last argument, MLlib's ``multiply`` takes all rows to the one task of each result block."""
    left, right = rows.transpose()._java_matrix_wrapper, rows._java_matrix_wrapper
    splits = max(1, math.ceil(rows.numRows() / rows.rowsPerBlock / 8))
    product = left.call("multiply", right._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whitening(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(whitening matrix, variance of each component) of the largest components, none of variance 0."""
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > variances.max(initial=0) * len(variances) * np.finfo(float).eps]
    return directions[:, order] / np.sqrt(variances[order]), variances[order]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """(id, n, scaled, whitened, explained, identity_error) of every vector.

    ``whitened`` has the largest ``components`` components, by falling variance, fewer if the
    vectors vary in fewer directions; ``explained`` is each one's share of all variance.
    ``n`` counts the vectors, and ``scaled`` is n times the vector minus the sum of all, exact for
    vectors of whole numbers.  ``identity_error`` is the largest entry of the whitened vectors'
    covariance minus the identity.

    Vectors that are null or hold null or non-finite entries are left out, as are rows without id;
    repeated rows count each.  Vectors of different lengths are whitened apart.  An empty table gives no rows."""
    rows = usable(vectors, id_col, vector_col)
    kind = rows.schema["vector"].dataType.simpleString()
    rows = cut_lineage(rows.select(F.col("id").cast("long").alias("id"), "vector", "dim"))
    out = vectors.sparkSession.createDataFrame([], SCHEMA.format(kind=kind))
    for (dim,) in rows.where("dim > 0").select("dim").distinct().orderBy("dim").collect():
        out = out.unionByName(_whiten(rows.where(F.col("dim") == dim).drop("dim"), dim, components))
    return out


def _whiten(rows: DataFrame, dim: int, components: int) -> DataFrame:
    spark = rows.sparkSession
    sums = rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("i").collect()
    n, total = sums[0]["n"], F.array(*[F.lit(r["sum"]) for r in sums])
    indexed = global_position(rows, ["id"], "index").withColumn("index", F.col("index") - 1)
    indexed = indexed.select("index", "id", F.zip_with("vector", total, lambda x, s: x * n - s).alias("scaled"))
    centred = indexed.select("index", array_to_vector(F.transform("scaled", lambda x: x / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, dim)
    blocks = matrix.toBlockMatrix(max(BLOCK_ROWS, math.ceil(n / MOST_BLOCKS)), min(dim, BLOCK_COLUMNS)).cache()
    covariance = gram(blocks) / n
    weights, variances = whitening(covariance, components)
    if not len(variances):
        return indexed.select("id", F.lit(n).cast("long").alias("n"), "scaled", *[F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")], F.lit(0.0).alias("identity_error"))
    side = blocks.colsPerBlock
    parts = [((i // side, 0), Matrices.dense(len(part), len(variances), part.ravel(order="F"))) for i in range(0, dim, side) for part in [weights[i : i + side]]]
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize(parts, 1), side, len(variances), dim, len(variances))).cache()
    error = float(np.abs(gram(projected) / n - np.eye(len(variances))).max())
    whitened = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, whitened array<double>")
    explained = F.array(*[F.lit(float(v)) for v in variances / np.trace(covariance)])
    return indexed.join(whitened, "index").select("id", F.lit(n).cast("long").alias("n"), "scaled", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
