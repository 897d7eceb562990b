"""Exact top-k search by inner product.

Candidates are dealt into shards and queries into panels, and every shard meets
every panel once.  A task multiplies the two tile by tile, keeps the best
``k`` of each tile's rows, and merges them into one short list per query.  The
lists of the shards are then merged in two levels.  So a task holds one shard,
one panel and one tile of scores, whatever the table's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.session import ship_package_code

#: Most vectors in a shard or panel, and a tile's queries and candidates.
SHARD_ROWS, TILE = 1 << 18, (512, 4096)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, dim) without null ids, null vectors and vectors that hold null or non-finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("dim"))


def best_of(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row; of equal scores, those with smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    first = np.searchsorted(rows, rows, side="left")
    keep = order[np.arange(len(rows)) - first < k]
    return np.sort(rows[np.arange(len(rows)) - first < k]), scores[keep], ids[keep]


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if len(vectors.flatten()) else 0)


def _integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond the range of 64-bit integers, the nearest of these."""
    if float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -(2**63), 2**63 - 1).astype(np.int64)


def _float_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, summed from the first component to the last in double precision."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i].astype(np.float64) * b[:, i]
    return total


def search_cell(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """(query_id, vec_id, score): each query's best ``k`` of these candidates but its own id."""
    ids, query_ids = candidates.column("id").to_numpy(), queries.column("id").to_numpy()
    c, q = _matrix(candidates), _matrix(queries)
    exact = c.dtype.kind == "i"
    found = []
    for a in range(0, len(q), TILE[0]):
        block = q[a : a + TILE[0]]
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64 if exact else np.float64), np.zeros(0, np.int64))
        for b in range(0, len(c), TILE[1]):
            tile, own = c[b : b + TILE[1]], ids[b : b + TILE[1]]
            scores = _integer_products(block, tile) if exact else block.astype(np.float64) @ tile.astype(np.float64).T
            other = query_ids[a : a + TILE[0], None] != own[None, :]
            lowest = np.iinfo(np.int64).min if exact else -np.inf
            ranked = np.where(other, scores, lowest)
            floor = np.partition(ranked, -k, axis=1)[:, -k] if len(own) > k else np.full(len(block), lowest)
            if not exact:  # a product's last bits depend on the tile's shape: take all that may belong, and score them anew
                floor = floor - 1e-9 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
            row, col = np.nonzero(other & (ranked >= floor[:, None]))
            for at in range(0, len(row), 1 << 17):
                i, j = row[at : at + (1 << 17)], col[at : at + (1 << 17)]
                new = scores[i, j] if exact else _float_products(block[i], tile[j])
                best = best_of(*(np.concatenate(x) for x in zip(best, (i, new, own[j]))), k)
        found.append((query_ids[a + best[0]], best[2], best[1]))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def search_cells(candidates: DataFrame, queries: DataFrame, cell: list[str], k: int, merge_by: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` of the cells in which a query appears.

    Both tables have ``id``, ``vector``, ``dim`` and the ``cell`` columns; only
    vectors of equal length are compared."""
    integers = dict(candidates.dtypes)["vector"] == "array<bigint>"
    keys = ["dim", *cell]

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return empty
        found = search_cell(left, right, k)
        return found.append_column("part", pa.array(np.full(found.num_rows, key[at].as_py() % 64), pa.int32()))

    at = keys.index(merge_by)
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64() if integers else pa.float64()), "part": pa.array([], pa.int32())})
    ship_package_code()
    lists = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, f"query_id long, vec_id long, score {'long' if integers else 'double'}, part int")
    order = [F.desc("score"), "vec_id"]
    lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "part").orderBy(*order))).where(F.col("rank") <= k)
    lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return lists.select("query_id", "rank", "vec_id", "score")


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, ties to the smaller id.

    Vectors of 64-bit integers are scored exactly, others in double precision.  A
    query never finds its own id.  Null ids, null vectors and vectors with
    null or non-finite components take no part, and vectors of different length are
    not compared.  Rows that repeat an id are candidates each, and as queries share
    one list.  Fewer than ``k`` candidates are all returned; none give no rows."""
    own, asked = usable(candidates, id_col, vector_col), usable(queries, id_col, vector_col)
    shards = max(candidates.sparkSession.sparkContext.defaultParallelism, math.ceil(own.count() / shard_rows))
    panels = max(1, math.ceil(asked.count() / shard_rows))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = own.withColumn("shard", number(shards)).withColumn("panel", every(panels))
    asked = asked.withColumn("panel", number(panels)).withColumn("shard", every(shards))
    return search_cells(own, asked, ["shard", "panel"], k, merge_by="shard")
