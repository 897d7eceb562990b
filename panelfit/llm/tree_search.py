"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is grown on a bounded sample.  Every vector is then filed under one
leaf.  A query walks the tree best bin first: a priority queue holds the
branches not yet taken, by the inner product of query and centre, and the next leaf is
always the best one left.  How many leaves a query visits is calibrated: for a
sample of queries the true neighbours are found exactly among all vectors, and
visits are widened until the leaves visited hold the wanted share of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.search import exact_top_k, search_cells, usable
from panelfit.llm.tasks import map_batches
from panelfit.session import cut_lineage

#: Vectors on which the tree is grown, and queries on which visits are calibrated.
TREE_SAMPLE, QUERY_SAMPLE = 16_384, 256
#: Children of a node, and sampled vectors below which it is not split.
BRANCHES, LEAF_SAMPLE = 8, 64
#: About the most vectors, and the most queries, of a leaf in one task.
LEAF_ROWS = 1 << 17


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of up to ``k`` clusters; starts from evenly spaced points, so reruns agree."""
    centres = np.unique(points[np.linspace(0, len(points) - 1, k).astype(int)], axis=0)
    for _ in range(rounds):
        near = nearest(points, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


class KMeansTree:
    """``children[n]`` lists the children of node ``n``, none for a leaf; ``centres[n]`` is its centre."""

    def __init__(self, points: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE):
        self.children: list[list[int]] = [[]]
        centres, todo = [points.mean(axis=0)], [(0, points)]
        while todo:
            node, own = todo.pop()
            if len(own) <= leaf_sample or len(split := k_means(own, branches)) < 2:
                continue
            near = nearest(own, split)
            self.children[node] = list(range(len(centres), len(centres) + len(split)))
            for i, child in enumerate(self.children[node]):
                centres.append(split[i])
                self.children.append([])
                todo.append((child, own[near == i]))
        self.centres = np.array(centres)

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: from the root, always the child with the nearest centre."""
        at, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if self.children[node] and len(own):
                near = nearest(points[own], self.centres[self.children[node]])
                todo += [(child, own[near == i]) for i, child in enumerate(self.children[node])]
            else:
                at[own] = node
        return at

    def visits(self, queries: np.ndarray, leaves: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[list[int]]:
        """The first ``leaves`` leaves of each query, best bin first, and more until they hold ``least`` vectors by ``sizes``."""
        out = []
        for scores in (-(queries @ self.centres.T)).tolist():
            queue, found, held = [(0.0, 0)], [], 0
            while queue and (len(found) < leaves or held < least):
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (scores[child], child))
                else:
                    found.append(node)
                    held += (sizes or {}).get(node, 0)
            out.append(found)
        return out


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def tree_top_k(candidates: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query about ``recall`` of its
    ``k`` highest inner products, ties to the smaller id; scores are exact.

    A query never finds its own id.  Vectors that are null, all zero or empty, or
    hold null or non-finite components take no part, nor do null ids and
    vectors whose length is not the commonest of the sample.  Rows that repeat an id are
    candidates each, and as queries share one list.  No vectors give no rows."""
    some = lambda df: usable(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    own, asked = some(candidates), some(queries)
    picked = own.orderBy(F.xxhash64("id")).limit(TREE_SAMPLE).collect()  # a bounded sample
    dims = [r["dim"] for r in picked]
    dim = max(set(dims), key=lambda d: (dims.count(d), d), default=0)
    own, asked = own.where(F.col("dim") == dim), asked.where(F.col("dim") == dim)
    tree = KMeansTree(np.array([r["vector"] for r in picked if r["dim"] == dim] or [[0.0]], np.float64))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.file(_vectors(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaves, pa.int64()))

    kind = dict(own.dtypes)["vector"]
    filed = map_batches(own, file, f"id long, vector {kind}, dim int, leaf long")

    # Widen the visits until they hold the wanted share of the sampled queries' true neighbours.
    tried = asked.orderBy(F.xxhash64("id", F.lit(1))).limit(QUERY_SAMPLE)
    truth = exact_top_k(own, tried, k, "id", "vector").join(filed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").select("query_id", "leaf").collect()
    vectors = {r["id"]: r["vector"] for r in tried.collect()}
    every = sum(not c for c in tree.children)
    order = dict(zip(vectors, ({leaf: i for i, leaf in enumerate(v)} for v in tree.visits(np.array(list(vectors.values()) or [[0.0] * max(dim, 1)], np.float64), every))))
    places = np.sort([order[r["query_id"]][r["leaf"]] for r in truth])
    leaves = int(places[min(len(places) - 1, math.ceil(recall * len(places)) - 1)]) + 1 if len(places) else every

    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf
    # A query does not find the rows of its own id, so as many more are needed.
    least = k + (own.groupBy("id").count().agg(F.max("count")).first()[0] or 0)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                found = tree.visits(_vectors(rows.column("vector")), leaves, sizes, least)
                yield rows.append_column("leaf", pa.array(found, pa.list_(pa.int64())))

    # Large leaves are cut into parts and their queries into panels, and each part meets each panel; one row per leaf.
    parts = candidates.sparkSession.createDataFrame([(leaf, math.ceil(n / LEAF_ROWS)) for leaf, n in sizes.items()], "leaf long, parts int")
    filed = filed.join(F.broadcast(parts), "leaf").withColumn("part_no", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    visited = cut_lineage(map_batches(asked, visit, f"id long, vector {kind}, dim int, leaf array<long>")).withColumn("leaf", F.explode("leaf"))
    panels = visited.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(float(LEAF_ROWS))).cast("int").alias("panels"))
    filed = filed.join(F.broadcast(panels), "leaf").withColumn("panel", F.explode(F.sequence(F.lit(0), F.col("panels") - 1))).drop("panels")
    visited = visited.join(F.broadcast(panels), "leaf").withColumn("panel", F.pmod(F.xxhash64("id"), "panels").cast("int")).drop("panels")
    visited = visited.join(F.broadcast(parts), "leaf").withColumn("part_no", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return search_cells(filed, visited, ["leaf", "part_no", "panel"], k, merge_by="leaf")
