"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint takes, bit by bit, the majority of its
shingles' hashes.  Distinct fingerprints that differ in few bits are linked,
and connected documents form a group.

The search needs no comparison of all pairs.  Of two fingerprints within
``max_bits`` at least one of ``max_bits + 1`` bit ranges is the same in both.  So
there is one vantage-point tree for each range.  A node splits by the distance
within that range, where neighbours cannot be parted, or by the distance over
all bits.  The upper levels of a tree, grown on a bounded sample, deal the
fingerprints out into shards: the triangle inequality tells which shards may hold a
neighbour, and a fingerprint near a boundary is sent to the shards on both
sides.  The lower levels are grown in the tasks on each shard's own
fingerprints, down to small sets that are compared on all bits.  A task returns
one link for each fingerprint that has a neighbour, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.components import components
from panelfit.llm.tasks import map_batches
from panelfit.session import cut_lineage, ship_package_code

#: Fingerprints on which the trees' upper levels are grown.
SAMPLE = 32_768
#: Fingerprints that a shard should hold, and the most that are compared in one task if the trees leave larger ones.
SHARD, MOST = 20_000, 500_000
#: Shingles hashed at a time, and fingerprints that are compared without further splits.
HASH_RUN, LEAF = 1 << 16, 128


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text over its word shingles, as an unsigned number."""
    import xxhash

    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space cuts
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    ones = np.zeros(64, np.int64)
    for a in range(0, count, HASH_RUN):
        run = [digest(joined[s:e], 42) for s, e in zip(starts[a : a + HASH_RUN], ends[a : a + HASH_RUN])]
        ones += np.unpackbits(np.array(run, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): fingerprints as signed 64-bit integers; a null text is an empty one."""

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle_words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), hash_texts, "doc_id long, fingerprint long")


def distances(points: np.ndarray, vantage: np.uint64, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask)


@dataclass
class Split:
    """A tree node: points within ``radius`` of ``vantage`` on the bits of
    ``mask`` lie inside; neighbours differ by at most ``slack`` there."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    slack: int


def best_split(points: np.ndarray, metrics: list[tuple[np.uint64, int]]) -> Split | None:
    """The split, of a few vantage points and the given (mask, slack) metrics,
    that leaves the least to compare; None if none of them saves anything."""
    best, least = None, 0.95 * len(points) ** 2
    probe = points[:: max(1, len(points) // 512)]
    for vantage in points[[0, len(points) // 3, (2 * len(points)) // 3]]:
        for mask, slack in metrics:
            counts = np.bincount(distances(probe, vantage, mask), minlength=66).cumsum()
            for radius in np.unique(np.searchsorted(counts, [len(probe) // 2, len(probe) // 2 + 1])):
                inside, near = counts[radius], counts[min(65, radius + slack)]
                beyond = len(probe) - (counts[radius - slack] if radius >= slack else 0)
                cost = (inside * near + (len(probe) - inside) * beyond) * (len(points) / len(probe)) ** 2
                if cost < least and 0 < inside < len(probe):
                    best, least = Split(vantage, mask, int(radius), slack), cost
    return best


def grow(points: np.ndarray, metrics: list[tuple[np.uint64, int]], depth: int) -> dict[int, Split]:
    """The upper levels of a tree over a sample: node 1 is the root, node n has the children 2n and 2n + 1."""
    tree, todo = {}, [(1, points)]
    while todo:
        node, own = todo.pop()
        if node < 1 << depth and len(own) >= 32 and (split := best_split(own, metrics)):
            tree[node] = split
            inside = distances(own, split.vantage, split.mask) <= split.radius
            todo += [(2 * node, own[inside]), (2 * node + 1, own[~inside])]
    return tree


def shards_of(points: np.ndarray, tree: dict[int, Split]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, indices of the points at home there, indices of all that may have neighbours there)."""
    todo = [(1, np.arange(len(points)), np.arange(len(points)))]
    while todo:
        node, home, near = todo.pop()
        if not len(near):
            continue
        if node not in tree:
            yield node, home, near
            continue
        s = tree[node]
        d_home, d_near = distances(points[home], s.vantage, s.mask), distances(points[near], s.vantage, s.mask).astype(np.int64)
        todo.append((2 * node, home[d_home <= s.radius], near[d_near - s.slack <= s.radius]))
        todo.append((2 * node + 1, home[d_home > s.radius], near[d_near + s.slack > s.radius]))


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; ``roots`` names each point's smallest group member."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def link_within(members: np.ndarray, queries: np.ndarray, metrics: list[tuple[np.uint64, int]], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that have a neighbour, each with the smallest one of its local group."""
    points, at = np.unique(np.concatenate([members, queries]), return_inverse=True)
    roots, todo = np.arange(len(points)), [(np.unique(at[: len(members)]), np.unique(at[len(members) :]))]
    while todo:
        own, near = todo.pop()
        if not len(own) or not len(near):
            continue
        s = best_split(points[own], metrics) if len(own) > LEAF else None
        if s:
            d_own, d_near = distances(points[own], s.vantage, s.mask), distances(points[near], s.vantage, s.mask).astype(np.int64)
            todo.append((own[d_own <= s.radius], near[d_near - s.slack <= s.radius]))
            todo.append((own[d_own > s.radius], near[d_near + s.slack > s.radius]))
            continue
        for a in range(0, len(own), 1024):
            for b in range(0, len(near), 1024):
                x, y = own[a : a + 1024], near[b : b + 1024]
                i, j = np.nonzero(np.bitwise_count(points[x][:, None] ^ points[y][None, :]) <= max_bits)
                merge(roots, x[i], y[j])
    linked = np.flatnonzero(roots != np.arange(len(points)))
    return points[linked], points[roots[linked]]


def near_links(distinct: DataFrame, max_bits: int = 4, shard: int = SHARD, sample: int = SAMPLE, most: int = MOST) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all, and only,
    those which steps of at most ``max_bits`` differing bits connect."""
    ranges = max_bits + 1
    edges = [64 * i // ranges for i in range(ranges + 1)]
    full = np.uint64(2**64 - 1)
    metrics = [[(np.uint64(2**b - 2**a), 0), (full, max_bits)] for a, b in zip(edges, edges[1:])]
    total = distinct.count()
    picked = distinct.orderBy(F.xxhash64("fingerprint")).limit(sample).collect()  # a bounded sample
    points = np.array([r["fingerprint"] for r in picked], np.int64).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(1, total / shard)))))
    trees = [grow(points, m, depth) for m in metrics]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for number, tree in enumerate(trees):
                for node, home, near in shards_of(own, tree):
                    is_home = np.zeros(len(own), bool)
                    is_home[home] = True
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), number, np.int32)), pa.array(np.full(len(near), node, np.int64)), pa.array(is_home[near]), pa.array(own[near].view(np.int64))], names=["tree", "node", "home", "fingerprint"])

    dealt = map_batches(distinct.select("fingerprint"), deal, "tree int, node long, home boolean, fingerprint long")
    # A shard that the trees could not split far enough is cut into blocks, and every two blocks meet.
    keys = ["tree", "node"]
    blocks = dealt.groupBy(*keys).agg(F.ceil(2 * F.count(F.lit(1)) / F.lit(most)).cast("int").alias("blocks")).withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    # One row per shard, and as many shards as the sample allows.
    dealt = dealt.join(F.broadcast(blocks), keys).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(*keys, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "home", "fingerprint")

    def link(group: pa.Table) -> pa.Table:
        home, own = group.column("home").to_numpy(), group.column("fingerprint").to_numpy().view(np.uint64)
        a, b = link_within(own[home], own, metrics[group.column("tree")[0].as_py()], max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    ship_package_code()
    return dealt.groupBy(*keys, "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached in steps of at
    most ``max_bits`` differing bits, the document's own included.  Fingerprints
    are signed 64-bit integers.  Null and empty texts have fingerprint 0 and are linked
    like any other.  Rows without ``doc_id`` are kept and take part; a group
    made of such rows alone has a null ``component_id``."""
    marked = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = grouped.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group that :func:`near_duplicates` finds, one with the smallest ``doc_id``.

    Rows are told apart by numbers of their own, so repeated and missing ids do no harm."""
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), shingle_words, max_bits).withColumnRenamed("doc_id", "number")
    ids = rows.select("number", F.col("row.doc_id").alias("id"))
    first = groups.join(ids, "number").groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "number")).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")
