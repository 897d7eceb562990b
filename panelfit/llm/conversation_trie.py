"""The trie of conversation beginnings.

Conversations that begin with the same turns share a node for each of them, so a
trainer that walks the trie reads every shared beginning once.  Turns are named by
digests, conversations are range-partitioned and sorted by their turns' names, and each
task cuts its run of them into blocks.  A block is a padded matrix of turn numbers: once
it is sorted, a turn that differs from the one above it, or follows one that does, starts a
node, and the rows up to the next start are its members.  Nodes that reach
over the edge of a block are put together from their pieces.

No task holds more than a block, and any number of equal conversations spreads over many.
What must fit in memory is one conversation's row of digests, 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.tasks import map_batches
from panelfit.session import cut_lineage

#: Cells of a block's matrix.
CELLS = 1 << 20
#: Bytes of a turn's digest.
DIGEST = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

PIECES = (
    "block long, node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string, first_end long"
)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, key, sizes): each conversation's turns as joined digests, and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.substring(text, 1, 16).alias("start"), name.alias("name"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), "")).alias("key"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two conversations begin."""
    n = min(len(a), len(b)) // DIGEST
    differ = (np.frombuffer(a, "u8", 2 * n) != np.frombuffer(b, "u8", 2 * n)).reshape(n, 2).any(axis=1)
    return int(differ.argmax()) if differ.any() else n


def turn_matrix(keys: list[bytes], depths: np.ndarray) -> np.ndarray:
    """The turns' numbers in the order of their digests, from 1, a row for each conversation, padded with 0.

    The first column is the root, which all share."""
    cells = np.frombuffer(b"".join(keys), ">u8").reshape(-1, 2)
    order = np.lexsort((cells[:, 1], cells[:, 0]))
    numbers = np.zeros(len(cells), np.int64)
    numbers[order[:1]] = 1
    numbers[order[1:]] = 1 + (cells[order[1:]] != cells[order[:-1]]).any(axis=1).cumsum()
    out = np.zeros((len(keys), depths.max() + 1), np.int64)
    out[:, 0] = 1
    out[:, 1:][np.arange(depths.max()) < depths[:, None]] = numbers
    return out


def block_nodes(block: int, convs: np.ndarray, keys: list[bytes], sizes: list[list[int]], before: int, after: int) -> pa.RecordBatch:
    """The nodes, and pieces of nodes, of a run of conversations.

    ``before`` and ``after`` tell how many nodes, the root included, the first conversation shares
    with the one before the run and the last with the one after it.  Such nodes are open: they
    have a name, and others call them parent by it."""
    depths = np.array([len(k) // DIGEST for k in keys], np.int64)
    turns = turn_matrix(keys, depths)
    order = np.lexsort((convs, *turns.T[::-1]))
    turns, depths, convs, keys = turns[order], depths[order], convs[order], [keys[i] for i in order]
    size = np.zeros(turns.shape, np.int64)
    size[:, 1:][np.arange(depths.max()) < depths[:, None]] = np.concatenate([np.asarray(sizes[i], np.int64) for i in order])
    real = np.arange(turns.shape[1]) <= depths[:, None]
    # Whether a row differs from the one above in this column or an earlier one.
    differs = np.ones(turns.shape, bool)
    differs[0] = np.arange(turns.shape[1]) >= before
    differs[1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
    starts = differs & real
    shared = np.append((~differs[1:]).sum(axis=1), after)
    # A conversation that neither a copy nor a longer one follows ends in a leaf.
    leaf = (shared <= depths).astype(np.int64)
    # Every text is saved but by the conversation that starts its node; from each column on to the last.
    saved = np.where(starts, 0, size)[:, ::-1].cumsum(axis=1)[:, ::-1]

    names: dict[tuple[int, int], bytes] = {}
    for row, n in ((0, before), (len(keys) - 1, after)):
        path = hashlib.md5()
        for depth in range(n):
            if depth:
                path.update(keys[row][(depth - 1) * DIGEST : depth * DIGEST])
            names[depth, row] = path.digest() + depth.to_bytes(4, "big")

    columns: list[list] = [[] for _ in range(13)]
    above_first, above_conv, above_name = np.zeros(1, np.int64), np.array([None], object), np.array([None], object)
    for depth in range(turns.shape[1]):
        first = np.flatnonzero(differs[:, depth] | (np.arange(len(keys)) == 0))
        n_convs = np.diff(np.append(first, len(keys)))
        total = lambda values: np.add.reduceat(values, first)
        children = total(starts[:, depth + 1].astype(np.int64)) if depth + 1 < turns.shape[1] else np.zeros(len(first), np.int64)
        least, leaves, kept = np.minimum.reduceat(convs, first), total(leaf), total(saved[:, depth])
        node = np.full(len(first), None, object)
        if depth < after:
            node[-1] = names[depth, len(keys) - 1]
        if depth < before:
            node[0] = names[depth, 0]
        # Conversations of just this depth come first among a node's.
        ending = total((depths == depth).astype(np.int64))
        own = np.flatnonzero(real[first, depth])
        above = np.searchsorted(above_first, first, "right") - 1
        hashes, ends = [], []
        for i in own:
            ids = ",".join(map(str, convs[first[i] : first[i] + ending[i]].tolist())) if ending[i] else None
            hashes.append(None if node[i] else hashlib.sha256(ids.encode()).hexdigest() if ids else NO_ENDS)
            ends.append(ids if node[i] else None)
        new = [[block] * len(own), node[own], above_name[above][own], [depth] * len(own), least[own], above_conv[above][own]]
        new += [n_convs[own], children[own], leaves[own], kept[own], hashes, ends, convs[first[own]]]
        for column, values in zip(columns, new):
            column.extend(values)
        # A child knows its parent's smallest member, or an open parent's name.
        above_first, above_name, above_conv = first, node, np.where([n is None for n in node], least, None)
    kinds = [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in PIECES.split(", ")])


def edge_turns(ordered: DataFrame) -> dict[int, int]:
    """For each partition with rows, how many nodes its first conversation shares with the one before it.

    Two numbers a partition come to the driver."""

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first.column("part"), first.column("key"), last.column("key")], names=["part", "first", "last"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("before").to_pylist(), batch.column("first").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array([0 if a is None else 1 + shared_turns(a, b) for a, b in pairs], pa.int64())], names=["part", "shared"])

    edges = map_batches(ordered.select("part", "key"), ends, "part int, first binary, last binary")
    # One row per partition.
    pairs = edges.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))
    return {r.part: r.shared for r in map_batches(pairs, compare, "part int, shared long").collect()}


def hash_ends(pieces: DataFrame) -> DataFrame:
    """(node, ends_sha256) from the lists of conversations that end in the pieces of open nodes, one after the other."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = digest = None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
        for batch in batches:
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node != name:
                    if name is not None:
                        yield done()
                    name, digest = node, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
        if name is not None:
            yield done()

    lists = pieces.where("ends is not null").select("node", "first_end", "ends")
    return map_batches(lists.repartition("node").sortWithinPartitions("node", "first_end"), run, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for a distinct sequence of d turns (role and text) with which
    conversations begin, its members; the root has depth 0.  ``conv_id`` is the smallest
    member, ``parent_conv_id`` that of the node above; (conv_id, depth) names a node.  ``n_convs``,
    ``n_children`` and ``n_leaves`` count members, children and the childless nodes from
    here down; ``saved_tokens`` are the bytes of text that the trie spares from here
    down, and ``ends_sha256`` is the SHA-256 of the members that end here, ascending and
    joined by commas.

    Turns are ordered by ``turn``, null first; equal ones by role and text, repeated rows are turns
    each.  A null role or text is an empty one.  Rows without conv_id are left out.
    ``conversations`` may name conversations (conv_id) that count though they have no turns.
    Without any conversation there is no node.  Other columns are not read."""
    ordered = sequences(turns, conversations).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    ordered = cut_lineage(ordered.withColumn("part", F.spark_partition_id()))
    shared = edge_turns(ordered)
    following = dict(zip(sorted(shared), [*[shared[p] for p in sorted(shared)[1:]], 0]))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
        held, width = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "sizes", "part"))):
                own = len(row[1]) // DIGEST + 1
                if held and (len(held) + 1) * max(width, own) > cells:
                    yield held
                    held, width = [], 0
                held.append(row)
                width = max(width, own)
        if held:
            yield held

    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number, before = None, 0, 0
        for block in blocks(batches):
            part = block[0][3]
            if last:
                after = 1 + shared_turns(last[-1][1], block[0][1])
                yield made(last, part, number, before, after)
                number, before = number + 1, after
            else:
                before = shared[part]
            last = block
        if last:
            yield made(last, part, number, before, following[part])

    def made(block: list[tuple], part: int, number: int, before: int, after: int) -> pa.RecordBatch:
        convs, keys, sizes, _ = zip(*block)
        return block_nodes(part << 32 | number, np.array(convs, np.int64), list(keys), list(sizes), before, after)

    pieces = cut_lineage(map_batches(ordered, nodes, PIECES))
    opened = pieces.where("node is not null")
    members = opened.groupBy("node").agg(F.min("conv_id").alias("least"))
    # Looked up by block, so that no single parent draws all its children to one task.
    parents = opened.select("block", "node").join(members, "node").select("block", F.col("node").alias("parent"), "least")
    placed = pieces.join(parents, ["block", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = placed.where("node is not null").groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"), *sums)
    merged = merged.join(hash_ends(opened), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    return placed.where("node is null").select(*columns).unionByName(merged.select(*columns))
