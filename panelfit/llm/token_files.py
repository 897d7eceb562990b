"""Compact token files: frequency-ranked ids in a byte-aligned code.

Frequent token ids get low ranks, so most take one byte.  A rank is stored in
one to four bytes; its length goes, as two bits, into a separate stream of
control bytes.  Both streams are decoded with numpy alone: a control byte looks
up its four lengths in a table, and running sums give every code's place.

A store is a folder with two Parquet tables: ``ranks`` (one row per token id in
use) and ``segments`` (runs of documents in ascending ``doc_id`` order, each with
its document ids, token counts, control bytes and codes).  Spark's own writers
commit the files, so a lost executor leaves no partial ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.llm.tasks import beside, map_batches, runs_of
from panelfit.llm.tokens import encoded_texts
from panelfit.session import scratch_path

#: Bytes of codes after which a segment is closed.
SEGMENT_BYTES = 1_000_000
#: Token ids coded at a time.
IDS_AT_ONCE = 1_000_000
#: The four code lengths that each control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def _slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(control bytes of each document, place of each of its ranks among their
    two-bit fields): a document's fields start at a byte of their own."""
    controls = -(-counts // 4)
    shift = 4 * (np.cumsum(controls) - controls) - (np.cumsum(counts) - counts)
    return controls, np.arange(counts.sum()) + np.repeat(shift, counts)


def encode_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control bytes, codes) of each document, from the unsigned 32-bit ranks
    of all of them in a row and each one's number of ranks."""
    # Only as many bytes are looked at as the highest rank takes.
    width = max(1, -(-int(ranks.max(initial=0)).bit_length() // 8))
    lengths = np.ones(len(ranks), np.uint8)
    for byte in range(1, width):
        lengths += ranks >= 1 << 8 * byte
    controls, slots = _slots(counts)
    fields = np.zeros(4 * controls.sum(), np.uint8)
    fields[slots] = lengths - 1
    packed = fields[0::4] | fields[1::4] << 2 | fields[2::4] << 4 | fields[3::4] << 6
    codes = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width][np.arange(width) < lengths[:, None]]
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))[np.cumsum(counts)]
    return binary_array(packed, np.cumsum(controls)), binary_array(codes, ends)


def decode_ranks(controls: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of all documents in a row, from their control bytes and codes in a row."""
    lengths = LENGTHS[controls].reshape(-1)[_slots(counts)[1]]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = codes[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= codes[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data`` cut at the byte places ``ends``, without an object for each value."""
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def write_token_store(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write the token ids of every document, each followed by ``end_id``, to a new store at ``path``.

    Texts are encoded once, into a work table in the shared folder that also holds
    how often each task met each id.  A null text is an empty one; documents
    without an id come first; repeated rows are kept."""
    spark = docs.sparkSession
    work = scratch_path(spark, "token-ids")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, met = ["doc_id", "ids", "met"], np.zeros(0, np.int64)
        for batch in batches:
            for a, ids in encoded_texts(tokenizer_path, batch.column("text").to_pylist(), end_id):
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(met))
                found[: len(met)] += met
                met = found
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, len(ids)), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.list_(pa.int64()))], names=names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([met], pa.list_(pa.int64()))], names=names)

    encoded = map_batches(docs.select("doc_id", "text"), tokenize, "doc_id long, ids binary, met array<long>")
    encoded.write.option("compression", "zstd").parquet(work)
    ids = spark.read.parquet(work)

    counts = ids.where("met is not null").select(F.posexplode("met").alias("id", "n")).where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per token id of the vocabulary.
    by_rank = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    bounds = np.array(cuts or [], np.int64)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("ids").to_pylist()
            # Documents without an id go to the first part.
            part = np.searchsorted(bounds, batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()).astype(np.int32)
            for a, b in runs_of(values, lambda v: len(v) // 4, IDS_AT_ONCE):
                counts = np.array([len(v) // 4 for v in values[a:b]], np.int64)
                coded = encode_ranks(ranks[np.frombuffer(b"".join(values[a:b]), "<u4")], counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[a:b]), batch.column("doc_id").slice(a, b - a), pa.array(counts), *coded], names=["part", "doc_id", "n", "controls", "codes"]
                )

    def join_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "segment", "doc_ids", "counts", "controls", "codes"]

        def segment(part: int, number: int, rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, n, controls, codes = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([n], pa.list_(pa.int64())), pa.array([b"".join(controls)]), pa.array([b"".join(codes)])],
                names=names,
            )

        part, number, rows, size = None, 0, [], 0
        for batch in batches:
            for own, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "n", "controls", "codes"))):
                if rows and (own != part or size > SEGMENT_BYTES):
                    yield segment(part, number, rows)
                    number, rows, size = number + 1 if own == part else 0, [], 0
                part = own
                rows.append(tuple(row))
                size += len(row[3])
        if rows:
            yield segment(part, number, rows)

    coded = map_batches(ids.where("ids is not null").select("doc_id", "ids"), encode, "part int, doc_id long, n long, controls binary, codes binary")
    ordered = coded.repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.asc_nulls_first("doc_id"), "controls", "codes")
    segments = map_batches(ordered, join_documents, "part int, segment int, doc_ids array<long>, counts array<long>, controls binary, codes binary")
    segments.write.option("compression", "none").parquet(f"{path}/segments")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document of a store, with the number of
    tokens of all documents before it and its ids as little-endian unsigned
    32-bit integers."""
    # One row per token id of the vocabulary.
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    segments = spark.read.parquet(f"{path}/segments")
    sizes = segments.groupBy("part", "segment").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, of which there are as many as shuffle partitions.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    starts = sizes.withColumn("within", F.coalesce(F.sum("n").over(in_part), F.lit(0))).join(earlier, "part")
    starts = starts.select("part", "segment", (F.col("before") + F.col("within")).alias("start"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = batch.column("counts")[row].values.to_numpy()
                controls, codes = (np.frombuffer(batch.column(c)[row].as_buffer(), np.uint8) for c in ("controls", "codes"))
                ids, ends = by_rank[decode_ranks(controls, codes, counts)], np.cumsum(counts)
                starts = pa.array(batch.column("start")[row].as_py() + ends - counts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values, starts, binary_array(ids, 4 * ends)], names=["doc_id", "start", "ids"])

    # A segment is a long row; its start is a short one.
    placed = segments.join(beside(starts), ["part", "segment"]).select("start", "doc_ids", "counts", "controls", "codes")
    return map_batches(placed, decode, "doc_id long, start long, ids binary")
