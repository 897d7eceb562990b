"""Drop lines that many documents share.

Most lines occur once, so hardly any need to move.  A first pass fills two Bloom
filters, one with the lines that a document has shown and one with those that another
has shown again, and only what the second filter holds is suspected.  Suspected lines are
counted exactly, by 128-bit digests, and the first document with each is found.  Texts
stay where they are unless very many lines repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelfit.llm.tasks import map_batches
from panelfit.session import cut_lineage

#: Bits of each filter, in segments that are merged apart, and the bits that a line sets.  A full
#: filter suspects more lines, which costs time but changes no result.
BITS, SEGMENT, PLACES = 1 << 27, 1 << 16, 3
#: So many repeated lines go to every task; if there are more, each text is joined to its own.
SENT = 1 << 19
#: Distinct lines that a task gathers before it hands on their counts.
GATHERED = 500_000
SPACE = b" \t\n\v\f\r"


def line_keys(text: bytes | None) -> list[bytes]:
    """Each line without white space at its ends, A-Z in lower case; no text is one empty line."""
    return [line.strip(SPACE) for line in (text or b"").lower().split(b"\n")]


def names_in(text: bytes | None, min_chars: int) -> set[bytes]:
    """The digests of a text's distinct lines of ``min_chars`` code points or more."""
    return {xxhash.xxh3_128_digest(k) for k in set(line_keys(text)) if len(k) >= min_chars and (min_chars < 2 or len(k.decode("utf-8", "replace")) >= min_chars)}


def places(names: list[bytes], bits: int) -> np.ndarray:
    """The bits of the filter that stand for each digest, a row for each."""
    halves = np.frombuffer(b"".join(names), "<u8").reshape(-1, 2)
    return (halves[:, :1] + np.arange(PLACES, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1))) % np.uint64(bits)


def holds(filter: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the filter holds the digests whose bits ``at`` lists."""
    return ((filter[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def add(filter: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(filter, (at >> np.uint64(3)).ravel(), np.left_shift(1, (at & np.uint64(7)).ravel()).astype(np.uint8))


def packed(segment: np.ndarray) -> bytes:
    """A segment as the places of its bits, or as it is if that is shorter."""
    found = np.flatnonzero(np.unpackbits(segment)).astype("<u2").tobytes()
    return found if len(found) < len(segment) else segment.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    if len(data) == SEGMENT // 8:
        return np.frombuffer(data, np.uint8)
    bits = np.zeros(SEGMENT, np.uint8)
    bits[np.frombuffer(data, "<u2")] = 1
    return np.packbits(bits)


def shown_again(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The filter of the lines that at least two documents have, and of a few others; ``bits`` / 8 bytes."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            shown: set[bytes] = set()
            again: set[bytes] = set()
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                names = names_in(text, min_chars)
                again |= names & shown
                shown |= names
            if shown:
                at = places(list(shown), bits)
                add(twice, at[holds(once, at)])
                add(once, at)
            if again:
                add(twice, places(list(again), bits))
        filled = np.flatnonzero(once.reshape(-1, SEGMENT // 8).any(axis=1))
        for start in range(0, len(filled), 256):
            some = filled[start : start + 256]
            parts = [pa.array([packed(f[i * SEGMENT // 8 : (i + 1) * SEGMENT // 8]) for i in some.tolist()], pa.binary()) for f in (once, twice)]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *parts], names=["segment", "once", "twice"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, once, twice = None, None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([packed(twice)], pa.binary())], names=["segment", "twice"])
        for batch in batches:
            for segment, a, b in zip(*(batch.column(c).to_pylist() for c in ("segment", "once", "twice"))):
                a, b = unpacked(a), unpacked(b)
                if segment != number:
                    if number is not None:
                        yield done()
                    number, once, twice = segment, a, b
                else:
                    once, twice = once | a, twice | b | (once & a)
        if number is not None:
            yield done()

    filled = map_batches(docs.select("text"), fill, "segment long, once binary, twice binary")
    merged = map_batches(filled.repartition("segment").sortWithinPartitions("segment"), merge, "segment long, twice binary")
    out = np.zeros((bits // SEGMENT, SEGMENT // 8), np.uint8)
    for segment, twice in zip(*(c.to_pylist() for c in merged.toArrow().columns)):
        out[segment] = unpacked(twice)
    return out.ravel()


def suspects(again: np.ndarray, names: list[bytes]) -> list[int]:
    """Which of the digests are in the filter that :func:`shown_again` gives."""
    return np.flatnonzero(holds(again, places(names, len(again) * 8))).tolist() if names else []


def repeated_lines(docs: DataFrame, again: np.ndarray, min_docs: int, min_chars: int) -> DataFrame:
    """(name, n_docs, first_doc): the lines that at least ``min_docs`` documents have, by digest, and the smallest doc_id with each."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list] = {}

        def gathered() -> pa.RecordBatch:
            counts, firsts = zip(*found.values()) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(counts, pa.int64()), pa.array(firsts, pa.int64())], names=["name", "n_docs", "first_doc"])

        for batch in batches:
            owned = [(doc, name) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()) for name in names_in(text, min_chars)]
            for i in suspects(again, [name for _, name in owned]):
                doc, name = owned[i]
                own = found.setdefault(name, [0, doc])
                own[0] += 1
                own[1] = doc if own[1] is None else own[1] if doc is None else min(doc, own[1])
            if len(found) > GATHERED:
                yield gathered()
                found.clear()
        yield gathered()

    counts = map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), count, "name binary, n_docs long, first_doc long")
    return counts.groupBy("name").agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc")).where(F.col("n_docs") >= min_docs)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True, bits: int = BITS, sent: int = SENT) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, with ``n_lines`` before and ``n_dropped``.

    Lines end at \\n.  They are compared without white space at their ends and with A-Z in lower
    case, and only if ``min_chars`` code points are left.  With ``keep_first`` the first
    such line of the document with the smallest doc_id stays, or of each row without doc_id if no
    other has the line; rows with equal ids keep theirs each.  Otherwise all of them go.

    Every row is a document of its own, repeated ones too.  Null and empty texts are one empty line and
    stay as they are.  Other columns pass through, except that ``n_lines`` and ``n_dropped`` give way."""
    again = shown_again(docs, min_chars, bits)
    repeats = cut_lineage(repeated_lines(docs, again, min_docs, min_chars))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(*columns)
    everywhere: dict[bytes, int | None] = {}
    if repeats.count() <= sent:
        everywhere = dict(zip(*(c.to_pylist() for c in repeats.select("name", "first_doc").toArrow().columns)))
        rows = rows.withColumn("_repeats", F.lit(None).cast("array<struct<name:binary,first_doc:bigint>>"))
    else:
        rows = _with_own_repeats(rows, repeats, again, min_chars)

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, dropped = [], [], []
            texts = batch.column("text")
            for doc, text, own in zip(batch.column("doc_id").to_pylist(), texts.cast(pa.binary()).to_pylist(), batch.column("_repeats").to_pylist()):
                known = everywhere if own is None else {r["name"]: r["first_doc"] for r in own}
                lines, keys = (text or b"").split(b"\n"), line_keys(text)
                stay, seen = [], set()
                for line, key in zip(lines, keys):
                    name = xxhash.xxh3_128_digest(key) if known and key else b""
                    if name in known:
                        if not keep_first or known[name] != doc or name in seen:
                            continue
                        seen.add(name)
                    stay.append(line)
                kept.append(text if len(stay) == len(lines) else b"\n".join(stay))
                sizes.append(len(lines))
                dropped.append(len(lines) - len(stay))
            new = {"text": pa.array(kept, pa.binary()).cast(texts.type)}
            arrays = [new.get(c, batch.column(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())], names=[*columns, "n_lines", "n_dropped"])

    kinds = [docs.schema[c] for c in columns] + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return map_batches(rows, drop, StructType(kinds))


def _with_own_repeats(rows: DataFrame, repeats: DataFrame, again: np.ndarray, min_chars: int) -> DataFrame:
    """``rows`` with the repeated lines of each text in ``_repeats``, looked up for each distinct text."""

    def suspected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = dict(zip(batch.column("_text").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()))
            pairs = [(key, name) for key, text in texts.items() for name in names_in(text, min_chars)]
            pairs = [pairs[i] for i in suspects(again, [name for _, name in pairs])]
            yield pa.RecordBatch.from_arrays([pa.array([key for key, _ in pairs], pa.string()), pa.array([name for _, name in pairs], pa.binary())], names=["_text", "name"])

    keyed = rows.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = map_batches(keyed.select("_text", "text"), suspected, "_text string, name binary").distinct().join(repeats.select("name", "first_doc"), "name")
    own = found.groupBy("_text").agg(F.collect_list(F.struct("name", "first_doc")).alias("_repeats"))
    return keyed.join(own, "_text", "left").drop("_text").withColumn("_repeats", F.coalesce("_repeats", F.array().cast("array<struct<name:binary,first_doc:bigint>>")))
