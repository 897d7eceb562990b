"""Remove passages that occur more than once in a corpus.

A window is ``window`` words in a row.  Every word of a window whose words also
stand in a row anywhere else is removed, with one pass over all documents.

Windows are dealt out by content.  Each has an anchor, the short word sequence in it with the
smallest hash, so equal windows have equal anchors.  Neighbouring windows mostly share their
anchor; such a stretch of up to some thirty windows is handled as one.  Anchors that occur once
rule out their windows, and stretches that occur several times whole are repeated as they stand.  The
distinct stretches that share an anchor but differ go to shards by anchor, where each shard
is indexed in an FM-index and the same stretches are streamed through it: backward search finds how far
each is matched elsewhere, and reports the windows matched in full.  Shards that a frequent anchor makes too
large are cut into blocks, and every block's stretches are searched in every block.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.fm_index import FMIndex
from panelfit.llm.tasks import map_batches, runs_of, worker_state
from panelfit.session import cut_lineage, scratch_path, ship_package_code

#: Words hashed at a time, words that one index should hold, and word hashes kept by a Python worker.
RUN_BYTES, INDEX_WORDS, MOST_WORDS = 1 << 21, 1 << 20, 500_000
ODD, STEP = np.uint64(0x9E3779B97F4A7C15), 0xD6E8FEB86659FD93


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > MOST_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def word_hashes(words: list[bytes]) -> np.ndarray:
    hashes = worker_state("word_hashes", _Hashes)
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window: (hash of its anchor, where the anchor starts); of equal hashes the leftmost."""
    gram = max(window // 4, window - 62, 1)
    value = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        value = mixed(value + words[i : i + len(value)])
    place, span, width = np.arange(len(value)), 1, window - gram + 1
    while span < width:
        by = min(span, width - span)
        later = value[by:] < value[:-by]
        value, place = np.where(later, value[by:], value[:-by]), np.where(later, place[by:], place[:-by])
        span += by
    return value, place


def stretches(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(document, first window, windows, anchor, content hash) of the stretches of
    documents that start at ``starts`` in ``words``."""
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    anchor, place = anchors(words, window)
    document = np.searchsorted(starts, np.arange(len(anchor)), side="right") - 1
    ends = np.append(starts[1:], len(words))
    inside = np.flatnonzero(np.arange(len(anchor)) + window <= ends[document])
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (document[inside[1:]] != document[inside[:-1]])
    first = inside[new]
    count = np.diff(np.append(np.flatnonzero(new), len(inside)))
    # Content hashes from running sums, shifted so that only the words count and not where they stand.
    powers = np.multiply.accumulate(np.full(len(words), STEP, np.uint64))
    inverse = np.multiply.accumulate(np.full(len(words), pow(STEP, -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    content = mixed((sums[first + count + window - 1] - sums[first]) * inverse[first] + count.astype(np.uint64))
    return document[first], first - starts[document[first]], count, anchor[first], content


def repeated_windows(texts: list[np.ndarray], indexed: np.ndarray, asked: np.ndarray, window: int) -> np.ndarray:
    """For each stretch's words, the set of its windows (bit i for window i) that
    also occur elsewhere in the ``indexed`` stretches; only ``asked`` ones are searched."""
    found, lengths = np.zeros(len(texts), np.uint64), np.array([len(t) for t in texts])
    known, codes = np.unique(np.concatenate(texts), return_inverse=True)
    bases = np.cumsum(lengths) - lengths
    held = [np.append(codes[bases[i] : bases[i] + lengths[i]] + 1, 0) for i in np.flatnonzero(indexed)]
    if not held or not asked.any():
        return found
    index = FMIndex(np.concatenate(held), len(known) + 1, int(lengths.max()))
    # Search states: the windows a .. a + more of stretch q, matched down to word p.
    q = np.flatnonzero(asked)
    last, need = lengths - window, 1 + indexed.astype(np.int64)  # an indexed stretch finds itself
    a, more = np.zeros(len(q), np.int64), last[q]
    p, low, high = lengths[q] - 1, np.zeros(len(q), np.int64), np.full(len(q), index.size)
    while len(q):
        low, high = index.extend(codes[bases[q] + p] + 1, low, high)
        matched = high - low >= need[q]
        whole = matched & (p == a)
        np.bitwise_or.at(found, q[whole], ((np.uint64(2) << more[whole].astype(np.uint64)) - np.uint64(1)) << a[whole].astype(np.uint64))
        # A single window that fails at word p rules out all windows that hold p; several that fail are tried one by one.
        a = np.where(whole, a + more + 1, np.where(~matched & (more == 0), p + 1, a))
        more = np.where(whole, np.minimum(2 * more + 1, last[q] - a), np.where(matched, more, 0))
        again = whole | ~matched
        p = np.where(again, a + more + window - 1, p - 1)
        low, high = np.where(again, 0, low), np.where(again, index.size, high)
        left = a <= last[q]
        q, a, more, p, low, high = (x[left] for x in (q, a, more, p, low, high))
    return found


def remove_repeated_passages(docs: DataFrame, window: int = 35, index_words: int = INDEX_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): ``kept`` joins the remaining words by one space.

    Windows are judged on the texts as they came: every copy of a repeated
    passage goes, the first one too, also when both are in one document.  Null and
    empty texts have no words.  Repeated rows are documents of their own."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("row_id").to_numpy()
            for a, b in runs_of(texts, lambda t: len(t or b""), RUN_BYTES):
                words = [(t or b"").split() for t in texts[a:b]]
                counts = np.array([len(w) for w in words])
                document, first, count, anchor, content = stretches(word_hashes([x for w in words for x in w]), np.cumsum(counts) - counts, window)
                yield pa.RecordBatch.from_arrays([pa.array(rows[a + document]), pa.array(first), pa.array(count), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], names=["row_id", "first", "windows", "anchor", "content"])

    path = scratch_path(spark, "stretches")
    map_batches(docs.select("text", "row_id"), cut, "row_id long, first long, windows long, anchor long, content long").write.parquet(path)
    cuts = spark.read.parquet(path)

    per_anchor = cuts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("content"), F.max("content").alias("other"))
    per_anchor = cut_lineage(per_anchor.where("n > 1"))
    every = F.lit(-1).cast("long")
    alike = per_anchor.where("content = other").select("anchor", "content", every.alias("found"))
    differ = cuts.join(per_anchor.where("content <> other").select("anchor"), "anchor")
    differ = differ.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_id", "first", "windows")).alias("at"))
    differ = cut_lineage(differ.select("anchor", "content", "n", "at.*"))

    # The words of each distinct stretch, from one document that has it.
    wanted = differ.groupBy("row_id").agg(F.collect_list(F.struct("anchor", "content", "n", "first", "windows")).alias("wanted"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("wanted").to_pylist()):
                words = word_hashes(text.split())
                contents = [words[w["first"] : w["first"] + w["windows"] + window - 1].tobytes() for w in own]
                yield pa.RecordBatch.from_arrays([*(pa.array([w[c] for w in own], pa.int64()) for c in ("anchor", "content", "n")), pa.array(contents, pa.binary())], names=["anchor", "content", "n", "words"])

    texts = map_batches(docs.join(wanted, "row_id").select("text", "wanted"), read, "anchor long, content long, n long, words binary")
    n_words = differ.agg(F.sum(F.col("windows") + window)).first()[0] or 0
    shards = int(max(spark.sparkContext.defaultParallelism, -(-n_words // index_words)))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int")
    sizes = differ.groupBy(shard.alias("shard")).agg(F.ceil(F.sum(F.col("windows") + window) / (4.0 * index_words)).cast("int").alias("blocks"))
    texts = texts.withColumn("shard", shard).join(sizes, "shard").withColumn("own", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    # Block (i, j) of a shard indexes part i and searches part j.
    meet = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    own, others = F.col("own"), F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("own"))
    cells = F.concat(F.array(meet(own, own)), F.transform(others, lambda x: meet(own, x)), F.transform(others, lambda x: meet(x, own)))
    texts = texts.withColumn("cell", F.explode(cells)).select("shard", "cell.*", "own", "anchor", "content", "n", "words")

    def search(key: tuple, group: pa.Table) -> pa.Table:
        rows = [np.frombuffer(w.as_buffer(), np.uint64) for w in group.column("words")]
        own, n = group.column("own").to_numpy(), group.column("n").to_numpy()
        # Repeated rows may have read a stretch twice.
        _, once = np.unique(np.stack([group.column("anchor").to_numpy(), group.column("content").to_numpy()]), axis=1, return_index=True)
        single = np.isin(np.arange(len(rows)), once)
        found = repeated_windows(rows, single & (own == key[1].as_py()), single & (n == 1) & (own == key[2].as_py()), window).view(np.int64)
        found[n > 1] = -1
        keep = pa.array(single & (found != 0))
        return group.select(["anchor", "content"]).append_column("found", pa.array(found)).filter(keep)

    ship_package_code()
    searched = texts.groupBy("shard", "i", "j").applyInArrow(search, "anchor long, content long, found long")
    repeated = alike.unionByName(searched.groupBy("anchor", "content").agg(F.bit_or("found").alias("found")))
    hits = cuts.join(repeated, ["anchor", "content"]).groupBy("row_id").agg(F.collect_list(F.struct("first", "windows", "found")).alias("hits"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, own in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("hits")):
                words = (text or b"").split()
                counts.append(len(words))
                if own.is_valid and len(own):
                    first, windows, found = (own.values.field(c).to_numpy() for c in ("first", "windows", "found"))
                    i = np.arange(int(windows.max()))
                    starts = (first[:, None] + i)[(i < windows[:, None]) & ((found[:, None] >> i) & 1 == 1)]
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return map_batches(docs.join(hits, "row_id", "left").select("doc_id", "text", "hits"), remove, "doc_id long, n_words long, n_removed long, kept string")
