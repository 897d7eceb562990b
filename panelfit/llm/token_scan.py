"""Token counts of documents in flat token files that have no index.

Such files are one stream of fixed-width ids in which a separator id ends each
document; documents may run on from one file into the next.  Files are read in
blocks, a large one by many tasks.  A vectorised comparison finds the separators of each block, and
prefix scans over the blocks' totals give every separator its place in the
stream, which stitches documents that cross blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.llm.tasks import map_batches
from panelfit.llm.tokens import encoded_texts
from panelfit.session import cut_lineage

#: Ids compared at a time.
BLOCK_IDS = 1 << 20


def _file_system(uri: str):
    """(file system, path) of a path as Spark writes it."""
    import pyarrow.fs as pafs

    local = uri.startswith(("file:", "/"))
    return (pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")) if local else pafs.FileSystem.from_uri(uri)


def write_flat_tokens(docs: DataFrame, tokenizer_path: str, separator: int, folder: str, id_bytes: int = 4) -> DataFrame:
    """Write the token ids of all documents, each followed by ``separator``, as flat files into ``folder``.

    Each task writes one file, where it reads the texts.  ``separator`` must not be an id of the
    vocabulary, which a text may contain.  Returns (path, place, doc_id): the file and place of
    every document, from 0; only files named there count, as a lost task may leave another.
    Null texts are empty."""
    path = docs.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(docs.sparkSession._jsc.hadoopConfiguration()).makeQualified(path).toString()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _file_system(root)
        name, out, place = f"{uuid.uuid4().hex}.bin", None, 0
        for batch in batches:
            if out is None:
                fs.create_dir(base, recursive=True)
                out = fs.open_output_stream(f"{base}/{name}")
            for _, texts in encoded_texts(tokenizer_path, batch.column("text").to_pylist(), separator):
                out.write(np.frombuffer(b"".join(texts), "<u4").astype(f"<u{id_bytes}").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([f"{root}/{name}"] * len(batch)), pa.array(range(place, place + len(batch)), pa.int64()), batch.column("doc_id")], names=["path", "place", "doc_id"])
            place += len(batch)
        if out is not None:
            out.close()

    return cut_lineage(map_batches(docs.select("text", docs["doc_id"].cast("long").alias("doc_id")), write, "path string, place long, doc_id long"))


def count_document_tokens(files: DataFrame, separator: int, id_bytes: int = 4, block_ids: int = BLOCK_IDS) -> DataFrame:
    """(document, start, n_tokens, path, place): each document's number in the stream from
    0, the ids before it, its own ids without the separator, and the file that has its
    separator, with the separator's place among those of the file (null if it has none).

    ``files`` has ``path`` and ``length``, as Spark's ``binaryFile`` reader
    returns them; the stream is their content in ``path`` order, little-endian
    unsigned ids of ``id_bytes`` bytes.  Two separators in a row enclose an
    empty document.  Ids after the last separator are a last document.  A file
    that ends within an id fails the job.  No files, or only empty ones, give
    no rows."""
    block_bytes = block_ids * id_bytes

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                fs, name = _file_system(path)
                with fs.open_input_file(name) as file:
                    file.seek(number * block_bytes)
                    content = file.read(block_bytes)
                if len(content) % id_bytes:
                    raise ValueError(f"{path} ends within a token id")
                block = np.frombuffer(content, f"<u{id_bytes}")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([number], pa.int64()), pa.array([len(block)], pa.int64()), pa.array([np.flatnonzero(block == separator)], pa.list_(pa.int64()))],
                    names=["path", "block", "ids", "ends"],
                )

    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))
    blocks = cut_lineage(map_batches(ranges.repartition("path", "block"), scan, "path string, block long, ids long, ends array<long>"))
    sums = lambda w, *cs: [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_before") for c in cs]
    sizes = blocks.select("path", "block", "ids", F.size("ends").cast("long").alias("docs"))
    in_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = sizes.select("path", "block", *sums(in_file, "ids", "docs"))
    # One row per file.
    totals = sizes.groupBy("path").agg(F.sum("ids").alias("ids"), F.sum("docs").alias("docs"))
    files_before = totals.select("path", *[c.alias(n) for c, n in zip(sums(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1), "ids", "docs"), ("ids_earlier", "docs_earlier"))])
    placed = blocks.join(within, ["path", "block"]).join(files_before, "path").withColumn("base", F.col("ids_before") + F.col("ids_earlier"))
    first = F.col("docs_before") + F.col("docs_earlier")
    # Every separator tells where its own document ends and where the next one starts.
    ends = placed.select("path", "docs_before", first.alias("first"), "base", F.posexplode("ends").alias("i", "end"))
    ends = ends.select((F.col("first") + F.col("i")).alias("document"), (F.col("base") + F.col("end")).alias("end"), "path", (F.col("docs_before") + F.col("i")).alias("place"))
    stream_end = totals.agg(F.sum("docs").alias("document"), F.sum("ids").alias("end")).where("end > 0")
    edges = (
        ends.unionByName(ends.select((F.col("document") + 1).alias("document"), (F.col("end") + 1).alias("start")), allowMissingColumns=True)
        .unionByName(stream_end, allowMissingColumns=True)
    )
    documents = edges.groupBy("document").agg(F.max("end").alias("end"), F.coalesce(F.max("start"), F.lit(0)).alias("start"), F.max("path").alias("path"), F.max("place").alias("place"))
    after_last = F.col("document") == stream_end.select(F.max("document")).scalar()
    return documents.where(~after_last | (F.col("end") > F.col("start"))).select("document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "path", "place")
