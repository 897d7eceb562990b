"""The subpackage's operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns its
operator's result, with digests in place of token ids and texts.  Token jobs take
the vocabulary from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.lines import drop_repeated_lines
from panelfit.llm.mixing import measured, mix, mixing_plan
from panelfit.llm.packing import pack
from panelfit.llm.search import exact_top_k, usable
from panelfit.llm.simhash import near_duplicates
from panelfit.llm.substrings import remove_repeated_passages
from panelfit.llm.surrogates import replace_personal_data
from panelfit.llm.token_files import read_token_store, write_token_store
from panelfit.llm.toxicity import score_toxicity
from panelfit.llm.tree_search import tree_top_k
from panelfit.llm.whitening import whiten
from panelfit.operators.ranking import global_position
from panelfit.session import cut_lineage, scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by a k-means tree."""
    vectors = table(spark, tables_dir, "embeddings")
    return tree_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def closest_quantized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth embedding, quantized to 1/256."""
    vectors = usable(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    vectors = vectors.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return exact_top_k(vectors, vectors.where("id % 50 = 0"), 5, "id", "vector")


def ranked_weights(sized: DataFrame) -> DataFrame:
    """(source, source_size, weight): sources by name, null last, weigh 5, 2, 1, 5, 2, 1 and so on."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), ((F.col("position") - 1) % 3 + 1).cast("int"))
    return global_position(sources, [F.asc_nulls_last("source")]).select("source", "source_size", weight.alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, as large as all documents."""
    sized = cut_lineage(measured(table(spark, tables_dir, "documents")).select("doc_id", "source", "size", "place"))
    mixed = mix(sized, mixing_plan(sized, ranked_weights(sized), share=1.0, max_epochs=3.0))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "copies", "part")


def surrogate_key() -> str:
    """The secret that surrogates are drawn with: the environment variable SURROGATE_KEY, or else a new one for each run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(table(spark, tables_dir, "documents"), surrogate_key()).select("doc_id", "text", "replaced")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth of all documents that no label is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label): the labels to learn from."""
    return table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, with the labelled texts and words that speak for it."""
    scores = score_toxicity(table(spark, tables_dir, "documents"), toxicity_labels(spark, tables_dir))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "neighbours", "words")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_store_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compact token files, read them back and digest each document's ids."""
    path = scratch_path(spark, "token-store")
    write_token_store(table(spark, tables_dir, "documents"), vocabulary(), end_id=2, path=path)
    return read_token_store(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of up to 2048 tokens, token ids as their check sum."""
    return pack(table(spark, tables_dir, "documents"), vocabulary(), end_id=1).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once all passages of 35 words that occur twice are removed."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once all lines that 10 documents have are removed."""
    kept = drop_repeated_lines(table(spark, tables_dir, "documents"), min_docs=10, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's 32 largest whitened components, a row each, from vectors in steps of 1/64."""
    vectors = table(spark, tables_dir, "embeddings")
    steps = vectors.select("vec_id", F.transform("embedding", lambda c: c.cast("double") * 64).alias("embedding"))
    steps = usable(steps, "vec_id", "embedding").select("id", F.transform("vector", lambda c: F.floor(c) + 1_000_000).alias("vector"))
    rows = whiten(steps, "id", "vector", components=32)
    deviation = F.aggregate("scaled", F.lit(0).cast("long"), lambda a, d: a + d * d)
    rows = rows.select("id", "n", deviation.alias("deviation"), "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "of"))
    return rows.select(F.col("id").alias("vec_id"), (F.col("i") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")
