"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, of near copies one stays, personal data gives way to
surrogates, sources are mixed to their weights, and the mix is packed into
sequences.  Each stage's result is written as Parquet in the shared work folder
and read again by the next one, so a stage that is lost is not computed from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.llm.jobs import ranked_weights, surrogate_key, table, toxicity_labels, vocabulary
from panelfit.llm.mixing import measured, mixed_documents, mixing_plan
from panelfit.llm.packing import pack
from panelfit.llm.simhash import without_near_duplicates
from panelfit.llm.surrogates import replace_personal_data
from panelfit.llm.toxicity import without_toxic
from panelfit.session import cut_lineage, scratch_path


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, toxicity_labels(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_near_duplicates(docs, shingle_words=4, max_bits=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _with_length(replace_personal_data(docs, surrogate_key(), count_as=None))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    sized = cut_lineage(measured(docs.select("doc_id", "source", "text")).drop("text"))
    return _with_length(mixed_documents(docs, mixing_plan(sized, ranked_weights(sized), share=1.0, max_epochs=3.0)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of the mix, in pieces; each row of the mix is a document of its own."""
    return pack(docs, vocabulary(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces with their token ids.

    Null and empty texts are documents of no words.  Repeated rows are near copies: one stays.
    An empty table gives no rows."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
