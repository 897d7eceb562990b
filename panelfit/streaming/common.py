"""Shared pieces of the incremental jobs.

Every incremental job writes each micro-batch into its own ``batch_id``
partition of an output table, as a new version of that partition.  A batch
that is replayed after a failure or restart (Structured Streaming replays the
last uncommitted batch from its checkpoint) writes another version of the
same partition, and readers take only the newest version of each batch, so
output is neither lost nor repeated and nothing stored is deleted.  Readers
then take the newest row per key where later batches update earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.schemas import TABLE_SCHEMAS
from panelfit.sources.sinks import read_latest, write_version


def read_table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A source table as a stream: ``<folder>/<name>*.parquet``, each a file or a
    folder of part files; new files become micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as a new version of the ``batch_id`` partition
    of ``path``."""
    write_version(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every batch of an incremental output table, newest version only."""
    return read_latest(spark, path, ["batch_id"])


def latest_per_key(df: DataFrame, keys, order: str = "batch_id") -> DataFrame:
    """The row of each key written by the newest batch."""
    newest = df.groupBy(*keys).agg(F.max(order).alias("_newest"))
    joined = df.join(newest, list(keys))
    return joined.where(F.col(order) == F.col("_newest")).drop("_newest").dropDuplicates(list(keys))


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; the
    checkpoint makes a later run resume where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
