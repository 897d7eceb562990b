"""Pooling chain output into the long draw table as chain files arrive.

All lines of one file arrive in the same micro-batch, so each batch is parsed
with the batch reader and appended to the draw table once (its own
``batch_id`` partition).  A fit's pooled position depends on which of its
chains exist, which is only known once they have arrived, so
``pooled_draw`` is assigned when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators.ranking import prefix_within
from panelfit.sources.chains import parse_chain_draws
from panelfit.streaming.common import read_batches, run_until_caught_up, write_batch


def start_pool_draws(lines: DataFrame, draws_path: str, checkpoint: str):
    """Parse each micro-batch of chain lines and append its draws."""
    writer = lines.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: write_batch(parse_chain_draws(df), batch_id, draws_path)
    )
    return run_until_caught_up(writer, checkpoint)


def read_pooled_draws(spark: SparkSession, draws_path: str) -> DataFrame:
    """The appended draws with ``pooled_draw``: 1-based place of (chain, draw)
    among the fit's draws in chain, then draw order."""
    draws = read_batches(spark, draws_path).drop("batch_id")
    pairs = draws.select("thg_category", "stem", "chain", "draw").distinct()
    order = F.col("chain").cast("long") * F.lit(1 << 32) + F.col("draw").cast("long")
    placed = prefix_within(pairs.withColumn("_order", order), ["thg_category", "stem"], "_order", out="_before")
    placed = placed.select("thg_category", "stem", "chain", "draw", (F.col("_before") + 1).cast("int").alias("pooled_draw"))
    return draws.join(placed, ["thg_category", "stem", "chain", "draw"]).select(
        "thg_category", "stem", "chain", "draw", "name", "value", "pooled_draw"
    )
