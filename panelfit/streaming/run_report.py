"""The chain run report, maintained from the stream of run events.

Events are folded into per-chain state - first start and finish times and
failure flags - by a streaming aggregation.  Those aggregates are unchanged
by repeated deliveries and late events simply update them, so the report
read from the state table equals the batch report over all events so far.
State holds one row per chain of every attempt seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators.runs import report_from_chains
from panelfit.streaming.common import latest_per_key, read_batches, run_until_caught_up, write_batch

CHAIN_KEYS = ("fit_path", "attempt", "chain")


def chain_state_updates(events: DataFrame) -> DataFrame:
    """Streaming per-chain aggregates of the run events."""
    ev = F.col("event")
    return events.groupBy(*CHAIN_KEYS).agg(
        F.max("seed").alias("seed"),
        F.min(F.when(ev == "started", F.col("event_time"))).alias("started_at"),
        F.min(F.when(ev == "finished", F.col("event_time"))).alias("finished_at"),
        F.max(ev == "failed").alias("has_failed"),
        F.max(ev == "killed").alias("has_killed"),
    )


def start_run_report(events: DataFrame, state_path: str, checkpoint: str):
    """Fold the event stream into the chain-state table at ``state_path`` and
    stop when caught up.  Re-running with the same checkpoint resumes."""
    updates = chain_state_updates(events)
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, batch_id, state_path))
    return run_until_caught_up(writer, checkpoint)


def read_run_report(spark: SparkSession, state_path: str, n_chains: int = 8) -> DataFrame:
    """The run report from the newest state of every chain."""
    state = latest_per_key(read_batches(spark, state_path), CHAIN_KEYS)
    return report_from_chains(state.drop("batch_id"), n_chains)
