"""Validating observations as they are loaded.

Each batch's observations are checked against the static product and brand
tables.  Of them, those that no earlier batch has stored are appended to the
clean or quarantine table, however late they were loaded.  Copies are counted
per batch and summed when the counts are read.  A batch that is replayed after
a failure looks only at the batches before it, so it stores the same rows again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators.quality import validate_obs
from panelfit.schemas import OBS_SCHEMA
from panelfit.streaming.common import read_batches, run_until_caught_up, write_batch


def _unseen(checked: DataFrame, batch_id: int, out: str) -> DataFrame:
    """The checked observations that no earlier batch has counted."""
    try:
        earlier = read_batches(checked.sparkSession, f"{out}/checks").where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return checked
    return checked.join(earlier.select("obs_id"), "obs_id", "left_anti")


def _process(batch: DataFrame, batch_id: int, upcs: DataFrame, brands: DataFrame, out: str) -> None:
    obs_cols = [f.name for f in OBS_SCHEMA.fields]
    checked = validate_obs(batch.select(*obs_cols), upcs, brands).persist()
    new = _unseen(checked, batch_id, out).persist()
    write_batch(new.where(F.col("reason").isNull()).select(*obs_cols), batch_id, f"{out}/clean")
    write_batch(new.where(F.col("reason").isNotNull()).select(*obs_cols, "reason"), batch_id, f"{out}/quarantine")
    write_batch(checked.select("obs_id", "copies", "reason"), batch_id, f"{out}/checks")
    new.unpersist()
    checked.unpersist()


def start_validation(obs: DataFrame, upcs: DataFrame, brands: DataFrame, out: str, checkpoint: str):
    """Validate the observation stream into ``out``/checks, /clean and
    /quarantine, stopping when caught up."""
    writer = obs.writeStream.foreachBatch(lambda df, batch_id: _process(df, batch_id, upcs, brands, out))
    return run_until_caught_up(writer, checkpoint)


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    """The clean table: one row per valid observation."""
    return read_batches(spark, f"{out}/clean").drop("batch_id")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table: failing observations with their reason."""
    return read_batches(spark, f"{out}/quarantine").drop("batch_id")


def read_validation(spark: SparkSession, out: str) -> DataFrame:
    """(obs_id, copies, reason) of every observation, copies summed over the batches."""
    # A batch has one row for each observation, so combining rows while reading would only
    # hold a whole input split in memory: they are dealt by observation first.
    checks = read_batches(spark, f"{out}/checks").repartition("obs_id")
    return checks.groupBy("obs_id").agg(F.sum("copies").cast("int").alias("copies"), F.min("reason").alias("reason"))
