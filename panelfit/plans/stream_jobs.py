"""Incremental jobs run to completion over a folder of tables.

Each job streams one table of the folder through its incremental pipeline
(state and checkpoints in a new folder under the session's shared work
folder), stops once everything available is processed, and returns the
result read back from its output tables - which equals the batch job over
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.plans.fit_jobs import FIT_RUN_REPORT_SQL
from panelfit.plans.quality_jobs import VALIDATE_OBS_SQL
from panelfit.plans.summary_jobs import POOL_CHAINS_SQL
from panelfit.session import scratch_path
from panelfit.sources.tables import read_table
from panelfit.streaming.common import read_table_stream
from panelfit.streaming.pool_draws import read_pooled_draws, start_pool_draws
from panelfit.streaming.run_report import read_run_report, start_run_report
from panelfit.streaming.validate import read_validation, start_validation


# The incremental results equal the batch ones, so they share their SQL.
STREAM_RUN_REPORT_SQL = FIT_RUN_REPORT_SQL
STREAM_POOL_DRAWS_SQL = POOL_CHAINS_SQL
STREAM_VALIDATE_OBS_SQL = VALIDATE_OBS_SQL


def stream_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain run report maintained from the run event stream."""
    work = scratch_path(spark, "run-report")
    start_run_report(read_table_stream(spark, tables_dir, "chain_events"), f"{work}/state", f"{work}/checkpoint")
    return read_run_report(spark, f"{work}/state")


def stream_pool_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain output pooled into the long draw table as files arrive."""
    work = scratch_path(spark, "pool-draws")
    start_pool_draws(read_table_stream(spark, tables_dir, "chain_output_lines"), f"{work}/draws", f"{work}/checkpoint")
    return read_pooled_draws(spark, f"{work}/draws")


def stream_validate_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations validated as they load, split into clean and quarantine."""
    work = scratch_path(spark, "validate-obs")
    upcs = read_table(spark, tables_dir, "upc_table")
    brands = read_table(spark, tables_dir, "brand_table")
    start_validation(read_table_stream(spark, tables_dir, "obs_table"), upcs, brands, f"{work}/out", f"{work}/checkpoint")
    return read_validation(spark, f"{work}/out")
