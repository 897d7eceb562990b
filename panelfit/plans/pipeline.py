"""Fit and summarize stages end to end, from stored inputs to written tables.

``run_fit`` reads the model inputs the prepare stage wrote (optionally only
those a work list assigns), runs the model over every fit and chain with
refits, and writes pooled draws (partitioned by category) and the chain run
table.  ``run_summarize`` reduces stored draws to brand and product
summaries and writes them as tables and CSV files; ``summarize_folder`` does so
for a folder of pooled sampler output files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelfit.functions.names import named_stem
from panelfit.operators import fitting as fit
from panelfit.operators import summary as sm
from panelfit.session import cut_lineage
from panelfit.sources import sinks
from panelfit.sources.chains import pooled_header_positions, read_chain_files
from panelfit.sources.model_inputs import parse_model_inputs, read_model_input_tree
from panelfit.sources.worklist import read_work_list


def assigned_inputs(inputs: DataFrame, work_list_lines: DataFrame) -> DataFrame:
    """The model inputs some kept work-list entry names, by (category, stem)."""
    entries = read_work_list(work_list_lines)
    paths = inputs.select(F.concat("thg_category", F.lit("/"), "stem", F.lit(".R")).alias("path"), "thg_category", "stem")
    keep = fit.select_assigned(paths, entries).select("thg_category", "stem")
    return inputs.join(keep, ["thg_category", "stem"], "left_semi")


def _stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def run_fit(
    spark: SparkSession,
    inputs_path: str,
    fit_fn: Callable,
    out_dir: str,
    work_list_lines: DataFrame | None = None,
    n_chains: int = 8,
    num_samples: int = 500,
    num_warmup: int = 500,
    seed: int = 561,
    max_attempts: int = 3,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Fit every stored input (or the assigned ones) into ``<out_dir>/draws``
    and ``<out_dir>/runs``; returns both as read back.

    Re-running resumes: fits with a complete attempt in the stored runs are
    never fitted again, the others continue at their next attempt until
    ``max_attempts``.  A fit's draws are replaced only as a whole, with one
    attempt's chains; run rows are appended.
    """
    base = out_dir.rstrip("/")
    runs_path = f"{base}/runs"
    inputs = spark.read.parquet(inputs_path).withColumn("stem", named_stem("brand_id", "stem"))
    if work_list_lines is not None:
        inputs = assigned_inputs(inputs, work_list_lines)
    starts = None
    previous = _stored_table(spark, runs_path)
    if previous is not None:
        finished = F.col("status") == "finished"
        per_attempt = previous.groupBy(*fit.FIT_KEYS, "attempt").agg(
            (F.count_if(finished & F.col("chain").between(1, n_chains)) == n_chains).alias("_ok"),
            F.count_if(~finished).alias("_bad"),
        )
        per_fit = per_attempt.groupBy(*fit.FIT_KEYS).agg(
            F.max(F.col("_ok") & (F.col("_bad") == 0)).alias("_complete"), F.max("attempt").alias("_last")
        )
        inputs = inputs.join(per_fit.where("_complete").select(*fit.FIT_KEYS), list(fit.FIT_KEYS), "left_anti")
        starts = per_fit.where(~F.col("_complete")).select(*fit.FIT_KEYS, (F.col("_last") + 1).alias("next_attempt"))
    samples, runs = fit.sample_with_retries(
        inputs, fit_fn, max_attempts=max_attempts, n_chains=n_chains, seed=seed, start_attempts=starts,
        num_samples=num_samples, num_warmup=num_warmup, **options,
    )
    sinks.write_samples(samples, f"{base}/draws")
    runs.write.mode("append").parquet(runs_path)
    return sinks.read_pooled_draw_table(spark, f"{base}/draws"), spark.read.parquet(runs_path)


def summarize_folder(spark: SparkSession, folder: str, out_dir: str, low: float = 0.1, high: float = 0.9) -> None:
    """Summarize a folder that holds each fit's pooled draws ``<category>/<stem>.csv`` beside its
    model input ``<stem>.R`` into ``<out_dir>/<category>_brands.csv`` and ``_upcs.csv``.

    ``out_dir`` must lie outside ``folder``, where a rerun would take the tables for draws.
    A rerun writes the same files again."""
    if f"{out_dir.rstrip('/')}/".startswith(f"{folder.rstrip('/')}/"):
        raise ValueError(f"{out_dir} lies in the folder of draws, {folder}")
    lines = read_chain_files(spark, folder)
    inputs = parse_model_inputs(read_model_input_tree(spark, folder))
    summary = cut_lineage(sm.summarize_lines(lines, inputs, low, high, pooled_files=True))
    sinks.write_line_files(sm.summary_csv_lines(summary, sm.first_places(pooled_header_positions(lines))), out_dir)


def run_summarize(spark: SparkSession, draws_path: str, inputs_path: str, out_dir: str, low: float = 0.1, high: float = 0.9) -> dict:
    """Summarize the draws that :func:`run_fit` stored; returns the ``brands`` and ``upcs`` rows.

    Writes them to ``<out_dir>/long/{brands,upcs}``, as wide tables to
    ``<out_dir>/wide/{brands,upcs}``, both partitioned by category, and as one CSV file per category and level to
    ``<out_dir>/csv``.  Parameters stand in the order in which the model returns them.
    Categories in this run get a new version that readers
    (:func:`panelfit.sources.sinks.read_summary_table`) take over the old one."""
    base = out_dir.rstrip("/")
    inputs = spark.read.parquet(inputs_path).withColumn("stem", named_stem("brand_id", "stem"))
    samples = sinks.read_samples(spark, draws_path)
    summary = cut_lineage(sm.summarize_fits(samples, inputs, low, high))
    places = cut_lineage(sm.first_places(samples.select("thg_category", "stem", "name", "position").distinct()))
    sinks.write_line_files(sm.summary_csv_lines(summary, places), f"{base}/csv")
    out = {"brands": sm.level_of(summary, "brand", "brand_id"), "upcs": sm.level_of(summary, "upc", "upc_id")}
    wide = []
    for (name, table), (level, id_col) in zip(out.items(), (("brand", "brand_id"), ("upc", "upc_id"))):
        sinks.write_version(table, f"{base}/long/{name}", ["thg_category"])
        stored = sinks.read_summary_table(spark, f"{base}/long/{name}", table.schema)
        order = stored.select("parameter").distinct().join(places.where(F.col("level") == level).groupBy("parameter").agg(F.min("place").alias("position")), "parameter", "left")
        wide.append(sm.widen_summary(stored, id_col, sm.ordered_parameters(order.select("parameter", F.struct(F.col("position").isNull(), F.col("position.position")).alias("position")))))
    sinks.write_summaries(*wide, f"{base}/wide")
    return out
