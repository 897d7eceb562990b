"""Chain run events -> per-attempt report, kept attempt and refit decisions.

Each chain of an attempt logs ``started`` and then ``finished``, ``failed``
or ``killed``.  An attempt is complete when chains 1..n all finished and none
failed or was killed; attempts are all-or-nothing, so chains of different
attempts never mix.

Events are first reduced to one row per (fit, attempt, chain) with the
earliest time of each kind.  Minimums and flags do not change when an event
is delivered twice, so exact repeats count once without a separate
de-duplication shuffle.  Every later step works on that chain-level table,
whose groups hold one row per chain.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.durations import format_duration, seconds_between


def chain_status(events: DataFrame) -> DataFrame:
    """One row per (fit_path, attempt, chain): seed, first started and
    finished times, and whether the chain failed or was killed."""
    ev = F.col("event")
    return events.groupBy("fit_path", "attempt", "chain").agg(
        F.max("seed").alias("seed"),
        F.min(F.when(ev == "started", F.col("event_time"))).alias("started_at"),
        F.min(F.when(ev == "finished", F.col("event_time"))).alias("finished_at"),
        F.max(ev == "failed").alias("has_failed"),
        F.max(ev == "killed").alias("has_killed"),
    )


def fit_run_report(events: DataFrame, n_chains: int = 8) -> DataFrame:
    """Per (fit_path, attempt): seed, chains started / finished / failed /
    killed, seconds from the first start until half the chains finished
    (the ceil(n/2)-th finish) and until all finished (complete attempts only),
    and ``complete``."""
    return report_from_chains(chain_status(events), n_chains)


def report_from_chains(chains: DataFrame, n_chains: int = 8) -> DataFrame:
    """:func:`fit_run_report` from a :func:`chain_status` table."""
    half_rank = math.ceil(n_chains / 2)
    by_finish = Window.partitionBy("fit_path", "attempt").orderBy(F.col("finished_at").asc_nulls_last(), "chain")
    chains = chains.withColumn("_finish_rank", F.when(F.col("finished_at").isNotNull(), F.row_number().over(by_finish)))
    in_range = F.col("chain").between(1, n_chains)
    report = chains.groupBy("fit_path", "attempt").agg(
        F.max("seed").alias("seed"),
        F.count_if(F.col("started_at").isNotNull()).cast("int").alias("started"),
        F.count_if(F.col("finished_at").isNotNull()).cast("int").alias("finished"),
        F.count_if(F.coalesce(F.col("has_failed"), F.lit(False))).cast("int").alias("failed"),
        F.count_if(F.coalesce(F.col("has_killed"), F.lit(False))).cast("int").alias("killed"),
        F.count_if(F.col("finished_at").isNotNull() & in_range).alias("_finished_in_range"),
        F.min("started_at").alias("_start"),
        F.max(F.when(F.col("_finish_rank") == half_rank, F.col("finished_at"))).alias("_half_at"),
        F.max("finished_at").alias("_last_at"),
    )
    complete = (F.col("_finished_in_range") == n_chains) & (F.col("failed") == 0) & (F.col("killed") == 0)
    return report.select(
        "fit_path",
        "attempt",
        "seed",
        "started",
        "finished",
        "failed",
        "killed",
        seconds_between("_start", "_half_at").alias("half_seconds"),
        F.when(complete, seconds_between("_start", "_last_at")).alias("all_seconds"),
        complete.alias("complete"),
    )


def run_report_text(report: DataFrame) -> DataFrame:
    """The report's durations rendered as ``H:MM:SS.ss``."""
    return report.select(
        "fit_path",
        "attempt",
        format_duration("half_seconds").alias("half_text"),
        format_duration("all_seconds").alias("all_text"),
    )


def fit_outcomes(report: DataFrame) -> DataFrame:
    """Per fit_path: attempts made, highest attempt, and the smallest complete
    attempt with its seed (NULL when none completed)."""
    return report.groupBy("fit_path").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
        F.min(F.when(F.col("complete"), F.col("attempt"))).alias("kept_attempt"),
        F.min_by(F.col("seed"), F.when(F.col("complete"), F.col("attempt"))).alias("kept_seed"),
    )


def final_attempt_per_fit(events: DataFrame, n_chains: int = 8) -> DataFrame:
    """Per fit: number of attempts, the attempt whose chains are kept (the
    first complete one) and its seed, and 'complete' or 'incomplete'."""
    out = fit_outcomes(fit_run_report(events, n_chains))
    return out.select(
        "fit_path",
        "attempts",
        F.col("kept_attempt").cast("int").alias("kept_attempt"),
        F.col("kept_seed").cast("long").alias("kept_seed"),
        F.when(F.col("kept_attempt").isNotNull(), F.lit("complete")).otherwise(F.lit("incomplete")).alias("status"),
    )


def refit_incomplete(events: DataFrame, max_attempts: int = 3, n_chains: int = 8) -> DataFrame:
    """Fits with no complete attempt that still have attempts left:
    ``next_attempt`` = highest attempt + 1.  All chains of such a fit are
    discarded and run again on a new seed."""
    out = fit_outcomes(fit_run_report(events, n_chains))
    return out.where(F.col("kept_attempt").isNull() & (F.col("last_attempt") < max_attempts)).select(
        "fit_path", (F.col("last_attempt") + 1).cast("int").alias("next_attempt")
    )


def resume_fitting(assigned: DataFrame, events: DataFrame, max_attempts: int = 3, n_chains: int = 8) -> DataFrame:
    """Assigned inputs that still need fitting after a stop, with the attempt
    each starts at: 1 when never tried, highest attempt + 1 when all tries
    stalled or failed.  Inputs with a complete attempt, or out of attempts,
    get no row."""
    out = fit_outcomes(fit_run_report(events, n_chains))
    joined = assigned.select("path").join(out, assigned["path"] == out["fit_path"], "left")
    last = F.coalesce(F.col("last_attempt"), F.lit(0))
    todo = joined.where(F.col("kept_attempt").isNull() & (last < max_attempts))
    return todo.select("path", (last + 1).cast("int").alias("next_attempt"))


def attempt_seed(seed: int, attempt: int) -> int:
    """Seed of an attempt: the first attempt uses ``seed``; later ones a
    stable 31-bit mix of (seed, attempt), different for every attempt."""
    if attempt <= 1:
        return seed
    x = (seed * 0x9E3779B97F4A7C15 + attempt * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    x ^= x >> 31
    x = (x * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    x ^= x >> 29
    value = x & 0x7FFFFFFF
    return value if value != seed else value ^ 1


def report_from_runs(runs_table: DataFrame, n_chains: int = 8) -> DataFrame:
    """The run report from the model runner's own status rows
    (fit keys, attempt, chain, seed, status, elapsed): chains finished,
    seconds until half of the chains had finished (the ceil(n/2)-th elapsed
    time) and until all had, for attempts whose chains all finished."""
    keys = ["thg_category", "stem", "attempt"]
    finished = F.col("status") == "finished"
    half_rank = math.ceil(n_chains / 2)
    order = Window.partitionBy(*keys).orderBy(F.col("elapsed").asc_nulls_last(), "chain")
    ranked = runs_table.withColumn("_rank", F.when(finished, F.row_number().over(order)))
    agg = ranked.groupBy(*keys).agg(
        F.max("seed").alias("seed"),
        F.count_if(finished).cast("int").alias("finished"),
        F.count_if(~finished).cast("int").alias("failed"),
        F.max(F.when(F.col("_rank") == half_rank, F.col("elapsed"))).alias("half_seconds"),
        F.max(F.when(finished, F.col("elapsed"))).alias("_last"),
    )
    complete = (F.col("finished") == n_chains) & (F.col("failed") == 0)
    return agg.select(*keys, "seed", "finished", "failed", "half_seconds", F.when(complete, F.col("_last")).alias("all_seconds"), complete.alias("complete"))
