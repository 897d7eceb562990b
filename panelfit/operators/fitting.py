"""Fit stage: which inputs to fit, and running a model over every chain.

``fit_groups`` runs a user's model once per (fit, chain): the chains are
dealt to an explicit number of partitions, those of the largest fits first and each to
another partition, and handed to ``mapInPandas``, where the
model gets one fit's vectors as NumPy arrays.  The result is one row per chain and
parameter element with all its draws, plus one status row per chain; a model exception
becomes a ``failed`` status instead of failing the job.  ``fit_with_retries`` re-runs, on a new seed,
every fit that has a chain that did not finish, discarding all its chains.
"""

from __future__ import annotations

import hashlib
import time
import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfit.functions.names import named_stem, path_parts
from panelfit.operators.ranking import global_position
from panelfit.operators.runs import attempt_seed
from panelfit.session import cut_lineage, ship_package_code
from panelfit.sources.sinks import single_draws

FIT_KEYS = ("thg_category", "stem")

FIT_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("thg_category", T.StringType()),
        T.StructField("stem", T.StringType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("chain", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.ArrayType(T.DoubleType())),
        T.StructField("position", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("elapsed", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

#: Draws that a task collects before it hands them on, and up to how many fits per task have their chains spread.
DRAWS_HELD, SPLIT_FITS = 1 << 20, 4

MODEL_ARRAYS = ("t", "time_since_start", "dollars", "units", "acv", "obs_id", "upc_id", "avgunitprice", "upc_in_brand", "obs_per_upc")


# ---------------------------------------------------------------------------
# Work lists


def _keyed_paths(df: DataFrame, path_col: str = "path") -> DataFrame:
    parts = path_parts(F.col(path_col))
    return df.withColumn("thg_category", parts["thg_category"]).withColumn("stem", parts["stem"])


def select_assigned(files: DataFrame, kept_entries: DataFrame) -> DataFrame:
    """Model input files that some kept work-list entry names, matched on
    (category, stem) so the bucket prefix does not matter.  One row per file."""
    inputs = _keyed_paths(files.select("path"))
    listed = _keyed_paths(kept_entries.select("path")).select(*FIT_KEYS).distinct()
    return inputs.join(listed, list(FIT_KEYS), "left_semi").select("path", *FIT_KEYS)


def unassigned_entries(files: DataFrame, kept_entries: DataFrame) -> DataFrame:
    """Kept work-list entries that name no existing model input file."""
    inputs = _keyed_paths(files.select("path")).select(*FIT_KEYS).distinct()
    entries = _keyed_paths(kept_entries)
    return entries.join(inputs, list(FIT_KEYS), "left_anti").select("list_name", "line_no", "path")


def work_list_coverage(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per work list: lines, kept lines, entries matching an input file, dead
    entries, and kept entries repeating a path listed earlier in the list."""
    inputs = _keyed_paths(files.select("path")).select(*FIT_KEYS).distinct().withColumn("_match", F.lit(True))
    kept = F.octet_length("line") > 2
    keyed = _keyed_paths(lines.withColumn("_kept", kept), "line")
    joined = keyed.join(inputs, list(FIT_KEYS), "left")
    matched = F.col("_kept") & F.coalesce(F.col("_match"), F.lit(False))
    agg = joined.groupBy("list_name").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count_if("_kept").cast("int").alias("kept"),
        F.count_if(matched).cast("int").alias("assigned"),
        F.count_distinct(F.when(F.col("_kept"), F.col("line"))).alias("_distinct_kept"),
    )
    return agg.select(
        "list_name",
        "lines",
        "kept",
        "assigned",
        (F.col("kept") - F.col("assigned")).cast("int").alias("dead"),
        (F.col("kept") - F.col("_distinct_kept")).cast("int").alias("repeated"),
    )


def expand_chains(assigned: DataFrame, n_chains: int = 8, seed: int = 561, attempt: int = 1) -> DataFrame:
    """Each assigned fit paired with chains 1..n; every chain of an attempt
    shares the attempt's seed."""
    return assigned.select(
        "path",
        *FIT_KEYS,
        F.explode(F.sequence(F.lit(1), F.lit(n_chains))).alias("chain"),
        F.lit(attempt).cast("int").alias("attempt"),
        F.lit(seed).cast("long").alias("seed"),
    )


# ---------------------------------------------------------------------------
# Running a model


def chain_rng(seed: int, attempt: int, category: str, stem: str, chain: int) -> np.random.Generator:
    """Random generator of one chain, seeded by a stable digest of
    (seed, attempt, category, stem, chain) - the same on every executor and
    every retry, independent of Python's hash randomization."""
    digest = hashlib.blake2b(f"{seed}|{attempt}|{category}|{stem}|{chain}".encode(), digest_size=16).digest()
    return np.random.default_rng(int.from_bytes(digest, "little"))


def _elements(draws: dict, num_samples: int) -> list[tuple[str, int, np.ndarray]]:
    """(name, position, draws) of every element of a mapping name -> array shaped
    (num_samples,) or (num_samples, k); element i of a vector is ``name.i``, and
    ``position`` its place among all elements, from 0."""
    elements = []
    for name, arr in draws.items():
        a = np.asarray(arr, dtype="float64")
        if a.ndim not in (1, 2) or len(a) != num_samples:
            raise ValueError(f"parameter {name} has shape {a.shape}; {num_samples} draws were asked for")
        elements += [(name, a)] if a.ndim == 1 else [(f"{name}.{i + 1}", a[:, i]) for i in range(a.shape[1])]
    return [(name, position, a) for position, (name, a) in enumerate(elements)]


def _model_data(row) -> dict:
    # Copies, as a model may change them and the fit's next chain reads the same row.
    data = {k: (np.array(row[k]) if row[k] is not None else None) for k in MODEL_ARRAYS}
    n_obs = int(row["N_obs"]) if row["N_obs"] is not None else 0
    data["brand_id"] = np.full(n_obs, row["brand_id"])
    data["fit_brand_id"] = None if pd.isna(row["brand_id"]) else int(row["brand_id"])
    data["N_upc"] = row["N_upc"]
    data["N_obs"] = row["N_obs"]
    return data


def _chain_runner(fit_fn: Callable, num_samples: int, num_warmup: int, options: dict):
    columns = [f.name for f in FIT_OUTPUT_SCHEMA.fields]

    def run_chain(row: dict, chain: int) -> list[tuple]:
        """The rows of one chain, in the order of ``columns``."""
        attempt, seed = int(row["attempt"]), int(row["seed"])
        keys = (row["thg_category"], row["stem"], row["brand_id"], chain, attempt, seed)
        start = time.perf_counter()
        status, error, elements = "finished", None, []
        try:
            rng = chain_rng(seed, attempt, row["thg_category"], row["stem"], chain)
            draws = fit_fn(_model_data(row), rng, num_samples, num_warmup, chain=chain, attempt=attempt, seed=seed, **options)
            elements = _elements(draws, num_samples)
        except Exception:
            status, error = "failed", traceback.format_exc()
        elapsed = time.perf_counter() - start
        rows = [(*keys, name, values, position, None, None, None) for name, position, values in elements]
        return [*rows, (*keys, None, None, None, status, elapsed, error)]

    def run(batches):
        made, held = [], 0
        for pdf in batches:
            for row in pdf.to_dict("records"):
                for chain in row["chains"]:
                    rows = run_chain(row, int(chain))
                    made += rows
                    held += len(rows) * num_samples
                    # Many small chains leave the worker together, a large one before the next starts.
                    if held >= DRAWS_HELD:
                        yield pd.DataFrame(made, columns=columns)
                        made, held = [], 0
        if made:
            yield pd.DataFrame(made, columns=columns)

    return run


def fit_groups(
    inputs: DataFrame,
    fit_fn: Callable,
    n_chains: int = 8,
    num_samples: int = 500,
    num_warmup: int = 500,
    seed: int = 561,
    attempt: int = 1,
    partitions: int | None = None,
    **options,
) -> DataFrame:
    """Run ``fit_fn`` on every (fit, chain) of ``inputs`` (parsed model
    inputs).  Returns one row per chain and parameter element (``name`` set, its draws in
    ``value``), which :func:`draws_of` turns into single draws, and one status row per chain
    (``status`` set: 'finished' or 'failed', with elapsed seconds and error).

    ``fit_fn(data, rng, num_samples, num_warmup, chain=, attempt=, seed=, **options)``
    gets the thirteen fields as NumPy values, and ``fit_brand_id``, and returns a mapping of
    parameter name -> array of shape (num_samples,) or (num_samples, k).

    Chains are dealt by the size of their fit: of the largest ones, as many as there are
    ``partitions``, no two share a task, and each task starts with its largest.
    Where there are many more fits than tasks, the small ones stay whole: their chains run
    in one task, which gets their data once.
    """
    ship_package_code()
    n_parts = partitions or max(inputs.sparkSession.sparkContext.defaultParallelism * 4, 1)
    ranked = global_position(inputs, [F.desc_nulls_last("N_obs"), *FIT_KEYS], "_rank")
    chains = F.sequence(F.lit(1), F.lit(n_chains))
    split = F.col("_rank") <= SPLIT_FITS * n_parts
    tasks = ranked.select(
        "_rank",
        *FIT_KEYS,
        "brand_id",
        "N_upc",
        "N_obs",
        *MODEL_ARRAYS,
        F.explode(F.when(split, F.transform(chains, lambda c: F.array(c))).otherwise(F.array(chains))).alias("chains"),
        F.lit(attempt).cast("int").alias("attempt"),
        F.lit(seed).cast("long").alias("seed"),
    )
    place = F.when(split, (F.col("_rank") - 1) * n_chains + F.get("chains", 0) - 1).otherwise(F.col("_rank") - 1)
    tasks = tasks.repartitionById(n_parts, (place % n_parts).cast("int")).sortWithinPartitions("_rank", "chains").drop("_rank")
    return tasks.mapInPandas(_chain_runner(fit_fn, num_samples, num_warmup, options), FIT_OUTPUT_SCHEMA)


def samples_of(result: DataFrame) -> DataFrame:
    """The draws of a fit result, one row per chain and parameter element: ``draw`` and
    ``value`` are arrays of all its draws."""
    drawn = result.where(F.col("name").isNotNull()).withColumn("draw", F.sequence(F.lit(1), F.size("value")))
    return drawn.select(*FIT_KEYS, "brand_id", "chain", "attempt", "draw", "name", "value", "position")


def draws_of(result: DataFrame) -> DataFrame:
    """The draws of a fit result, one row each."""
    return single_draws(samples_of(result))


def runs_of(result: DataFrame) -> DataFrame:
    """The per-chain status rows of a fit result."""
    return result.where(F.col("status").isNotNull()).select(*FIT_KEYS, "brand_id", "attempt", "chain", "seed", "status", "elapsed", "error")


def complete_fits(runs: DataFrame, n_chains: int = 8) -> DataFrame:
    """Fits whose chains 1..n all finished in the attempt."""
    finished = F.col("status") == "finished"
    agg = runs.groupBy(*FIT_KEYS).agg(
        F.count_if(finished & F.col("chain").between(1, n_chains)).alias("_ok"),
        F.count_if(~finished).alias("_bad"),
    )
    return agg.where((F.col("_ok") == n_chains) & (F.col("_bad") == 0)).select(*FIT_KEYS)


def fit_with_retries(inputs: DataFrame, fit_fn: Callable, **options) -> tuple[DataFrame, DataFrame]:
    """:func:`sample_with_retries` with one row per draw."""
    samples, runs = sample_with_retries(inputs, fit_fn, **options)
    return single_draws(samples), runs


def sample_with_retries(
    inputs: DataFrame,
    fit_fn: Callable,
    max_attempts: int = 3,
    n_chains: int = 8,
    seed: int = 561,
    start_attempts: DataFrame | None = None,
    groups: int = 4,
    **kwargs,
) -> tuple[DataFrame, DataFrame]:
    """Fit every input; refit on a new seed every fit with a chain that did
    not finish, discarding all its chains, up to ``max_attempts`` attempts.

    ``start_attempts`` (fit keys, ``next_attempt``) lets fits resume at a
    later attempt; the others start at 1.  Returns ``(samples, runs)``: draws as
    :func:`samples_of` has them, only of each fit's complete attempt, and the status rows of every attempt
    run.  Each attempt's result is written once to the shared checkpoint
    folder, so deriving draws and runs never samples twice and a lost
    executor does not rerun finished attempts.

    Fits of similar size form up to ``groups`` groups, which run side by side as Spark jobs of
    their own: small fits start over without waiting for large ones to end.
    """
    pending = inputs.withColumn("stem", named_stem("brand_id", "stem")).withColumn("_next", F.lit(1))
    if start_attempts is not None:
        starts = start_attempts.select(*FIT_KEYS, F.col("next_attempt").alias("_start"))
        pending = pending.join(starts, list(FIT_KEYS), "left").withColumn("_next", F.coalesce("_start", "_next")).drop("_start")
    pending = pending.withColumn("_size", F.coalesce("N_obs", F.lit(0)).cast("double"))
    bounds = sorted(set(pending.approxQuantile("_size", [i / groups for i in range(1, groups)], 0.01))) if groups > 1 else []
    group = sum((F.when(F.col("_size") > b, 1).otherwise(0) for b in bounds), F.lit(0))

    def attempts(number: int) -> list[tuple[DataFrame, DataFrame]]:
        return _attempts(pending.where(group == number).drop("_size"), fit_fn, max_attempts, n_chains, seed, kwargs)

    with ThreadPoolExecutor(len(bounds) + 1) as pool:
        made = [pair for pairs in pool.map(inheritable_thread_target(inputs.sparkSession)(attempts), range(len(bounds) + 1)) for pair in pairs]
    if not made:
        empty = inputs.sparkSession.createDataFrame([], FIT_OUTPUT_SCHEMA)
        return samples_of(empty), runs_of(empty)
    samples, report = made[0]
    for s, r in made[1:]:
        samples, report = samples.unionByName(s), report.unionByName(r)
    return samples, report


def _attempts(pending: DataFrame, fit_fn: Callable, max_attempts: int, n_chains: int, seed: int, options: dict) -> list[tuple[DataFrame, DataFrame]]:
    """(samples of the fits it completed, status rows) of each attempt at the fits of one group."""
    keys, made = list(FIT_KEYS), []
    for attempt in range(1, max_attempts + 1):
        due = pending.where(F.col("_next") <= attempt).drop("_next")
        if due.isEmpty():
            if pending.isEmpty():
                break
            continue
        result = cut_lineage(fit_groups(due, fit_fn, n_chains=n_chains, seed=attempt_seed(seed, attempt), attempt=attempt, **options))
        runs = runs_of(result)
        done = complete_fits(runs, n_chains)
        made.append((samples_of(result).join(done, keys, "left_semi"), runs))
        pending = pending.join(done, keys, "left_anti")
    return made
