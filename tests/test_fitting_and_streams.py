"""The model runner, refits, incremental jobs and plan shapes."""

import os
import shutil
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit.models import checksum_model, trend_model
from panelfit.operators import fitting as fit
from panelfit.operators import runs
from panelfit.plans import fit_jobs, prepare_jobs, summary_jobs
from panelfit.sources import model_inputs as mi
from panelfit.sources.tables import read_table
from panelfit.streaming.common import read_table_stream
from panelfit.streaming.run_report import read_run_report, start_run_report
from tests.support import data_dir

INPUTS_SCHEMA = (
    "thg_category string, stem string, brand_id long, N_upc int, N_obs int, t array<int>, time_since_start array<int>, "
    "dollars array<double>, units array<double>, acv array<double>, obs_id array<bigint>, upc_id array<bigint>, "
    "avgunitprice array<double>, upc_in_brand array<int>, obs_per_upc array<int>"
)


def _inputs(spark):
    """Two small model inputs, made up for the test."""
    rows = [
        ("A", "1_X", 1, 2, 5, [4, 5, 6, 3, 4], [0, 1, 2, 0, 1], [1.0] * 5, [2.0, 3.0, 4.0, 5.0, 6.0], [1.0] * 5,
         [1, 2, 3, 4, 5], [10, 10, 10, 11, 11], [None] * 5, [1, 1, 1, 2, 2], [3, 2]),
        ("B", "2_Y", 2, 1, 2, [1, 2], [0, 1], [1.0, 1.0], [7.0, 9.0], [1.0, 1.0], [6, 7], [20, 20], [None, None], [1, 1], [2]),
    ]
    return spark.createDataFrame(rows, INPUTS_SCHEMA)


def _noise(chain, draw, k, seed=561):
    return ((chain * 7919 + draw * 104729 + k * 1299709 + seed) % 2001 - 1000) / 1000


def test_checksum_model_values(spark):
    draws = fit.draws_of(fit.fit_groups(_inputs(spark), checksum_model, n_chains=8, num_samples=25, num_warmup=0, partitions=3))
    got = {(r.thg_category, r.chain, r.draw, r.name): r.value for r in draws.collect()}
    assert len(got) == 8 * 25 * (2 + 2 * 2) + 8 * 25 * (2 + 2 * 1)
    for chain in (1, 8):
        for draw in (1, 25):
            assert got[("A", chain, draw, "lp__")] == pytest.approx(_noise(chain, draw, 0))
            assert got[("A", chain, draw, "brand_size")] == pytest.approx(5 + _noise(chain, draw, 1))
            assert got[("A", chain, draw, "upc_length.2")] == pytest.approx(2 + _noise(chain, draw, 11))
            assert got[("A", chain, draw, "upc_units.1")] == pytest.approx(9.0 + _noise(chain, draw, 11))
            assert got[("B", chain, draw, "upc_units.1")] == pytest.approx(16.0 + _noise(chain, draw, 21))


def test_draws_do_not_depend_on_partitioning(spark):
    a = fit.fit_groups(_inputs(spark), trend_model, n_chains=3, num_samples=20, partitions=1)
    b = fit.fit_groups(_inputs(spark), trend_model, n_chains=3, num_samples=20, partitions=7)
    cols = ["thg_category", "chain", "draw", "name", "value"]
    assert sorted(fit.draws_of(a).select(*cols).collect()) == sorted(fit.draws_of(b).select(*cols).collect())


def _flaky(data, rng, num_samples, num_warmup, chain=1, attempt=1, **_):
    if data["N_obs"] == 2 and attempt == 1 and chain == 3:
        raise RuntimeError("sampler stalled")
    return {"lp__": np.zeros(num_samples), "brand_g": np.full(num_samples, float(attempt))}


def test_failed_chain_refits_only_its_fit(spark):
    draws, report = fit.fit_with_retries(_inputs(spark), _flaky, max_attempts=3, n_chains=4, num_samples=5)
    per_fit = {(r.thg_category, r.attempt) for r in draws.select("thg_category", "attempt").distinct().collect()}
    assert per_fit == {("A", 1), ("B", 2)}
    statuses = sorted((r.thg_category, r.attempt, r.status) for r in report.where("status = 'failed'").collect())
    assert statuses == [("B", 1, "failed")]
    seeds = {r.attempt: r.seed for r in report.select("attempt", "seed").distinct().collect()}
    assert seeds[1] == 561 and seeds[2] == runs.attempt_seed(561, 2) != 561


def test_fit_groups_job_matches_assigned_inputs(spark):
    folder = data_dir("sf0.001")
    draws = fit_jobs.fit_groups(spark, folder)
    assigned = {(r.thg_category, r.stem) for r in fit_jobs.select_assigned(spark, folder).collect()}
    assert {(r.thg_category, r.stem) for r in draws.select("thg_category", "stem").distinct().collect()} == assigned
    parsed = {(r.thg_category, r.stem): r for r in mi.parse_model_inputs(read_table(spark, folder, "model_input_files")).collect()}
    one = draws.where((F.col("chain") == 2) & (F.col("draw") == 3) & (F.col("name") == "brand_size")).collect()
    for r in one:
        p = parsed[(r.thg_category, r.stem)]
        assert r.value == pytest.approx(p.N_obs + _noise(2, 3, p.brand_id))


def test_run_report_stream_survives_restart(spark, tmp_path):
    events = read_table(spark, data_dir("sf0.01"), "chain_events")
    src = tmp_path / "events"
    first = events.where(F.col("logged_at") < F.lit("2026-01-05 08:22:00").cast("timestamp"))
    rest = events.subtract(first)
    first.write.parquet(str(src / "part1"))
    files = sorted((src / "part1").glob("*.parquet"))
    os.makedirs(src / "in")
    for i, f in enumerate(files):
        shutil.copy(f, src / "in" / f"chain_events-a{i}.parquet")
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    start_run_report(read_table_stream(spark, str(src / "in"), "chain_events"), state, ck)
    # Later events arrive after a stop; the restart resumes from the checkpoint.
    rest.write.parquet(str(src / "part2"))
    for i, f in enumerate(sorted((src / "part2").glob("*.parquet"))):
        shutil.copy(f, src / "in" / f"chain_events-b{i}.parquet")
    start_run_report(read_table_stream(spark, str(src / "in"), "chain_events"), state, ck)
    start_run_report(read_table_stream(spark, str(src / "in"), "chain_events"), state, ck)
    got = sorted(tuple(r) for r in read_run_report(spark, state).collect())
    want = sorted(tuple(r) for r in runs.fit_run_report(events).collect())
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_prepare_plan_is_jvm_only_and_pushes_filters(spark):
    folder = data_dir("sf0.001")
    plan = _plan(prepare_jobs.eligible_fit_sizes(spark, folder))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(dollars), IsNotNull(units), IsNotNull(acv), GreaterThan(dollars,0.0)" in plan
    scan = _plan(prepare_jobs.filter_observations(spark, folder))
    assert "ReadSchema: struct<obs_id:bigint,upc_id:bigint,t:int,dollars:double" in scan


def test_no_window_without_partition_over_rows(spark):
    plan = _plan(prepare_jobs.prepare_fit_inputs(spark, data_dir("sf0.001")))
    for line in plan.split("\n"):
        if "windowspecdefinition(" in line:
            assert "windowspecdefinition(specifiedwindowframe" not in line, line


def test_validation_splits_clean_and_quarantine(spark, tmp_path):
    from panelfit.plans import quality_jobs
    from panelfit.streaming.validate import read_clean, read_quarantine, read_validation, start_validation

    folder = data_dir("sf0.01")
    quality_jobs.validate_and_split(spark, folder, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    checked = {r.obs_id: r.reason for r in quality_jobs.validate_obs(spark, folder).collect()}
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() == clean.select("obs_id").distinct().count() == sum(1 for v in checked.values() if v is None)
    assert {r.obs_id: r.reason for r in quarantine.collect()} == {k: v for k, v in checked.items() if v is not None}

    out, ck = str(tmp_path / "stream"), str(tmp_path / "ck")
    upcs, brands = read_table(spark, folder, "upc_table"), read_table(spark, folder, "brand_table")
    for _ in range(2):  # a second run finds nothing new and writes nothing twice
        start_validation(read_table_stream(spark, folder, "obs_table"), upcs, brands, out, ck)
    stream_clean = read_clean(spark, out)
    assert stream_clean.count() == stream_clean.select("obs_id").distinct().count() == clean.count()
    assert read_quarantine(spark, out).count() == quarantine.count()
    assert sorted(tuple(r) for r in read_validation(spark, out).collect()) == sorted(
        tuple(r) for r in quality_jobs.validate_obs(spark, folder).collect()
    )


def _stalls_once(data, rng, num_samples, num_warmup, chain=1, attempt=1, **_):
    if data["N_obs"] == 2 and attempt == 1 and chain == 2:
        raise RuntimeError("sampler stalled")
    return {"lp__": np.zeros(num_samples), "brand_g": np.full(num_samples, float(attempt))}


def test_run_fit_resumes_without_refitting_complete_fits(spark, tmp_path):
    from panelfit.plans.pipeline import run_fit
    from panelfit.sources import sinks

    inputs_path = str(tmp_path / "inputs")
    sinks.write_model_inputs(_inputs(spark), inputs_path)
    out = str(tmp_path / "fit")
    run_fit(spark, inputs_path, _stalls_once, out, n_chains=4, num_samples=3, max_attempts=1)
    runs_first = spark.read.parquet(f"{out}/runs")
    assert {(r.thg_category, r.attempt) for r in runs_first.select("thg_category", "attempt").distinct().collect()} == {("A", 1), ("B", 1)}
    draws, report = run_fit(spark, inputs_path, _stalls_once, out, n_chains=4, num_samples=3, max_attempts=3)
    # Only the stalled fit runs again, at attempt 2; the complete fit keeps its draws.
    assert sorted((r.thg_category, r.attempt) for r in report.select("thg_category", "attempt").distinct().collect()) == [("A", 1), ("B", 1), ("B", 2)]
    assert {(r.thg_category, r.attempt) for r in draws.select("thg_category", "attempt").distinct().collect()} == {("A", 1), ("B", 2)}
    again_draws, again_runs = run_fit(spark, inputs_path, _stalls_once, out, n_chains=4, num_samples=3, max_attempts=3)
    assert again_runs.count() == report.count() and again_draws.count() == draws.count()


def test_small_fits_start_over_while_large_ones_still_run(spark):
    """The small fits fail once; their second attempts begin before the slow large fit's first one ends."""
    inputs = _inputs(spark).limit(1)
    sized = lambda stem, n: inputs.withColumns({"stem": F.lit(stem), "N_obs": F.lit(n)})
    fits = sized("1_small", 1).unionByName(sized("2_small", 2)).unionByName(sized("3_large", 900))

    def model(data, rng, num_samples, num_warmup, attempt, **_):
        if data["N_obs"] == 900:
            time.sleep(25)
        elif attempt == 1:
            raise RuntimeError("starts over")
        return {"at": np.full(num_samples, time.time())}

    draws, runs = fit.fit_with_retries(fits, model, n_chains=1, num_samples=1, num_warmup=0)
    at = {r.stem: r.value for r in draws.collect()}
    assert max(at["1_small"], at["2_small"]) < at["3_large"]
    assert sorted((r.stem, r.attempt) for r in runs.collect()) == [("1_small", 1), ("1_small", 2), ("2_small", 1), ("2_small", 2), ("3_large", 1)]


def test_the_largest_fits_get_tasks_of_their_own(spark):
    inputs = _inputs(spark).limit(1)
    fits = inputs.drop("stem", "N_obs").crossJoin(spark.range(12).select(F.format_string("%02d", "id").alias("stem"), (F.col("id") % 5 * 100).cast("int").alias("N_obs")))
    result = fit.fit_groups(fits, lambda data, rng, n, w, **_: {"a": np.zeros(n)}, n_chains=2, num_samples=1, partitions=8)
    tasks = fit.runs_of(result.withColumn("stem", F.concat("stem", F.lit("@"), F.spark_partition_id()))).collect()
    large = [r.stem.split("@")[1] for r in tasks if r.stem[:2] in ("04", "09")]
    assert len(tasks) == 24 and len(set(large)) == 4
    assert {n for n in Counter(r.stem.split("@")[1] for r in tasks).values()} == {3}


def test_many_small_fits_run_all_their_chains(spark):
    some = _inputs(spark).limit(1).drop("stem", "N_obs")
    fits = some.crossJoin(spark.range(12).select(F.format_string("%02d", "id").alias("stem"), F.col("id").cast("int").alias("N_obs")))
    few, many = (fit.fit_groups(fits, trend_model, n_chains=3, num_samples=4, partitions=n) for n in (1, 12))
    # A row holds all draws of a chain's parameter, of which the model has 4.
    assert few.where("name is not null").count() == 12 * 3 * 4
    cols = ["stem", "chain", "draw", "name", "value", "position"]
    drawn = sorted(fit.draws_of(few).select(*cols).collect())
    assert len(drawn) == 12 * 3 * 4 * 4 and drawn == sorted(fit.draws_of(many).select(*cols).collect())


def test_files_are_parsed_once_for_all_attempts(spark, monkeypatch):
    given, run = [], fit.fit_with_retries
    monkeypatch.setattr(fit, "fit_with_retries", lambda inputs, *args, **options: given.append(inputs) or run(inputs, *args, **options))
    fit_jobs.fit_with_retries(spark, data_dir("sf0.001"))
    assert _scans(given[0], "model_input_files") == 0


def _scans(df, table):
    """How often the plan of ``df`` reads a table's file."""
    return df._jdf.queryExecution().executedPlan().toString().count(f"/{table}.parquet")


def test_large_tables_are_read_at_most_twice(spark):
    folder = data_dir("sf0.001")
    assert _scans(prepare_jobs.label_runs(spark, folder), "obs_table") == 1
    assert _scans(summary_jobs.pool_chains(spark, folder), "chain_output_lines") == 2
    assert _scans(summary_jobs.summarize_posteriors(spark, folder), "chain_output_lines") == 2
