"""Worked example of the summarize stage, parameter selection and run reports."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelfit.functions.durations import format_duration
from panelfit.operators import runs
from panelfit.operators import summary as sm
from panelfit.plans.pipeline import summarize_folder
from panelfit.schemas import CHAIN_EVENTS_SCHEMA, CHAIN_LINES_SCHEMA, MODEL_INPUT_FILES_SCHEMA
from panelfit.sources import chains
from panelfit.sources import model_inputs as mi
from panelfit.sources.worklist import read_work_list

# Sampler output and model input text below are made up for the test.
CHAIN_1 = ["# settings", "lp__,brand_growth,upc_level.1,upc_level.2", "# adaptation", "-1,1,10,0", "-1,2,20,0", "-1,3,30,nan", "# elapsed", ""]
# Chain 2 lists its columns in another order; cells must follow its own header.
CHAIN_2 = ["lp__,upc_level.1,upc_level.2,brand_growth", "-1,40,0,4", "-1,50,0,5", "-1,60,5,15"]
INPUT = "t <- c(4, 5, 6, 3, 4)\nupc_id <- c(10, 10, 10, 11, 11)\nbrand_id <- c(1, 1, 1, 1, 1)\nN_obs <- 5\n"


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("CHIPS/1_Acme_Foods_1.csv", i + 1, line) for i, line in enumerate(CHAIN_1)]
    rows += [("CHIPS/1_Acme_Foods_2.csv", i + 1, line) for i, line in enumerate(CHAIN_2)]
    return spark.createDataFrame(rows, CHAIN_LINES_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([("CHIPS/1_Acme_Foods.R", INPUT)], MODEL_INPUT_FILES_SCHEMA)


def test_pooled_positions_follow_chain_then_draw(lines):
    pooled = chains.pool_chains(lines).where(F.col("name") == "lp__").collect()
    assert sorted((r.chain, r.draw, r.pooled_draw) for r in pooled) == [
        (1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 4), (2, 2, 5), (2, 3, 6)
    ]


def test_missing_input_fails_naming_the_fit(spark, lines):
    empty = spark.createDataFrame([], MODEL_INPUT_FILES_SCHEMA)
    with pytest.raises(Exception, match="CHIPS/1_Acme_Foods"):
        sm.pair_draws_with_inputs(chains.parse_chain_draws(lines), mi.model_input_keys(empty)).collect()


def test_parameter_selection(spark):
    names = ["brand_growth", "brandshare", "brand_x.1", "Brand_effect", "lp__", "upc_level.3", "upc_sigma", "upc_m.1.2", "upc_z.0"]
    df = spark.createDataFrame([(n, 1.0) for n in names], "name string, value double")
    assert sorted(r.name for r in sm.brand_parameters(df).collect()) == ["brand_growth", "brand_x.1", "brandshare"]
    assert [(r.name, r.base, r.idx) for r in sm.upc_parameters(df).collect()] == [("upc_level.3", "upc_level", 3)]


def test_malformed_line_yields_no_rows_and_is_counted(spark):
    rows = [("F/s_1.csv", 1, "a,b"), ("F/s_1.csv", 2, "1,2"), ("F/s_1.csv", 3, "1,2,3"), ("F/s_1.csv", 4, "nan,4")]
    df = spark.createDataFrame(rows, CHAIN_LINES_SCHEMA)
    draws = chains.parse_chain_draws(df).collect()
    assert sorted((r.draw, r.name) for r in draws) == [(1, "a"), (1, "b"), (3, "a"), (3, "b")]
    check = chains.check_chain_files(df).collect()[0]
    assert (check.n_columns, check.n_draws, check.n_bad, check.n_nan, check.chain, check.stem) == (2, 3, 1, 1, 1, "s")


def test_work_list_drops_short_lines(spark):
    rows = [("l", 1, ""), ("l", 2, '"'), ("l", 3, '""'), ("l", 4, "x/A/s.R"), ("l", 5, "x/A/s.R")]
    kept = read_work_list(spark.createDataFrame(rows, "list_name string, line_no int, line string")).collect()
    assert [r.line_no for r in kept] == [4, 5]


def test_format_duration(spark):
    df = spark.createDataFrame([(3723.5,), (5.0,), (None,), (90061.25,)], "s double")
    assert [r[0] for r in df.select(format_duration("s")).collect()] == ["1:02:03.50", "0:00:05.00", None, "25:01:01.25"]


def _events(spark, finish_seconds, extra=()):
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    rows, eid = [], 0
    for chain, secs in enumerate(finish_seconds, start=1):
        eid += 1
        rows.append((eid, "fits/A/s.R", 1, chain, 561, "started", start, start, None))
        if secs is not None:
            eid += 1
            t = start + datetime.timedelta(seconds=secs)
            rows.append((eid, "fits/A/s.R", 1, chain, 561, "finished", t, t, None))
    rows += list(extra)
    return spark.createDataFrame(rows, CHAIN_EVENTS_SCHEMA)


def test_run_report_half_and_all(spark):
    events = _events(spark, [10, 20, 30, 40, 50, 60, 70, 80])
    # A repeated delivery of an event counts once.
    events = events.unionByName(events.limit(3))
    r = runs.fit_run_report(events).collect()[0]
    assert (r.started, r.finished, r.half_seconds, r.all_seconds, r.complete) == (8, 8, 40.0, 80.0, True)


def test_incomplete_attempt_is_refit(spark):
    events = _events(spark, [10, 20, 30, 40, 50, 60, 70, None])
    r = runs.fit_run_report(events).collect()[0]
    assert (r.finished, r.half_seconds, r.all_seconds, r.complete) == (7, 40.0, None, False)
    assert [(x.fit_path, x.next_attempt) for x in runs.refit_incomplete(events).collect()] == [("fits/A/s.R", 2)]
    final = runs.final_attempt_per_fit(events).collect()[0]
    assert (final.attempts, final.kept_attempt, final.status) == (1, None, "incomplete")


def test_attempt_seeds_differ():
    seeds = {runs.attempt_seed(561, a) for a in range(1, 10)}
    assert len(seeds) == 9 and runs.attempt_seed(561, 1) == 561


def test_report_from_runner_status_rows(spark):
    rows = [("A", "s", 1, c, 561, "finished", float(10 * c), None) for c in range(1, 9)]
    rows += [("B", "t", 1, c, 561, "finished" if c != 5 else "failed", float(c), None) for c in range(1, 9)]
    table = spark.createDataFrame(rows, "thg_category string, stem string, attempt int, chain int, seed long, status string, elapsed double, error string")
    got = {r.thg_category: r for r in runs.report_from_runs(table).collect()}
    assert (got["A"].finished, got["A"].half_seconds, got["A"].all_seconds, got["A"].complete) == (8, 40.0, 80.0, True)
    assert (got["B"].finished, got["B"].failed, got["B"].all_seconds, got["B"].complete) == (7, 1, None, False)


def test_a_folder_of_pooled_draws_gives_csv_tables(spark, tmp_path):
    """Two fits of one category with different parameters, another category, and output that a rerun must not read."""
    folder, out = tmp_path / "fits", tmp_path / "tables"
    for category, stem, brand, draws in [
        ("TEA, hot", "2_B", 2, "lp__,brand_b,upc_level.1,upc_level.2,upc_level.3\n-1,1,10,0,7\n-1,2,20,nan,7\n"),
        ("TEA, hot", "10_A", 10, "brand_a,upc_trend.1,brand_b\n5,1,6\n"),
        ("SODA", "3_C", 3, "upc_level.1\n4\n"),
    ]:
        (folder / category).mkdir(parents=True, exist_ok=True)
        (folder / category / f"{stem}.csv").write_text(draws)
        (folder / category / f"{stem}.R").write_text(f"brand_id <- c({brand}, {brand})\nupc_id <- c({brand}1, {brand}2)\n")
    expected = {
        # 10_A comes first in code point order and sets the order of the columns.
        "TEA, hot_brands.csv": 'brand_id,thg_category,brand_a_low,brand_a_mean,brand_a_high,brand_b_low,brand_b_mean,brand_b_high\n2,"TEA, hot",,,,1.1,1.5,1.9\n10,"TEA, hot",5.0,5.0,5.0,6.0,6.0,6.0\n',
        "TEA, hot_upcs.csv": 'upc_id,thg_category,upc_trend_low,upc_trend_mean,upc_trend_high,upc_level_low,upc_level_mean,upc_level_high\n21,"TEA, hot",,,,11.0,15.0,19.0\n22,"TEA, hot",,,,0.0,0.0,0.0\n101,"TEA, hot",1.0,1.0,1.0,,,\n',
        "SODA_upcs.csv": "upc_id,thg_category,upc_level_low,upc_level_mean,upc_level_high\n31,SODA,4.0,4.0,4.0\n",
    }
    for _ in range(2):
        summarize_folder(spark, str(folder), str(out))
        assert {f.name: f.read_text() for f in out.iterdir() if not f.name.startswith(".")} == expected
    rows = {(r.file, r.entity_id, r.field): (r.position, r.value) for r in sm.read_summary_lines(chains.read_chain_files(spark, str(out))).collect()}
    assert rows["TEA, hot_brands.csv", 2, "brand_a_mean"] == (2, None) and rows["TEA, hot_brands.csv", 2, "brand_b_high"] == (6, 1.9)
    with pytest.raises(ValueError, match="folder of draws"):
        summarize_folder(spark, str(folder), str(folder / "tables"))
    (folder / "SODA" / "3_C.R").rename(tmp_path / "3_C.R")
    with pytest.raises(PySparkException, match="SODA/3_C"):
        summarize_folder(spark, str(folder), str(tmp_path / "more"))
