"""Worked example and edge cases of the prepare stage, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F
from panelfit.operators import panel as pnl
from panelfit.operators.series import keep_longest_run, label_runs
from panelfit.plans.prepare import prepare, prepare_stages
from panelfit.schemas import BRAND_SCHEMA, OBS_SCHEMA, UPC_SCHEMA, Rules

# Brands, products and weekly sales below are made up for the test.
BRANDS = [(1, "Acme Foods"), (2, "Store Brand"), (3, "Old Mill"), (4, "Tiny Co")]
PRODUCTS = [
    (10, 1, "CHIPS", "a"),
    (11, 1, "CRISPS", "b"),
    (12, 1, "CHIPS", "c"),
    (13, 1, "DIPS", "d"),
    (20, 2, "CHIPS", "e"),
    (30, 3, "CHIPS", "f"),
    (40, 4, "CHIPS", "g"),
    (50, 1, "SODA", "h"),
]
PERIODS = {10: [1, 2, 4, 5, 6], 11: [3, 4, 5, 6, 7], 12: [5], 13: [1, 2], 20: [4, 5, 6], 30: [1, 2, 3], 40: [5, 6], 50: [4, 5], 99: [4]}

RULES = Rules(
    categories=["CHIPS", "CRISPS", "DIPS"],
    category_regroup={"CRISPS": "CHIPS"},
    min_periods=2,
    eval_period_start=4,
    eval_period_end=6,
    min_brand_dollars_in_period=20,
    excluded_brands=["Store Brand"],
)


def _obs_rows():
    rows = []
    for upc, weeks in PERIODS.items():
        for t in weeks:
            units = 0.0 if (upc == 11 and t == 5) else 2.0
            rows.append((upc * 100 + t, upc, t, 10.0, units, 5.0, 5.0, None))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    obs = spark.createDataFrame(_obs_rows(), OBS_SCHEMA)
    upcs = spark.createDataFrame(PRODUCTS, UPC_SCHEMA)
    brands = spark.createDataFrame(BRANDS, BRAND_SCHEMA)
    return obs, upcs, brands


def _counts(df):
    r = df.agg(F.count(F.lit(1)), F.count_distinct("upc_id"), F.count_distinct("brand_id")).collect()[0]
    return tuple(r)


def test_stage_counts(tables):
    s = prepare_stages(*tables, RULES)
    assert _counts(s.joined) == (21, 7, 4)
    assert _counts(s.observations) == (20, 7, 4)
    assert _counts(s.longest_run) == (16, 7, 4)
    assert _counts(s.upcs) == (15, 6, 4)
    assert _counts(s.brands) == (7, 3, 1)


def test_pass_rates_and_categories(tables):
    out = prepare(*tables, RULES)
    rates = {r.check: (r.passed, r.total, r.rate) for r in out["rates"].collect()}
    assert rates["observations"][:2] == (20, 21)
    assert rates["longest_run"][:2] == (16, 20)
    assert rates["upcs"][:2] == (6, 7)
    assert math.isclose(rates["upcs"][2], 6 / 7)
    cats = [r.thg_category for r in out["categories"].orderBy("position").collect()]
    assert cats == ["CHIPS", "DIPS"]


def test_model_inputs(tables):
    rows = {(r.thg_category, r.stem): r for r in prepare(*tables, RULES)["inputs"].collect()}
    chips = rows[("CHIPS", "1_Acme_Foods")]
    assert chips.t == [4, 5, 6, 3, 4]
    assert chips.time_since_start == [0, 1, 2, 0, 1]
    assert chips.upc_id == [10, 10, 10, 11, 11]
    assert chips.upc_in_brand == [1, 1, 1, 2, 2]
    assert (chips.N_upc, chips.N_obs, chips.obs_per_upc) == (2, 5, [3, 2])
    dips = rows[("DIPS", "1_Acme_Foods")]
    assert (dips.t, dips.time_since_start, dips.upc_id, dips.N_upc, dips.N_obs, dips.obs_per_upc) == (
        [1, 2], [0, 1], [13, 13], 1, 2, [2]
    )
    assert set(rows) == {("CHIPS", "1_Acme_Foods"), ("DIPS", "1_Acme_Foods")}


def _series(spark, rows):
    """Rows (obs_id, t) of one product; other columns are filler."""
    data = [(o, 1, t, 1.0, 1.0, 1.0, None, None) for o, t in rows]
    return spark.createDataFrame(data, OBS_SCHEMA)


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([(1, 7)], [1]),
        ([(1, 1), (2, 3), (3, 5)], [1]),
        ([(1, 1), (2, 2), (3, 2), (4, 4)], [1, 2]),
        ([(1, 1), (2, 2), (3, 2), (4, 3), (5, 4)], [3, 4, 5]),
    ],
)
def test_longest_run_edges(spark, rows, kept):
    got = sorted(r.obs_id for r in keep_longest_run(_series(spark, rows)).collect())
    assert got == kept


def test_rows_are_dealt_by_week_before_they_are_combined(spark):
    plan = keep_longest_run(_series(spark, [(1, 1), (2, 2)]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan.rpartition("Exchange")[2]


def test_label_runs_example(spark):
    rows = [(1, 1), (2, 2), (3, 2), (4, 3), (5, 5)]
    got = {r.obs_id: r.run for r in label_runs(_series(spark, rows)).collect()}
    assert [got[i] for i in range(1, 6)] == [1, 1, 2, 2, 3]


def test_label_runs_copies_take_consecutive_runs(spark):
    # Two identical copies of obs 2 in week 2: each copy is its own run.
    rows = [(1, 1), (2, 2), (2, 2), (3, 3)]
    got = sorted((r.obs_id, r.run) for r in label_runs(_series(spark, rows)).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 2)]


def test_observation_rule_drops_zero_null_nan(spark):
    data = [
        (1, 1, 1, 0.0, 1.0, 1.0, None, None),
        (2, 1, 2, None, 1.0, 1.0, None, None),
        (3, 1, 3, float("nan"), 1.0, 1.0, None, None),
        (4, 1, 4, 5.0, 1.0, 1.0, None, None),
        (5, 1, 5, -5.0, 1.0, 1.0, None, None),
    ]
    df = spark.createDataFrame(data, OBS_SCHEMA)
    assert [r.obs_id for r in pnl.filter_observations(df).collect()] == [4]


@pytest.mark.parametrize(
    "rules, expected",
    [((("A", "B"), ("B", "C")), {"A": "C", "B": "C"}), ((("B", "C"), ("A", "B")), {"A": "B", "B": "C"}), ((), {"A": "A", "B": "B"})],
)
def test_regroup_cascades_in_order(spark, rules, expected):
    df = spark.createDataFrame([("A",), ("B",)], "thg_category string")
    out = pnl.regroup_categories(df.withColumn("orig", F.col("thg_category")), rules)
    assert {r.orig: r.thg_category for r in out.collect()} == expected


def test_empty_category_list_keeps_nothing(tables):
    obs, upcs, brands = tables
    assert pnl.filter_categories(pnl.build_panel(obs, upcs, brands), []).count() == 0


def test_null_first_name_is_not_excluded(spark):
    panel = spark.createDataFrame(
        [(1, 5, 1, 100.0, None)], "upc_id long, t int, obs_id long, dollars double, brandhigh string"
    ).withColumn("brand_id", F.lit(7).cast("long"))
    checks = pnl.brand_checks(panel, 1, 10, 0, ["PRIVATE LABEL"]).collect()[0]
    assert checks.passes and checks.first_name is None


def test_inputs_do_not_depend_on_layout(spark, tables):
    obs, upcs, brands = tables
    want = sorted(tuple(r) for r in prepare(obs, upcs, brands, RULES)["inputs"].collect())
    shuffled = obs.repartition(7, "t").sortWithinPartitions(F.rand(3))
    got = sorted(tuple(r) for r in prepare(shuffled, upcs.repartition(3), brands, RULES)["inputs"].collect())
    assert got == want
