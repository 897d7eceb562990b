"""Growth, restarts and settled observations: laws of the jobs, and hand-made rows."""

import datetime

from panelfit.operators.quality import settle_observations
from panelfit.plans import fit_jobs, growth_jobs
from tests.support import data_dir


def test_growth_report_is_near_the_exact_posterior(spark):
    rows = growth_jobs.brand_growth_report(spark, data_dir("sf0.01")).collect()
    assert rows and len({(r.thg_category, r.brand_id) for r in rows}) == len(rows)
    for r in rows:
        assert r.n_draws == 4000 and r.df > 0
        assert abs(r.mean - r.centre) < 0.2 * r.scale
        assert r.centre - 1.7 * r.scale < r.low < r.centre - r.scale < r.centre + r.scale < r.high < r.centre + 1.7 * r.scale


def test_restarts_keep_one_complete_attempt(spark):
    folder = data_dir("sf0.01")
    inputs = {r.path: r for r in fit_jobs.parse_model_inputs(spark, folder).select("path", "brand_id", "N_obs").collect()}
    rows = fit_jobs.fit_with_retries(spark, folder).collect()
    assert {r.path for r in rows} == {r.path for r in fit_jobs.select_assigned(spark, folder).collect()}
    for r in rows:
        brand = inputs[r.path].brand_id or 0
        good = [a for a in (1, 2, 3) if all((brand + 3 * c + 6 * a) % 29 for c in range(1, 9))]
        want = (good[0], "complete", 200, inputs[r.path].N_obs + good[0]) if good else (3, "incomplete", 0, None)
        assert (r.attempts, r.status, r.draws, r.value) == want


def test_newest_observation_of_a_store_week_stays(spark):
    day = datetime.datetime(2020, 1, 1)
    rows = [  # made up: week 1 restated with a missing value, week 3 after a gap, a copy, and an all-store total
        (1, 7, 1, 5.0, day), (2, 7, 1, None, day + datetime.timedelta(1)), (3, 7, 3, 6.0, day), (3, 7, 3, 6.0, day), (4, 7, 4, -1.0, day), (5, 7, 4, 9.0, day),
    ]
    obs = spark.createDataFrame(rows, "obs_id long, upc_id long, t int, dollars double, loaded_at timestamp")
    stores = spark.createDataFrame([(i, 70) for i in (1, 2, 3, 4)], "obs_id long, store_id long")
    got = settle_observations(obs, stores).select("store_id", "t", "obs_id", "dollars", "versions", "run").collect()
    assert {tuple(r) for r in got} == {(70, 1, 2, None, 2, 1), (70, 3, 3, 6.0, 1, 2), (70, 4, 4, -1.0, 1, 2), (None, 4, 5, 9.0, 1, 1)}
