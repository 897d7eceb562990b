"""Reports over the raw sales tables, on rows built here."""

import pytest

from panelfit.operators.quality import category_period_sales


@pytest.fixture
def sales(spark):
    # Made-up loads: a copy, a restatement, missing values, a product without a category and an unknown one.
    nan = float("nan")
    obs = [(1, 10, 1, 5.0, 2.0), (1, 10, 1, 5.0, 2.0), (2, 10, 1, 7.0, nan), (3, 11, 1, 1.0, 1.0), (4, 10, 2, None, nan), (5, 12, 1, 3.0, 4.0), (6, 99, 1, 9.0, 9.0)]
    upcs = [(10, "TEA"), (11, "TEA"), (12, None)]
    return spark.createDataFrame(obs, "obs_id long, upc_id long, t int, dollars double, units double"), spark.createDataFrame(upcs, "upc_id long, thg_category string")


def test_each_observation_counts_once_in_its_category(sales):
    got = {tuple(r) for r in category_period_sales(*sales).collect()}
    assert got == {("TEA", 1, 3, 13.0, 3.0), ("TEA", 2, 1, 0.0, 0.0), (None, 1, 1, 3.0, 4.0)}


def test_no_hash_table_holds_single_observations_or_product_weeks(sales):
    plan = category_period_sales(*sales)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[thg_category" in plan and "Aggregate(keys=[upc_id" not in plan
