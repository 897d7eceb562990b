"""Tables -> prepare -> fit -> summarize, writing every output, on sf0.001."""

import os

from pyspark.sql import functions as F

from panelfit.models import trend_model
from panelfit.plans.pipeline import run_fit, run_summarize
from panelfit.plans.prepare import run_prepare
from panelfit.plans.study import STUDY_RULES
from panelfit.sources import model_inputs as mi
from panelfit.sources import sinks
from tests.support import data_dir


def test_end_to_end(spark, tmp_path):
    out = str(tmp_path)
    prepared = run_prepare(spark, data_dir("sf0.001"), STUDY_RULES, f"{out}/prepare")
    inputs = spark.read.parquet(f"{out}/prepare/inputs")
    n_fits = inputs.count()
    assert n_fits == prepared["inputs"].count() > 0
    files = mi.read_model_input_tree(spark, f"{out}/prepare/fits")
    assert files.count() == n_fits
    assert all(r.valid for r in mi.check_model_inputs(files).collect())
    cats = [r.value for r in spark.read.text(f"{out}/prepare/util/category_list").collect()]
    assert cats == [r.thg_category for r in prepared["categories"].orderBy("position").collect()]
    panel = spark.read.option("header", True).csv(f"{out}/prepare/util/fulltable")
    assert panel.count() == prepared["panel"].count()
    assert os.path.isdir(f"{out}/prepare/util/panel_counts")

    draws, runs = run_fit(spark, f"{out}/prepare/inputs", trend_model, f"{out}/fit", n_chains=2, num_samples=20, num_warmup=0)
    assert runs.where("status = 'finished'").count() == 2 * n_fits
    assert draws.where(F.col("name") == "brand_growth").count() == 2 * 20 * n_fits

    summary = run_summarize(spark, f"{out}/fit/draws", f"{out}/prepare/inputs", f"{out}/summary")
    brands = sinks.read_summary_table(spark, f"{out}/summary/wide/brands")
    assert brands.count() == n_fits
    assert {"brand_growth_low", "brand_growth_mean", "brand_growth_high"} <= set(brands.columns)
    upcs = sinks.read_summary_table(spark, f"{out}/summary/wide/upcs")
    n_products = inputs.select(F.explode(F.array_distinct("upc_id"))).count()
    assert upcs.count() == n_products == summary["upcs"].count()
    assert all(r.upc_level_low <= r.upc_level_mean <= r.upc_level_high for r in upcs.collect())
