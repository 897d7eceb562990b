"""Prepare stage: sales tables -> clean panel -> one model input per fit.

Stages run in a fixed order, because order changes the answer: a dropped row
splits a run, product totals cover only the longest run, and brand totals
cover only surviving products.

    build_panel -> filter_categories -> filter_observations -> keep_longest_run
    -> filter_upcs -> filter_brands -> regroup_categories -> pack per fit

The stage shuffles on (product, week) for the run skeleton, on product for the product rules, on
brand for the small brand aggregate and on the fit key for packing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelfit.operators import inputs as inp
from panelfit.operators import panel as pnl
from panelfit.operators.series import keep_longest_run
from panelfit.schemas import Rules
from panelfit.session import cut_lineage
from panelfit.sources.tables import read_sales_tables


@dataclass
class PrepareStages:
    """The panel after each stage, and the product and brand pass/fail tables."""

    joined: DataFrame
    observations: DataFrame
    longest_run: DataFrame
    upcs: DataFrame
    brands: DataFrame
    final: DataFrame
    upc_checks: DataFrame
    brand_checks: DataFrame
    record: DataFrame


def product_dimension(upcs: DataFrame, brands: DataFrame, categories) -> DataFrame:
    """Products of the selected categories with a known brand, carrying the
    product and brand attributes of the panel - one row per product."""
    products = pnl.filter_categories(upcs, categories)
    brands = pnl.drop_repeated_columns(products, brands, ["brand_id"])
    return products.join(brands, "brand_id")


def prepare_stages(obs: DataFrame, upcs: DataFrame, brands: DataFrame, rules: Rules, store: bool = False) -> PrepareStages:
    """Build every stage of the prepare plan lazily.

    With ``store`` the rows of the longest runs are computed at once and written to the shared
    checkpoint folder; several results then read them instead of cleaning the observations again.

    Runs depend only on the observation columns, and a product's category and
    brand are the same on all its rows, so the longest runs are found on bare
    observations and the product and brand attributes (long descriptions and
    names) are joined to the far smaller longest-run rows.  Rows are combined
    per product-week first; product eligibility is applied to
    those cells, so no join ever gathers one product's raw rows in one task.
    The ``joined`` and ``observations`` stages keep the full panel for reports.
    """
    joined = pnl.filter_categories(pnl.build_panel(obs, upcs, brands), rules.categories)
    observations = pnl.filter_observations(joined, rules.min_obs_dollars, rules.min_obs_units, rules.min_acv)
    dimension = product_dimension(upcs, brands, rules.categories)
    kept_obs = pnl.filter_observations(obs, rules.min_obs_dollars, rules.min_obs_units, rules.min_acv)
    product_cols = [c for c in dimension.columns if c not in obs.columns]
    longest = keep_longest_run(kept_obs, keep_keys=dimension.select("upc_id")).join(dimension, "upc_id").select(
        *obs.columns, *product_cols
    )
    if store:
        longest = cut_lineage(longest)
    upc_ok = pnl.filter_upcs(longest, rules.min_upc_dollars, rules.min_upc_units, rules.min_periods)
    checks = pnl.brand_checks(
        upc_ok,
        rules.eval_period_start,
        rules.eval_period_end,
        rules.min_brand_dollars_in_period,
        rules.excluded_brands,
    )
    brand_ok = pnl.filter_brands(upc_ok, checks)
    final = pnl.regroup_categories(brand_ok, rules.category_regroup)
    upc_results = pnl.upc_checks(longest, rules.min_upc_dollars, rules.min_upc_units, rules.min_periods)
    passes_row = pnl.observation_test(rules.min_obs_dollars, rules.min_obs_units, rules.min_acv)
    record = pnl.product_record(obs, dimension, upc_results, checks, passes_row)
    return PrepareStages(
        joined=joined,
        observations=observations,
        longest_run=longest,
        upcs=upc_ok,
        brands=brand_ok,
        final=final,
        upc_checks=upc_results,
        brand_checks=checks,
        record=pnl.regroup_categories(record, rules.category_regroup),
    )


def stages_from_folder(spark: SparkSession, tables_dir: str, rules: Rules, store: bool = False) -> PrepareStages:
    obs, upcs, brands = read_sales_tables(spark, tables_dir)
    return prepare_stages(obs, upcs, brands, rules, store)


def prepare(obs: DataFrame, upcs: DataFrame, brands: DataFrame, rules: Rules) -> dict:
    """Tables -> clean panel, model inputs, category list, counts and rates.

    Returns DataFrames under ``panel``, ``inputs``, ``categories``,
    ``counts`` and ``rates``; :func:`run_prepare` writes them.  The observations are
    cleaned once: the panel and inputs start from the stored longest runs,
    the others from the stored record of how far each product came.
    """
    stages = prepare_stages(obs, upcs, brands, rules, store=True)
    record = cut_lineage(stages.record)
    return {
        "panel": stages.final,
        "inputs": inp.build_model_inputs(stages.final),
        "categories": pnl.category_list(record),
        "counts": pnl.panel_counts(record),
        "rates": pnl.pass_rates(record),
    }


def run_prepare(spark: SparkSession, tables_dir: str, rules: Rules, out_dir: str, write_rdump: bool = True) -> dict:
    """Run the prepare stage and write its outputs under ``out_dir``:

    * ``inputs/``        model inputs as Parquet, partitioned by category
    * ``fits/<category>/<stem>.R``  one R-dump file per fit (when ``write_rdump``)
    * ``util/category_list/`` final categories in first-appearance order
    * ``util/fulltable/``  the final panel as CSV in export order
    * ``util/panel_counts/`` and ``util/pass_rates/``
    """
    from panelfit.sources import sinks

    out = prepare(*read_sales_tables(spark, tables_dir), rules)
    base = out_dir.rstrip("/")
    inputs = out["inputs"]
    sinks.write_model_inputs(inputs, f"{base}/inputs")
    if write_rdump:
        stored = spark.read.parquet(f"{base}/inputs")
        sinks.write_rdump_files(stored, f"{base}/fits")
    sinks.write_category_list(out["categories"], f"{base}/util/category_list")
    sinks.write_panel(out["panel"], f"{base}/util/fulltable")
    out["counts"].write.mode("errorifexists").parquet(f"{base}/util/panel_counts")
    out["rates"].write.mode("errorifexists").parquet(f"{base}/util/pass_rates")
    return out
