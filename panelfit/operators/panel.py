"""Panel operators: join, row rules, product and brand eligibility, regrouping.

Every function takes and returns a DataFrame, so a cleaning pipeline reads as
``panel.transform(...)``.  Thresholds are strict except ``min_periods`` and the
evaluation window.  No identifier list is ever collected to the driver: the
product and brand rules are applied with window aggregates and semi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfit.operators.ranking import global_position


def drop_repeated_columns(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Return ``right`` without the non-key columns ``left`` already has, so
    that after a join on ``keys`` the first table's copy of a column wins."""
    keep = [c for c in right.columns if c in keys or c not in left.columns]
    return right.select(*keep)


def build_panel(obs: DataFrame, upcs: DataFrame, brands: DataFrame) -> DataFrame:
    """Inner join observations -> products -> brands into one sales panel.

    Observations of unknown products and products with a missing or unknown
    brand vanish; repeated observation rows stay repeated.  Each column appears
    once: observation columns, then the product's, then the brand's.
    """
    upcs = drop_repeated_columns(obs, upcs, ["upc_id"])
    with_products = obs.join(upcs, "upc_id")
    brands = drop_repeated_columns(with_products, brands, ["brand_id"])
    panel = with_products.join(brands, "brand_id")
    ordered = list(obs.columns) + [c for c in upcs.columns if c not in obs.columns]
    ordered += [c for c in brands.columns if c not in ordered]
    return panel.select(*ordered)


def filter_categories(panel: DataFrame, categories) -> DataFrame:
    """Keep rows whose category equals a listed name exactly (case, spaces and
    accents matter; NULL never matches).  An empty list keeps nothing, None
    every named category."""
    if categories is None:
        return panel.where(F.col("thg_category").isNotNull())
    names = sorted(set(categories))
    if not names:
        return panel.where(F.lit(False))
    return panel.where(F.col("thg_category").isin(names))


def _above(col: str, minimum) -> Column:
    c = F.col(col)
    return (c > F.lit(minimum)) & ~F.isnan(c)


def observation_test(min_obs_dollars=0, min_obs_units=0, min_acv=0) -> Column:
    """Whether a row passes :func:`filter_observations`."""
    return _above("dollars", min_obs_dollars) & _above("units", min_obs_units) & _above("acv", min_acv)


def filter_observations(panel: DataFrame, min_obs_dollars=0, min_obs_units=0, min_acv=0) -> DataFrame:
    """Keep rows whose dollars, units and acv all exceed their minimums.

    Comparisons are strict, and NULL or NaN fails a row, so at the default 0
    zeros, returns (negative values), NULL and NaN are all dropped.  The
    comparisons reach the Parquet scan as pushed filters.
    """
    return panel.where(observation_test(min_obs_dollars, min_obs_units, min_acv))


def filter_period(panel: DataFrame, eval_period_start: int, eval_period_end: int) -> DataFrame:
    """Keep the evaluation window, both ends inclusive."""
    return panel.where(F.col("t").between(eval_period_start, eval_period_end))


def _upc_test(total_dollars: Column, total_units: Column, n_periods: Column, min_upc_dollars, min_upc_units, min_periods) -> Column:
    return (
        (total_dollars > F.lit(min_upc_dollars))
        & (total_units > F.lit(min_upc_units))
        & (n_periods >= F.lit(min_periods))
    )


def upc_checks(panel: DataFrame, min_upc_dollars=0, min_upc_units=0, min_periods=0) -> DataFrame:
    """One row per product: dollar and unit totals, row count and whether the product passes.

    ``passes`` needs total dollars and units strictly above their minimums and
    at least ``min_periods`` rows.
    """
    agg = panel.groupBy("upc_id").agg(
        F.sum("dollars").alias("total_dollars"),
        F.sum("units").alias("total_units"),
        F.count(F.lit(1)).alias("n_periods"),
    )
    passes = _upc_test(
        F.col("total_dollars"), F.col("total_units"), F.col("n_periods"), min_upc_dollars, min_upc_units, min_periods
    )
    return agg.select("upc_id", "total_dollars", "total_units", "n_periods", F.coalesce(passes, F.lit(False)).alias("passes"))


def filter_upcs(panel: DataFrame, min_upc_dollars=0, min_upc_units=0, min_periods=0) -> DataFrame:
    """Keep every row of products that pass :func:`upc_checks`.

    The product totals are window aggregates over ``upc_id``, so when the
    input is already partitioned by product (as the longest-run output is)
    no further shuffle is needed.
    """
    w = Window.partitionBy("upc_id")
    passes = _upc_test(
        F.sum("dollars").over(w), F.sum("units").over(w), F.count(F.lit(1)).over(w), min_upc_dollars, min_upc_units, min_periods
    )
    flagged = panel.withColumn("_upc_passes", F.coalesce(passes, F.lit(False)))
    return flagged.where("_upc_passes").drop("_upc_passes")


def brand_checks(
    panel: DataFrame,
    eval_period_start: int,
    eval_period_end: int,
    min_brand_dollars_in_period=0,
    excluded_brands=(),
) -> DataFrame:
    """One row per brand with a row inside the evaluation window.

    ``window_dollars`` sums the window's dollars; ``first_name`` is the name on
    the brand's first window row in (upc_id, t, obs_id) order; ``passes`` needs
    dollars strictly above the minimum and a first name that is not exactly an
    excluded name (a NULL name is never excluded).  A brand without a window
    row gets no row, so it fails even at minimum 0.
    """
    in_window = filter_period(panel, eval_period_start, eval_period_end)
    agg = in_window.groupBy("brand_id").agg(
        F.sum("dollars").alias("window_dollars"),
        F.min_by("brandhigh", F.struct("upc_id", "t", "obs_id")).alias("first_name"),
    )
    excluded = sorted(set(excluded_brands))
    is_excluded = F.col("first_name").isin(excluded) if excluded else F.lit(False)
    passes = (F.col("window_dollars") > F.lit(min_brand_dollars_in_period)) & ~F.coalesce(is_excluded, F.lit(False))
    return agg.select("brand_id", "window_dollars", "first_name", F.coalesce(passes, F.lit(False)).alias("passes"))


def filter_brands(panel: DataFrame, checks: DataFrame) -> DataFrame:
    """Keep all rows, in every period and category, of brands that pass."""
    passing = checks.where("passes").select("brand_id")
    return panel.join(passing, "brand_id", "left_semi").select(*panel.columns)


def regroup_expr(column: str, category_regroup) -> Column:
    """Column expression applying ordered (source, target) rules in turn."""
    pairs = category_regroup.items() if isinstance(category_regroup, dict) else category_regroup
    expr = F.col(column)
    for source, target in pairs or ():
        expr = F.when(expr == F.lit(source), F.lit(target)).otherwise(expr)
    return expr


def regroup_categories(panel: DataFrame, category_regroup) -> DataFrame:
    """Rename or merge categories with ordered, cascading rules: each rule
    replaces the current value, so {A: B, B: C} sends A and B to C, while
    {B: C, A: B} leaves A at B.  No rules, no change."""
    return panel.withColumn("thg_category", regroup_expr("thg_category", category_regroup))


#: The cleaning stages, in order.
STAGES = ("joined", "observations", "longest_run", "upcs", "brands")


def product_record(obs: DataFrame, products: DataFrame, upc_results: DataFrame, brand_results: DataFrame, passes_row: Column) -> DataFrame:
    """How far each product with observations came: its brand, category and rows after
    each of the ``STAGES``, 0 from the stage on that it fails.

    ``products`` has the attributes of the products in question, ``upc_results`` and
    ``brand_results`` come from :func:`upc_checks` and :func:`brand_checks`, and ``passes_row`` tests an observation."""
    seen = obs.groupBy("upc_id").agg(F.count(F.lit(1)).alias("joined"), F.count_if(F.coalesce(passes_row, F.lit(False))).alias("observations"))
    record = products.select("upc_id", "brand_id", "thg_category").join(seen, "upc_id")
    record = record.join(upc_results.select("upc_id", F.col("n_periods").alias("longest_run"), F.col("passes").alias("_upc")), "upc_id", "left")
    record = record.join(brand_results.select("brand_id", F.col("passes").alias("_brand")), "brand_id", "left")
    left = lambda passes: F.when(passes, F.col("longest_run")).otherwise(0)
    record = record.withColumns({"upcs": left(F.col("_upc")), "brands": left(F.col("_upc") & F.col("_brand")), "longest_run": F.coalesce("longest_run", F.lit(0))})
    return record.select("upc_id", "brand_id", "thg_category", *STAGES)


def category_list(record: DataFrame) -> DataFrame:
    """Distinct final categories numbered by their first row in (upc_id, t, obs_id) order,
    which is one of their smallest product, from a :func:`product_record`."""
    kept = record.where((F.col("brands") > 0) & F.col("thg_category").isNotNull())
    numbered = global_position(kept.groupBy("thg_category").agg(F.min("upc_id").alias("_first")), ["_first"], out="position")
    return numbered.select(F.col("position").cast("int").alias("position"), "thg_category")


def panel_counts(record: DataFrame, approximate: bool = False) -> DataFrame:
    """Rows, distinct products and distinct brands after each cleaning stage, from a :func:`product_record`.

    With ``approximate`` products and brands are estimated by sketches of fixed size, which are
    exact up to 16,384 distinct keys and rarely more than 2% off beyond."""
    distinct = (lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, 14)).cast("double")) if approximate else F.count_distinct
    of = lambda stage, column: F.when(F.col(stage) > 0, F.col(column))
    totals = record.agg(*[
        F.struct(F.coalesce(F.sum(stage), F.lit(0)).alias("rows"), distinct(of(stage, "upc_id")).alias("upcs"), distinct(of(stage, "brand_id")).alias("brands")).alias(stage)
        for stage in STAGES
    ])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(stage).alias("stage"), F.col(stage).alias("_of")) for i, stage in enumerate(STAGES)])
    return totals.select(F.explode(rows).alias("r")).select("r.stage_no", "r.stage", "r._of.*")


def pass_rates(record: DataFrame) -> DataFrame:
    """Share surviving the row rules and the longest run (of rows) and the product
    checks (of products), each relative to the stage before; NULL when nothing was there to filter."""
    rows, products = (lambda stage: F.coalesce(F.sum(stage), F.lit(0))), (lambda stage: F.count_if(F.col(stage) > 0))
    checks = [("observations", rows, "joined"), ("longest_run", rows, "observations"), ("upcs", products, "longest_run")]
    totals = record.agg(F.array(*[F.struct(F.lit(c).alias("check"), n(c).cast("long").alias("passed"), n(before).cast("long").alias("total")) for c, n, before in checks]).alias("_all"))
    return totals.select(F.inline("_all")).withColumn("rate", F.try_divide(F.col("passed").cast("double"), F.col("total").cast("double")))
