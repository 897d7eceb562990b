"""Growth jobs: which brands grow, how sure that is, and whether it predicts sales.

Each job takes ``(spark, tables_dir)``.  ``*_SQL`` constants state the same
results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.models import growth_model
from panelfit.operators import growth
from panelfit.operators.inputs import build_model_inputs
from panelfit.operators.organic import organic_growth as joint_growth
from panelfit.operators.panel import filter_period
from panelfit.operators.quality import current_observations
from panelfit.operators.series import add_time_since_start
from panelfit.plans import summary_jobs
from panelfit.plans.pipeline import run_fit, run_summarize
from panelfit.plans.prepare import stages_from_folder
from panelfit.plans.prepare_jobs import CLEAN_PANEL_SQL
from panelfit.plans.quality_jobs import SETTLE_OBSERVATIONS_SQL
from panelfit.plans.study import ALL_CATEGORY_RULES, FIRST_SEED, N_CHAINS, STUDY_RULES
from panelfit.schemas import FIT
from panelfit.session import scratch_path
from panelfit.sources import sinks
from panelfit.sources.tables import read_sales_tables, read_table

#: Weeks up to this one train the backtest; the 13 weeks after it are forecast.
LAST_TRAINING_WEEK = 143
#: The two years whose dollars are compared, as first and last week.
FIRST_YEAR, SECOND_YEAR = (53, 104), (105, 156)

BRAND_GROWTH_BY_PERIOD_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL} SELECT w.*, r.window_dollars, r.passes FROM in_window w JOIN brand_result r ON w.brand_id = r.brand_id),
s AS ({summary_jobs.SUMMARIZE_BRANDS_SQL}),
weeks AS (
  SELECT thg_category, brand_id, t, sum(dollars) AS dollars, any_value(window_dollars) AS window_dollars, any_value(passes) AS passes
  FROM p GROUP BY thg_category, brand_id, t
)
SELECT w.thg_category, w.brand_id, w.t, w.dollars, sum(w.dollars) OVER (PARTITION BY w.brand_id, w.t) AS brand_dollars,
       w.window_dollars, w.passes, s.low AS growth_low, s.mean AS growth_mean, s.high AS growth_high
FROM weeks w LEFT JOIN s ON s.parameter = 'brand_growth' AND s.thg_category = w.thg_category AND s.brand_id = w.brand_id
"""


def brand_growth_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's weekly dollars over the evaluation period, with the verdict
    of the brand dollar rule and the brand's growth estimate beside them."""
    stages = stages_from_folder(spark, tables_dir, STUDY_RULES)
    rows = filter_period(stages.upcs, STUDY_RULES.eval_period_start, STUDY_RULES.eval_period_end)
    weeks = rows.groupBy(*FIT, "t").agg(F.sum("dollars").alias("dollars"))
    weeks = weeks.withColumn("brand_dollars", F.sum("dollars").over(Window.partitionBy("brand_id", "t")))
    estimates = summary_jobs.summarize_brands(spark, tables_dir).where("parameter = 'brand_growth'")
    estimates = estimates.select(*FIT, *[F.col(c).alias(f"growth_{c}") for c in ("low", "mean", "high")])
    checks = stages.brand_checks.select("brand_id", "window_dollars", "passes")
    return weeks.join(checks, "brand_id").join(estimates, list(FIT), "left").select(
        *FIT, "t", "dollars", "brand_dollars", "window_dollars", "passes", "growth_low", "growth_mean", "growth_high"
    )


_ALL_CATEGORIES_SQL = CLEAN_PANEL_SQL.replace(
    "thg_category IN ('SALTY SNACKS', 'YOGURT', 'COOKIES', 'CRACKERS', 'TEA', 'GROUND COFFEE')", "thg_category IS NOT NULL"
)
GROWTH_BACKTEST_SQL = f"""
WITH r AS ({_ALL_CATEGORIES_SQL}
  SELECT thg_category, brand_id, upc_id, t, ln(units) AS y, t - min(t) OVER (PARTITION BY thg_category, brand_id, upc_id) AS x FROM brand_ok),
m AS (
  SELECT thg_category, brand_id, upc_id, avg(x) AS mx, avg(y) AS my FROM r WHERE t <= {LAST_TRAINING_WEEK} GROUP BY ALL
),
g AS (
  SELECT thg_category, brand_id, sum((x - mx) * (y - my)) / nullif(sum((x - mx) ** 2), 0) AS growth
  FROM r JOIN m USING (thg_category, brand_id, upc_id) WHERE t <= {LAST_TRAINING_WEEK} GROUP BY ALL
)
SELECT thg_category, brand_id, count(*) AS scored, any_value(growth) AS growth,
       avg(abs(y - my - growth * (x - mx))) AS model_error, avg(abs(y - my)) AS flat_error
FROM r JOIN m USING (thg_category, brand_id, upc_id) JOIN g USING (thg_category, brand_id)
WHERE t > {LAST_TRAINING_WEEK} GROUP BY thg_category, brand_id
"""


def growth_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each fit's growth, learned without the last 13 weeks, forecasts them."""
    rows = stages_from_folder(spark, tables_dir, ALL_CATEGORY_RULES).final
    return growth.growth_backtest(add_time_since_start(rows), LAST_TRAINING_WEEK)


def brand_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which brands grow, from the sales tables alone.

    Prepares every fit of every category, samples the growth model on eight
    chains and summarizes the pooled draws, beside the exact posterior.  Model
    inputs, their R files, draws, chain runs and summaries are stored in a new
    folder under the shared work folder."""
    base = scratch_path(spark, "growth-report")
    sinks.write_model_inputs(build_model_inputs(stages_from_folder(spark, tables_dir, ALL_CATEGORY_RULES, store=True).final), f"{base}/inputs")
    inputs = spark.read.parquet(f"{base}/inputs")
    sinks.write_rdump_files(inputs, f"{base}/fits")
    run_fit(spark, f"{base}/inputs", growth_model, f"{base}/fit", n_chains=N_CHAINS, num_samples=500, num_warmup=0, seed=FIRST_SEED)
    summary = run_summarize(spark, f"{base}/fit/draws", f"{base}/inputs", f"{base}/summary")["brands"]
    rows = inputs.select(*FIT, F.inline(F.arrays_zip("upc_id", "time_since_start", "units")))
    return growth.growth_posterior(rows).join(summary, list(FIT)).select(
        *FIT, "df", "centre", "scale", F.col("n_draws").cast("long").alias("n_draws"), "low", "mean", "high"
    )


GROWTH_DRIVERS_SQL = f"""
WITH s AS ({SETTLE_OBSERVATIONS_SQL}),
y AS (
  SELECT u.thg_category, u.brand_id, s.upc_id, sum(dollars) FILTER (t <= 104) AS d1, sum(dollars) FILTER (t > 104) AS d2,
         sum(units) FILTER (t <= 104) AS u1, sum(units) FILTER (t > 104) AS u2, sum(acv) FILTER (t <= 104) AS a1, sum(acv) FILTER (t > 104) AS a2
  FROM s JOIN upc_table u ON s.upc_id = u.upc_id JOIN brand_table b ON u.brand_id = b.brand_id
  WHERE t BETWEEN 53 AND 156 AND u.thg_category IS NOT NULL AND isfinite(dollars) AND isfinite(units) AND isfinite(acv)
    AND dollars > 0 AND units > 0 AND acv > 0
  GROUP BY ALL
),
l AS (SELECT *, CASE WHEN d1 = d2 THEN d1 ELSE (d2 - d1) / ln(d2 / d1) END AS l FROM y)
SELECT thg_category, brand_id, coalesce(sum(d1), 0) AS before, coalesce(sum(d2), 0) AS after,
       coalesce(sum(d2) FILTER (d1 IS NULL), 0) AS launched, coalesce(-sum(d1) FILTER (d2 IS NULL), 0) AS delisted,
       coalesce(sum(l * ln(a2 / a1)), 0) AS distribution, coalesce(sum(l * ln((u2 / a2) / (u1 / a1))), 0) AS velocity,
       coalesce(sum(l * ln((d2 / u2) / (d1 / u1))), 0) AS price
FROM l GROUP BY thg_category, brand_id
"""


def growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's change in dollars from one year to the next, split into
    launches, delistings, distribution, rate of sale and price."""
    obs, upcs, brands = read_sales_tables(spark, tables_dir)
    # Observations compete within a week, so other weeks can go first.
    obs = obs.where(F.col("t").between(FIRST_YEAR[0], SECOND_YEAR[1]))
    sales = current_observations(obs, read_table(spark, tables_dir, "obs_stores"))
    products = upcs.where("thg_category is not null").join(brands.select("brand_id"), "brand_id").select("upc_id", *FIT)
    return growth.growth_drivers(sales, products, FIRST_YEAR, SECOND_YEAR)


GROWTH_LEAGUE_SQL = summary_jobs.DRAWS_SQL + """
, g AS (SELECT thg_category, brand_id, value FROM brand_rows WHERE name = 'brand_growth' AND NOT isnan(value)),
f AS (SELECT thg_category, brand_id, count(*) AS n_draws, count(*) FILTER (value > 0) / count(*) AS p_growing, list(value) AS own FROM g GROUP BY ALL),
won AS (
  SELECT a.thg_category, a.brand_id, sum(CASE WHEN g.value > x.v THEN 1 WHEN g.value = x.v THEN 0.5 ELSE 0 END / b.n_draws / a.n_draws) AS lost
  FROM f a, (SELECT thg_category, brand_id, unnest(own) AS v FROM f) x, g, f b
  WHERE a.thg_category = x.thg_category AND a.brand_id IS NOT DISTINCT FROM x.brand_id AND g.thg_category = b.thg_category
    AND g.brand_id IS NOT DISTINCT FROM b.brand_id AND (a.thg_category <> b.thg_category OR a.brand_id IS DISTINCT FROM b.brand_id)
  GROUP BY ALL
)
SELECT f.thg_category, f.brand_id, n_draws, p_growing, 1 + coalesce(lost, 0) AS expected_rank
FROM f LEFT JOIN won ON f.thg_category = won.thg_category AND f.brand_id IS NOT DISTINCT FROM won.brand_id
"""


def growth_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fitted brands ranked by growth, with the uncertainty of their draws."""
    return growth.growth_league(summary_jobs.brand_parameters(spark, tables_dir).where("name = 'brand_growth'"))


def organic_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's yearly growth net of price, distribution and the seasons of its category."""
    return joint_growth(add_time_since_start(stages_from_folder(spark, tables_dir, ALL_CATEGORY_RULES, store=True).final))
