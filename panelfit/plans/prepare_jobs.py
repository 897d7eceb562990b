"""Prepare-stage jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)``, reads ``obs_table``, ``upc_table`` and
``brand_table`` from the folder and returns a lazy DataFrame built with the
study rules (:mod:`panelfit.plans.study`).  The ``*_SQL`` constants state the
same results in DuckDB SQL over the raw tables; the test suite compares the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators import inputs as inp
from panelfit.operators import panel as pnl
from panelfit.operators.series import add_time_since_start as _add_tss
from panelfit.operators.series import add_upc_in_brand as _add_uib
from panelfit.operators.series import keep_longest_run as _keep_longest_run
from panelfit.operators.series import label_runs as _label_runs
from panelfit.plans.prepare import product_dimension, stages_from_folder
from panelfit.plans.study import STUDY_RULES
from panelfit.schemas import FIT, Rules
from panelfit.sources.sinks import model_input_documents
from panelfit.sources.tables import read_sales_tables

# ---------------------------------------------------------------------------
# DuckDB statement of the cleaned panel under the study rules.  Runs are
# labelled row by row here (lag + running sum), unlike the product-week
# skeleton the Spark plan uses.

CLEAN_PANEL_SQL = """
WITH panel AS (
  SELECT o.obs_id, o.upc_id, o.t, o.dollars, o.units, o.acv, o.avgunitprice, o.loaded_at,
         u.brand_id, u.thg_category, u.upc_desc, b.brandhigh
  FROM obs_table o
  JOIN upc_table u ON o.upc_id = u.upc_id
  JOIN brand_table b ON u.brand_id = b.brand_id
),
joined AS (
  SELECT * FROM panel
  WHERE thg_category IN ('SALTY SNACKS', 'YOGURT', 'COOKIES', 'CRACKERS', 'TEA', 'GROUND COFFEE')
),
observed AS (
  SELECT * FROM joined
  WHERE dollars > 0 AND units > 0 AND acv > 0
    AND NOT isnan(dollars) AND NOT isnan(units) AND NOT isnan(acv)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY upc_id ORDER BY t, obs_id) AS rn FROM observed
),
stepped AS (
  SELECT *, lag(t) OVER (PARTITION BY upc_id ORDER BY rn) AS prev_t FROM numbered
),
labelled AS (
  SELECT *, sum(CASE WHEN prev_t = t - 1 THEN 0 ELSE 1 END)
              OVER (PARTITION BY upc_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM stepped
),
run_sizes AS (
  SELECT upc_id, run, count(*) AS len FROM labelled GROUP BY upc_id, run
),
best_run AS (
  SELECT upc_id, run FROM (
    SELECT upc_id, run, row_number() OVER (PARTITION BY upc_id ORDER BY len DESC, run) AS pick FROM run_sizes
  ) WHERE pick = 1
),
longest AS (
  SELECT l.obs_id, l.upc_id, l.t, l.dollars, l.units, l.acv, l.avgunitprice, l.loaded_at,
         l.brand_id, l.thg_category, l.upc_desc, l.brandhigh
  FROM labelled l JOIN best_run b ON l.upc_id = b.upc_id AND l.run = b.run
),
upc_stats AS (
  SELECT upc_id, sum(dollars) AS total_dollars, sum(units) AS total_units, count(*) AS n_periods
  FROM longest GROUP BY upc_id
),
upc_ok AS (
  SELECT l.* FROM longest l JOIN upc_stats s ON l.upc_id = s.upc_id
  WHERE s.total_dollars > 500 AND s.total_units > 50 AND s.n_periods >= 8
),
in_window AS (
  SELECT * FROM upc_ok WHERE t BETWEEN 105 AND 156
),
brand_first AS (
  SELECT brand_id, brandhigh AS first_name FROM (
    SELECT brand_id, brandhigh, row_number() OVER (PARTITION BY brand_id ORDER BY upc_id, t, obs_id) AS r
    FROM in_window
  ) WHERE r = 1
),
brand_sums AS (
  SELECT brand_id, sum(dollars) AS window_dollars FROM in_window GROUP BY brand_id
),
brand_result AS (
  SELECT s.brand_id, s.window_dollars, f.first_name,
         (s.window_dollars > 1000 AND (f.first_name IS NULL OR f.first_name <> 'PRIVATE LABEL')) AS passes
  FROM brand_sums s JOIN brand_first f ON s.brand_id = f.brand_id
),
brand_ok AS (
  SELECT * FROM upc_ok WHERE brand_id IN (SELECT brand_id FROM brand_result WHERE passes)
),
final AS (
  SELECT obs_id, upc_id, t, dollars, units, acv, avgunitprice, loaded_at, brand_id,
         CASE WHEN thg_category IN ('CRACKERS', 'COOKIES') THEN 'SWEET BISCUITS' ELSE thg_category END AS thg_category,
         upc_desc, brandhigh
  FROM brand_ok
)
"""

PANEL_COLUMNS_SQL = "obs_id, upc_id, t, dollars, units, acv, avgunitprice, loaded_at, brand_id, thg_category, upc_desc, brandhigh"


def _stages(spark: SparkSession, tables_dir: str, rules: Rules = STUDY_RULES):
    return stages_from_folder(spark, tables_dir, rules)


def _record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each product came in the cleaning stages."""
    return stages_from_folder(spark, tables_dir, STUDY_RULES, store=True).record


# ---------------------------------------------------------------------------
# Stage outputs


BUILD_PANEL_SQL = CLEAN_PANEL_SQL + "SELECT * FROM panel"


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation joined to its product and brand (no other rule)."""
    obs, upcs, brands = read_sales_tables(spark, tables_dir)
    return pnl.build_panel(obs, upcs, brands)


FILTER_CATEGORIES_SQL = CLEAN_PANEL_SQL + "SELECT * FROM joined"


def filter_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of the study's categories, by their names before regrouping."""
    return _stages(spark, tables_dir).joined


FILTER_OBSERVATIONS_SQL = CLEAN_PANEL_SQL + "SELECT * FROM observed"


def filter_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with positive dollars, units and distribution (no NULL or NaN)."""
    return _stages(spark, tables_dir).observations


LABEL_RUNS_SQL = CLEAN_PANEL_SQL + f"SELECT {PANEL_COLUMNS_SQL}, CAST(run AS INTEGER) AS run FROM labelled"


def label_runs(spark: SparkSession, tables_dir: str, rules: Rules = STUDY_RULES) -> DataFrame:
    """Cleaned rows numbered by run of consecutive weeks within each product.

    Runs are labelled on the bare observations (rows combine per product-week
    before any shuffle) and the product and brand attributes are joined
    afterwards; that join also drops products outside the study."""
    obs, upcs, brands = read_sales_tables(spark, tables_dir)
    kept = pnl.filter_observations(obs, rules.min_obs_dollars, rules.min_obs_units, rules.min_acv)
    dimension = product_dimension(upcs, brands, rules.categories)
    product_cols = [c for c in dimension.columns if c not in obs.columns]
    return _label_runs(kept).join(dimension, "upc_id").select(*obs.columns, *product_cols, "run")


KEEP_LONGEST_RUN_SQL = CLEAN_PANEL_SQL + "SELECT * FROM longest"


def keep_longest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's longest unbroken run of weeks (earliest on ties)."""
    return _keep_longest_run(_stages(spark, tables_dir).observations)


UPC_CHECKS_SQL = CLEAN_PANEL_SQL + (
    "SELECT upc_id, total_dollars, total_units, n_periods, "
    "(total_dollars > 500 AND total_units > 50 AND n_periods >= 8) AS passes FROM upc_stats"
)


def upc_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product totals over its longest run and whether it passes the product rules."""
    return _stages(spark, tables_dir).upc_checks


FILTER_UPCS_SQL = CLEAN_PANEL_SQL + "SELECT * FROM upc_ok"


def filter_upcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest-run rows of products that pass the product rules."""
    return _stages(spark, tables_dir).upcs


BRAND_CHECKS_SQL = CLEAN_PANEL_SQL + "SELECT brand_id, window_dollars, first_name, passes FROM brand_result"


def brand_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand window dollars, first name in the window and whether it passes."""
    return _stages(spark, tables_dir).brand_checks


FILTER_BRANDS_SQL = CLEAN_PANEL_SQL + "SELECT * FROM brand_ok"


def filter_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of brands that pass the brand rules."""
    return _stages(spark, tables_dir).brands


REGROUP_CATEGORIES_SQL = CLEAN_PANEL_SQL + "SELECT * FROM final"


def regroup_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final panel, categories merged by the ordered regrouping rules."""
    return _stages(spark, tables_dir).final


ELIGIBLE_FIT_SIZES_SQL = CLEAN_PANEL_SQL + (
    "SELECT thg_category, brand_id, CAST(count(DISTINCT upc_id) AS INTEGER) AS N_upc, "
    "CAST(count(*) AS INTEGER) AS N_obs FROM brand_ok GROUP BY thg_category, brand_id"
)


def eligible_fit_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which brands have enough continuous sales history to model, and how
    much: products and observations per (category, brand) before regrouping."""
    return inp.fit_sizes(_stages(spark, tables_dir).brands)


FIT_SIZES_SQL = CLEAN_PANEL_SQL + (
    "SELECT thg_category, brand_id, CAST(count(DISTINCT upc_id) AS INTEGER) AS N_upc, "
    "CAST(count(*) AS INTEGER) AS N_obs FROM final GROUP BY thg_category, brand_id"
)


def fit_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and observations of each final fit."""
    return inp.fit_sizes(_stages(spark, tables_dir).final)


# ---------------------------------------------------------------------------
# Counts and rates

PANEL_COUNTS_SQL = CLEAN_PANEL_SQL + """
SELECT * FROM (
  SELECT 1 AS stage_no, 'joined' AS stage, count(*) AS rows, count(DISTINCT upc_id) AS upcs, count(DISTINCT brand_id) AS brands FROM joined
  UNION ALL SELECT 2, 'observations', count(*), count(DISTINCT upc_id), count(DISTINCT brand_id) FROM observed
  UNION ALL SELECT 3, 'longest_run', count(*), count(DISTINCT upc_id), count(DISTINCT brand_id) FROM longest
  UNION ALL SELECT 4, 'upcs', count(*), count(DISTINCT upc_id), count(DISTINCT brand_id) FROM upc_ok
  UNION ALL SELECT 5, 'brands', count(*), count(DISTINCT upc_id), count(DISTINCT brand_id) FROM brand_ok
)
"""


def panel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct products and distinct brands after each cleaning stage."""
    return pnl.panel_counts(_record(spark, tables_dir))


def approx_panel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and sketched distinct products and brands per stage - the
    cheap version of the counts for very large panels."""
    return pnl.panel_counts(_record(spark, tables_dir), approximate=True)


PASS_RATES_SQL = CLEAN_PANEL_SQL + """
SELECT check_name AS "check", passed, total, CASE WHEN total = 0 THEN NULL ELSE passed / total END AS rate FROM (
  SELECT 'observations' AS check_name, (SELECT count(*) FROM observed) AS passed, (SELECT count(*) FROM joined) AS total
  UNION ALL SELECT 'longest_run', (SELECT count(*) FROM longest), (SELECT count(*) FROM observed)
  UNION ALL SELECT 'upcs', (SELECT count(*) FROM upc_stats WHERE total_dollars > 500 AND total_units > 50 AND n_periods >= 8),
                          (SELECT count(*) FROM upc_stats)
)
"""


def pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows or products surviving each filter."""
    return pnl.pass_rates(_record(spark, tables_dir))


# ---------------------------------------------------------------------------
# Per-fit derivations of the final panel

CATEGORY_LIST_SQL = CLEAN_PANEL_SQL + """
SELECT CAST(row_number() OVER (ORDER BY fu, ft, fo) AS INTEGER) AS position, thg_category FROM (
  SELECT thg_category, arg_min(upc_id, (upc_id, t, obs_id)) AS fu, arg_min(t, (upc_id, t, obs_id)) AS ft,
         arg_min(obs_id, (upc_id, t, obs_id)) AS fo
  FROM final WHERE thg_category IS NOT NULL GROUP BY thg_category
)
"""


def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final categories in order of first appearance."""
    return pnl.category_list(_record(spark, tables_dir))


ADD_TIME_SINCE_START_SQL = CLEAN_PANEL_SQL + (
    f"SELECT {PANEL_COLUMNS_SQL}, CAST(t - min(t) OVER (PARTITION BY thg_category, brand_id, upc_id) AS INTEGER) "
    "AS time_since_start FROM final"
)


def add_time_since_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rows plus weeks since the product's first surviving week."""
    return _add_tss(_stages(spark, tables_dir).final)


ADD_UPC_IN_BRAND_SQL = CLEAN_PANEL_SQL + (
    f"SELECT {PANEL_COLUMNS_SQL}, CAST(dense_rank() OVER (PARTITION BY thg_category, brand_id ORDER BY upc_id) AS INTEGER) "
    "AS upc_in_brand FROM final"
)


def add_upc_in_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rows plus the product's 1-based number inside its fit."""
    return _add_uib(_stages(spark, tables_dir).final)


MODAL_BRAND_NAME_SQL = CLEAN_PANEL_SQL + """
, fits AS (SELECT DISTINCT thg_category, brand_id FROM final),
name_counts AS (
  SELECT thg_category, brand_id, brandhigh, count(*) AS n FROM final WHERE brandhigh IS NOT NULL
  GROUP BY thg_category, brand_id, brandhigh
),
picked AS (
  SELECT thg_category, brand_id, brandhigh FROM (
    SELECT *, row_number() OVER (PARTITION BY thg_category, brand_id ORDER BY n DESC, brandhigh COLLATE "binary") AS r
    FROM name_counts
  ) WHERE r = 1
)
SELECT f.thg_category, f.brand_id, p.brandhigh AS name
FROM fits f LEFT JOIN picked p ON f.thg_category = p.thg_category AND f.brand_id = p.brand_id
"""


def modal_brand_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent brand name of each fit."""
    return inp.modal_brand_name(_stages(spark, tables_dir).final)


FIT_STEM_SQL = MODAL_BRAND_NAME_SQL.replace(
    "SELECT f.thg_category, f.brand_id, p.brandhigh AS name",
    "SELECT f.thg_category, f.brand_id, CAST(f.brand_id AS VARCHAR) || '_' || translate(p.brandhigh, ' /', '__') AS stem",
)


def fit_stem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fit's file stem: brand id, '_', modal name with spaces and '/'
    turned into '_'."""
    return inp.fit_stems(_stages(spark, tables_dir).final)


OBS_PER_UPC_SQL = CLEAN_PANEL_SQL + """
SELECT thg_category, brand_id,
       CAST(dense_rank() OVER (PARTITION BY thg_category, brand_id ORDER BY upc_id) AS INTEGER) AS upc_in_brand,
       upc_id, CAST(n AS INTEGER) AS n_obs
FROM (SELECT thg_category, brand_id, upc_id, count(*) AS n FROM final GROUP BY thg_category, brand_id, upc_id)
"""


def obs_per_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series length of each product in each fit."""
    return inp.obs_per_upc(_add_uib(_stages(spark, tables_dir).final))


EXPORT_ORDER_SQL = CLEAN_PANEL_SQL + (
    f"SELECT {PANEL_COLUMNS_SQL}, row_number() OVER (ORDER BY brand_id, upc_id, t, obs_id) AS position FROM final"
)


def export_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final panel numbered in (brand, product, week, obs_id) order."""
    return inp.export_order(_stages(spark, tables_dir).final)


PREPARE_FIT_INPUTS_SQL = CLEAN_PANEL_SQL + """
, ranked AS (
  SELECT *, CAST(t - min(t) OVER (PARTITION BY thg_category, brand_id, upc_id) AS INTEGER) AS time_since_start,
         CAST(dense_rank() OVER (PARTITION BY thg_category, brand_id ORDER BY upc_id) AS INTEGER) AS upc_in_brand
  FROM final
),
name_counts AS (
  SELECT thg_category, brand_id, brandhigh, count(*) AS n FROM final WHERE brandhigh IS NOT NULL
  GROUP BY thg_category, brand_id, brandhigh
),
picked AS (
  SELECT thg_category, brand_id, brandhigh FROM (
    SELECT *, row_number() OVER (PARTITION BY thg_category, brand_id ORDER BY n DESC, brandhigh COLLATE "binary") AS r
    FROM name_counts
  ) WHERE r = 1
),
per_upc AS (
  SELECT thg_category, brand_id, list(n ORDER BY upc_id) AS obs_per_upc
  FROM (SELECT thg_category, brand_id, upc_id, CAST(count(*) AS INTEGER) AS n FROM final GROUP BY ALL)
  GROUP BY thg_category, brand_id
),
packed AS (
  SELECT thg_category, brand_id,
         CAST(count(DISTINCT upc_id) AS INTEGER) AS N_upc, CAST(count(*) AS INTEGER) AS N_obs,
         list(t ORDER BY upc_id, t, obs_id) AS t,
         list(time_since_start ORDER BY upc_id, t, obs_id) AS time_since_start,
         list(upc_in_brand ORDER BY upc_id, t, obs_id) AS upc_in_brand,
         list(obs_id ORDER BY upc_id, t, obs_id) AS obs_id,
         list(upc_id ORDER BY upc_id, t, obs_id) AS upc_id,
         list(dollars ORDER BY upc_id, t, obs_id) AS dollars,
         list(units ORDER BY upc_id, t, obs_id) AS units,
         list(acv ORDER BY upc_id, t, obs_id) AS acv,
         list(avgunitprice ORDER BY upc_id, t, obs_id) AS avgunitprice
  FROM ranked GROUP BY thg_category, brand_id
)
SELECT p.thg_category, p.brand_id,
       CAST(p.brand_id AS VARCHAR) || '_' || translate(n.brandhigh, ' /', '__') AS stem,
       N_upc, N_obs, t, time_since_start, upc_in_brand, obs_id, upc_id, dollars, units, acv, avgunitprice,
       u.obs_per_upc
FROM packed p
JOIN per_upc u ON p.thg_category = u.thg_category AND p.brand_id = u.brand_id
LEFT JOIN picked n ON p.thg_category = n.thg_category AND p.brand_id = n.brand_id
"""


def prepare_fit_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model input per (final category, brand) under the study rules."""
    return inp.build_model_inputs(_stages(spark, tables_dir).final)


def render_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared fit as ``<category>/<stem>.R`` and its R-dump text;
    :func:`panelfit.sources.sinks.write_rdump_files` writes them out."""
    return model_input_documents(prepare_fit_inputs(spark, tables_dir))


# ---------------------------------------------------------------------------
# Tuning and profiling reports over the prepared panel

MIN_PERIODS_SWEEP_SQL = CLEAN_PANEL_SQL + """
SELECT CAST(k AS INTEGER) AS min_periods, count(l.upc_id) AS upcs
FROM range(1, 53) AS r(k)
LEFT JOIN (SELECT upc_id, count(*) AS n FROM longest GROUP BY upc_id) l ON l.n >= r.k
GROUP BY k
"""


def min_periods_sweep(spark: SparkSession, tables_dir: str, max_periods: int = 52) -> DataFrame:
    """How many products keep a run of at least k weeks, k = 1..52 - the curve
    used to choose ``min_periods``."""
    longest = _stages(spark, tables_dir).longest_run
    lengths = longest.groupBy("upc_id").agg(F.count(F.lit(1)).alias("n"))
    # At most max_periods distinct lengths survive the cap, so the histogram
    # and its expansion to thresholds stay tiny whatever the product count.
    hist = lengths.groupBy(F.least(F.col("n"), F.lit(max_periods)).alias("n")).agg(F.count(F.lit(1)).alias("upcs"))
    reached = hist.select(F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("min_periods"), "upcs")
    spine = spark.range(1, max_periods + 1).select(F.col("id").cast("int").alias("min_periods"), F.lit(0).cast("long").alias("upcs"))
    return reached.unionByName(spine).groupBy("min_periods").agg(F.sum("upcs").cast("long").alias("upcs"))


def approx_upc_dollar_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of product dollar totals over the longest runs, from a
    mergeable quantile sketch - the input for choosing ``min_upc_dollars``."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    checks = _stages(spark, tables_dir).upc_checks
    est = checks.agg(F.percentile_approx("total_dollars", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "total_dollars")).select(
        F.round((F.col("i") + 1) / 10.0, 1).alias("q"), "total_dollars"
    )


CATEGORY_FIT_PROFILE_SQL = CLEAN_PANEL_SQL + """
SELECT thg_category, CAST(count(DISTINCT brand_id) AS INTEGER) AS fits, count(DISTINCT upc_id) AS upcs,
       count(*) AS obs, sum(dollars) AS dollars
FROM final GROUP BY thg_category
"""


def category_fit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final category: fits, products, observations and dollars of the
    prepared inputs, computed from the final panel without packing vectors
    (a product belongs to one brand, so distinct products = sum of N_upc)."""
    final = _stages(spark, tables_dir).final
    return final.groupBy("thg_category").agg(
        F.count_distinct("brand_id").cast("int").alias("fits"),
        F.count_distinct("upc_id").cast("long").alias("upcs"),
        F.count(F.lit(1)).cast("long").alias("obs"),
        F.sum("dollars").alias("dollars"),
    )


BRAND_PERIOD_SALES_SQL = CLEAN_PANEL_SQL + """
SELECT thg_category, brand_id, t, sum(dollars) AS dollars, sum(units) AS units,
       CAST(count(DISTINCT upc_id) AS INTEGER) AS upcs
FROM final GROUP BY thg_category, brand_id, t
"""


def brand_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly dollars, units and active products of each fit."""
    final = _stages(spark, tables_dir).final
    return final.groupBy(*FIT, "t").agg(
        F.sum("dollars").alias("dollars"),
        F.sum("units").alias("units"),
        F.count_distinct("upc_id").cast("int").alias("upcs"),
    )


UPC_UNIT_TREND_SQL = CLEAN_PANEL_SQL + """
, tss AS (
  SELECT thg_category, brand_id, upc_id, ln(units) AS y,
         CAST(t - min(t) OVER (PARTITION BY thg_category, brand_id, upc_id) AS DOUBLE) AS x
  FROM final
)
SELECT thg_category, brand_id, upc_id, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM tss GROUP BY thg_category, brand_id, upc_id
"""


def upc_unit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of ln(units) on weeks since start, per product of
    each fit; NULL slope and intercept with fewer than two distinct weeks."""
    rows = _add_tss(_stages(spark, tables_dir).final)
    x = F.col("time_since_start").cast("double")
    y = F.ln("units")
    agg = rows.groupBy(*FIT, "upc_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        (F.max(x) > F.min(x)).alias("_ok"),
    )
    return agg.select(
        *FIT, "upc_id", "n", F.when(F.col("_ok"), F.col("_slope")).alias("slope"),
        F.when(F.col("_ok"), F.col("_intercept")).alias("intercept"),
    )
