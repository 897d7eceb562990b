"""Data-quality jobs over the raw sales tables.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same
result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfit.operators import quality as q
from panelfit.sources.sinks import write_validated
from panelfit.sources.tables import read_sales_tables, read_table


def _obs(spark, tables_dir):
    return read_table(spark, tables_dir, "obs_table")


UPC_SERIES_PROFILE_SQL = """
WITH weeks AS (SELECT DISTINCT upc_id, t FROM obs_table),
streaks AS (
  SELECT upc_id, t - row_number() OVER (PARTITION BY upc_id ORDER BY t) AS grp FROM weeks
),
longest AS (
  SELECT upc_id, max(n) AS longest_streak FROM (SELECT upc_id, grp, count(*) AS n FROM streaks GROUP BY ALL) GROUP BY upc_id
),
base AS (
  SELECT upc_id, count(*) AS rows, count(DISTINCT obs_id) AS obs_ids, count(DISTINCT t) AS weeks,
         min(t) AS first_week, max(t) AS last_week
  FROM obs_table GROUP BY upc_id
)
SELECT b.upc_id, b.rows, b.obs_ids, CAST(b.weeks AS INTEGER) AS weeks, b.first_week, b.last_week,
       CAST(b.last_week - b.first_week + 1 - b.weeks AS INTEGER) AS gaps, CAST(l.longest_streak AS INTEGER) AS longest_streak
FROM base b JOIN longest l ON b.upc_id = l.upc_id
"""


def upc_series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's raw weekly series: span, gaps, repeats, longest streak."""
    return q.upc_series_profile(_obs(spark, tables_dir))


ORPHAN_KEYS_SQL = """
SELECT 'product' AS kind, upc_id AS key_id, count(*) AS rows FROM obs_table o
WHERE NOT EXISTS (SELECT 1 FROM upc_table u WHERE u.upc_id = o.upc_id) GROUP BY upc_id
UNION ALL
SELECT 'brand', brand_id, count(*) FROM upc_table u
WHERE brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brand_table b WHERE b.brand_id = u.brand_id) GROUP BY brand_id
"""


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and brand keys the panel join loses."""
    return q.orphan_keys(*read_sales_tables(spark, tables_dir))


REPEATED_PERIODS_SQL = """
SELECT upc_id, t, CAST(count(*) AS INTEGER) AS rows, CAST(count(DISTINCT obs_id) AS INTEGER) AS obs_ids,
       CAST(count(DISTINCT dollars) FILTER (WHERE NOT isnan(dollars)) AS INTEGER) AS dollar_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM obs_table GROUP BY upc_id, t HAVING count(*) > 1
"""


def repeated_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-weeks stored more than once."""
    return q.repeated_periods(_obs(spark, tables_dir))


CATEGORY_PERIOD_SALES_SQL = """
WITH once AS (
  SELECT DISTINCT obs_id, upc_id, t, dollars, units FROM obs_table
)
SELECT u.thg_category, o.t, count(*) AS obs,
       coalesce(sum(o.dollars) FILTER (WHERE NOT isnan(o.dollars)), 0) AS dollars,
       coalesce(sum(o.units) FILTER (WHERE NOT isnan(o.units)), 0) AS units
FROM once o JOIN upc_table u ON o.upc_id = u.upc_id
GROUP BY u.thg_category, o.t
"""


def category_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly dollars and units per stored category, each observation once."""
    obs, upcs, _ = read_sales_tables(spark, tables_dir)
    return q.category_period_sales(obs, upcs)


LATE_LOADS_SQL = """
SELECT t, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > TIMESTAMPTZ '2023-01-08 00:00:00+00' + to_days(CAST(7 * (t - 1) + 14 AS INTEGER))) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(TIMESTAMPTZ '2023-01-08 00:00:00+00' + to_days(CAST(7 * (t - 1) AS INTEGER)))) / 86400e6) AS max_delay_days
FROM obs_table GROUP BY t
"""


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, how many observations reached the warehouse late."""
    return q.late_loads(_obs(spark, tables_dir))


VALIDATE_OBS_SQL = """
WITH once AS (
  SELECT obs_id, count(*) AS copies, any_value(upc_id) AS upc_id, any_value(dollars) AS dollars,
         any_value(units) AS units, any_value(acv) AS acv
  FROM obs_table GROUP BY obs_id
)
SELECT o.obs_id, CAST(o.copies AS INTEGER) AS copies,
       CASE WHEN u.upc_id IS NULL THEN 'unknown_product'
            WHEN b.brand_id IS NULL THEN 'product_without_brand'
            WHEN o.dollars IS NULL OR isnan(o.dollars) OR o.dollars <= 0 THEN 'bad_dollars'
            WHEN o.units IS NULL OR isnan(o.units) OR o.units <= 0 THEN 'bad_units'
            WHEN o.acv IS NULL OR isnan(o.acv) OR o.acv <= 0 THEN 'bad_acv'
       END AS reason
FROM once o
LEFT JOIN upc_table u ON o.upc_id = u.upc_id
LEFT JOIN brand_table b ON u.brand_id = b.brand_id
"""


def validate_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct observation with its copies and the first failed rule."""
    return q.validate_obs(*read_sales_tables(spark, tables_dir)).select("obs_id", "copies", "reason")


def validate_and_split(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Validate every observation and write the clean table (one row per
    valid obs_id) and the quarantine table (failing rows with their reason)."""
    write_validated(q.validate_obs(*read_sales_tables(spark, tables_dir)), clean_path, quarantine_path)


def heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding a large share of observation rows (skew report)."""
    return q.heavy_products(_obs(spark, tables_dir))


SETTLE_OBSERVATIONS_SQL = """
WITH once AS (SELECT DISTINCT ON (obs_id) * FROM obs_table),
placed AS (
  SELECT o.*, s.store_id FROM once o LEFT JOIN obs_stores s ON o.obs_id = s.obs_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY upc_id, store_id, t ORDER BY loaded_at DESC, obs_id DESC) AS pick,
         count(*) OVER (PARTITION BY upc_id, store_id, t) AS versions
  FROM placed
),
numbered AS (
  SELECT *, t - row_number() OVER (PARTITION BY upc_id, store_id ORDER BY t) AS stretch FROM ranked WHERE pick = 1
)
SELECT upc_id, store_id, t, obs_id, dollars, units, acv, avgunitprice, loaded_at, CAST(versions AS INTEGER) AS versions,
       CAST(dense_rank() OVER (PARTITION BY upc_id, store_id ORDER BY stretch) AS INTEGER) AS run
FROM numbered
"""


def settle_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current observation per product, store and week, so that each store's series can be followed."""
    return q.settle_observations(_obs(spark, tables_dir), read_table(spark, tables_dir, "obs_stores"))
