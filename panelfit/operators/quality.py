"""Data-quality reports over the raw sales tables.

These read the stored tables as they are (no row rules), to show what the
prepare stage will meet: broken keys, repeated and late loads, gaps, skew.
Rows sharing an ``obs_id`` are identical copies of one load, so most reports that
count observations collapse them with a partial aggregation first - a huge
group of copies is combined before any shuffle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: End of week 1 (UTC); week t ends 7 (t - 1) days later.
FIRST_WEEK_END = datetime.datetime(2023, 1, 8, tzinfo=datetime.timezone.utc)
_MICROS_PER_DAY = 86_400_000_000


def week_end_micros(t, first_week_end: datetime.datetime = FIRST_WEEK_END):
    base = int(first_week_end.timestamp()) * 1_000_000
    return F.lit(base) + (F.col(t).cast("long") - 1) * F.lit(7 * _MICROS_PER_DAY)


def _finite(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def upc_series_profile(obs: DataFrame) -> DataFrame:
    """Per product: stored rows, distinct obs_ids, distinct weeks, first and
    last week, missing weeks inside the span and the longest stretch of
    consecutive weeks.  Rows collapse to product-weeks before the window."""
    cells = obs.groupBy("upc_id", "t", "obs_id").agg(F.count(F.lit(1)).alias("_n"))
    weeks = cells.groupBy("upc_id", "t").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_ids"))
    # Consecutive distinct weeks share t - row_number(); the window walks one
    # product's weeks, at most one row per calendar week.
    w = Window.partitionBy("upc_id").orderBy("t")
    streaks = weeks.withColumn("_grp", F.col("t") - F.row_number().over(w))
    per_streak = streaks.groupBy("upc_id", "_grp").agg(
        F.count(F.lit(1)).alias("_len"),
        F.sum("_rows").alias("_rows"),
        F.sum("_ids").alias("_ids"),
        F.min("t").alias("_first"),
        F.max("t").alias("_last"),
    )
    agg = per_streak.groupBy("upc_id").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_ids").cast("long").alias("obs_ids"),
        F.sum("_len").cast("int").alias("weeks"),
        F.min("_first").cast("int").alias("first_week"),
        F.max("_last").cast("int").alias("last_week"),
        F.max("_len").cast("int").alias("longest_streak"),
    )
    gaps = (F.col("last_week") - F.col("first_week") + 1 - F.col("weeks")).cast("int")
    return agg.select("upc_id", "rows", "obs_ids", "weeks", "first_week", "last_week", gaps.alias("gaps"), "longest_streak")


def orphan_keys(obs: DataFrame, upcs: DataFrame, brands: DataFrame) -> DataFrame:
    """Keys the panel join loses: observation product codes missing from the
    product table (with their observation rows) and non-null product brand
    ids missing from the brand table (with their product rows)."""
    obs_keys = obs.groupBy("upc_id").agg(F.count(F.lit(1)).alias("rows"))
    lost_products = obs_keys.join(upcs.select("upc_id"), "upc_id", "left_anti").select(
        F.lit("product").alias("kind"), F.col("upc_id").alias("key_id"), "rows"
    )
    brand_keys = upcs.where(F.col("brand_id").isNotNull()).groupBy("brand_id").agg(F.count(F.lit(1)).alias("rows"))
    lost_brands = brand_keys.join(brands.select("brand_id"), "brand_id", "left_anti").select(
        F.lit("brand").alias("kind"), F.col("brand_id").alias("key_id"), "rows"
    )
    return lost_products.unionByName(lost_brands)


def repeated_periods(obs: DataFrame) -> DataFrame:
    """Product-weeks stored more than once: rows, distinct obs_ids, distinct
    usable dollar values and the first and last load times."""
    cells = obs.groupBy("upc_id", "t", "obs_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.any_value(_finite("dollars")).alias("_dollars"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    agg = cells.groupBy("upc_id", "t").agg(
        F.sum("_n").cast("int").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("obs_ids"),
        F.count_distinct("_dollars").cast("int").alias("dollar_values"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )
    return agg.where(F.col("rows") > 1)


def category_period_sales(obs: DataFrame, upcs: DataFrame) -> DataFrame:
    """Weekly distinct observations, dollars and units per stored category,
    counting each obs_id once; NULL and NaN are left out of the sums.

    Observations collapse to product-weeks before the product table is joined, so
    the join sees product-weeks.  Nearly every product-week has one row, so a hash
    table of them would hold all of a task's rows: they are dealt by product and
    week and sorted once instead, and both steps walk them in that order."""
    rows = obs.select("upc_id", "t", "obs_id", _finite("dollars").alias("_d"), _finite("units").alias("_u")).repartition("upc_id", "t")
    copy = F.row_number().over(Window.partitionBy("upc_id", "t", "obs_id").orderBy("obs_id"))
    once = rows.withColumn("_copy", copy).where(F.col("_copy") == 1)
    by_id = Window.partitionBy("upc_id", "t").orderBy("obs_id")
    week = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    product_weeks = once.select(
        "upc_id", "t", F.row_number().over(by_id).alias("_n"), F.count(F.lit(1)).over(week).alias("_obs"), F.sum("_d").over(week).alias("_d"), F.sum("_u").over(week).alias("_u")
    ).where(F.col("_n") == 1)
    with_category = product_weeks.join(upcs.select("upc_id", "thg_category"), "upc_id")
    agg = with_category.groupBy("thg_category", "t").agg(
        F.sum("_obs").cast("long").alias("obs"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("dollars"),
        F.coalesce(F.sum("_u"), F.lit(0.0)).alias("units"),
    )
    return agg


def late_loads(obs: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per week: stored rows, rows loaded more than ``late_after_days`` after
    the week ended, and the largest delay in (fractional) days."""
    delay = (F.unix_micros("loaded_at") - week_end_micros("t")).cast("double") / F.lit(float(_MICROS_PER_DAY))
    return obs.groupBy("t").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


def heavy_products(obs: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Products holding at least ``min_share`` of all observation rows.

    Per-product counts come from a partial aggregation (the heavy products
    are the ones it combines most); the total is a scalar subquery over those
    counts.  The default keeps every product at 1% and none below 0.5%."""
    counts = obs.groupBy("upc_id").agg(F.count(F.lit(1)).cast("double").alias("rows_est"))
    total = counts.agg(F.sum("rows_est")).scalar()
    share = F.col("rows_est") / total
    return counts.select("upc_id", "rows_est", share.alias("share")).where(F.col("share") >= min_share)


def validate_obs(obs: DataFrame, upcs: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per distinct obs_id: stored copies and the first failing rule -
    unknown_product, product_without_brand, bad_dollars, bad_units, bad_acv -
    or NULL when the observation is valid.  Categories are not checked."""
    once = obs.groupBy("obs_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.any_value(F.struct(*[c for c in obs.columns if c != "obs_id"])).alias("_row"),
    )
    flat = once.select("obs_id", "copies", "_row.*")
    products = upcs.select("upc_id", F.col("brand_id").alias("_brand"), F.lit(True).alias("_known"))
    known_brands = brands.select(F.col("brand_id").alias("_brand"), F.lit(True).alias("_brand_known"))
    checked = flat.join(products, "upc_id", "left").join(known_brands, "_brand", "left")

    def bad(col):
        c = F.col(col)
        return c.isNull() | F.isnan(c) | (c <= 0)

    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when(F.col("_brand_known").isNull(), F.lit("product_without_brand"))
        .when(bad("dollars"), F.lit("bad_dollars"))
        .when(bad("units"), F.lit("bad_units"))
        .when(bad("acv"), F.lit("bad_acv"))
    )
    return checked.select(*[F.col(c) for c in obs.columns], "copies", reason.alias("reason"))


def current_observations(obs: DataFrame, stores: DataFrame) -> DataFrame:
    """The observation of each product, store and week that was loaded last
    (ties: the largest ``obs_id``), and ``versions``, how many competed.

    Observations that ``stores`` does not list have a NULL store.  Copies of an
    ``obs_id`` count once."""
    series, values = ["upc_id", "store_id"], [c for c in obs.columns if c not in ("upc_id", "t")]
    # Both steps shuffle by obs_id, so copies and stores meet in one exchange.
    placed = obs.dropDuplicates(["obs_id"]).join(stores.select("obs_id", "store_id"), "obs_id", "left")
    newest = F.max_by(F.struct(*values), F.struct("loaded_at", "obs_id"))
    weeks = placed.groupBy(*series, "t").agg(newest.alias("_row"), F.count(F.lit(1)).cast("int").alias("versions"))
    return weeks.select(*series, "t", *[F.col("_row")[c].alias(c) for c in values], "versions")


def settle_observations(obs: DataFrame, stores: DataFrame) -> DataFrame:
    """The current observation of each product, store and week.

    Loads and restatements of the same week compete: the one loaded last stays,
    its values as they are, even missing or negative ones.  ``run`` numbers the
    series' unbroken stretches of weeks.  Observations without a store are totals
    over all stores and form a series of their own.
    """
    weeks = current_observations(obs, stores)
    by_week = Window.partitionBy("upc_id", "store_id").orderBy("t")
    weeks = weeks.withColumn("_new", F.when(F.lag("t").over(by_week) == F.col("t") - 1, 0).otherwise(1))
    run = F.sum("_new").over(by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weeks.withColumn("run", run.cast("int")).drop("_new")
