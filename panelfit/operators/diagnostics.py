"""Posterior diagnostics and reports built on the summaries."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.session import ship_package_code


def _nonfinite(value) -> F.Column:
    v = F.col(value)
    return F.isnan(v) | v.isin(float("inf"), float("-inf"))


def nonfinite_draws(draws: DataFrame) -> DataFrame:
    """Per (category, stem, parameter) with at least one NaN or infinite
    draw: all draws of the name, NaN draws and infinite draws."""
    v = F.col("value")
    agg = draws.groupBy("thg_category", "stem", "name").agg(
        F.count(F.lit(1)).alias("draws"),
        F.count_if(F.isnan(v)).alias("nan_draws"),
        F.count_if(v.isin(float("inf"), float("-inf"))).alias("inf_draws"),
    )
    return agg.where((F.col("nan_draws") + F.col("inf_draws")) > 0)


def chain_rhat(draws: DataFrame) -> DataFrame:
    """Potential scale reduction of every parameter across a fit's chains.

    Per chain: n draws, mean and sample variance; then W = mean of the
    within-chain variances, B = n x variance of the chain means and
    rhat = sqrt(((n - 1)/n W + B/n) / W).  NULL with fewer than two chains,
    unequal chain lengths, n < 2, W = 0 or any non-finite (or missing) value.
    Both steps are ordinary aggregations with map-side combine.
    """
    keys = ["thg_category", "stem", "name"]
    bad = F.col("value").isNull() | _nonfinite("value")
    per_chain = draws.groupBy(*keys, "chain").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("value").alias("_mean"),
        F.var_samp("value").alias("_var"),
        F.max(bad).alias("_bad"),
    )
    agg = per_chain.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"),
        F.min("_n").alias("_n_min"),
        F.max("_n").alias("_n_max"),
        F.avg("_var").alias("_w"),
        F.var_samp("_mean").alias("_var_means"),
        F.max("_bad").alias("_any_bad"),
    )
    n = F.col("_n_min").cast("double")
    w = F.col("_w")
    b = n * F.col("_var_means")
    rhat = F.sqrt(((n - 1) / n * w + b / n) / w)
    ok = (F.col("_m") >= 2) & (F.col("_n_min") == F.col("_n_max")) & (F.col("_n_min") >= 2) & (w != 0) & ~F.col("_any_bad")
    return agg.select(*keys, F.col("_m").cast("int").alias("chains"), F.when(ok, rhat).alias("rhat"))


def independent_draws(chains: np.ndarray) -> float:
    """How many independent draws autocorrelated chains (a row each) are worth.

    Autocorrelations of all lags come from one Fourier transform; they are added
    in pairs while a pair's sum is positive, and never let rise again."""
    m, n = chains.shape
    means = chains.mean(axis=1)
    spectrum = np.fft.rfft(chains - means[:, None], 2 * n)
    covariance = np.fft.irfft(np.abs(spectrum) ** 2, 2 * n)[:, :n].mean(axis=0) / n
    total = covariance[0] + (means.var(ddof=1) if m > 1 else 0.0)
    correlation = 1 - (covariance[0] * n / (n - 1) - covariance) / total
    correlation[0] = 1
    pairs = correlation[: n // 2 * 2].reshape(-1, 2).sum(axis=1)
    ended = np.flatnonzero(pairs <= 0)
    pairs = np.minimum.accumulate(pairs[: ended[0] if len(ended) else None])
    return m * n / max(2 * pairs.sum() - 1, 1 / math.log10(m * n))


def effective_draws(draws: DataFrame) -> DataFrame:
    """Per parameter of each fit: its chains and draws, the independent draws they
    are worth, and the standard error of their mean.

    Both are NULL where chains differ in length or have fewer than 4 draws, where
    all draws are equal, and where any is missing, NaN or infinite.  A row holds
    one parameter's draws, whose number the sampler sets."""
    ship_package_code()
    keys = ["thg_category", "stem", "name"]

    @F.pandas_udf("double")
    def worth(chains: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else independent_draws(np.stack(c)) for c in chains], dtype="float64")

    bad = F.col("value").isNull() | _nonfinite("value")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("draw", "value"))), lambda d: d["value"])
    chains = draws.groupBy(*keys, "chain").agg(
        F.count(F.lit(1)).alias("_n"), F.max(bad).alias("_bad"), F.min("value").alias("_min"), F.max("value").alias("_max"), in_order.alias("_values")
    )
    fits = chains.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("chains"), F.sum("_n").alias("draws"),
        (~F.max("_bad") & (F.min("_n") == F.max("_n")) & (F.min("_n") >= 4) & (F.min("_min") < F.max("_max"))).alias("_ok"),
        F.transform(F.array_sort(F.collect_list(F.struct("chain", "_values"))), lambda c: c["_values"]).alias("_chains"),
    )
    fits = fits.withColumn("effective", worth(F.when(F.col("_ok"), F.col("_chains"))))
    values = F.flatten("_chains")
    mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / F.col("draws")
    fits = fits.withColumn("_mean", mean)
    squares = F.aggregate(values, F.lit(0.0), lambda a, v: a + (v - F.col("_mean")) * (v - F.col("_mean")))
    error = F.when(F.col("effective").isNotNull(), F.sqrt(squares / (F.col("draws") - 1) / F.col("effective")))
    return fits.select(*keys, "chains", "draws", "effective", error.alias("error"))


def credible_growth_brands(brand_summary: DataFrame, brands: DataFrame, parameter: str = "brand_growth") -> DataFrame:
    """Brands whose growth parameter is credibly positive (low quantile > 0),
    ranked within each category by mean (descending, ties by brand id), with
    the brand's stored name."""
    growth = brand_summary.where((F.col("parameter") == parameter) & (F.col("low") > 0))
    named = growth.join(brands.select("brand_id", "brandhigh"), "brand_id", "left")
    rank = F.row_number().over(Window.partitionBy("thg_category").orderBy(F.desc("mean"), F.asc("brand_id")))
    return named.select("thg_category", "brand_id", "brandhigh", "low", "mean", "high", rank.cast("int").alias("rank"))


def upc_report(upc_summary: DataFrame, upcs: DataFrame, brands: DataFrame) -> DataFrame:
    """Product summaries with the product's description, brand and brand
    name (each NULL when no match)."""
    products = upcs.select("upc_id", "upc_desc", "brand_id")
    names = brands.select("brand_id", "brandhigh")
    out = upc_summary.join(products, "upc_id", "left").join(names, "brand_id", "left")
    return out.select("thg_category", "upc_id", "parameter", "low", "mean", "high", "upc_desc", "brand_id", "brandhigh")


def fit_convergence(rhat: DataFrame, threshold: float = 1.1) -> DataFrame:
    """Per fit: parameters with an R-hat, the worst R-hat, and the share of
    those parameters above ``threshold`` - the fits to refit or inspect
    before their summaries are trusted.  Parameters without an R-hat (one
    chain, non-finite draws) are counted apart."""
    r = F.col("rhat")
    agg = rhat.groupBy("thg_category", "stem").agg(
        F.count(F.lit(1)).cast("int").alias("parameters"),
        F.count(r).cast("int").alias("with_rhat"),
        F.max(r).alias("max_rhat"),
        F.count_if(r > threshold).cast("int").alias("_above"),
    )
    share = F.try_divide(F.col("_above").cast("double"), F.col("with_rhat").cast("double"))
    return agg.select("thg_category", "stem", "parameters", "with_rhat", "max_rhat", share.alias("share_above"))
