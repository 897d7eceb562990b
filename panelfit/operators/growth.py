"""Growth of brands: estimates, what drives it, and how brands compare.

The estimate by least squares is ln(units) = a level per product + growth x
weeks since the product's start, with one growth for the whole fit.  Every
product is first reduced to its own means and spreads, in one shuffle by product
with map-side combine; a fit's growth follows from its products' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.operators.ranking import weight_below
from panelfit.schemas import FIT
from panelfit.session import cut_lineage


def _product_moments(train=None) -> list:
    """Aggregates over one product's rows, of those where ``train`` holds."""
    def of(column):
        return column if train is None else F.when(train, column)

    x, y = of(F.col("time_since_start").cast("double")), of(F.log("units"))
    n = F.count(y)
    return [
        n.alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
        (F.var_pop(x) * n).alias("xx"), (F.covar_pop(x, y) * n).alias("xy"), (F.var_pop(y) * n).alias("yy"),
    ]


def growth_posterior(rows: DataFrame) -> DataFrame:
    """Per fit the posterior of its growth under flat priors, a Student t:
    ``df`` degrees of freedom around ``centre`` with ``scale``."""
    fits = rows.groupBy(*FIT, "upc_id").agg(*_product_moments()).groupBy(*FIT).agg(
        (F.sum("n") - F.count(F.lit(1)) - 1).cast("int").alias("df"),
        *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")],
    )
    centre = F.try_divide("xy", "xx")
    left = F.greatest(F.col("yy") - centre * F.col("xy"), F.lit(0.0))
    return fits.select(*FIT, "df", centre.alias("centre"), F.sqrt(F.try_divide(left, F.col("df") * F.col("xx"))).alias("scale"))


def growth_backtest(rows: DataFrame, last_training_week: int) -> DataFrame:
    """Learn each fit's growth up to ``last_training_week`` and forecast the
    weeks after it, beside the forecast that nothing grows.

    Only products with training weeks are scored, and only fits with a scored
    row returned.  A fit without two training weeks of one product has no growth."""
    train = F.col("t") <= last_training_week
    later = F.collect_list(F.when(~train, F.struct(F.col("time_since_start").alias("x"), F.log("units").alias("y"))))
    # A product has at most one row a week, so the weeks held back are a short list.
    products = rows.groupBy(*FIT, "upc_id").agg(*_product_moments(train), later.alias("later")).where("n > 0")
    growth = products.groupBy(*FIT).agg(F.try_divide(F.sum("xy"), F.sum("xx")).alias("growth"))
    scored = products.where(F.size("later") > 0).select(*FIT, "mean_x", "mean_y", F.inline("later")).join(growth, list(FIT))
    off = F.col("y") - F.col("mean_y")
    return scored.groupBy(*FIT).agg(
        F.count(F.lit(1)).alias("scored"),
        F.first("growth").alias("growth"),
        F.avg(F.abs(off - F.col("growth") * (F.col("x") - F.col("mean_x")))).alias("model_error"),
        F.avg(F.abs(off)).alias("flat_error"),
    )


def growth_drivers(sales: DataFrame, products: DataFrame, first_year: tuple[int, int], second_year: tuple[int, int]) -> DataFrame:
    """Split each brand's change in dollars between two years into its causes.

    ``sales`` holds one row per product, store and week; only rows whose dollars,
    units and acv are finite and positive count.  ``products`` names each
    product's category and brand.  Products sold in one year only are launched or
    delisted.  For the others, dollars = acv x units per acv x dollars per unit,
    and the change is shared out by the logarithms of these three ratios, which
    leaves no remainder."""
    measures = ("dollars", "units", "acv")
    for c in measures:
        sales = sales.where((F.col(c) > 0) & (F.col(c) < float("inf")))
    sums = [
        F.sum(F.when(F.col("t").between(*weeks), F.col(c))).alias(f"{c}{year}")
        for year, weeks in enumerate((first_year, second_year), 1) for c in measures
    ]
    years = sales.groupBy("upc_id").agg(*sums).where("dollars1 is not null or dollars2 is not null").join(products, "upc_id")
    before, after = F.col("dollars1"), F.col("dollars2")
    # The logarithmic mean of both years' dollars; log1p keeps it exact for nearly equal ones.
    mean = F.when(before == after, before).otherwise((after - before) / F.log1p((after - before) / before))

    def log_ratio(c: str) -> Column:
        return F.log(F.col(f"{c}2") / F.col(f"{c}1"))

    parts = {
        "before": before,
        "after": after,
        "launched": F.when(before.isNull(), after),
        "delisted": F.when(after.isNull(), -before),
        "distribution": mean * log_ratio("acv"),
        "velocity": mean * (log_ratio("units") - log_ratio("acv")),
        "price": mean * (log_ratio("dollars") - log_ratio("units")),
    }
    return years.groupBy(*FIT).agg(*[F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()])


def growth_league(draws: DataFrame) -> DataFrame:
    """Rank all fits by growth: the share of draws above 0 and the expected rank.

    A fit's expected rank is 1 plus the chance of each other fit to beat it.  With
    every draw weighing 1 / its fit's draws, these chances add up to the weight
    above each of its own draws, equal ones by half, so one sort of all draws
    replaces the comparison of all pairs.  NaN and missing draws are left out."""
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    counts = cut_lineage(draws.where(usable).groupBy(*FIT, "value").agg(F.count(F.lit(1)).alias("n")))
    growing = F.sum(F.when(F.col("value") > 0, F.col("n")).otherwise(0)) / F.sum("n")
    fits = counts.groupBy(*FIT).agg(F.sum("n").alias("n_draws"), growing.alias("p_growing"))
    same_fit = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in FIT]
    shares = counts.alias("c").join(fits.alias("f"), same_fit).select("f.*", "value", (F.col("n") / F.col("n_draws")).alias("share"))
    values = weight_below(shares.groupBy("value").agg(F.sum("share").alias("weight")), "value", "weight")
    # Against itself a fit wins half of the time, which the sum over all draws includes.
    rank = fits.agg(F.count(F.lit(1))).scalar() + 0.5 - F.sum(F.col("share") * (F.col("below") + F.col("weight") / 2))
    return shares.join(values, "value").groupBy(*FIT, "n_draws", "p_growing").agg(rank.alias("expected_rank"))
