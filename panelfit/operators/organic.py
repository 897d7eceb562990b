"""Growth of brands net of price, distribution and seasons, one model per category.

ln(units) = level of the product + season of the week + growth of the brand x
years since the product's start + price effect x ln(price) + distribution
effect x ln(acv), by least squares with unit penalties on all but the levels.

The levels drop out by centring each product.  Growths of different brands
never meet in a row, so each brand can be solved for its own growth, which leaves
a system of the 54 shared coefficients whose parts add up over brands.
No step therefore holds more than a batch of products' weeks and one such system per category.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.schemas import FIT
from panelfit.session import cut_lineage, ship_package_code

SEASONS = 52
#: Shared coefficients: the seasons, then the effects of price and distribution.
SHARED = SEASONS + 2
#: Sums of products are kept for growth, the shared coefficients and ln(units), in this order:
#: the upper triangle of a symmetric matrix, row by row, so growth's own row comes first.
SIZE = SHARED + 2
UPPER = np.triu_indices(SIZE)
PRODUCT = [*FIT, "upc_id"]


def _week_cells(rows: DataFrame) -> DataFrame:
    """Each product's weeks as numbers of rows, means and centred products of
    price, distribution and units, so repeated rows never gather in one task."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("dollars", "units", "acv")]
    logs = rows.where(finite[0] & finite[1] & finite[2]).select(
        *FIT, "upc_id", "t", (F.col("time_since_start") / SEASONS).alias("x"),
        F.log(F.col("dollars") / F.col("units")).alias("p"), F.log("acv").alias("a"), F.log("units").alias("y"),
    )
    n = F.count(F.lit(1))
    return logs.groupBy(*FIT, "upc_id", "t").agg(
        n.cast("double").alias("n"), F.first("x").alias("x"), *[F.avg(c).alias(c) for c in "pay"],
        *[(F.covar_pop(a, b) * n).alias(a + b) for a, b in ("pp", "pa", "aa", "py", "ay")],
    )


def _starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """The places where another group of sorted ``rows`` begins."""
    new = np.arange(len(rows)) == 0
    for key in keys:
        values = rows[key].to_numpy()
        missing = pd.isna(values)
        new[1:] |= (values[1:] != values[:-1]) & ~(missing[1:] & missing[:-1])
    return np.flatnonzero(new)


def _fit_sums(weeks: pd.DataFrame) -> pd.DataFrame:
    """Each fit's sums of products over the rows of whole products, centred by product."""
    n, season = weeks["n"].to_numpy(), (weeks["t"].to_numpy() - 1) % SEASONS
    values = np.zeros((len(weeks), SIZE))
    values[np.arange(len(weeks)), 1 + season] = 1
    values[:, 0], values[:, SEASONS + 1 :] = weeks["x"], weeks[["p", "a", "y"]]
    products = _starts(weeks, PRODUCT)
    means = np.add.reduceat(values * n[:, None], products) / np.add.reduceat(n, products)[:, None]
    values -= np.repeat(means, np.diff(products, append=len(weeks)), axis=0)
    # What differs between the rows of one week.
    p, a, y = range(SEASONS + 1, SIZE)
    places = {"pp": (p, p), "pa": (p, a), "aa": (a, a), "py": (p, y), "ay": (a, y)}
    fits = _starts(weeks, list(FIT))
    within = np.add.reduceat(weeks[list(places)].to_numpy(), fits)
    found = []
    for first, end, more in zip(fits, [*fits[1:], len(weeks)], within):
        sums = (values[first:end] * n[first:end, None]).T @ values[first:end]
        for place, value in zip(places.values(), more):
            sums[place] += value
        found.append(sums[UPPER])
    return weeks.iloc[fits][list(FIT)].assign(sums=found)


def _sums_of_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """:func:`_fit_sums` of sorted rows, a product at the end of a batch waiting for its other weeks."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            last = _starts(rows, PRODUCT)[-1]
            rest = rows.iloc[last:]
            if last:
                yield _fit_sums(rows.iloc[:last])
    if rest is not None:
        yield _fit_sums(rest)


def _whole(sums: np.ndarray) -> np.ndarray:
    """The symmetric matrix of an upper triangle."""
    matrix = np.zeros((SIZE, SIZE))
    matrix[UPPER] = sums
    return matrix + np.triu(matrix, 1).T


def _added(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Arrays of ``sums`` added place by place, combined before the shuffle."""
    places = sums.select(*keys, F.posexplode("sums").alias("place", "value")).groupBy(*keys, "place").agg(F.sum("value").alias("value"))
    return places.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda s: s["value"]).alias("sums"))


def organic_growth(rows: DataFrame) -> DataFrame:
    """(category, brand, growth, price_effect, distribution_effect) from panel rows
    with ``time_since_start``.  Rows with a missing, NaN or infinite measure are left out."""
    ship_package_code()
    keys = "thg_category string, brand_id long"

    # Sorted by fit, the products of one are next to each other, and a large fit still spans several tasks.
    weeks = _week_cells(rows).repartitionByRange(*PRODUCT).sortWithinPartitions(*PRODUCT)
    brands = cut_lineage(_added(weeks.mapInPandas(_sums_of_batches, f"{keys}, sums array<double>"), list(FIT)))

    def without_growth(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = {}
        for batch in batches:
            for category, flat in zip(batch["thg_category"], batch["sums"]):
                own = flat[:SIZE]
                left[category] = left.get(category, 0) + flat - np.outer(own, own)[UPPER] / (own[0] + 1)
        yield pd.DataFrame({"thg_category": list(left), "sums": list(left.values())})

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for flat in batch["sums"]:
                sums = _whole(flat)[1:-1, 1:]
                found.append(np.linalg.solve(sums[:, :-1] + np.eye(SHARED), sums[:, -1]))
            yield pd.DataFrame({"thg_category": batch["thg_category"], "shared": found})

    categories = _added(brands.mapInPandas(without_growth, "thg_category string, sums array<double>"), ["thg_category"])
    shared = categories.mapInPandas(solve, "thg_category string, shared array<double>")
    # The brand's growth against itself, the shared coefficients and ln(units).
    own = F.slice("sums", 1, SIZE)
    explained = F.aggregate(F.zip_with(F.slice("own", 2, SHARED), "shared", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    growth = (F.element_at("own", SIZE) - explained) / (F.element_at("own", 1) + 1)
    return brands.withColumn("own", own).join(shared, "thg_category").select(
        *FIT, growth.alias("growth"), F.element_at("shared", SEASONS + 1).alias("price_effect"), F.element_at("shared", SEASONS + 2).alias("distribution_effect")
    )
