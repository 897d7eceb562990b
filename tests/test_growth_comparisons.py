"""What drives growth, how brands compare and how precise estimates are, against plain loops over all rows."""

import math

import numpy as np
import pandas as pd
import pytest

from panelfit.operators.diagnostics import effective_draws
from panelfit.operators.growth import growth_drivers, growth_league
from panelfit.operators.organic import _sums_of_batches, organic_growth
from panelfit.operators.ranking import weight_below

NAN = float("nan")


def test_drivers_of_hand_made_sales(spark):
    sales = [  # made up: product 1 grows by distribution alone, 2 is launched, 3 delisted, 4 doubles its price
        (1, 1, 10.0, 5.0, 1.0), (1, 2, 20.0, 10.0, 2.0), (2, 2, 7.0, 1.0, 1.0), (3, 1, 4.0, 1.0, 1.0), (4, 1, 6.0, 3.0, 1.0), (4, 2, 12.0, 3.0, 1.0),
        (1, 2, NAN, 1.0, 1.0), (2, 1, 5.0, None, 1.0), (3, 2, 5.0, 1.0, 0.0), (4, 3, 99.0, 1.0, 1.0), (5, 1, float("inf"), 1.0, 1.0),
    ]
    sales = spark.createDataFrame(sales, "upc_id long, t int, dollars double, units double, acv double")
    products = spark.createDataFrame([(i, "TEA", 9) for i in range(1, 6)], "upc_id long, thg_category string, brand_id long")
    [row] = growth_drivers(sales, products, (1, 1), (2, 2)).collect()
    assert (row.before, row.after, row.launched, row.delisted) == (20.0, 39.0, 7.0, -4.0)
    np.testing.assert_allclose([row.distribution, row.velocity, row.price], [10.0, 0.0, 6.0], atol=1e-9)


def test_league_equals_the_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    fits = {("TEA", 1): [0.5, 0.5, -1.0], ("TEA", None): [0.5], ("", 1): list(np.round(rng.normal(size=40), 1)), ("COOKIES", 2): [float("inf"), 0.0, -0.0]}
    rows = [(c, b, float(v)) for (c, b), values in fits.items() for v in [*values, NAN]] + [("GONE", 3, NAN), ("GONE", 3, None)]
    got = {(r.thg_category, r.brand_id): r for r in growth_league(spark.createDataFrame(rows, "thg_category string, brand_id long, value double")).collect()}
    assert got.keys() == fits.keys()
    for fit, own in fits.items():
        lost = [np.mean([(b > a) + (a == b) / 2 for a in own for b in other]) for rival, other in fits.items() if rival != fit]
        assert got[fit].n_draws == len(own) and got[fit].p_growing == pytest.approx(np.mean(np.array(own) > 0))
        assert got[fit].expected_rank == pytest.approx(1 + sum(lost))
    assert sum(r.expected_rank for r in got.values()) == pytest.approx(10)


def test_weight_below_over_many_ranges(spark):
    rows = spark.range(1000).selectExpr("id * 7 % 1000 as v", "double(id % 3) as w").repartition(7)
    got = weight_below(rows, "v", "w").orderBy("v").collect()
    np.testing.assert_allclose([r.below for r in got], np.cumsum([0.0, *[r.w for r in got[:-1]]]))


def _worth(chains):
    """Effective draws and standard error by plain sums over every lag."""
    m, n = len(chains), len(chains[0])
    means = [sum(c) / n for c in chains]
    a = [sum(sum((c[i] - u) * (c[i + k] - u) for i in range(n - k)) / n for c, u in zip(chains, means)) / m for k in range(n)]
    v = a[0] + (np.var(means, ddof=1) if m > 1 else 0)
    rho = [1.0] + [1 - (a[0] * n / (n - 1) - a[k]) / v for k in range(1, n)]
    total, smallest, j = 0.0, math.inf, 0
    while 2 * j + 1 < n and (pair := rho[2 * j] + rho[2 * j + 1]) > 0:
        smallest = min(smallest, pair)
        total, j = total + smallest, j + 1
    effective = m * n / max(2 * total - 1, 1 / math.log10(m * n))
    return effective, np.std(np.concatenate(chains), ddof=1) / math.sqrt(effective)


def test_effective_draws_equal_plain_sums(spark):
    rng = np.random.default_rng(2)
    cases = {
        "walk": rng.normal(size=(3, 50)).cumsum(axis=1), "noise": rng.normal(size=(4, 33)), "swing": np.resize([1.0, -1.1, 0.9], (2, 9)), "single": rng.normal(size=(1, 4)),
        "short": rng.normal(size=(2, 3)), "flat": np.ones((2, 5)), "gap": [[1.0, NAN, 2.0, 3.0]], "uneven": [[1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.0, 4.0, 5.0]],
    }
    rows = [("TEA", "s", name, c, d, float(v)) for name, chains in cases.items() for c, own in enumerate(chains) for d, v in enumerate(own)]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    got = {r.name: r for r in effective_draws(spark.createDataFrame(rows, "thg_category string, stem string, name string, chain int, draw int, value double")).collect()}
    assert got.keys() == cases.keys()
    for name, chains in cases.items():
        assert (got[name].chains, got[name].draws) == (len(chains), sum(map(len, chains)))
        if name in ("short", "flat", "gap", "uneven"):
            assert got[name].effective is None and got[name].error is None
        else:
            np.testing.assert_allclose([got[name].effective, got[name].error], _worth([list(c) for c in chains]))


def test_organic_growth_equals_one_dense_system(spark):
    rng = np.random.default_rng(3)
    rows = [
        (f"C{upc % 2}", upc % 5, upc, int(t), int(t - 90), *np.exp(rng.normal(size=3)).tolist())
        for upc in range(20) for t in np.repeat(np.arange(90, 170), rng.integers(0, 3, 80))
    ]
    odd = [("C0", 0, 0, 91, 1, NAN, 1.0, 1.0), ("C0", 0, 0, 91, 1, 1.0, 1.0, None), ("C1", 1, 1, 91, 1, 1.0, 1.0, float("inf"))]
    names = "thg_category string, brand_id long, upc_id long, t int, time_since_start int, dollars double, units double, acv double"
    got = organic_growth(spark.createDataFrame(rows + odd, names)).collect()
    assert len(got) == len({r[:2] for r in rows})
    for category in ("C0", "C1"):
        own = [r for r in rows if r[0] == category]
        x = np.zeros((len(own), 20 + 52 + 5 + 2))
        for i, (_, brand, upc, t, since, dollars, units, acv) in enumerate(own):
            x[i, upc] = x[i, 20 + (t - 1) % 52] = 1
            x[i, 72 + brand] = since / 52
            x[i, 77:] = math.log(dollars / units), math.log(acv)
        penalty = np.diag([0.0] * 20 + [1.0] * 59)
        solved = np.linalg.lstsq(x.T @ x + penalty, x.T @ np.log([r[6] for r in own]), rcond=None)[0]
        for r in (r for r in got if r.thg_category == category):
            np.testing.assert_allclose([r.growth, r.price_effect, r.distribution_effect], [solved[72 + r.brand_id], *solved[77:]], atol=1e-9)


def test_products_of_a_fit_are_summed_together_however_batches_are_cut():
    rng = np.random.default_rng(7)
    keys = [("TEA", b, u, t) for b, u in [(1, 1), (1, 2), (2, 2), (None, 3), (None, 4)] for t in range(1, 7)]
    weeks = pd.DataFrame(keys, columns=["thg_category", "brand_id", "upc_id", "t"]).assign(n=1.0, **{c: rng.normal(size=len(keys)) for c in ("x", "p", "a", "y", "pp", "pa", "aa", "py", "ay")})
    [whole, last] = _sums_of_batches([weeks])
    assert [len(whole), len(last)] == [3, 1]
    want = np.sum([*whole["sums"], *last["sums"]], axis=0)
    for size in (1, 4, 11):
        parts = pd.concat(_sums_of_batches(weeks.iloc[i : i + size] for i in range(0, len(weeks), size)))
        np.testing.assert_allclose(np.sum(list(parts["sums"]), axis=0), want, atol=1e-9)
        assert set(parts["brand_id"].dropna()) == {1, 2}
