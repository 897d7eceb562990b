"""Models that plug into :func:`panelfit.operators.fitting.fit_groups`.

A model is a function ``fit_fn(data, rng, num_samples, num_warmup, **options)``
returning parameter name -> draws.  Names starting with ``brand`` are brand
parameters; ``upc<base>`` vectors (one element per product, in first-appearance
order) are product parameters.  These models ship with the library:

* :func:`trend_model` - a conjugate Bayesian linear trend of log units, sampled
  exactly (no MCMC), useful as a real baseline and for smoke runs;
* :func:`checksum_model` - deterministic pseudo-draws computed from the input,
  so a whole fit/summarize run can be verified value by value;
* :func:`growth_model` - one growth per fit, drawn from its exact posterior;
* :func:`stumbling_model` - fails on chosen chains, to rehearse restarts.
"""

from __future__ import annotations

import numpy as np


def _first_appearance(upc_id: np.ndarray):
    seen = {}
    for u in upc_id:
        if u not in seen:
            seen[u] = len(seen)
    return list(seen.keys())


def checksum_model(data, rng, num_samples, num_warmup=0, chain=1, seed=561, **_):
    """Deterministic draws from the input's own sizes and totals.

    ``noise(k) = ((chain*7919 + draw*104729 + k*1299709 + seed) mod 2001 - 1000) / 1000``
    in integer arithmetic; ``lp__ = noise(0)``, ``brand_size = N_obs + noise(brand_id)``
    and per product ``u`` (i-th by first appearance)
    ``upc_length.i = obs_per_upc[i] + noise(u)``,
    ``upc_units.i = sum of u's non-null units + noise(u + 1)``.
    ``rng`` is not used.
    """
    draws = np.arange(1, num_samples + 1, dtype=np.int64)

    def noise(k):
        raw = (chain * 7919 + draws * 104729 + int(k) * 1299709 + seed) % 2001
        return (raw - 1000) / 1000.0

    n_obs = int(data["N_obs"] or 0)
    brand_id = int(data["brand_id"][0]) if len(data["brand_id"]) else 0
    upc_id = np.asarray(data["upc_id"] if data["upc_id"] is not None else [], dtype=object)
    units = np.asarray(data["units"] if data["units"] is not None else [], dtype=object)
    per_upc = list(data["obs_per_upc"] if data["obs_per_upc"] is not None else [])
    products = [u for u in _first_appearance(upc_id) if u is not None]
    n_upc = int(data["N_upc"] or 0)
    lengths = np.full((num_samples, n_upc), np.nan)
    totals = np.full((num_samples, n_upc), np.nan)
    for i in range(n_upc):
        if i >= len(products):
            continue
        u = int(products[i])
        mask = upc_id == products[i]
        total = float(sum(float(x) for x in units[mask] if x is not None and not np.isnan(x)))
        if i < len(per_upc) and per_upc[i] is not None:
            lengths[:, i] = per_upc[i] + noise(u)
        totals[:, i] = total + noise(u + 1)
    return {
        "lp__": noise(0),
        "brand_size": n_obs + noise(brand_id),
        "upc_length": lengths,
        "upc_units": totals,
    }


def trend_model(data, rng, num_samples, num_warmup=0, prior_scale=10.0, **_):
    """Bayesian log-unit trend with a shared brand growth rate.

    ``log(units) = upc_level[product] + brand_growth * time_since_start + e``,
    ``e ~ N(0, sigma^2)``, with a Normal-Inverse-Gamma prior (coefficients
    N(0, prior_scale^2 * sigma^2), sigma^2 ~ InvGamma(1, 1)).  The posterior is
    conjugate, so draws are exact and independent; ``num_warmup`` is ignored.
    Rows with non-positive or missing units are left out.
    """
    units = np.asarray(data["units"], dtype="float64")
    tss = np.asarray(data["time_since_start"], dtype="float64")
    upc_id = np.asarray(data["upc_id"])
    products = _first_appearance(upc_id)
    ok = np.isfinite(units) & (units > 0) & np.isfinite(tss)
    y = np.log(units[ok])
    index = {u: i for i, u in enumerate(products)}
    cols = np.array([index[u] for u in upc_id[ok]], dtype=int)
    k = len(products)
    X = np.zeros((len(y), k + 1))
    X[np.arange(len(y)), cols] = 1.0
    X[:, k] = tss[ok]
    precision0 = np.eye(k + 1) / prior_scale**2
    precision = X.T @ X + precision0
    cov = np.linalg.inv(precision)
    mean = cov @ (X.T @ y)
    a = 1.0 + len(y) / 2.0
    b = 1.0 + 0.5 * float(y @ y - mean @ precision @ mean)
    sigma2 = b / rng.gamma(a, 1.0, size=num_samples)
    chol = np.linalg.cholesky(cov)
    z = rng.standard_normal((num_samples, k + 1))
    beta = mean + (z @ chol.T) * np.sqrt(sigma2)[:, None]
    return {
        "brand_growth": beta[:, k],
        "upc_level": beta[:, :k],
        "sigma": np.sqrt(sigma2),
    }


def growth_model(data, rng, num_samples, num_warmup=0, **_):
    """One growth for all products of a fit, drawn from its exact posterior.

    ``ln(units) = level[product] + brand_growth * time_since_start + e`` with
    flat priors on levels, growth and the log of the error variance, which
    gives ``brand_growth`` a Student t distribution around the least-squares growth."""
    y, x = np.log(np.asarray(data["units"], float)), np.asarray(data["time_since_start"], float)
    _, product = np.unique(np.asarray(data["upc_id"]), return_inverse=True)
    sizes = np.bincount(product)
    x, y = (v - (np.bincount(product, v) / sizes)[product] for v in (x, y))
    df, growth = len(y) - len(sizes) - 1, (x @ y) / (x @ x)
    scale = np.sqrt(((y - growth * x) ** 2).sum() / df / (x @ x))
    return {"brand_growth": growth + scale * rng.standard_t(df, num_samples)}


def stumbling_model(data, rng, num_samples, num_warmup=0, chain=1, attempt=1, **_):
    """Fails on some chains and attempts, to rehearse restarts: where the brand
    id + 3 x chain + 6 x attempt is divisible by 29.  Else all draws of its one
    parameter are the number of observations + the attempt."""
    brand_id = data["fit_brand_id"]
    if (int(brand_id or 0) + 3 * chain + 6 * attempt) % 29 == 0:
        raise RuntimeError(f"chain {chain} of attempt {attempt} stumbled")
    return {"brand_size": np.full(num_samples, float(data["N_obs"]) + attempt)}
