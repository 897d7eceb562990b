"""Jobs whose result is an estimate, checked against exact values within their tolerance."""

import math

from pyspark.sql import functions as F

from panelfit.plans import fit_jobs, prepare_jobs, quality_jobs, summary_jobs
from panelfit.sources.tables import read_table
from tests.support import data_dir


def test_approx_panel_counts(spark):
    folder = data_dir("sf0.01")
    exact = {r.stage_no: r for r in prepare_jobs.panel_counts(spark, folder).collect()}
    for r in prepare_jobs.approx_panel_counts(spark, folder).collect():
        e = exact[r.stage_no]
        assert r.rows == e.rows and r.stage == e.stage
        for got, want in ((r.upcs, e.upcs), (r.brands, e.brands)):
            assert (got == want) if want < 100 else abs(got - want) <= 0.05 * want


def _quantile(sorted_values, q):
    h = (len(sorted_values) - 1) * q
    lo = math.floor(h)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (h - lo) * (sorted_values[hi] - sorted_values[lo])


def _close_in_rank(values, v, q, slack=0.01):
    share = sum(1 for x in values if x <= v) / len(values)
    if q - slack <= share <= q + slack:
        return True
    return _quantile(values, max(q - slack, 0)) <= v <= _quantile(values, min(q + slack, 1))


def test_approx_upc_dollar_quantiles(spark):
    folder = data_dir("sf0.01")
    totals = sorted(r.total_dollars for r in prepare_jobs.upc_checks(spark, folder).collect())
    rows = sorted(prepare_jobs.approx_upc_dollar_quantiles(spark, folder).collect())
    assert [r.q for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a.total_dollars <= b.total_dollars for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert _close_in_rank(totals, r.total_dollars, r.q)


def test_approx_posterior_quantiles(spark):
    folder = data_dir("sf0.01")
    exact = {(r.level, r.thg_category, r.entity_id, r.parameter): r for r in summary_jobs.summarize_posteriors(spark, folder).collect()}
    approx = summary_jobs.approx_posterior_quantiles(spark, folder).collect()
    assert len(approx) == len(exact)
    resolved = summary_jobs.resolve_upc_ids(spark, folder)
    values = {}
    for r in resolved.where(~F.isnan("value")).collect():
        values.setdefault(("upc", r.thg_category, r.upc_id, r.base), []).append(r.value)
    for r in approx:
        key = (r.level, r.thg_category, r.entity_id, r.parameter)
        assert math.isclose(r.mean, exact[key].mean, rel_tol=1e-9, abs_tol=1e-12)
        if key in values:
            vs = sorted(values[key])
            assert _close_in_rank(vs, r.low, 0.1) and _close_in_rank(vs, r.high, 0.9)


def test_heavy_products(spark):
    folder = data_dir("sf0.01")
    obs = read_table(spark, folder, "obs_table")
    n = obs.count()
    counts = {r.upc_id: r["count"] for r in obs.groupBy("upc_id").count().collect()}
    got = {r.upc_id: r for r in quality_jobs.heavy_products(spark, folder).collect()}
    for upc, c in counts.items():
        if c >= 0.01 * n:
            assert upc in got
        if c < 0.005 * n:
            assert upc not in got
    for upc, r in got.items():
        assert abs(r.rows_est - counts[upc]) <= 0.001 * n and math.isclose(r.share, r.rows_est / n)


def test_changed_fit_inputs_statuses(spark):
    folder = data_dir("sf0.01")
    rows = fit_jobs.changed_fit_inputs(spark, folder).collect()
    current = {(r.thg_category, r.stem) for r in prepare_jobs.prepare_fit_inputs(spark, folder).collect()}
    stored = {(r.thg_category, r.stem) for r in fit_jobs.parse_model_inputs(spark, folder).collect()}
    got = {(r.thg_category, r.stem): r.status for r in rows}
    assert set(got) == current | stored
    for key, status in got.items():
        if key not in stored:
            assert status == "new"
        elif key not in current:
            assert status == "removed"
        else:
            assert status in ("same", "changed")


def test_render_parses_back_to_prepared_inputs(spark):
    from panelfit.sources import model_inputs as mi

    folder = data_dir("sf0.01")
    docs = prepare_jobs.render_model_inputs(spark, folder)
    back = {(r.thg_category, r.stem): r for r in mi.parse_model_inputs(docs).collect()}
    for r in prepare_jobs.prepare_fit_inputs(spark, folder).collect():
        b = back[(r.thg_category, r.stem)]
        for field in ("brand_id", "N_upc", "N_obs", "t", "time_since_start", "upc_in_brand", "obs_id", "upc_id", "dollars", "units", "acv", "avgunitprice", "obs_per_upc"):
            assert b[field] == r[field], field
    assert all(v.valid for v in mi.check_model_inputs(docs).collect())


def test_changed_fit_inputs_brute_force(spark):
    folder = data_dir("sf0.01")
    fields = ("t", "time_since_start", "dollars", "units", "acv", "obs_id", "upc_id", "avgunitprice", "upc_in_brand", "N_upc", "N_obs", "obs_per_upc")
    from panelfit.sources import model_inputs as mi

    stored = {(r.thg_category, r.stem): r for r in mi.parse_model_inputs(read_table(spark, folder, "model_input_files"), keep_brand_vector=True).collect()}
    current = {(r.thg_category, r.stem): r for r in prepare_jobs.prepare_fit_inputs(spark, folder).collect()}

    def same(a, b):
        def eq(x, y):
            if isinstance(x, float) and isinstance(y, float) and x != x and y != y:
                return True
            return x == y

        for f in fields:
            x, y = a[f], b[f]
            if isinstance(x, list) or isinstance(y, list):
                if x is None or y is None or len(x) != len(y) or not all(eq(p, q) for p, q in zip(x, y)):
                    return False
            elif not eq(x, y):
                return False
        return b["brand_ids"] == [a["brand_id"]] * a["N_obs"]

    got = {(r.thg_category, r.stem): r.status for r in fit_jobs.changed_fit_inputs(spark, folder).collect()}
    for key in set(stored) & set(current):
        assert got[key] == ("same" if same(current[key], stored[key]) else "changed"), key


def test_run_report_text_brute_force(spark):
    folder = data_dir("sf0.1")

    def render(s):
        if s is None:
            return None
        h = int(s // 3600)
        m = int((s % 3600) // 60)
        return f"{h}:{m:02d}:{s % 60:05.2f}"

    report = {(r.fit_path, r.attempt): r for r in fit_jobs.fit_run_report(spark, folder).collect()}
    for r in fit_jobs.run_report_text(spark, folder).collect():
        src = report[(r.fit_path, r.attempt)]
        assert (r.half_text, r.all_text) == (render(src.half_seconds), render(src.all_seconds))


def test_wide_summaries_match_long(spark):
    folder = data_dir("sf0.01")
    long_rows = summary_jobs.summarize_brands(spark, folder).collect()
    wide = {(r.brand_id, r.thg_category): r for r in summary_jobs.brand_summary_wide(spark, folder).collect()}
    assert len(wide) == len({(r.brand_id, r.thg_category) for r in long_rows})
    for r in long_rows:
        w = wide[(r.brand_id, r.thg_category)]
        assert (w[f"{r.parameter}_low"], w[f"{r.parameter}_mean"], w[f"{r.parameter}_high"]) == (r.low, r.mean, r.high)
    upcs = summary_jobs.upc_summary_wide(spark, folder)
    assert upcs.count() == len({(r.upc_id, r.thg_category) for r in summary_jobs.summarize_upcs(spark, folder).collect()})
