"""Every job that carries a DuckDB statement of its result, compared with it on sf0.01."""

import pytest

from panelfit.plans import fit_jobs, growth_jobs, prepare_jobs, quality_jobs, stream_jobs, summary_jobs
from tests.support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

MODULES = [prepare_jobs, fit_jobs, summary_jobs, quality_jobs, stream_jobs, growth_jobs]
CASES = [
    (module, attr[: -len("_SQL")].lower())
    for module in MODULES
    for attr in sorted(vars(module))
    if attr.endswith("_SQL") and callable(getattr(module, attr[: -len("_SQL")].lower(), None))
]


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_cases_found():
    assert len(CASES) >= 55


@pytest.mark.parametrize("module, name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, con, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.01"))
    cols, want = duck_rows(con, getattr(module, name.upper() + "_SQL"))
    assert df.columns == list(cols)
    assert_same_rows(spark_rows(df), want, name)
