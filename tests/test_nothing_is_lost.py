"""Fits without or with very long names, late and repeated observations, and
missing inputs: nothing may be dropped without a word.  All rows are made up."""

import datetime
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelfit.operators import fitting as fit
from panelfit.operators import summary
from panelfit.plans.pipeline import run_fit, run_summarize
from panelfit.schemas import OBS_SCHEMA
from panelfit.sources.sinks import read_summary_table, write_rdump_files, write_version
from panelfit.streaming import validate
from panelfit.streaming.common import read_batches, read_table_stream, write_batch
from tests.test_fitting_and_streams import _inputs


def _named(spark):
    """Two fits without a name and one with a name of 300 characters, all in one category."""
    some = _inputs(spark).where("thg_category = 'A'")
    stems = [(1, None), (2, None), (3, "3_" + "é" * 300)]
    rows = [some.withColumns({"brand_id": F.lit(b).cast("long"), "stem": F.lit(s).cast("string")}) for b, s in stems]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def _model(data, rng, num_samples, num_warmup, **_):
    return {"brand_growth": np.full(num_samples, float(data["brand_id"][0])), "upc_level": np.ones((num_samples, data["N_upc"]))}


def test_unnamed_and_long_named_fits_pass_all_stages(spark, tmp_path):
    _named(spark).write.parquet(str(tmp_path / "inputs"))
    write_rdump_files(_named(spark), str(tmp_path / "files"))
    assert len(os.listdir(tmp_path / "files" / "A")) == 3
    run_fit(spark, str(tmp_path / "inputs"), _model, str(tmp_path / "fit"), n_chains=2, num_samples=4, num_warmup=0)
    out = run_summarize(spark, str(tmp_path / "fit" / "draws"), str(tmp_path / "inputs"), str(tmp_path / "out"))
    assert sorted((r.brand_id, r.mean) for r in out["brands"].collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_a_model_that_returns_too_many_draws_fails(spark):
    result = fit.fit_groups(_inputs(spark), lambda data, rng, n, w, **_: {"lp__": np.zeros(n + 3)}, n_chains=1, num_samples=5)
    runs = fit.runs_of(result).collect()
    assert {r.status for r in runs} == {"failed"} and all("(8,)" in r.error for r in runs)


def test_draws_without_an_input_fail_whatever_is_read(spark):
    draws = spark.createDataFrame([("A", "1_X", 1, 1, "upc_level.1", 1.0), ("A", "9_Z", 1, 1, "upc_level.1", 1.0)], "thg_category string, stem string, chain int, draw int, name string, value double")
    paired = summary.pair_draws_with_inputs(draws, _inputs(spark).select("thg_category", "stem", "brand_id"))
    with pytest.raises(PySparkException, match="A/9_Z"):
        paired.select("value").collect()


def test_versions_with_other_columns_read_back_whole(spark, tmp_path):
    path = str(tmp_path / "table")
    write_version(spark.createDataFrame([("A", 1.0)], "thg_category string, growth double"), path, ["thg_category"])
    write_version(spark.createDataFrame([("B", 2.0, 3.0)], "thg_category string, growth double, share double"), path, ["thg_category"])
    assert sorted((r.thg_category, r.growth, r.share) for r in read_summary_table(spark, path).collect()) == [("A", 1.0, None), ("B", 2.0, 3.0)]


@pytest.fixture
def no_small_tables(spark):
    """Joins as planned for tables too large to send to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_rows_of_one_batch_are_read_by_many_tasks(spark, tmp_path, no_small_tables):
    path = str(tmp_path / "table")
    write_batch(spark.range(800).repartition(8), 0, path)
    write_batch(spark.range(800).repartition(8), 0, path)
    rows = read_batches(spark, path)
    assert rows.count() == 800 and rows.select(F.spark_partition_id()).distinct().count() > 1


def test_the_newest_batches_are_found_without_sorting_their_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    write_batch(spark.range(5), 0, path)
    write_batch(spark.range(7), 0, path)
    rows = read_batches(spark, path)
    assert rows.count() == 7 and "SortAggregate" not in rows._jdf.queryExecution().executedPlan().toString()


def test_late_and_repeated_observations_are_validated_once(spark, tmp_path):
    def row(obs_id, day, dollars=5.0):
        values = {"obs_id": obs_id, "upc_id": 10, "t": 1, "dollars": dollars, "units": 1.0, "acv": 1.0, "avgunitprice": 1.0, "loaded_at": datetime.datetime(2024, 3, day)}
        return tuple(values[f.name] for f in OBS_SCHEMA.fields)

    upcs = spark.createDataFrame([(10, 7)], "upc_id long, brand_id long")
    brands = spark.createDataFrame([(7,)], "brand_id long")
    # A new row; only repeats of it; a row loaded 18 days before the newest, and a bad one.
    for batch in ([row(1, 20)], [row(1, 20), row(1, 20)], [row(2, 2), row(3, 21, -1.0)]):
        spark.createDataFrame(batch, OBS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "obs_table.parquet"))
        stream = read_table_stream(spark, str(tmp_path), "obs_table")
        validate.start_validation(stream, upcs, brands, str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(r.obs_id for r in validate.read_clean(spark, str(tmp_path / "out")).collect()) == [1, 2]
    assert [r.obs_id for r in validate.read_quarantine(spark, str(tmp_path / "out")).collect()] == [3]
    assert sorted(map(tuple, validate.read_validation(spark, str(tmp_path / "out")).collect())) == [(1, 3, None), (2, 1, None), (3, 1, "bad_dollars")]
