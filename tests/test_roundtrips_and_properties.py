"""Round trips of the file formats and brute-force checks of the skew-safe operators."""

import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelfit.operators.ranking import expand_copies, global_position, prefix_within
from panelfit.operators.series import keep_longest_run, label_runs
from panelfit.schemas import CHAIN_LINES_SCHEMA, OBS_SCHEMA
from panelfit.sources import chains, sinks
from panelfit.sources import model_inputs as mi


def _random_panel(seed=7, products=40):
    """Small made-up series with gaps, restated weeks and exact copies."""
    rng = random.Random(seed)
    rows, next_id = [], 1
    for upc in range(1, products + 1):
        weeks = sorted(rng.sample(range(1, 30), rng.randint(1, 20)))
        for t in weeks:
            for _ in range(1 if rng.random() > 0.2 else rng.randint(2, 3)):
                copies = 1 if rng.random() > 0.15 else 2
                for _ in range(copies):
                    rows.append((next_id, upc, t, 1.0, 1.0, 1.0, None, None))
                next_id += 1
    return rows


def _brute_runs(rows):
    by_upc = {}
    for r in rows:
        by_upc.setdefault(r[1], []).append(r)
    labelled, kept = [], []
    for upc, rs in by_upc.items():
        rs = sorted(rs, key=lambda r: (r[2], r[0]))
        run, prev, runs = 0, None, {}
        for r in rs:
            if prev is None or r[2] != prev + 1:
                run += 1
            prev = r[2]
            labelled.append((r[0], upc, run))
            runs.setdefault(run, []).append(r[0])
        best = max(sorted(runs), key=lambda k: (len(runs[k]), -k))
        kept.extend((upc, o) for o in runs[best])
    return sorted(labelled), sorted(kept)


def test_runs_match_brute_force(spark):
    rows = _random_panel()
    df = spark.createDataFrame(rows, OBS_SCHEMA).repartition(5)
    want_labels, want_kept = _brute_runs(rows)
    got_labels = sorted((r.obs_id, r.upc_id, r.run) for r in label_runs(df).collect())
    assert got_labels == want_labels
    got_kept = sorted((r.upc_id, r.obs_id) for r in keep_longest_run(df).collect())
    assert got_kept == want_kept


def test_kept_weeks_are_consecutive(spark):
    df = spark.createDataFrame(_random_panel(11), OBS_SCHEMA)
    by_upc = {}
    for r in keep_longest_run(df).collect():
        by_upc.setdefault(r.upc_id, []).append(r.t)
    for weeks in by_upc.values():
        weeks.sort()
        assert weeks == list(range(weeks[0], weeks[0] + len(weeks)))


def test_prefix_within_small_blocks(spark):
    rng = random.Random(3)
    rows = [(g, o, rng.randint(1, 5)) for g in range(4) for o in rng.sample(range(-50, 500), 30)]
    rows += [(9, o, 1) for o in (-(1 << 62), -3, 0, 1 << 40, (1 << 62) + 5)]
    df = spark.createDataFrame(rows, "g int, o long, w long")
    for order_bits in (3, 10, 63):
        got = {(r.g, r.o): r.prefix for r in prefix_within(df, ["g"], "o", "w", block_bits=3, order_bits=order_bits).collect()}
        for g, o, _ in rows:
            assert got[(g, o)] == sum(w for g2, o2, w in rows if g2 == g and o2 < o)


def test_global_position_matches_sort(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 9), i) for i in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = [(r.a, r.b) for r in global_position(df, ["a", "b"]).orderBy("position").collect()]
    assert got == sorted(rows)


def test_expand_copies_splits_large_counts(spark):
    df = spark.createDataFrame([("x", 5), ("y", 2000)], "k string, n long")
    out = expand_copies(df, "n", chunk=64).groupBy("k").agg(F.count(F.lit(1)).alias("c"), F.max("copy").alias("m")).collect()
    assert {r.k: (r.c, r.m) for r in out} == {"x": (5, 4), "y": (2000, 1999)}


# Made-up model input text with the layouts the parser must accept: a break
# after '<-', a vector across lines, a bare scalar, NA and e notation.
ODD_INPUT = """N_obs <-
3
t <- c(1,
2, 3)
upc_id <- c(1.00000000017e+11, 100000000017, 100000000018)
brand_id <- c(7, 7, 7)
dollars <- c(1.5, NA, 2e3)
N_upc <- c(2)
"""


def test_parser_accepts_layouts(spark):
    df = spark.createDataFrame([("fits/A B/7_X.R", ODD_INPUT)], "path string, content string")
    r = mi.parse_model_inputs(df).collect()[0]
    assert (r.thg_category, r.stem, r.brand_id, r.N_upc, r.N_obs) == ("A B", "7_X", 7, 2, 3)
    assert r.t == [1, 2, 3] and r.upc_id == [100000000017, 100000000017, 100000000018]
    assert r.dollars == [1.5, None, 2000.0] and r.units is None
    checks = mi.check_model_inputs(df).collect()[0]
    assert not checks.fields_ok and not checks.valid and checks.brand_ok


def test_rdump_round_trip_through_files(spark, tmp_path):
    inputs = spark.createDataFrame(
        [("A B", 7, "7_X_Y", 2, 3, [1, 2, 5], [0, 1, 0], [1, 1, 2], [701, 702, 805], [11, 11, 12],
          [0.1, 1e-7, 123456.789], [1.0, 2.0, 3.0], [5.5, None, 7.0], [None, 2.5, float("nan")], [2, 1])],
        "thg_category string, brand_id long, stem string, N_upc int, N_obs int, t array<int>, time_since_start array<int>, "
        "upc_in_brand array<int>, obs_id array<bigint>, upc_id array<bigint>, dollars array<double>, units array<double>, "
        "acv array<double>, avgunitprice array<double>, obs_per_upc array<int>",
    )
    root = str(tmp_path / "fits")
    sinks.write_rdump_files(inputs, root)
    sinks.write_rdump_files(inputs, root)  # a retry rewrites the same file
    assert os.listdir(os.path.join(root, "A B")) == ["7_X_Y.R"]
    back = mi.parse_model_inputs(mi.read_model_input_tree(spark, root)).collect()[0]
    src = inputs.collect()[0]
    assert back.path == "A B/7_X_Y.R" and back.brand_id == 7
    for field in ("N_upc", "N_obs", "t", "time_since_start", "upc_in_brand", "obs_id", "upc_id", "dollars", "units", "obs_per_upc"):
        assert back[field] == src[field], field
    assert back.acv == [5.5, None, 7.0]
    assert back.avgunitprice[:2] == [None, 2.5] and back.avgunitprice[2] != back.avgunitprice[2]
    checks = mi.check_model_inputs(sinks.model_input_documents(inputs)).collect()[0]
    assert checks.valid


def test_chain_files_round_trip(spark, tmp_path):
    rows = [("C/5_B_1.csv", 1, "# c"), ("C/5_B_1.csv", 2, "lp__,brand_g"), ("C/5_B_1.csv", 3, "1,2"), ("C/5_B_1.csv", 4, "3,inf")]
    table = spark.createDataFrame(rows, CHAIN_LINES_SCHEMA)
    root = str(tmp_path / "chains")
    os.makedirs(os.path.join(root, "C"))
    with open(os.path.join(root, "C", "5_B_1.csv"), "w") as f:
        f.write("\n".join(r[2] for r in rows) + "\n")
    from_files = sorted(tuple(r) for r in chains.parse_chain_draws(chains.read_chain_files(spark, root)).collect())
    from_table = sorted(tuple(r) for r in chains.parse_chain_draws(table).collect())
    assert from_files == from_table
    assert ("C", "5_B", 1, 2, "brand_g", float("inf")) in from_table


def test_one_large_chain_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "C").mkdir()
    lines = ["# made up", "a,b"] + [f"{i},{i * 2}" for i in range(70_000)]
    (tmp_path / "C" / "1_X_2.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "C" / "1_X_1.csv").write_text("b,a\r\n7,-1\r\n7\r\n8,-2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        table = chains.read_chain_files(spark, str(tmp_path))
        read = sorted((r.line_no, r.line) for r in table.where("path like '%2.csv'").collect())
        draws = sorted((r.pooled_draw, r.chain, r.draw, r.value) for r in chains.pool_chains(table).where("name = 'a'").collect())
        assert table.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read == list(enumerate(lines, start=1))
    assert draws == [(1, 1, 1, -1.0), (2, 1, 3, -2.0)] + [(i + 3, 2, i + 1, float(i)) for i in range(70_000)]


def test_pooled_files_align_each_by_its_own_header(spark, tmp_path):
    root = tmp_path / "pooled" / "TEA"
    root.mkdir(parents=True)
    (root / "2_Ab_Co.csv").write_text("lp__,brand_growth,upc_level.1\n-1,0.5,3\n-2,0.7,4\n")
    (root / "3_Cd.csv").write_text("lp__,upc_level.1,brand_growth\n-1,9,0.1\n")
    rows = sorted(tuple(r) for r in chains.read_pooled_draws(spark, str(tmp_path / "pooled")).collect())
    assert ("TEA", "2_Ab_Co", None, 2, "brand_growth", 0.7) in rows
    assert ("TEA", "3_Cd", None, 1, "upc_level.1", 9.0) in rows
    assert len(rows) == 9


def test_pooled_csv_round_trip(spark, tmp_path):
    draws = spark.createDataFrame(
        [("TEA", "2_Ab", c, d, n, float(c * 10 + d) if n != "upc_l.2" else float("nan"))
         for c in (1, 2) for d in (1, 2, 3) for n in ("lp__", "brand_g", "upc_l.1", "upc_l.2", "upc_l.10")],
        "thg_category string, stem string, chain int, draw int, name string, value double",
    )
    sinks.write_pooled_csv(draws, str(tmp_path / "pooled"))
    text = (tmp_path / "pooled" / "TEA" / "2_Ab.csv").read_text()
    assert text.splitlines()[0] == "brand_g,lp__,upc_l.1,upc_l.2,upc_l.10"
    back = chains.read_pooled_draws(spark, str(tmp_path / "pooled"))
    got = sorted((r.draw, r.name, r.value) for r in back.collect() if r.name != "upc_l.2")
    want = sorted((c * 3 - 3 + d, n, float(c * 10 + d)) for c in (1, 2) for d in (1, 2, 3) for n in ("lp__", "brand_g", "upc_l.1", "upc_l.10"))
    assert got == want
    assert all(r.value != r.value for r in back.collect() if r.name == "upc_l.2")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 12), st.integers(1, 2)), min_size=1, max_size=40))
def test_longest_run_property(spark, cells):
    """Random (product, week, copies) cells; obs ids are assigned in order."""
    rows, next_id = [], 1
    for upc, t, copies in cells:
        for _ in range(copies):
            rows.append((next_id, upc, t, 1.0, 1.0, 1.0, None, None))
        next_id += 1
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    want_labels, want_kept = _brute_runs(rows)
    assert sorted((r.upc_id, r.obs_id) for r in keep_longest_run(df).collect()) == want_kept
    assert sorted((r.obs_id, r.upc_id, r.run) for r in label_runs(df).collect()) == want_labels


def test_rewriting_one_fit_keeps_the_others(spark, tmp_path):
    schema = "thg_category string, stem string, chain int, draw int, name string, value double"
    first = spark.createDataFrame([("A", "1_X", 1, 1, "lp__", 1.0), ("A", "2_Y", 1, 1, "lp__", 2.0)], schema)
    refit = spark.createDataFrame([("A", "1_X", 1, 1, "lp__", 9.0), ("A", "1_X", 2, 1, "lp__", 8.0)], schema)
    path = str(tmp_path / "draws")
    sinks.write_pooled_draws(first, path)
    sinks.write_pooled_draws(refit, path)
    got = sorted((r.stem, r.chain, r.value) for r in sinks.read_pooled_draw_table(spark, path).collect())
    assert got == [("1_X", 1, 9.0), ("1_X", 2, 8.0), ("2_Y", 1, 2.0)]
    # Nothing stored is deleted: the first version of 1_X is still on disk.
    assert spark.read.parquet(f"{path}/draws").count() == 4


def test_scanned_paths_decode_spaces_plus_and_accents(spark, tmp_path):
    folder = tmp_path / "fits" / "TEA & C+O"
    folder.mkdir(parents=True)
    (folder / "9_Cåfé_Co.R").write_text("N_obs <- 0\n")
    paths = [r.path for r in mi.read_model_input_tree(spark, str(tmp_path / "fits")).collect()]
    assert paths == ["TEA & C+O/9_Cåfé_Co.R"]


def test_work_list_files(spark, tmp_path):
    from panelfit.sources.worklist import read_work_list, read_work_list_files

    # A made-up work list with an empty line, a lone quote and a repeat.
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "data_p00_aa").write_text('store://b/fits/TEA/2_Ab.R\n"\n\nstore://b/fits/TEA/2_Ab.R\n')
    lines = read_work_list_files(spark, str(tmp_path / "lists"))
    assert sorted((r.list_name, r.line_no, r.line) for r in lines.collect())[:2] == [
        ("data_p00_aa", 1, "store://b/fits/TEA/2_Ab.R"), ("data_p00_aa", 2, '"')
    ]
    kept = sorted((r.line_no, r.path) for r in read_work_list(lines).collect())
    assert kept == [(1, "store://b/fits/TEA/2_Ab.R"), (4, "store://b/fits/TEA/2_Ab.R")]
