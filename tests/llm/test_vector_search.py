"""Exact and approximate vector search against numpy, on vectors made up for the tests."""

import numpy as np

from panelfit.llm import tree_search
from panelfit.llm.search import exact_top_k
from panelfit.llm.tree_search import tree_top_k

ODD = [(1000, None), (1001, [1.0, None] + [0.0] * 6), (1002, [float("nan")] * 8), (1003, [float("inf")] + [0.0] * 7), (None, [1.0] * 8), (1005, [0.0] * 8)]


def _vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    return [(i, (centres[i % 12] + 0.3 * rng.normal(size=8)).astype(np.float32).astype(float).tolist()) for i in range(900)] + [(900 + i, [0.5] * 8) for i in range(40)]


def _truth(vectors, asked, k):
    return {i: [j for _, j in sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in vectors if j != i)[:k]] for i, v in vectors if i % asked == 0}


def _lists(result):
    lists = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append(r.vec_id)
    return lists


def test_exact_search_of_integers_with_ties(spark):
    whole = [(i, [int(x * 4) for x in v]) for i, v in _vectors()]
    table = spark.createDataFrame([*whole, (1, None)], "vec_id long, embedding array<long>")
    assert _lists(exact_top_k(table, table.where("vec_id % 50 = 0"), 5, shard_rows=100)) == _truth(whole, 50, 5)


def test_products_beyond_double_precision_are_exact(spark):
    table = spark.createDataFrame([(0, [2**40, 1]), (1, [2**20, 3]), (2, [2**20, 2]), (3, [2**62, 0])], "vec_id long, embedding array<long>")
    got = {(r.query_id, r.vec_id): r.score for r in exact_top_k(table, table.where("vec_id = 0"), 5).collect()}
    assert got == {(0, 1): 2**60 + 3, (0, 2): 2**60 + 2, (0, 3): 2**63 - 1}


def test_tree_search_reaches_its_recall(spark):
    vectors = _vectors()
    table = spark.createDataFrame([*vectors, *ODD], "vec_id long, embedding array<double>")
    got, want = _lists(tree_top_k(table, table.where("vec_id % 20 = 0"), 10)), _truth(vectors, 20, 10)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.93 * 10 * len(want)


def test_tree_search_fills_every_list_from_small_leaves(spark):
    table = spark.createDataFrame(_vectors(), "vec_id long, embedding array<double>")
    # So low a share is reached with one leaf, which holds fewer vectors than are asked for.
    got = _lists(tree_top_k(table, table.where("vec_id % 20 = 0"), 200, recall=0.01))
    assert len(got) == 47 and all(len(v) == 200 for v in got.values())


def test_queries_of_a_crowded_leaf_are_dealt_into_panels(spark, monkeypatch):
    table = spark.createDataFrame(_vectors(), "vec_id long, embedding array<double>")
    whole = _lists(tree_top_k(table, table, 5))
    most, search = [], tree_search.search_cells

    def watched(candidates, queries, cell, *rest, **named):
        most.append(max(r["count"] for r in queries.groupBy(*cell).count().collect()))
        return search(candidates, queries, cell, *rest, **named)

    monkeypatch.setattr(tree_search, "LEAF_ROWS", 20)
    monkeypatch.setattr(tree_search, "search_cells", watched)
    assert _lists(tree_top_k(table, table, 5)) == whole and most[0] <= 50


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame(ODD + [(0, [1.0] * 8), (20, [2.0] * 8)], "vec_id long, embedding array<double>")
    for search in (exact_top_k, tree_top_k):
        assert {(r.query_id, r.vec_id) for r in search(few, few.where("vec_id in (0, 20)"), 9).collect()} >= {(0, 20), (20, 0)}
        assert search(few.limit(0), few.limit(0), 9).count() == 0
