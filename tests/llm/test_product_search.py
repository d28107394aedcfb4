"""The highest inner products of made-up vectors, against all products worked out one by one."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import product_search
from fleetlens.llm.product_search import highest_products

SCHEMA = "vec_id long, embedding array<double>, id string, size string, score long"


def plain(vectors, queries, k, scale=256):
    def whole(v):
        if not v or any(x is None or not math.isfinite(x) for x in v):
            return None
        return [math.floor(x * scale) for x in v]
    usable = [(i, w) for i, v in vectors if i is not None and (w := whole(v))]
    found = []
    for i, v in queries:
        if i is None or not (q := whole(v)):
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, w, strict=True)), j) for j, w in usable if j != i and len(w) == len(q))
        found += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scored[:k])]
    return sorted(found)


def table(spark, rows):
    # The last columns have names that the search uses itself.
    return spark.createDataFrame([(i, v, "a", "b", 1) for i, v in rows], SCHEMA).repartition(3)


def clustered(n, spread, seed=3):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    return [(i, [c + spread * rng.gauss(0, 1) for c in centres[i % 6]]) for i in range(n)]


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_results_are_those_of_all_products(spark, spread):
    rows = clustered(600, spread)
    rows += [(1000 + i, rows[0][1]) for i in range(90)]  # one vector many times: ties
    rows += [(2000, None), (2001, []), (2002, [1.0, None]), (2003, [math.nan] * 8), (2004, [math.inf] * 8), (None, rows[1][1]),
             (2005, [0.0] * 8), (2006, [1.0, -2.0]), (2007, [3.0, 1.0]), (2008, [5.0]), (3, rows[3][1])]
    queries = [r for r in rows if r[0] is None or r[0] % 7 == 0 or r[0] >= 2000]
    got = highest_products(table(spark, rows), table(spark, [*queries, queries[0]]), block=40)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, queries, 5)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2 ** 20 + i), float(-(2 ** 19) - 3 * i)]) for i in range(40)]
    got = highest_products(table(spark, rows), table(spark, rows[:5]), k=3)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, rows[:5], 3)


def test_far_groups_are_not_sent(spark):
    """With tight clusters most pairs of groups can't matter, and the summaries say so."""
    rows = product_search.whole_vectors(table(spark, clustered(600, 0.01)))
    pivots = product_search.pivots_of(rows, 40)
    groups = product_search.summaries(product_search.grouped(rows, pivots), 6)
    wanted = product_search.needed(groups, groups, pivots[8], pivots[8])
    assert wanted.any(1).all() and wanted.mean() < 0.5


def test_empty_tables(spark):
    empty, full = table(spark, []), table(spark, clustered(20, 1.0))
    assert highest_products(empty, empty).count() == highest_products(full, empty).count() == highest_products(empty, full).count() == 0
    alone = full.where("vec_id = 1").withColumn("n", F.lit(1))
    assert highest_products(alone, alone).count() == 0
