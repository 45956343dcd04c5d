"""Estimates meet their stated error bounds; mining jobs equal brute-force answers."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators.graph import connected_components, weighted_pagerank
from basketry.plans import clicks, cooccurrence, estimates, mining, sales
from basketry.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_count_min_bounds(spark, folder):
    c = tables.web_clickstreams(spark, folder)
    exact = {(r.pid1, r.pid2): r.cnt for r in clicks.viewed_pair_counts(c).collect()}
    total = sum(exact.values())
    est = {(r.pid1, r.pid2): r.est_cnt for r in estimates.approx_pair_counts_sketch(c).collect()}
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)
    assert sum(est[k] <= exact[k] + 1e-4 * total for k in exact) >= 0.99 * len(exact)


def test_heavy_hitter_bounds(spark, folder):
    c = tables.web_clickstreams(spark, folder)
    exact = {(r.pid1, r.pid2): r.cnt for r in clicks.viewed_pair_counts(c).collect()}
    total, phi = sum(exact.values()), 0.001
    top = {(r.pid1, r.pid2): r.est_cnt for r in estimates.approx_top_pairs(c, phi=phi).collect()}
    assert {k for k, v in exact.items() if v >= phi * total} <= set(top)
    assert all(exact[k] >= phi * total / 2 for k in top)
    assert all(abs(top[k] - exact[k]) <= phi * total / 2 for k in top)


def test_distinct_customer_estimates(spark, folder):
    s, p = tables.store_sales(spark, folder), tables.product_dim(spark, folder)
    exact = {(r.pid1, r.pid2): r.cnt for r in sales.sold_together_by_customers(s, p, min_customers=None).collect()}
    est = {(r.pid1, r.pid2): r.est_customers for r in estimates.approx_distinct_customers_per_pair(s, p).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_sampled_support_is_repeatable(spark, folder):
    s = tables.store_sales(spark, folder)
    a = sorted(cooccurrence.sampled_pair_support(s, 0.5, seed=3).collect())
    b = sorted(cooccurrence.sampled_pair_support(s, 0.5, seed=3).collect())
    assert a == b and len(a) > 0


def test_size_quantiles_hold_rank(spark, folder):
    s = tables.store_sales(spark, folder)
    sizes = sorted(r.n for r in s.where("ss_ticket_number IS NOT NULL").groupBy("ss_ticket_number").agg(F.count("*").alias("n")).collect())
    b = len(sizes)
    for r in cooccurrence.approx_basket_size_quantiles(s).collect():
        lo, hi = sizes.index(r.size) + 1, b - sizes[::-1].index(r.size)
        assert lo - 0.01 * b <= r.q * b <= hi + 0.01 * b


def test_frequent_itemsets_brute_force(spark):
    # Made-up tickets: frequent sets of several sizes.
    baskets = [[1, 2, 3], [1, 2, 3], [1, 2, 3, 4], [1, 2], [2, 3], [4, 5], [4, 5], [4, 5, 1], [1], [3, 3, 2]]
    rows = [(t, i) for t, items in enumerate(baskets) for i in items]
    sales_df = spark.createDataFrame(rows, "ss_ticket_number long, ss_item_sk long")
    got = {tuple(r.items): r.support for r in mining.frequent_itemsets(sales_df, min_fraction=0.3).collect()}
    sets = [set(b) for b in baskets]
    min_count = max(3, math.ceil(0.3 * len(sets)))
    expected = {}
    universe = sorted(set().union(*sets))
    for size in range(1, len(universe) + 1):
        for combo in itertools.combinations(universe, size):
            n = sum(set(combo) <= s for s in sets)
            if n >= min_count:
                expected[combo] = n
    assert got == expected
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in mining.itemset_rules(sales_df, 0.3, 0.0).collect()}
    assert rules[((1, 2), 3)] == pytest.approx(expected[(1, 2, 3)] / expected[(1, 2)])


def test_graph_algorithms_on_made_up_edges(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (5, 6, 2), (7, 9, 4), (6, 9, 1)], "src long, dst long, w long")
    comps = {r.node: r.component for r in connected_components(edges).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 5, 9: 5}
    ranks = {r.node: r.rank for r in weighted_pagerank(edges).collect()}
    nodes = sorted(ranks)
    ix = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in edges.collect():
        w[ix[r.src], ix[r.dst]] += r.w
        w[ix[r.dst], ix[r.src]] += r.w
    p = w / w.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * p.T, np.full(len(nodes), 0.15 / len(nodes)))
    for v in nodes:
        assert ranks[v] == pytest.approx(exact[ix[v]], rel=1e-6)


def test_components_read_all_edges_once(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(100, 130)] + [(7, 129), (50, 7), (50, 60), (300, 200), (200, 250)]
    frame = type(spark.range(0))
    sizes, keep = [], frame.checkpoint

    def checkpoint(df, *args):
        kept = keep(df, *args)
        if kept.columns == ["_u", "_v"]:
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    comps = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "src long, dst long")).collect()}
    assert comps == {i: 7 for i in [7, 50, 60, *range(100, 131)]} | {i: 200 for i in (200, 250, 300)}
    assert sizes[0] == 2 * len(chain) and sum(sizes[1:]) < sizes[0] / 2 and sizes[-1] == 0


def test_sampled_support_accuracy(spark, folder):
    s = tables.store_sales(spark, folder)
    exact = {(r.pid1, r.pid2): r.support for r in cooccurrence.ticket_pair_support(s, 1).collect()}
    fraction = 0.5
    est = {(r.pid1, r.pid2): r.est_support for r in cooccurrence.sampled_pair_support(s, fraction, seed=11).collect()}
    assert set(est) <= set(exact)
    for k, v in exact.items():
        if v >= 30 and k in est:
            assert abs(est[k] - v) <= 4 * math.sqrt(v * (1 - fraction) / fraction)


def test_distinct_viewer_estimates(spark, folder):
    c = tables.web_clickstreams(spark, folder)
    exact = {
        r.item: r.v
        for r in c.where("wcs_item_sk IS NOT NULL").groupBy(F.col("wcs_item_sk").alias("item"))
        .agg(F.countDistinct("wcs_user_sk").alias("v")).collect()
    }
    est = {r.item: r.est_viewers for r in cooccurrence.approx_distinct_viewers_per_item(c).collect()}
    assert set(est) == set(exact)
    assert sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items()) >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= 0.15 * v + 2 for k, v in exact.items())
