"""Operators against hand-worked cases and brute-force Python versions on small made-up rows."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.functions.columns import max_basket_size, max_basket_size_col
from basketry.operators.caps import cap_rows
from basketry.operators.keys import with_basket_key
from basketry.operators.pairs import (
    blocked_self_join,
    distinct_pairs,
    pair_support,
    position_pairs,
    target_pair_counts,
    text_pair_counts,
)
from basketry.operators.sequence import key_runs, time_sessions

# Made-up baskets of 6, 4 and 2 lines, with repeats, numbers as text and a basket without a number.
LINES = [("40", v) for v in ("9", "10", "10", "2", "x", "10")] + [(None, v) for v in "bba7"] + [("5", "3"), ("5", "30")]


def rows_df(spark, rows, basket_type="string"):
    data = [(b, v, i) for i, (b, v) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, f"basket {basket_type}, item string, seq long")
    return with_basket_key(df, "basket")


def reducer_pairs(values):
    """Brute force: sort as UTF-8 bytes, emit every position pair."""
    s = sorted(values, key=lambda x: x.encode("utf-8"))
    return [(s[i], s[j]) for i in range(len(s)) for j in range(i + 1, len(s))]


@pytest.mark.parametrize("budget,expected", [(0, 1), (1, 2), (3, 3), (6, 4), (10, 5), (500, 32), (780, 40), (2147483647, 65536)])
def test_max_basket_size(spark, budget, expected):
    assert max_basket_size(budget) == expected
    got = spark.range(1).select(max_basket_size_col(F.lit(budget)).alias("x")).first().x
    assert got == expected


def test_negative_budget_is_rejected():
    with pytest.raises(ValueError):
        max_basket_size(-1)


# Total pairs of these lines under each policy and budget, worked out by hand.
POLICY_TOTALS = {
    0: {"wrap": 0, "drop": 0, "generic": 1, "head": 0},
    1: {"wrap": 1, "drop": 1, "generic": 1, "head": 3},
    3: {"wrap": 2, "drop": 1, "generic": 7, "head": 7},
    6: {"wrap": 7, "drop": 7, "generic": 7, "head": 13},
    10: {"wrap": 7, "drop": 7, "generic": 22, "head": 17},
}


@pytest.mark.parametrize("budget", sorted(POLICY_TOTALS))
@pytest.mark.parametrize("policy", ["wrap", "drop", "generic", "head"])
def test_policies_on_small_baskets(spark, budget, policy):
    rows = rows_df(spark, LINES)
    kept = cap_rows(rows, budget, policy, [F.col("seq"), F.col("item")])
    counts = text_pair_counts(kept, "item")
    total = counts.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    assert total == POLICY_TOTALS[budget][policy]


@pytest.mark.parametrize("policy, first, last", [("wrap", 6003, 7000), ("head", 1, 3000)])
def test_huge_baskets_under_a_large_budget(spark, policy, first, last):
    """Baskets over 3,000 lines are cut in chunks; null keys and smaller baskets are left alone."""
    rows = [(None, i // 7, str(i)) for i in range(1, 7001)] + [("small", i, "a") for i in range(3000)]
    frame = with_basket_key(spark.createDataFrame(rows, "basket string, seq long, item string").repartition(6), "basket")
    kept = cap_rows(frame, 3000 * 2999 // 2, policy, [F.col("seq"), F.col("item").cast("long")], chunk=F.floor(F.col("seq") / 50)).collect()
    assert sorted(int(r.item) for r in kept if r.basket is None) == list(range(first, last + 1))
    assert sum(r.basket == "small" for r in kept) == 3000


def test_wrap_keeps_the_tail(spark):
    kept = cap_rows(rows_df(spark, LINES), 3, "wrap", [F.col("seq")])
    pairs = {(r.pid1, r.pid2): r.cnt for r in text_pair_counts(kept, "item").collect()}
    assert pairs == {("10", "x"): 1, ("3", "30"): 1}


def test_text_order_and_duplicates(spark):
    rows = rows_df(spark, [("x", "9"), ("x", "10"), ("x", "100"), ("y", "a"), ("y", "a"), ("y", "b")])
    got = Counter({(r.pid1, r.pid2): r.cnt for r in text_pair_counts(rows, "item").collect()})
    assert got == Counter({("10", "100"): 1, ("10", "9"): 1, ("100", "9"): 1, ("a", "a"): 1, ("a", "b"): 2})


def test_null_basket_is_one_basket(spark):
    # Unnumbered tickets (NULL) form one basket, ticket 0 another.
    rows = rows_df(spark, [(None, 1), (None, 2), (0, 3), (0, 4)], "long")
    rows = rows.withColumn("item", F.col("item").cast("long"))
    got = sorted((r.pid1, r.pid2) for r in text_pair_counts(rows, "item").collect())
    assert got == [(1, 2), (3, 4)]


@pytest.mark.parametrize("seed", range(4))
def test_pair_counts_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    baskets = {}
    rows = []
    for b in range(25):
        size = rnd.choice([0, 1, 2, 5, 12, 40])
        values = [str(rnd.choice([1, 2, 3, 9, 10, 11, 100, 137])) for _ in range(size)]
        baskets[b] = values
        rows += [(str(b), v) for v in values]
    expected = Counter()
    for values in baskets.values():
        expected.update(reducer_pairs(values))
    df = rows_df(spark, rows)
    got = Counter({(r.pid1, r.pid2): r.cnt for r in text_pair_counts(df, "item").collect()})
    assert got == expected
    # Emitting the pairs one by one gives the same multiset.
    emitted = Counter((r.pid1, r.pid2) for r in position_pairs(df, "item", "seq").collect())
    assert emitted == expected


def test_blocked_self_join_spreads_a_hot_basket(spark):
    rows = spark.range(0, 300).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    joined = blocked_self_join(rows, ["k"], "v", block=16)
    assert joined.count() == 300 * 299 // 2
    assert joined.where(F.col("l_v") >= F.col("r_v")).count() == 0


@pytest.mark.parametrize("block", [16, 1000])
def test_pairs_decide_the_number_of_tasks(spark, monkeypatch, block):
    monkeypatch.setattr("basketry.operators.pairs.PAIRS_PER_TASK", 1000)
    rows = spark.range(0, 2000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    made = blocked_self_join(rows, ["k"], "v", block=block).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 50 * 40 * 39 // 2
    assert max(r["count"] for r in made) < 6000


@pytest.mark.parametrize("options", [{}, {"min_support": 2}, {"best": 3}, {"groups": ["k"]}])
def test_pairs_decide_the_number_of_tasks_that_count_them(spark, monkeypatch, options):
    monkeypatch.setattr("basketry.operators.pairs.PAIRS_PER_TASK", 1000)
    # Baskets k and k + 50 hold the same 40 items.
    rows = spark.range(0, 4000).select((F.col("id") % 100).alias("k"), (F.col("id") % 50 * 100 + F.floor(F.col("id") / 100)).alias("v"))
    made = pair_support(rows, "v", ["k"], **options).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 50 * 40 * 39 // 2 * (2 if "groups" in options else 1)
    assert len(made) > 30 and max(r["count"] for r in made) < 3000


@pytest.mark.parametrize("seed", range(2))
def test_the_largest_basket_is_looked_up(spark, seed):
    rnd = random.Random(seed)
    rows = [(0, i) for i in range(0, 40, 1 + seed)] + [(rnd.randrange(1, 60), rnd.randrange(45)) for _ in range(250)]
    df, sets = spark.createDataFrame(rows, "ticket long, item long"), {}
    for t, i in rows:
        sets.setdefault(t, set()).add(i)
    expected = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s), 2))
    found = pair_support(df, "item", ["ticket"], 2, block=16)
    assert {(r.pid1, r.pid2): r.support for r in found.collect()} == {k: v for k, v in expected.items() if v >= 2}
    found = {(r.pid1, r.pid2): r.support for r in pair_support(df, "item", ["ticket"], best=3, block=16).collect()}
    assert len(found) < len(expected) and found.items() <= expected.items()

    def best(pairs):
        partners = {}
        for (a, b), n in pairs.items():
            partners.setdefault(a, []).append((-n, b))
            partners.setdefault(b, []).append((-n, a))
        return {i: sorted(p)[:3] for i, p in partners.items()}

    assert best(found) == best(expected)


def test_targets_miss_partners_that_sort_before(spark):
    rows = rows_df(spark, [("u", "10"), ("u", "42"), ("u", "9")])
    rows = rows.withColumn("item", F.col("item").cast("long"))
    got = {(r.pid1, r.pid2): r.cnt for r in target_pair_counts(rows, "item", [42]).collect()}
    assert got == {(42, 9): 1}


@pytest.mark.parametrize("seed", range(3))
def test_distinct_pairs_and_support(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(20), rnd.choice([1, 2, 3, 4, 5, 6, None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "ticket long, item long")
    sets = {}
    for t, i in rows:
        if i is not None:
            sets.setdefault(t, set()).add(i)
    expected = Counter()
    for s in sets.values():
        expected.update(itertools.combinations(sorted(s), 2))
    got = Counter((r.pid1, r.pid2) for r in distinct_pairs(df, "item", ["ticket"]).collect())
    assert got == expected
    support = {(r.pid1, r.pid2): r.support for r in pair_support(df, "item", ["ticket"], 3).collect()}
    assert support == {k: v for k, v in expected.items() if v >= 3}


def test_runs_cross_chunks(spark):
    # Keys a a b b b a c c with two-line chunks: runs must be stitched across chunk borders.
    keys = list("aabbbacc")
    df = spark.createDataFrame([("f", i + 1, k) for i, k in enumerate(keys)], "file string, line long, key string")
    runs = key_runs(df, ["file"], "line", "key", chunk_rows=2).orderBy("line").collect()
    assert [r._idx for r in runs] == list(range(1, 9))
    assert [r._run for r in runs] == [1, 1, 3, 3, 3, 6, 7, 7]


def test_sessions_cross_buckets(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    minutes = [0, 10, 40, 71, 200, 230, 231]  # gaps 10, 30 (continues), 31 (splits), 129, 30, 1
    rows = [(1, i, t0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "visitor long, click long, ts timestamp")
    got = time_sessions(df, ["visitor"], "ts", ["click"], 1800, bucket_seconds=600).orderBy("ts").collect()
    labels = [r._session for r in got]
    assert labels == [1, 1, 1, 4, 5, 5, 5]


def test_blocked_self_join_without_broadcast(spark):
    # Two heavy groups joined by shuffle instead of broadcast give the same pairs.
    rows = spark.range(0, 200).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    joined = blocked_self_join(rows, ["k"], "v", block=16, max_broadcast_baskets=0)
    assert joined.count() == 2 * (100 * 99 // 2)


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    import os

    from basketry.plans import sales
    from basketry.sources import tables

    folder = os.path.join(data_dir, "sf0.01")
    s, p = tables.store_sales(spark, folder), tables.product_dim(spark, folder)
    plain = sorted(sales.sold_together(s, p).collect())
    shuffled = sorted(sales.sold_together(s.repartition(7, F.rand(seed=1)), p.repartition(3)).collect())
    assert plain == shuffled


def test_policies_agree_when_no_basket_is_oversized(spark, data_dir):
    import os

    from basketry.plans import sales
    from basketry.sources import tables

    folder = os.path.join(data_dir, "sf0.01")
    s, p = tables.store_sales(spark, folder), tables.product_dim(spark, folder)
    counts = sales.sold_pair_counts_by_policy(s, p, max_pairs=2147483647)
    by_policy = {}
    for r in counts.collect():
        by_policy.setdefault(r.policy, set()).add((r.pid1, r.pid2, r.cnt))
    assert len(by_policy) == 4 and len({frozenset(v) for v in by_policy.values()}) == 1
