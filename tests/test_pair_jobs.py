"""Pair jobs over small made-up sales and clicks that hold one very large ticket."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.operators.pairs import join_items
from basketry.plans.cooccurrence import cross_sell_top_k, pair_association_rules, pair_revenue, viewed_vs_sold_pairs
from basketry.plans.offers import customer_offers
from basketry.sources.tables import STORE_SALES, WEB_CLICKSTREAMS


def rows_of(schema, rows):
    return [tuple(row.get(f.name) for f in schema.fields) for row in rows]


def random_sales(seed):
    rnd = random.Random(seed)
    lines = [(0, i) for i in range(0, 40, 1 + seed)] + [(rnd.randrange(1, 60), rnd.randrange(45)) for _ in range(250)]
    return [
        {"ss_ticket_number": t, "ss_line": n, "ss_item_sk": i, "ss_quantity": rnd.choice([1, 2, -1, None]), "ss_sales_price": Decimal(rnd.randrange(1000)) / 100}
        for n, (t, i) in enumerate(lines)
    ]


def tickets_of(sales):
    tickets = {}
    for row in sales:
        amounts = tickets.setdefault(row["ss_ticket_number"], Counter())
        amounts[row["ss_item_sk"]] += (row["ss_quantity"] or 0) * row["ss_sales_price"]
    return tickets


@pytest.mark.parametrize("seed,least", [(0, 2), (1, 2), (1, 1)])
def test_revenue_includes_the_largest_ticket(spark, seed, least):
    sales, expected = random_sales(seed), {}
    for amounts in tickets_of(sales).values():
        for a, b in itertools.combinations(sorted(amounts), 2):
            n, revenue = expected.get((a, b), (0, 0))
            expected[a, b] = n + 1, revenue + amounts[a] + amounts[b]
    found = pair_revenue(spark.createDataFrame(rows_of(STORE_SALES, sales), STORE_SALES), least, block=16)
    assert {(r.pid1, r.pid2): (r.tickets, r.revenue) for r in found.collect()} == {p: v for p, v in expected.items() if v[0] >= least}


@pytest.mark.parametrize("seed,least", [(0, 2), (1, 2), (1, 1)])
def test_views_are_compared_with_the_largest_ticket(spark, seed, least):
    rnd, sales = random.Random(seed), random_sales(seed)
    clicks = [{"wcs_click_sk": n, "wcs_user_sk": rnd.randrange(50), "wcs_item_sk": rnd.randrange(45)} for n in range(200)]
    visitors = {}
    for row in clicks:
        visitors.setdefault(row["wcs_user_sk"], set()).add(row["wcs_item_sk"])
    viewed = Counter(p for s in visitors.values() if len(s) <= 6 for p in itertools.combinations(sorted(s), 2))
    sold = Counter(p for s in tickets_of(sales).values() for p in itertools.combinations(sorted(s), 2))
    frames = [spark.createDataFrame(rows_of(s, rows), s) for s, rows in ((WEB_CLICKSTREAMS, clicks), (STORE_SALES, sales))]
    found = {(r.pid1, r.pid2): (r.viewed, r.sold) for r in viewed_vs_sold_pairs(*frames, least, max_items=6, block=16).collect()}
    assert found == {p: (viewed[p], sold[p]) for p in viewed.keys() | sold.keys() if viewed[p] >= least or sold[p] >= least}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_no_task_gets_all_rows_of_a_common_item(spark, monkeypatch, how):
    monkeypatch.setattr("basketry.operators.pairs.PAIRS_PER_TASK", 1000)
    # Half of the rows hold item 0.
    rows = spark.range(0, 8000, 1, 8).select("id", (F.col("id") % 2 * F.col("id")).alias("item"))
    side = spark.range(0, 4000).select(F.col("id").alias("item"), *[F.lit(1).alias("known")] * (how != "left_semi"))
    found = join_items(rows, side, "item", how)
    assert found.exceptAll(rows.join(side, "item", how).select(found.columns)).count() == 0
    assert found.count() == (8000 if how == "left" else 6000)
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) < 2000


@pytest.mark.parametrize("job", [cross_sell_top_k, customer_offers, pair_association_rules])
def test_pairs_decide_the_number_of_tasks_of_the_last_step(spark, monkeypatch, job):
    monkeypatch.setattr("basketry.operators.pairs.PAIRS_PER_TASK", 1000)
    # Tickets k and k + 50 hold the same 40 items, and every line has its own customer.
    k, item = F.col("id") % 100, F.col("id") % 50 * 100 + F.floor(F.col("id") / 100)
    sales = spark.range(0, 4000).select(k.alias("ss_ticket_number"), item.alias("ss_item_sk"), F.col("id").alias("ss_customer_sk"))
    made = job(sales).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == {cross_sell_top_k: 20000, customer_offers: 40000, pair_association_rules: 78000}[job]
    assert len(made) > 30
