"""Set-based co-occurrence analytics: support, rules, top companions, trends and similarity.

Here a basket is a *set*: the distinct non-null products of one non-null ticket (or one visitor, one
customer, one store ticket, one day's ticket). Repeated lines count once. Every job is a self-join of
baskets with themselves (:func:`basketry.operators.pairs.distinct_pairs`), blocked for very large
baskets, with Apriori pruning of rare products when a minimum support is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date, utc_week_monday
from ..operators.pairs import (
    DEFAULT_BLOCK,
    both_in_largest,
    distinct_baskets,
    distinct_pairs,
    frequent_items,
    join_items,
    pair_support,
    sized_pair_support,
    sized_self_join,
    spread_groups,
    without_largest,
)
from ..sources import tables
from ..sources.sinks import stored_rows
from .clicks import product_clicks


def ticket_sets(sales: DataFrame) -> DataFrame:
    """``(ticket, item)`` for lines with both a ticket number and a product."""
    return sales.where(F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull()).select(
        F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item")
    )


def visitor_sets(clicks: DataFrame, max_items: int | None = None) -> DataFrame:
    """``(visitor, item)`` distinct product clicks; visitors with more than ``max_items`` distinct
    products are left out."""
    seen = product_clicks(clicks).select(
        F.col("wcs_user_sk").alias("visitor"), F.col("wcs_item_sk").alias("item")
    ).distinct()
    if max_items is None:
        return seen
    small = (
        seen.groupBy("visitor").agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") <= F.lit(max_items))
    )
    return seen.join(small.select("visitor"), ["visitor"], "left_semi")


def ticket_pair_support(sales: DataFrame, min_support: int = 2) -> DataFrame:
    """Number of tickets holding each pair of different products ``pid1 < pid2``."""
    return pair_support(ticket_sets(sales), "item", ["ticket"], min_support)


def _top_k(df: DataFrame, part: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))


def cross_sell_top_k(sales: DataFrame, k: int = 10) -> DataFrame:
    """For every product its ``k`` companions on the most tickets, ties to the smaller key."""
    pairs, formed = sized_pair_support(ticket_sets(sales), "item", ["ticket"], best=k)
    both = pairs.select(F.col("pid1").alias("item"), F.col("pid2").alias("partner"), "support").unionByName(
        pairs.select(F.col("pid2").alias("item"), F.col("pid1").alias("partner"), "support")
    )
    top = _top_k(spread_groups(both, 2 * formed, ["item"]), ["item"], [F.col("support").desc(), F.col("partner")], k)
    return top.select("item", "partner", "support", F.col("rank").cast("int"))


def pair_association_rules(sales: DataFrame, min_support: int = 2, min_confidence: float = 0.1) -> DataFrame:
    """One-to-one rules ``antecedent -> consequent`` with support, confidence and lift."""
    baskets = stored_rows(distinct_baskets(ticket_sets(sales), "item", ["ticket"]), "baskets")
    total = baskets.select("ticket").distinct().count()
    singles = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("item_support"))
    pairs, formed = sized_pair_support(baskets, "item", ["ticket"], min_support, distinct=True)
    directed = pairs.select(F.col("pid1").alias("antecedent"), F.col("pid2").alias("consequent"), "support").unionByName(
        pairs.select(F.col("pid2").alias("antecedent"), F.col("pid1").alias("consequent"), "support")
    )
    a = singles.select(F.col("item").alias("antecedent"), F.col("item_support").alias("_sa"))
    c = singles.select(F.col("item").alias("consequent"), F.col("item_support").alias("_sc"))
    directed, a = (spread_groups(side, 2 * formed, ["antecedent"]) for side in (directed, a))
    rules = directed.join(a, ["antecedent"]).withColumn("confidence", F.col("support") / F.col("_sa"))
    rules = rules.where(F.col("confidence") >= F.lit(min_confidence))
    rules, c = (spread_groups(side, 2 * formed, ["consequent"]) for side in (rules, c))
    lift = F.col("confidence") / (F.col("_sc") / F.lit(float(max(total, 1))))
    return rules.join(c, ["consequent"]).select("antecedent", "consequent", "support", "confidence", lift.alias("lift"))


def category_pair_counts(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Tickets holding both categories ``c1 < c2``; at most a handful of categories per ticket."""
    cats = items.where(F.col("i_category_id").isNotNull()).select(
        F.col("i_item_sk").alias("ss_item_sk"), F.col("i_category_id").alias("category")
    )
    lines = sales.where(F.col("ss_ticket_number").isNotNull()).join(cats, ["ss_item_sk"])
    pairs = distinct_pairs(lines.select(F.col("ss_ticket_number").alias("ticket"), "category"), "category", ["ticket"])
    return (
        pairs.groupBy(F.col("pid1").alias("c1"), F.col("pid2").alias("c2"))
        .agg(F.count(F.lit(1)).alias("tickets"))
        .select(F.col("c1").cast("int"), F.col("c2").cast("int"), "tickets")
    )


def store_top_pairs(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pairs on the most tickets of each store, ties to the smaller ``pid1``, then ``pid2``."""
    rows = sales.where(
        F.col("ss_store_sk").isNotNull() & F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull()
    ).select(F.col("ss_store_sk").alias("store"), F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item"))
    support = pair_support(rows, "item", ["store", "ticket"], 1, groups=["store"])
    top = _top_k(support, ["store"], [F.col("support").desc(), F.col("pid1"), F.col("pid2")], k)
    return top.select("store", "pid1", "pid2", "support", F.col("rank").cast("int"))


def daily_pair_counts(sales: DataFrame, min_support: int = 2) -> DataFrame:
    """Per UTC sale date, tickets of that date holding both products."""
    rows = sales.where(F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull()).select(
        utc_date("ss_sold_ts").alias("sale_date"),
        F.col("ss_ticket_number").alias("ticket"),
        F.col("ss_item_sk").alias("item"),
    )
    support = pair_support(rows, "item", ["sale_date", "ticket"], min_support, groups=["sale_date"])
    return support.select("sale_date", "pid1", "pid2", "support")


def trending_pairs(sales: DataFrame, week: dt.date | str = "2026-03-02", k: int = 20) -> DataFrame:
    """Pairs whose weekly ticket support grew most from the week before ``week`` (a Monday, UTC)."""
    start = dt.date.fromisoformat(week) if isinstance(week, str) else week
    if start.weekday() != 0:
        raise ValueError(f"week must be a Monday, got {start}")
    before = start - dt.timedelta(days=7)
    low = dt.datetime.combine(before, dt.time(), dt.timezone.utc)
    high = dt.datetime.combine(start + dt.timedelta(days=7), dt.time(), dt.timezone.utc)
    rows = (
        sales.where((F.col("ss_sold_ts") >= F.lit(low)) & (F.col("ss_sold_ts") < F.lit(high)))
        .where(F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull())
        .select(
            utc_week_monday("ss_sold_ts").alias("week"),
            F.col("ss_ticket_number").alias("ticket"),
            F.col("ss_item_sk").alias("item"),
        )
    )
    support = pair_support(rows, "item", ["week", "ticket"], 1, groups=["week"])
    now = support.where(F.col("week") == F.lit(start)).select("pid1", "pid2", "support")
    prev = support.where(F.col("week") == F.lit(before)).select("pid1", "pid2", F.col("support").alias("_prev"))
    growth = now.join(prev, ["pid1", "pid2"], "left").select(
        "pid1", "pid2", "support", (F.col("support") - F.coalesce(F.col("_prev"), F.lit(0))).alias("growth")
    )
    return (
        growth.where(F.col("growth") > 0)
        .orderBy(F.col("growth").desc(), F.col("pid1"), F.col("pid2"))
        .limit(k)
        .select("pid1", "pid2", F.col("support").cast("long"), F.col("growth").cast("long"))
    )


def pair_revenue(sales: DataFrame, min_tickets: int = 2, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``(pid1, pid2, tickets, revenue)``: what both products of a pair earned on the tickets that hold both.

    Lines equal in every column are reloads and count once. Each product's amount is added up per ticket before
    products are paired, so several lines of one don't multiply the other's. Returns subtract, and a line without a
    quantity or price earns nothing. Sums are exact decimals.

    A pair that only one ticket holds doesn't count with a ``min_tickets`` of two or more. So the pairs of the largest
    ticket aren't formed if it has more than ``block`` products: what it adds is looked up for the pairs of the others."""
    lines = sales.where(F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull()).distinct()
    amount = F.coalesce(F.col("ss_quantity").cast("decimal(10,0)") * F.col("ss_sales_price"), F.lit(0))
    rows = lines.groupBy(F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item"))
    rows = stored_rows(rows.agg(F.sum(amount).cast("decimal(27,2)").alias("amount")), "amounts")
    if min_tickets > 1:
        rows = join_items(rows, frequent_items(rows, "item", ["ticket"], min_tickets), "item", "left_semi")
        rows, _ = without_largest(rows, "item", ["ticket"], block, F.col("amount"))
    else:
        rows = rows.withColumn("_in", F.lit(None).cast("decimal(27,2)"))
    joined, formed = sized_self_join(rows, ["ticket"], "item", ["amount", "_in"], block=block)
    pairs = joined.select(
        F.col("l_item").alias("pid1"),
        F.col("r_item").alias("pid2"),
        (F.col("l_amount") + F.col("r_amount")).alias("revenue"),
        (F.col("l__in") + F.col("r__in")).alias("_in"),
    )
    tickets = F.count("*") + F.max(F.col("_in").isNotNull().cast("int"))
    revenue = F.sum("revenue") + F.coalesce(F.max("_in"), F.lit(0))
    sums = spread_groups(pairs, formed, ["pid1", "pid2"]).groupBy("pid1", "pid2")
    return sums.agg(tickets.alias("tickets"), revenue.cast("decimal(28,2)").alias("revenue")).where(F.col("tickets") >= min_tickets)


def customer_basket_pairs(sales: DataFrame, min_customers: int = 3) -> DataFrame:
    """Pairs of products both bought by at least ``min_customers`` customers, on any tickets."""
    rows = sales.where(F.col("ss_customer_sk").isNotNull() & F.col("ss_item_sk").isNotNull()).select(
        F.col("ss_customer_sk").alias("customer"), F.col("ss_item_sk").alias("item")
    )
    support = pair_support(rows, "item", ["customer"], min_customers)
    return support.select("pid1", "pid2", F.col("support").alias("customers"))


def viewed_vs_sold_pairs(
    clicks: DataFrame, sales: DataFrame, min_count: int = 2, max_items: int = 40, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Per pair, visitors who viewed both (visitor baskets up to ``max_items`` products) beside
    tickets that sold both; pairs where either count reaches ``min_count``.

    A pair that nobody viewed and only one ticket holds doesn't count with a ``min_count`` of two or more. So the pairs
    of the largest ticket aren't formed if it has more than ``block`` products: it is looked up for all other pairs."""
    seen, tickets, held = visitor_sets(clicks, max_items), distinct_baskets(ticket_sets(sales), "item", ["ticket"]), None
    if min_count > 1:
        tickets, held = without_largest(tickets, "item", ["ticket"], block)
    else:
        tickets = tickets.withColumn("_in", F.lit(None).cast("boolean"))
    seen = seen.withColumn("_in", F.lit(None).cast("boolean")) if held is None else join_items(seen, held, "item", "left")
    pairs, formed = None, 0
    for baskets, key, viewed, sold in ((seen, "visitor", 1, 0), (tickets, "ticket", 0, 1)):
        joined, n = sized_self_join(baskets, [key], "item", ["_in"], block=block)
        side = joined.select(
            F.col("l_item").alias("pid1"), F.col("r_item").alias("pid2"), F.lit(viewed).alias("viewed"), F.lit(sold).alias("sold"), both_in_largest().alias("_in")
        )
        pairs, formed = side if pairs is None else pairs.unionByName(side), formed + n
    counts = spread_groups(pairs, formed, ["pid1", "pid2"]).groupBy("pid1", "pid2")
    counts = counts.agg(F.sum("viewed").alias("viewed"), (F.sum("sold") + F.max("_in")).alias("sold"))
    return counts.where((F.col("viewed") >= F.lit(min_count)) | (F.col("sold") >= F.lit(min_count)))


def item_similarity_cosine(clicks: DataFrame, min_common: int = 2, max_items: int = 40) -> DataFrame:
    """Cosine similarity of products over the visitors who clicked them."""
    baskets = visitor_sets(clicks, max_items)
    counts = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    pairs = pair_support(baskets, "item", ["visitor"], min_common, bounded=max_items <= DEFAULT_BLOCK)
    a = counts.select(F.col("item").alias("pid1"), F.col("_n").alias("_na"))
    b = counts.select(F.col("item").alias("pid2"), F.col("_n").alias("_nb"))
    return pairs.join(a, ["pid1"]).join(b, ["pid2"]).select(
        "pid1", "pid2", F.col("support").alias("common"),
        (F.col("support") / F.sqrt(F.col("_na") * F.col("_nb"))).alias("similarity"),
    )


# Estimates.


def sampled_pair_support(sales: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Ticket support of pairs estimated from a seeded random sample of tickets.

    Each ticket is kept independently with probability ``fraction``, decided by a seeded hash of its
    number, so the same seed always keeps the same tickets wherever they are processed."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    baskets = ticket_sets(sales)
    draw = F.xxhash64(F.col("ticket"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    kept = baskets.where(draw < F.lit(fraction))
    support = pair_support(kept, "item", ["ticket"], 1)
    return support.select("pid1", "pid2", (F.col("support") / F.lit(fraction)).alias("est_support"))


def approx_distinct_viewers_per_item(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per product (HyperLogLog++, partial per task, merged)."""
    return (
        clicks.where(F.col("wcs_item_sk").isNotNull())
        .groupBy(F.col("wcs_item_sk").alias("item"))
        .agg(F.approx_count_distinct("wcs_user_sk", rsd).cast("long").alias("est_viewers"))
    )


def approx_basket_size_quantiles(
    sales: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ticket sizes (lines per non-null ticket), rank error 1/accuracy."""
    sizes = sales.where(F.col("ss_ticket_number").isNotNull()).groupBy("ss_ticket_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    qs = list(quantiles)
    got = sizes.agg(F.percentile_approx("n", qs, accuracy).alias("_v"))
    return got.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("size"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.size").cast("long").alias("size"))


# Jobs over a folder of tables.


def pair_support_job(spark: SparkSession, root: str) -> DataFrame:
    return ticket_pair_support(tables.store_sales(spark, root))


def cross_sell_top_k_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_sell_top_k(tables.store_sales(spark, root))


def pair_association_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_association_rules(tables.store_sales(spark, root))


def category_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return category_pair_counts(tables.store_sales(spark, root), tables.product_dim(spark, root))


def store_top_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return store_top_pairs(tables.store_sales(spark, root))


def daily_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_pair_counts(tables.store_sales(spark, root))


def trending_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return trending_pairs(tables.store_sales(spark, root))


def pair_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_revenue(tables.store_sales(spark, root))


def customer_basket_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_basket_pairs(tables.store_sales(spark, root))


def viewed_vs_sold_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return viewed_vs_sold_pairs(tables.web_clickstreams(spark, root), tables.store_sales(spark, root))


def item_similarity_cosine_job(spark: SparkSession, root: str) -> DataFrame:
    return item_similarity_cosine(tables.web_clickstreams(spark, root))


def sampled_pair_support_job(spark: SparkSession, root: str) -> DataFrame:
    return sampled_pair_support(tables.store_sales(spark, root))


def approx_distinct_viewers_per_item_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_viewers_per_item(tables.web_clickstreams(spark, root))


def approx_basket_size_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_basket_size_quantiles(tables.store_sales(spark, root))


def pair_lift_by_store(sales: DataFrame, min_support: int = 3) -> DataFrame:
    """Lift of each product pair within each store beside its lift over the whole chain.

    Baskets are the distinct products of one (store, ticket). In a store with N baskets,
    lift = support(a,b) * N / (support(a) * support(b)); ``chain_lift`` is the same over all baskets of
    all stores. Pairs on at least ``min_support`` of a store's baskets are reported; a store lift well
    above the chain lift marks a local affinity."""
    rows = sales.where(
        F.col("ss_store_sk").isNotNull() & F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull()
    ).select(F.col("ss_store_sk").alias("store"), F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item"))
    baskets = rows.distinct()
    store_n = baskets.select("store", "ticket").distinct().groupBy("store").agg(F.count(F.lit(1)).alias("_n"))
    store_item = baskets.groupBy("store", "item").agg(F.count(F.lit(1)).alias("_s"))
    chain_n = baskets.select("store", "ticket").distinct().count()
    chain_item = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("_cs"))
    local = pair_support(baskets, "item", ["store", "ticket"], min_support, groups=["store"])
    chain = pair_support(baskets, "item", ["store", "ticket"], 1).select("pid1", "pid2", F.col("support").alias("_cab"))
    a = store_item.select("store", F.col("item").alias("pid1"), F.col("_s").alias("_sa"))
    b = store_item.select("store", F.col("item").alias("pid2"), F.col("_s").alias("_sb"))
    ca = chain_item.select(F.col("item").alias("pid1"), F.col("_cs").alias("_ca"))
    cb = chain_item.select(F.col("item").alias("pid2"), F.col("_cs").alias("_cb"))
    joined = (
        local.join(store_n, ["store"]).join(a, ["store", "pid1"]).join(b, ["store", "pid2"])
        .join(chain, ["pid1", "pid2"]).join(ca, ["pid1"]).join(cb, ["pid2"])
    )
    return joined.select(
        "store", "pid1", "pid2", "support",
        (F.col("support") * F.col("_n") / (F.col("_sa") * F.col("_sb"))).alias("lift"),
        (F.col("_cab") * F.lit(float(chain_n)) / (F.col("_ca") * F.col("_cb"))).alias("chain_lift"),
    )


def pair_lift_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_lift_by_store(tables.store_sales(spark, root))
