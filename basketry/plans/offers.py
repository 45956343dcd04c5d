"""Offers and reminders: what to put before a customer next, and whether such offers come true.

Companions of a product are the products most often on the same tickets (:func:`cross_sell_top_k`). A customer's
offers are the companions of everything they own, by how many owned products speak for them. Products they own
are removed before the best are picked, so owning the favourites never leaves a customer without offers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import norm_label
from ..operators.pairs import distinct_baskets, join_items, spread_groups
from ..sources import tables
from ..sources.sinks import stored_rows
from .clicks import product_clicks
from .cooccurrence import cross_sell_top_k, ticket_sets

DEFAULT_SPLIT = "2026-03-01"


def owned_products(sales: DataFrame) -> DataFrame:
    """Distinct ``(customer, item)`` of all lines that name both, whatever the ticket."""
    lines = sales.select(F.col("ss_customer_sk").alias("customer"), F.col("ss_item_sk").alias("item"))
    return stored_rows(distinct_baskets(lines, "item", ["customer"]), "owned")


def offers_from_companions(owned: DataFrame, companions: DataFrame, k: int) -> DataFrame:
    """The ``k`` best companions per customer that they don't own: by ``votes`` (owned products they are a companion
    of), then ``support`` summed over these, then the smaller product."""
    companions = stored_rows(companions.select("item", "partner", "support"), "companions")
    most = companions.groupBy("item").count().agg(F.max("count")).first()[0] or 0
    votes = join_items(owned, companions, "item", "inner")
    votes = votes.select("customer", F.col("partner").alias("item"), "support", F.lit(1).alias("vote"))
    known = owned.select("customer", "item", F.lit(None).cast("long").alias("support"), F.lit(None).cast("int").alias("vote"))
    # An owned product votes for all its companions, so votes need more tasks than products.
    votes = spread_groups(votes.unionByName(known), owned.count() * (most + 1), ["customer"]).groupBy("customer", "item")
    votes = votes.agg(F.count("vote").alias("votes"), F.sum("support").alias("support"), F.count("*").alias("rows"))
    best = Window.partitionBy("customer").orderBy(F.desc("votes"), F.desc("support"), "item")
    ranked = votes.where(F.col("rows") == F.col("votes")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("customer", "item", "votes", "support", "rank")


def customer_offers(sales: DataFrame, k: int = 10) -> DataFrame:
    """For every customer, the ``k`` products they haven't bought that sell most often with those they have."""
    return offers_from_companions(owned_products(sales), cross_sell_top_k(sales), k)


def offers_from_bestsellers(owned: DataFrame, sales: DataFrame, k: int) -> DataFrame:
    """The ``k`` products on the most tickets that each customer doesn't own, as ``(customer, item)``.

    A customer who owns ``c`` of the products up to their last offer gets it at overall rank ``k + c``, and an owned
    product counts in ``c`` if fewer than ``k`` others rank before it. So each customer looks at ``k + c`` products."""
    tickets = ticket_sets(sales).distinct().groupBy("item").agg(F.count("*").alias("tickets"))
    # One row per product of the catalog, which doesn't grow with sales.
    places = stored_rows(tickets.select("item", F.row_number().over(Window.orderBy(F.desc("tickets"), "item")).alias("place")), "bestsellers")
    before = F.col("place") - F.row_number().over(Window.partitionBy("customer").orderBy("place"))
    skipped = owned.join(places, "item").withColumn("before", before).groupBy("customer").agg(F.count_if(F.col("before") < k).alias("skipped"))
    reach = owned.select("customer").distinct().join(skipped, "customer", "left")
    reach = reach.select("customer", F.explode(F.sequence(F.lit(1), (k + F.coalesce("skipped", F.lit(0))).cast("int"))).alias("place"))
    return reach.join(places, "place").select("customer", "item").join(owned, ["customer", "item"], "left_anti")


def offer_backtest(sales: DataFrame, split: str = DEFAULT_SPLIT, k: int = 10) -> DataFrame:
    """How many offers made from the sales before ``split`` (a UTC date) were bought from then on, for offers from
    companions and for plain bestsellers. Only customers who bought on both sides of the split are offered anything."""
    moment = F.lit(dt.datetime.combine(dt.date.fromisoformat(split), dt.time(), dt.timezone.utc))
    earlier, later = sales.where(F.col("ss_sold_ts") < moment), owned_products(sales.where(F.col("ss_sold_ts") >= moment))
    tested = owned_products(earlier).join(later.select("customer").distinct(), "customer", "left_semi")
    tested = stored_rows(tested, "tested-customers")
    methods = {
        "companions": offers_from_companions(tested, cross_sell_top_k(earlier), k),
        "bestsellers": offers_from_bestsellers(tested, earlier, k),
    }
    result = None
    for method, offers in methods.items():
        bought = offers.select("customer", "item").join(later.withColumn("hit", F.lit(1)), ["customer", "item"], "left")
        row = bought.agg(F.count_distinct("customer").alias("customers"), F.count("*").alias("offers"), F.count("hit").alias("hits"))
        row = row.select(F.lit(method).alias("method"), "*", F.try_divide("hits", "offers").alias("hit_rate"))
        result = row if result is None else result.unionByName(row)
    return result


def cart_reminders(clicks: DataFrame, sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``(email, item, carted_ts)``: products that registered shoppers put in the cart and didn't buy at or after
    the last time they did, online or in a store.

    Latest cart and purchase times per person and product come from one grouping of both sources. Store lines of zero or
    fewer units are no purchase. Shoppers who share an address are judged one by one."""
    action = norm_label("wcs_action")
    online = product_clicks(clicks).select(
        F.col("wcs_user_sk").alias("customer"),
        F.col("wcs_item_sk").alias("item"),
        F.when(action == "cart", F.col("wcs_click_ts")).alias("carted_ts"),
        F.when(action == "buy", F.col("wcs_click_ts")).alias("bought_ts"),
    )
    stores = sales.where((F.coalesce("ss_quantity", F.lit(1)) > 0) & F.col("ss_customer_sk").isNotNull() & F.col("ss_item_sk").isNotNull())
    stores = stores.select(
        F.col("ss_customer_sk").alias("customer"),
        F.col("ss_item_sk").alias("item"),
        F.lit(None).cast("timestamp").alias("carted_ts"),
        F.col("ss_sold_ts").alias("bought_ts"),
    )
    last = online.where("carted_ts is not null or bought_ts is not null").unionByName(stores).groupBy("customer", "item")
    left = last.agg(F.max("carted_ts").alias("carted_ts"), F.max("bought_ts").alias("bought_ts"))
    left = left.where("carted_ts is not null and (bought_ts is null or bought_ts < carted_ts)")
    addresses = shoppers.select(F.col("c_customer_sk").alias("customer"), norm_label("c_email").alias("email")).where("email <> ''")
    return left.join(addresses, "customer").groupBy("email", "item").agg(F.max("carted_ts").alias("carted_ts"))


# Jobs over a folder of tables.


def customer_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_offers(tables.store_sales(spark, root))


def offer_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_backtest(tables.store_sales(spark, root))


def cart_reminders_job(spark: SparkSession, root: str) -> DataFrame:
    return cart_reminders(tables.web_clickstreams(spark, root), tables.store_sales(spark, root), tables.shoppers(spark, root))
