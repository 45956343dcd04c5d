"""Basket inspection jobs: sizes, sorted contents, first items, anchors and size reports.

Ticket baskets group ``store_sales`` lines by ``ss_ticket_number``, all unnumbered lines forming one
basket with a NULL key; visitor baskets group product clicks by visitor. All sizes are partially
aggregated, so one huge basket never sits in one task before the final merge of counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_text, max_basket_size, pairs_of
from ..operators.caps import basket_sizes as count_rows
from ..operators.keys import KEY, basket_from_key, with_basket_key
from ..sources import tables
from .clicks import product_clicks

TICKET = "ss_ticket_number"


def ticket_items(sales: DataFrame) -> DataFrame:
    """Sales lines with a product, as ``(basket, item)`` with the null-safe basket key."""
    rows = sales.where(F.col("ss_item_sk").isNotNull()).select(
        F.col(TICKET).alias("basket"), F.col("ss_item_sk").alias("item")
    )
    return with_basket_key(rows, "basket")


def basket_sizes(sales: DataFrame) -> DataFrame:
    """Lines per ticket, every line counted (NULL items included); NULL tickets form one row."""
    return sales.groupBy(F.col(TICKET).alias("basket")).agg(F.count(F.lit(1)).alias("n"))


def sort_basket(sales: DataFrame) -> DataFrame:
    """Each ticket's item keys as decimal text sorted in byte order ('10' before '9'), repeats kept.

    Repeats are counted before collecting, so the list is built from one entry per distinct item."""
    m = (
        ticket_items(sales)
        .withColumn("_t", as_text("item"))
        .groupBy(*KEY, "_t")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    grouped = m.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("_t", "_m"))).alias("_e"))
    items = F.flatten(F.transform("_e", lambda e: F.array_repeat(e["_t"], e["_m"].cast("int"))))
    return grouped.select(basket_from_key(T.LongType()).alias("basket"), items.alias("items"))


def first_item(sales: DataFrame) -> DataFrame:
    """The smallest item of each ticket compared as text."""
    return (
        sales.where(F.col("ss_item_sk").isNotNull())
        .groupBy(F.col(TICKET).alias("basket"))
        .agg(F.min(as_text("ss_item_sk")).alias("item"))
    )


def max_basket_key(sales: DataFrame) -> DataFrame:
    """The largest ticket number, never below 0 (0 when there is none)."""
    return sales.agg(
        F.greatest(F.coalesce(F.max(TICKET), F.lit(0)), F.lit(0)).cast("long").alias("max_key")
    )


def anchor_pairs(sales: DataFrame) -> DataFrame:
    """Pair each ticket's smallest item (text order) with each of its other lines.

    One copy of the smallest item is the anchor; every other line, including further copies of it,
    gives a row. Lines are counted per ticket and item first, so however many lines a ticket has, at
    most one row per item meets the anchor."""
    rows = ticket_items(sales).groupBy(*KEY, as_text("item").alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    anchor = rows.groupBy(*KEY).agg(F.min("_t").alias("_a"))
    others = F.col("_n") - (F.col("_t") == F.col("_a")).cast("long")
    return (
        rows.join(anchor, KEY)
        .where(others > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), others.cast("int"))))
        .select(basket_from_key(T.LongType()).alias("basket"), F.col("_a").alias("pid1"), F.col("_t").alias("pid2"))
    )


def basket_sizes_by_source(sales: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(source, basket, n)`` for ticket baskets ('sales', lines with a product) and visitor baskets
    ('clicks', product clicks of known visitors)."""
    tickets = (
        sales.where(F.col("ss_item_sk").isNotNull())
        .groupBy(F.col(TICKET).alias("basket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("sales").alias("source"), "basket", "n")
    )
    visitors = count_rows(product_clicks(clicks), ["wcs_user_sk"]).select(
        F.lit("clicks").alias("source"), F.col("wcs_user_sk").alias("basket"), F.col("_n").alias("n")
    )
    return tickets.unionByName(visitors)


def oversized_baskets_report(sales: DataFrame, clicks: DataFrame, max_pairs: int = 500) -> DataFrame:
    """Baskets over the size limit L and how many rows each oversized-basket policy keeps."""
    limit = max_basket_size(max_pairs)
    sizes = basket_sizes_by_source(sales, clicks).where(F.col("n") > F.lit(limit))
    return sizes.select(
        "source",
        "basket",
        "n",
        (F.col("n") % F.lit(limit + 1)).cast("long").alias("wrap_rows"),
        F.when(F.col("n") == F.lit(limit + 1), F.col("n")).otherwise(F.lit(0)).cast("long").alias("generic_rows"),
        F.lit(limit).cast("long").alias("head_rows"),
    )


def basket_size_histogram(sales: DataFrame, clicks: DataFrame) -> DataFrame:
    """Number of baskets of each size per source, and the pairs that size class yields uncapped."""
    return (
        basket_sizes_by_source(sales, clicks)
        .groupBy("source", "n")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .select("source", "n", "baskets", (F.col("baskets") * pairs_of(F.col("n"))).alias("pairs"))
    )


# Jobs over a folder of tables.


def basket_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_sizes(tables.store_sales(spark, root))


def sort_basket_job(spark: SparkSession, root: str) -> DataFrame:
    return sort_basket(tables.store_sales(spark, root))


def first_item_job(spark: SparkSession, root: str) -> DataFrame:
    return first_item(tables.store_sales(spark, root))


def max_basket_key_job(spark: SparkSession, root: str) -> DataFrame:
    return max_basket_key(tables.store_sales(spark, root))


def anchor_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return anchor_pairs(tables.store_sales(spark, root))


def oversized_baskets_report_job(spark: SparkSession, root: str) -> DataFrame:
    return oversized_baskets_report(tables.store_sales(spark, root), tables.web_clickstreams(spark, root))


def basket_size_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_size_histogram(tables.store_sales(spark, root), tables.web_clickstreams(spark, root))


DEFAULT_BUDGETS = (6, 28, 120, 500)


def cap_budget_impact(sales: DataFrame, budgets=DEFAULT_BUDGETS) -> DataFrame:
    """For each pair budget and oversized-basket policy over ticket baskets (lines with a product,
    unnumbered lines as one basket): how many baskets exceed the limit L, how many lines are kept and
    how many pairs the kept lines emit. Computed from the histogram of basket sizes, so it costs one
    aggregation whatever the budgets."""
    sizes = (
        sales.where(F.col("ss_item_sk").isNotNull())
        .groupBy(F.col(TICKET).alias("basket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("n")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    parts = []
    for budget in budgets:
        limit = max_basket_size(budget)
        n = F.col("n")
        kept = {
            "wrap": F.when(n > limit, n % F.lit(limit + 1)).otherwise(n),
            "drop": F.when(n <= limit, n).otherwise(F.lit(0)),
            "generic": F.when(n <= limit + 1, n).otherwise(F.lit(0)),
            "head": F.least(n, F.lit(limit)),
        }
        for policy, k in kept.items():
            parts.append(
                sizes.select(
                    F.lit(budget).cast("long").alias("max_pairs"),
                    F.lit(limit).cast("long").alias("max_items"),
                    F.lit(policy).alias("policy"),
                    F.when(n > limit, F.col("baskets")).otherwise(F.lit(0)).alias("_over"),
                    (F.col("baskets") * k).alias("_kept"),
                    (F.col("baskets") * pairs_of(k)).alias("_pairs"),
                )
            )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("max_pairs", "max_items", "policy").agg(
        F.sum("_over").cast("long").alias("oversized_baskets"),
        F.sum("_kept").cast("long").alias("kept_rows"),
        F.sum("_pairs").cast("long").alias("emitted_pairs"),
    )


def cap_budget_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return cap_budget_impact(tables.store_sales(spark, root))
