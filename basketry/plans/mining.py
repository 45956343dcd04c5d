"""Frequent product sets, association rules and the co-purchase product graph.

Frequent sets come from Spark ML's parallel FP-growth over ticket baskets. The product graph links two
products when enough tickets hold both; its connected components and random-walk ranks are computed
by iterative DataFrame jobs (:mod:`basketry.operators.graph`).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, weighted_pagerank
from ..sources import tables
from .cooccurrence import ticket_pair_support, ticket_sets


def ticket_baskets(sales: DataFrame) -> DataFrame:
    """One row per non-null ticket with the array of its distinct products (bounded by the catalog)."""
    return ticket_sets(sales).groupBy("ticket").agg(F.collect_set("item").alias("items"))


def frequent_itemsets(sales: DataFrame, min_fraction: float = 0.002, min_floor: int = 3) -> DataFrame:
    """Every product set held by at least ``max(min_floor, ceil(min_fraction * B))`` of the B tickets,
    with its size and support. Items are listed in ascending order."""
    baskets = ticket_baskets(sales)
    total = baskets.count()
    if total == 0:
        return baskets.select(F.col("items"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("support")).limit(0)
    min_count = max(min_floor, math.ceil(min_fraction * total))
    # FP-growth keeps sets with freq >= ceil(minSupport * B); half a basket below min_count lands on it.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("support"),
    )


def itemset_rules(
    sales: DataFrame, min_fraction: float = 0.002, min_confidence: float = 0.3, min_floor: int = 3
) -> DataFrame:
    """Rules ``set - {x} -> x`` for every frequent set of two or more products and each member x."""
    sets = frequent_itemsets(sales, min_fraction, min_floor)
    total = ticket_sets(sales).select("ticket").distinct().count()
    rules = sets.where(F.col("size") >= 2).select(
        F.col("items"), F.col("support"), F.explode("items").alias("consequent")
    ).select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    ante = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("_sa"))
    single = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_sx"))
    confidence = F.col("support") / F.col("_sa")
    return (
        rules.join(ante, ["antecedent"])
        .join(single, ["consequent"])
        .select(
            "antecedent",
            "consequent",
            "support",
            confidence.alias("confidence"),
            (confidence * F.lit(float(total)) / F.col("_sx")).alias("lift"),
        )
        .where(F.col("confidence") >= F.lit(min_confidence))
    )


def product_graph(sales: DataFrame, min_support: int = 3) -> DataFrame:
    """Edges ``(src, dst, w)`` between products on at least ``min_support`` tickets together."""
    return ticket_pair_support(sales, min_support).select(
        F.col("pid1").alias("src"), F.col("pid2").alias("dst"), F.col("support").alias("w")
    )


def item_graph_components(sales: DataFrame, min_support: int = 3) -> DataFrame:
    """Connected components of the co-purchase graph, each named by its smallest product."""
    comps = connected_components(product_graph(sales, min_support))
    return comps.select(F.col("node").alias("item"), F.col("component"))


def item_cooccurrence_rank(sales: DataFrame, min_support: int = 3) -> DataFrame:
    """Weighted PageRank (damping 0.85) of every product on the co-purchase graph."""
    ranks = weighted_pagerank(product_graph(sales, min_support))
    return ranks.select(F.col("node").alias("item"), F.col("rank"))


# Jobs over a folder of tables.


def frequent_itemsets_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_itemsets(tables.store_sales(spark, root))


def itemset_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return itemset_rules(tables.store_sales(spark, root))


def item_graph_components_job(spark: SparkSession, root: str) -> DataFrame:
    return item_graph_components(tables.store_sales(spark, root))


def item_cooccurrence_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return item_cooccurrence_rank(tables.store_sales(spark, root))
