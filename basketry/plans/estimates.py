"""Approximate pair and customer counts from bounded-memory summaries.

These jobs answer the same questions as the exact ones with summaries whose size does not grow with
the data: HyperLogLog++ for distinct customers, a count-min sketch for pair counts, and merged
Misra-Gries summaries for the most frequent pairs. The set of rows reported is exact where the
question requires it; only the numbers are estimates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.caps import keeps_small_baskets
from ..operators.pairs import text_pair_contributions
from ..operators.sketches import count_min_estimates, misra_gries_heavy_hitters
from ..sources import tables
from .clicks import VISITOR, capped_views
from .sales import customer_pair_rows


def approx_distinct_customers_per_pair(sales: DataFrame, items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per pair of kept tickets (sold_together_by_customers without
    a threshold), from HyperLogLog++ sketches merged across tasks."""
    rows = customer_pair_rows(sales, items)
    return rows.groupBy("pid1", "pid2").agg(
        F.approx_count_distinct("ss_customer_sk", rsd).cast("long").alias("est_customers")
    )


def viewed_pair_contributions(clicks: DataFrame, max_pairs: int = 500) -> DataFrame:
    """What each capped visitor basket adds to each text-ordered viewed pair."""
    return text_pair_contributions(capped_views(clicks, max_pairs), "wcs_item_sk", key=VISITOR, bounded=keeps_small_baskets(max_pairs))


def approx_pair_counts_sketch(clicks: DataFrame, max_pairs: int = 500, epsilon: float = 1e-4) -> DataFrame:
    """Viewed-together counts estimated from a count-min sketch: never below the true count, and for
    most pairs at most ``epsilon`` times all pairs emitted above it."""
    est = count_min_estimates(viewed_pair_contributions(clicks, max_pairs), ["pid1", "pid2"], "_w", epsilon)
    return est.select("pid1", "pid2", F.col("est").alias("est_cnt"))


def approx_top_pairs(clicks: DataFrame, max_pairs: int = 500, phi: float = 0.001) -> DataFrame:
    """Viewed-together pairs with a count of at least ``phi`` of all pairs emitted, from merged
    Misra-Gries summaries with ``ceil(2 / phi)`` counters: every such pair is returned, none below
    half that share, each estimate within ``phi / 2`` of all pairs below its count."""
    contributions = viewed_pair_contributions(clicks, max_pairs)
    total = contributions.agg(F.sum("_w")).first()[0] or 0
    k = int(math.ceil(2.0 / phi))
    est = misra_gries_heavy_hitters(contributions, ["pid1", "pid2"], "_w", k)
    return est.where(F.col("est") >= F.lit(phi * total / 2.0)).select("pid1", "pid2", F.col("est").alias("est_cnt"))


# Jobs over a folder of tables.


def approx_distinct_customers_per_pair_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_per_pair(tables.store_sales(spark, root), tables.product_dim(spark, root))


def approx_pair_counts_sketch_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_pair_counts_sketch(tables.web_clickstreams(spark, root))


def approx_top_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_pairs(tables.web_clickstreams(spark, root))
