"""A sold-together pair count table kept up to date one day of sales at a time.

Each UTC sale date is a batch: that date's lines per ticket form baskets (a ticket spanning midnight
makes two), capped by the *wrap* policy and paired in text order exactly as ``sold_together`` does, with
no category or store filter. The table is partitioned by sale date. Merging a date writes that date's
partition and nothing else, so the partitions tell which dates are merged, and merging one again, or after
a crash, changes nothing. Reading adds the dates up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import max_basket_size, utc_date
from ..operators.caps import cap_rows, keeps_small_baskets
from ..operators.keys import KEY, with_basket_key
from ..operators.pairs import spread_groups, text_pair_counts
from ..session import scratch_path
from ..sources import tables
from .sales import ticket_chunk, ticket_order

DATED_COUNTS = "pid1 long, pid2 long, cnt long, sale_date date"


def pair_counts_by_date(sales: DataFrame, max_pairs: int = 500) -> DataFrame:
    """``(sale_date, pid1, pid2, cnt)``: text-ordered pair counts with each (date, ticket) as a basket."""
    rows = with_basket_key(
        sales.where(F.col("ss_item_sk").isNotNull()).select(
            utc_date("ss_sold_ts").alias("sale_date"), "ss_ticket_number", "ss_line", "ss_item_sk"
        ),
        "ss_ticket_number",
    )
    kept = cap_rows(rows, max_pairs, "wrap", ticket_order(), key=["sale_date", *KEY], chunk=ticket_chunk())
    bounded = keeps_small_baskets(max_pairs)
    if bounded:
        # At most so many pairs, from the number of lines alone: counting the capped baskets would cap them twice.
        kept = spread_groups(kept, rows.count() * (max_basket_size(max_pairs) - 1) / 2, ["sale_date", *KEY])
    return text_pair_counts(kept, "ss_item_sk", groups=["sale_date"], bounded=bounded)


def merge_sales(sales: DataFrame, path: str, day: dt.date | None = None, max_pairs: int = 500) -> None:
    """Merge one UTC ``day`` of sales, or every day in ``sales``, into the table at ``path``. ``sales`` must hold
    all lines of a day that it merges."""
    if day is not None:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        sold = F.col("ss_sold_ts")
        sales = sales.where((sold >= F.lit(start)) & (sold < F.lit(start + dt.timedelta(days=1))))
    counts = pair_counts_by_date(sales, max_pairs).hint("rebalance", F.col("sale_date"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sale_date").parquet(path)


def merged_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(pid1, pid2, cnt)`` over all merged dates."""
    parts = spark.read.schema(DATED_COUNTS).parquet(path)
    return parts.groupBy("pid1", "pid2").agg(F.sum("cnt").alias("cnt"))


def pair_counts_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every sale date into a fresh table in the session's checkpoint folder and return its counts."""
    path = scratch_path(spark, "pair-counts")
    merge_sales(tables.store_sales(spark, root), path)
    return merged_pair_counts(spark, path)
