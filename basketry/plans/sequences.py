"""Frequent purchase sequences: what customers tend to buy first, next and after that.

A customer's history is one product set per day of purchase. Spark ML's PrefixSpan mines the histories: it grows
frequent beginnings in parallel and only then finishes the small remainders of each beginning inside tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..sources import tables
from ..sources.sinks import stored_rows


def purchase_histories(sales: DataFrame) -> DataFrame:
    """``(customer, history)``: the sets of products bought on each UTC date, in date order. A set holds at most the
    catalog and a history one set per date, so neither grows with repeated purchases."""
    known = sales.where(F.col("ss_customer_sk").isNotNull() & F.col("ss_item_sk").isNotNull())
    days = known.groupBy(F.col("ss_customer_sk").alias("customer"), utc_date("ss_sold_ts").alias("day"))
    days = days.agg(F.array_sort(F.collect_set("ss_item_sk")).alias("items"))
    history = F.transform(F.array_sort(F.collect_list(F.struct("day", "items"))), lambda d: d["items"])
    return days.groupBy("customer").agg(history.alias("history"))


def purchase_sequences(sales: DataFrame, min_fraction: float = 0.05, min_floor: int = 3) -> DataFrame:
    """``(sequence, customers)`` for every ordered list of product sets, of any length, that the histories of at least
    ``min_floor`` customers and of ``min_fraction`` of all of them hold on as many different dates, in order."""
    histories = stored_rows(purchase_histories(sales), "purchase-histories")
    total = histories.count()
    if total == 0:
        return histories.select(F.col("history").alias("sequence"), F.lit(0).cast("long").alias("customers"))
    # The decimal fraction is taken exactly: a twentieth of 60 customers is 3, not a little more.
    least = max(min_floor, math.ceil(Fraction(str(min_fraction)) * total))
    # PrefixSpan keeps sequences held by ceil(minSupport * total); half a customer less lands on it.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=2**31 - 1, sequenceCol="history")
    found = miner.findFrequentSequentialPatterns(histories).where(F.col("freq") >= least)
    return found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("sequence"), F.col("freq").alias("customers"))


def purchase_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_sequences(tables.store_sales(spark, root))
