"""Fixed-memory summaries of weighted item streams, built and queried as Spark jobs.

* :func:`count_min_estimates` - a count-min sketch (Cormode and Muthukrishnan, 2005) of ``depth`` rows
  of ``width`` counters. Each contribution adds its weight to one counter per row; a key's estimate is
  the minimum of its counters, never below the true count and, with probability ``1 - e^-depth``, at
  most ``e / width`` times the total weight above it. The sketch has ``depth * width`` cells whatever
  the data size, so it is broadcast under that proven bound.
* :func:`misra_gries_heavy_hitters` - mergeable Misra-Gries summaries (Agarwal et al., 2012) with ``k``
  counters: every task summarises its partition, summaries are merged by adding counters and
  subtracting the ``(k+1)``-th largest, and every estimate is within ``total / (k+1)`` below the truth.
"""

from __future__ import annotations

import sys

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python code of this module runs inside Spark tasks; ship it by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_min_estimates(
    contributions: DataFrame,
    keys: Sequence[str],
    weight: str,
    epsilon: float = 1e-4,
    delta: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """``(*keys, est)`` for every distinct key of ``contributions``, estimated from a count-min sketch."""
    keys = list(keys)
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")

    def cell(df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.col("_row"), F.lit(seed)), F.lit(width))
        return df.withColumn("_cell", bucket)

    sketch = (
        cell(contributions.select(*keys, weight, rows))
        .groupBy("_row", "_cell")
        .agg(F.sum(weight).alias("_count"))
    )
    distinct_keys = contributions.select(*keys).distinct()
    probes = cell(distinct_keys.select(*keys, rows))
    return (
        probes.join(F.broadcast(sketch), ["_row", "_cell"])
        .groupBy(*keys)
        .agg(F.min("_count").cast("long").alias("est"))
    )


def _merge(counters: pd.DataFrame, keys: list[str], k: int) -> pd.DataFrame:
    merged = counters.groupby(keys, as_index=False, sort=False)["_c"].sum()
    if len(merged) > k:
        cut = merged["_c"].nlargest(k + 1).iloc[-1]
        merged["_c"] = merged["_c"] - cut
        merged = merged[merged["_c"] > 0]
    return merged


def misra_gries_heavy_hitters(
    contributions: DataFrame, keys: Sequence[str], weight: str, k: int
) -> DataFrame:
    """``(*keys, est)``: surviving counters of a merged Misra-Gries summary with ``k`` counters.

    Each task keeps at most ``k`` counters while streaming its partition in Arrow batches. Partial
    summaries (at most ``k`` rows per task) are summed per key, and the ``(k+1)``-th largest sum, found
    by a per-task top-(k+1), is subtracted from all.
    """
    keys = list(keys)
    schema = ", ".join([f"{k_} {contributions.schema[k_].dataType.simpleString()}" for k_ in keys] + ["_c long"])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.DataFrame({**{c: pd.Series(dtype="int64") for c in keys}, "_c": pd.Series(dtype="int64")})
        for batch in batches:
            part = batch.rename(columns={weight: "_c"})[[*keys, "_c"]]
            counters = _merge(pd.concat([counters, part], ignore_index=True), keys, k)
        yield counters

    partial = contributions.select(*keys, F.col(weight).cast("long").alias(weight)).mapInPandas(summarise, schema)
    summed = partial.groupBy(*keys).agg(F.sum("_c").alias("_c"))
    # The (k+1)-th largest merged counter: a bounded top-(k+1), reduced per task before it meets.
    top = [r["_c"] for r in summed.orderBy(F.col("_c").desc()).limit(k + 1).select("_c").collect()]
    cut = int(top[k]) if len(top) > k else 0
    return summed.select(*keys, (F.col("_c") - F.lit(cut)).cast("long").alias("est")).where(F.col("est") > 0)
