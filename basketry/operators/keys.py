"""Null-safe basket keys.

A basket key may be NULL (for example unnumbered tickets, which form one basket). Grouping treats NULL
as one group, but an equi-join drops it. Every multi-step basket operator therefore carries the key as
two non-null columns, ``_bn`` (was NULL) and ``_bk`` (the value, or a filler), so that windows,
aggregates and joins all hash-partition on the same columns and Spark reuses one exchange for all of
them instead of re-shuffling for a null-safe join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["_bn", "_bk"]


def _filler(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(0).cast("date")
    return F.lit(0).cast(dtype)


def with_basket_key(df: DataFrame, basket: str) -> DataFrame:
    """Add the two-column non-null form of the nullable basket column ``basket``."""
    dtype = df.schema[basket].dataType
    return df.withColumn("_bn", F.col(basket).isNull()).withColumn(
        "_bk", F.coalesce(F.col(basket), _filler(dtype))
    )


def basket_from_key(dtype: T.DataType) -> Column:
    """Restore the nullable basket value from ``_bn``/``_bk``."""
    return F.when(F.col("_bn"), F.lit(None).cast(dtype)).otherwise(F.col("_bk"))
