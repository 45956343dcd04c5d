"""Oversized-basket policies.

A basket of ``n`` rows is limited to ``L`` rows (see :func:`basketry.functions.columns.max_basket_size`)
by one of four policies:

* ``wrap``    keeps its last ``n mod (L+1)`` rows: what the original reducer really does, because its
  "skip the rest of this key" flag is reset on every line, so row ``L+1`` clears the list and collection
  starts over;
* ``drop``    keeps the basket only when ``n <= L`` (what that reducer's comments promise);
* ``generic`` keeps the basket only when ``n <= L+1`` (the generic reducer tests the size before adding);
* ``head``    keeps its first ``L`` rows (what the rewritten reducer intends).

Skew. One basket (say unnumbered tickets) may hold a large share of all rows, so no policy sorts a
whole basket in one task. ``head`` and ``wrap`` rank rows with ``row_number() <= L``, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle: each map task forwards at most ``L`` rows per basket.
Where ``L`` itself is large, only baskets over it are ordered, in chunks that are placed by their sizes.
Basket sizes come from a partially aggregated ``count``. ``drop`` and ``generic`` need only the sizes.
All steps partition on the same key columns (``_bn``, ``_bk``), so their exchanges are shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import max_basket_size
from .keys import KEY
from .pairs import DEFAULT_BLOCK
from .sequence import CHUNK, with_position

POLICIES = ("wrap", "drop", "generic", "head")


def keeps_small_baskets(max_pairs: int) -> bool:
    """Whether baskets cut to this budget can be paired, or sorted, within one task."""
    return max_basket_size(max_pairs) <= DEFAULT_BLOCK


def basket_sizes(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per basket with ``_n``, its row count (repeats included)."""
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))


def _ranked(rows: DataFrame, key: Sequence[str], order: Sequence[Column], limit: int) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= F.lit(limit))


def cap_rows(
    rows: DataFrame,
    max_pairs: int,
    policy: str = "drop",
    order: Sequence[Column] | None = None,
    key: Sequence[str] = KEY,
    chunk: Column | None = None,
) -> DataFrame:
    """Apply an oversized-basket policy; returns the kept rows with the input's columns.

    ``order`` is the arrival order within a basket (needed by ``wrap`` and ``head``); rows tied on it
    must be interchangeable for the result to be fixed. ``chunk`` splits a huge basket when the budget is huge
    too: a value that never decreases along ``order`` and that few rows of a basket share (by default the first
    part of ``order``).
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    limit = max_basket_size(max_pairs)
    cols = rows.columns
    if policy in ("drop", "generic"):
        bound = limit if policy == "drop" else limit + 1
        # Only the few oversized baskets are looked up, so a huge one isn't gathered in one task.
        large = basket_sizes(rows, key).where(F.col("_n") > F.lit(bound)).select(*key)
        return rows.join(large, list(key), "left_anti")
    if not order:
        raise ValueError(f"policy {policy!r} needs an arrival order")
    if not keeps_small_baskets(max_pairs):
        sizes = basket_sizes(rows, key).where(F.col("_n") > F.lit(limit))
        large = rows.join(sizes, list(key)).withColumn(CHUNK, order[0] if chunk is None else chunk)
        first = F.lit(1) if policy == "head" else F.col("_n") - F.col("_n") % F.lit(limit + 1) + 1
        last = F.lit(limit) if policy == "head" else F.col("_n")
        kept = with_position(large, key, order, "_pos").where(F.col("_pos").between(first, last))
        return rows.join(sizes, list(key), "left_anti").select(*cols).unionByName(kept.select(*cols))
    if policy == "head":
        return _ranked(rows, key, list(order), limit).select(*cols)
    # wrap: the last n mod (L+1) rows are the first n mod (L+1) in reverse order, all within the top L.
    reverse = [o.desc() if isinstance(o, Column) else F.col(o).desc() for o in order]
    tail = _ranked(rows, key, reverse, limit)
    sizes = basket_sizes(rows, key)
    return (
        tail.join(sizes, list(key))
        .where(F.col("_pos") <= F.col("_n") % F.lit(limit + 1))
        .select(*cols)
    )
