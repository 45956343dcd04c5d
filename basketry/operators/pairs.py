"""Pair generation and pair counting within baskets.

Three shapes of "pairs in a basket" occur:

* :func:`text_pair_counts` - the reducer's multiset semantics, counted: sort a basket's items as text
  and count every position pair ``i < j``. A basket with item multiplicities ``m`` adds ``m_a * m_b`` to
  ``(a, b)`` for ``a < b`` as text and ``m_a (m_a - 1) / 2`` to the self pair ``(a, a)``. Counting
  multiplicities first collapses repeated lines before any pair exists.
* :func:`position_pairs` - the same multiset, emitted row by row, for jobs whose output is the pairs
  themselves (pair text files).
* :func:`distinct_pairs` - set semantics: every pair of different items ``a < b`` of a basket.

All of them are a self-join of a basket with itself, written as :func:`blocked_self_join`: rows of a
basket larger than ``block`` rows are hashed into ``ceil(n / block)`` blocks and the join key includes
the block pair, so one huge basket is spread over many tasks instead of one. Baskets known to be small
(already capped) skip the blocking, and so does a run in which no basket is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_text
from .keys import KEY

DEFAULT_BLOCK = 2048
# A task forms about this many pairs before they are counted, however few bytes their baskets take.
PAIRS_PER_TASK = 2_000_000
# Heavy-basket keys (with one block count each) are broadcast up to this many: about 16 bytes each.
MAX_BROADCAST_BASKETS = 1_000_000


def _pairs_of_group() -> Column:
    return F.col("_n") * (F.col("_n") - 1) / 2


def _ordered(sort_col: str, inclusive: bool):
    left, right = F.col(f"l_{sort_col}"), F.col(f"r_{sort_col}")
    return left <= right if inclusive else left < right


def spread_groups(rows: DataFrame, pairs: float, key: Sequence[str]) -> DataFrame:
    """``rows`` dealt out by ``key`` over enough tasks for the ``pairs`` that they are or will form. Partitions sized by
    the bytes of the baskets alone, or a fixed number of them, would each hold more pairs the more data there is."""
    tasks = math.ceil(pairs / PAIRS_PER_TASK)
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *key)


def distinct_baskets(rows: DataFrame, item: str, key: Sequence[str]) -> DataFrame:
    """Distinct ``(key..., item)`` without nulls, found by as many tasks as the rows need."""
    known = rows.select(*key, item).dropna()
    return spread_groups(known, known.count(), key).distinct()


def join_items(rows: DataFrame, side: DataFrame, item: str, how: str, groups: Sequence[str] = ()) -> DataFrame:
    """``rows`` joined with ``side``, which has few rows per item, by ``groups`` and ``item``.

    The rows are counted first and decide the number of tasks. One task would get all rows of an item, and a few items are
    in a good part of all baskets: those are joined by a broadcast of their rows of ``side``, and stay where they are."""
    on = [*groups, item]
    most = F.when(F.col("_c") > PAIRS_PER_TASK // 4, F.col(item))
    n, common = rows.groupBy(item).agg(F.count("*").alias("_c")).agg(F.sum("_c"), F.collect_list(most)).first()
    if not common:
        return spread_groups(rows, n or 0, on).join(spread_groups(side, n or 0, on), on, how)
    is_common = F.coalesce(F.col(item).isin(common), F.lit(False))
    others = spread_groups(rows.where(~is_common), n, on).join(spread_groups(side.where(~is_common), n, on), on, how)
    return others.unionByName(rows.where(is_common).join(F.broadcast(side.where(is_common)), on, how))


def _pairs_within(
    rows: DataFrame, key: list[str], sort_col: str, carried: list[str], inclusive: bool = False
) -> DataFrame:
    left = rows.select(*key, *[F.col(c).alias(f"l_{c}") for c in carried])
    right = rows.select(*key, *[F.col(c).alias(f"r_{c}") for c in carried])
    # Both sides are the whole baskets, so neither is gathered for a broadcast.
    return left.join(right.hint("merge"), key).where(_ordered(sort_col, inclusive))


def blocked_self_join(rows: DataFrame, key: Sequence[str], sort_col: str, cols: Iterable[str] = (), **options) -> DataFrame:
    """The pairs of :func:`sized_self_join`, which takes the same ``options``, without their number."""
    return sized_self_join(rows, key, sort_col, cols, **options)[0]


def sized_self_join(
    rows: DataFrame,
    key: Sequence[str],
    sort_col: str,
    cols: Iterable[str] = (),
    bounded: bool = False,
    block: int = DEFAULT_BLOCK,
    max_broadcast_baskets: int = MAX_BROADCAST_BASKETS,
    inclusive: bool = False,
) -> tuple[DataFrame, float]:
    """Join every row of a group with every later row of the same group.

    Returns ``key`` columns plus ``l_<c>`` and ``r_<c>`` for ``sort_col`` and ``cols``, one row for
    each unordered pair of rows with ``l_<sort_col> < r_<sort_col>`` (so ``sort_col`` must be unique
    within a group); ``inclusive=True`` also pairs every row with itself. ``bounded=True`` promises
    every group has at most a few thousand rows. With them comes the number of pairs of different rows, for
    :func:`spread_groups`; it is 0 if ``bounded``, as nothing is counted then.

    Otherwise the pairs, and the groups above ``block`` rows, are counted first (one row to the driver). The
    pairs decide the number of tasks. With no such group, the plain self-join runs. Else their keys, with a block count each, are joined to the rows:
    broadcast when there are at most ``max_broadcast_baskets`` of them, so the rows are not shuffled
    for it, and by a shuffle join beyond that.
    """
    key = list(key)
    carried = [sort_col, *[c for c in cols if c != sort_col]]
    if bounded:
        return _pairs_within(rows, key, sort_col, carried, inclusive), 0
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    n_heavy, pairs = sizes.agg(F.count_if(F.col("_n") > F.lit(block)), F.sum(_pairs_of_group())).first()
    pairs = pairs or 0
    if n_heavy == 0:
        return _pairs_within(spread_groups(rows, pairs, key), key, sort_col, carried, inclusive), pairs
    heavy = sizes.where(F.col("_n") > F.lit(block)).select(*key, F.ceil(F.col("_n") / F.lit(block)).cast("int").alias("_s"))
    side = F.broadcast(heavy) if n_heavy <= max_broadcast_baskets else heavy
    tagged = (
        rows.join(side, key, "left")
        .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
        .withColumn("_blk", F.pmod(F.xxhash64(F.col(sort_col)), F.col("_s").cast("long")).cast("int"))
    )
    blocks = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = tagged.select(
        *key, F.col("_blk").alias("_lb"), blocks.alias("_rb"), *[F.col(c).alias(f"l_{c}") for c in carried]
    )
    right = tagged.select(
        *key, blocks.alias("_lb"), F.col("_blk").alias("_rb"), *[F.col(c).alias(f"r_{c}") for c in carried]
    )
    blocked = [*key, "_lb", "_rb"]
    joined = spread_groups(left, pairs, blocked).join(spread_groups(right, pairs, blocked), blocked)
    return joined.where(_ordered(sort_col, inclusive)).drop("_lb", "_rb"), pairs


def item_multiplicities(rows: DataFrame, item: str, key: Sequence[str] = KEY) -> DataFrame:
    """``(key..., item, _m)``: how many rows of each basket carry each item."""
    return rows.groupBy(*key, item).agg(F.count(F.lit(1)).alias("_m"))


def multiplicity_contributions(
    m: DataFrame,
    item: str,
    key: Sequence[str],
    groups: Sequence[str] = (),
    bounded: bool = False,
    mult: str = "_m",
) -> DataFrame:
    """Text-ordered pair contributions ``(*groups, pid1, pid2, _w)`` of baskets given as item
    multiplicities ``(*groups, *key, item, mult)``, one row per distinct item of a basket."""
    groups = list(groups)
    bkey = [*groups, *key]
    m = m.select(*bkey, item, F.col(mult).alias("_m")).withColumn("_t", as_text(item))
    # Each distinct item meets every item after it and itself: a row meeting itself stands for the
    # m(m-1)/2 self pairs of its repeats, so one join yields all contributions.
    joined = blocked_self_join(m, bkey, "_t", [item, "_m"], bounded=bounded, inclusive=True)
    weight = F.when(
        F.col("l__t") == F.col("r__t"), (F.col("l__m") * (F.col("l__m") - 1) / 2).cast("long")
    ).otherwise(F.col("l__m") * F.col("r__m"))
    return joined.select(
        *groups,
        F.col(f"l_{item}").alias("pid1"),
        F.col(f"r_{item}").alias("pid2"),
        weight.alias("_w"),
    ).where(F.col("_w") > 0)


def text_pair_contributions(
    rows: DataFrame,
    item: str,
    key: Sequence[str] = KEY,
    groups: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """``(*groups, pid1, pid2, _w)``: what each basket adds to each text-ordered pair's count.

    Summing ``_w`` per pair gives :func:`text_pair_counts`; the rows are also the input of the
    fixed-memory estimators, whose total weight is the number of pairs emitted.
    """
    groups = list(groups)
    m = item_multiplicities(rows, item, [*groups, *key])
    return multiplicity_contributions(m, item, key, groups, bounded)


def text_pair_counts(
    rows: DataFrame,
    item: str,
    key: Sequence[str] = KEY,
    groups: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Count the reducer's text-ordered pairs over all baskets.

    ``rows`` holds one row per basket line (after any cap). Returns ``(*groups, pid1, pid2, cnt)`` with
    ``pid1 <= pid2`` as text, where ``cnt`` is how often the pair is emitted by sorting each basket's
    items as text and pairing every position ``i < j``. ``groups`` are extra columns that are constant
    within a basket (for example a policy name) and stay in the result.
    """
    groups = list(groups)
    return (
        text_pair_contributions(rows, item, key, groups, bounded)
        .groupBy(*groups, "pid1", "pid2")
        .agg(F.sum("_w").cast("long").alias("cnt"))
    )


def target_pair_counts(
    rows: DataFrame,
    item: str,
    targets: Iterable,
    key: Sequence[str] = KEY,
) -> DataFrame:
    """Like :func:`text_pair_counts`, restricted to pairs whose ``pid1`` is a target.

    Only baskets holding a target take part, and only the target's row meets the rest of its basket,
    so the work is linear in the baskets that hold a target.
    """
    targets = list(targets)
    m = item_multiplicities(rows, item, key).withColumn("_t", as_text(item))
    hits = m.where(F.col(item).isin(targets)).select(
        *key, F.col(item).alias("pid1"), F.col("_t").alias("_t1"), F.col("_m").alias("_m1")
    )
    partners = m.select(*key, F.col(item).alias("pid2"), F.col("_t").alias("_t2"), F.col("_m").alias("_m2"))
    weight = F.when(
        F.col("_t2") == F.col("_t1"), (F.col("_m1") * (F.col("_m1") - 1) / 2).cast("long")
    ).otherwise(F.col("_m1") * F.col("_m2"))
    emitted = (
        hits.join(partners, list(key))
        .where(F.col("_t2") >= F.col("_t1"))
        .select("pid1", "pid2", weight.alias("_w"))
        .where(F.col("_w") > 0)
    )
    return emitted.groupBy("pid1", "pid2").agg(F.sum("_w").cast("long").alias("cnt"))


def position_pairs(
    rows: DataFrame,
    value: str,
    row_id: str,
    key: Sequence[str] = KEY,
    bounded: bool = False,
) -> DataFrame:
    """Emit the reducer's pairs one row each: for every two rows of a basket, ``(smaller, larger)``
    of their ``value`` as text. This is exactly the multiset of position pairs ``i < j`` of the
    basket's values sorted as text; ``row_id`` must be unique within a basket."""
    joined = blocked_self_join(rows, key, row_id, [value], bounded=bounded)
    a, b = as_text(f"l_{value}"), as_text(f"r_{value}")
    return joined.select(*key, F.least(a, b).alias("pid1"), F.greatest(a, b).alias("pid2"))


def distinct_pairs(
    rows: DataFrame,
    item: str,
    key: Sequence[str],
    bounded: bool = False,
) -> DataFrame:
    """``(key..., pid1, pid2)`` for every pair of different items ``pid1 < pid2`` of a basket.

    Repeated lines and repeated items count once. NULL items never pair.
    """
    return _sized_distinct_pairs(rows, item, list(key), bounded)[0]


def _sized_distinct_pairs(rows: DataFrame, item: str, key: list[str], bounded: bool) -> tuple[DataFrame, float]:
    d = rows.where(F.col(item).isNotNull()).select(*key, item).distinct()
    joined, formed = sized_self_join(d, key, item, bounded=bounded)
    return joined.select(*key, F.col(f"l_{item}").alias("pid1"), F.col(f"r_{item}").alias("pid2")), formed


def frequent_items(
    baskets: DataFrame, item: str, key: Sequence[str], min_count: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Items held by at least ``min_count`` distinct baskets (a pair can be no more frequent), per
    value of ``groups`` when given."""
    groups = list(groups)
    return (
        baskets.select(*groups, *key, item)
        .distinct()
        .groupBy(*groups, item)
        .agg(F.count(F.lit(1)).alias("_f"))
        .where(F.col("_f") >= F.lit(min_count))
        .select(*groups, item)
    )


def without_largest(
    baskets: DataFrame, item: str, key: Sequence[str], block: int = DEFAULT_BLOCK, value: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """``baskets`` (distinct items) without the largest one, and the items of that one; None if it has no more than
    ``block`` items.

    One basket, such as the lines without a proper ticket number, may grow with the data, and its pairs with the
    square of it. Rows of both then carry ``_in``: the ``value`` (by default true) that their item has in the largest
    basket, null if it isn't there."""
    value = F.lit(True) if value is None else value
    sizes = baskets.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max(F.struct("_n", *key))).first()[0]
    if largest is None or largest["_n"] <= block:
        return baskets.withColumn("_in", F.when(F.lit(False), value)), None
    is_largest = F.lit(True)
    for k in key:
        is_largest = is_largest & (F.col(k) == F.lit(largest[k]))
    held = baskets.where(is_largest).select(item, value.alias("_in"))
    return join_items(baskets.where(~is_largest), held, item, "left"), held


def both_in_largest() -> Column:
    """1 for a pair of rows of :func:`without_largest` whose items are both in the largest basket, else 0."""
    return (F.col("l__in").isNotNull() & F.col("r__in").isNotNull()).cast("int")


def pair_support(
    rows: DataFrame,
    item: str,
    key: Sequence[str],
    min_support: int = 1,
    groups: Sequence[str] = (),
    bounded: bool = False,
    best: int | None = None,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """``(*groups, pid1, pid2, support)``: baskets holding both items, for pairs with
    ``support >= min_support``. ``groups`` must be part of ``key`` (for example the sale date of a
    ``(date, ticket)`` basket) and split the counts.

    Items below ``min_support`` are removed before pairing (Apriori pruning), which leaves the answer
    unchanged and shrinks the quadratic step.

    With ``best``, pairs may be missing that are not among the ``best`` of either item, by higher support and then
    smaller partner. A pair that only one basket holds matters then for the smallest partners alone, and with a
    ``min_support`` of two or more not at all. So the pairs of the largest basket aren't formed if it has more than
    ``block`` items: it is looked up for the pairs of the others.
    """
    return sized_pair_support(rows, item, key, min_support, groups, bounded, best, block)[0]


def sized_pair_support(
    rows: DataFrame,
    item: str,
    key: Sequence[str],
    min_support: int = 1,
    groups: Sequence[str] = (),
    bounded: bool = False,
    best: int | None = None,
    block: int = DEFAULT_BLOCK,
    distinct: bool = False,
) -> tuple[DataFrame, float]:
    """:func:`pair_support` with the number of pairs formed for it, for :func:`spread_groups`. ``distinct`` says that
    ``rows`` come from :func:`distinct_baskets`."""
    key, groups = list(key), list(groups)
    plain = groups or bounded or (min_support < 2 and best is None)
    base = rows.where(F.col(item).isNotNull())
    if not distinct and not bounded and (min_support > 1 or not plain):
        base = distinct_baskets(rows, item, key)
    if min_support > 1:
        base = join_items(base, frequent_items(base, item, key, min_support, groups), item, "left_semi", groups)
    if plain:
        pairs, formed = _sized_distinct_pairs(base, item, key, bounded)
        counted = [*groups, "pid1", "pid2"]
        support = spread_groups(pairs.select(*counted), formed, counted).groupBy(*counted).agg(F.count(F.lit(1)).alias("support"))
        return support.where(F.col("support") >= F.lit(min_support)), formed
    rest, held = without_largest(base, item, key, block)
    joined, formed = sized_self_join(rest, key, item, ["_in"], block=block)
    pairs = joined.select(
        F.col(f"l_{item}").alias("pid1"), F.col(f"r_{item}").alias("pid2"), F.lit(1).alias("_w"), both_in_largest().alias("_in")
    )
    if held is not None and min_support < 2:
        first = F.broadcast(held.orderBy(item).limit(best + 1).select(F.col(item).alias("_p")))
        extra = held.crossJoin(first).where(F.col(item) != F.col("_p"))
        pairs = pairs.unionByName(
            extra.select(F.least(item, "_p").alias("pid1"), F.greatest(item, "_p").alias("pid2"), F.lit(0).alias("_w"), F.lit(1).alias("_in"))
        )
    support = spread_groups(pairs, formed, ["pid1", "pid2"]).groupBy("pid1", "pid2").agg((F.sum("_w") + F.max("_in")).alias("support"))
    return support.where(F.col("support") >= F.lit(min_support)), formed
