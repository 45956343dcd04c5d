"""Store-ticket market-basket reports: which products are sold together.

``sold_together`` is the original sales query as it really computes: lines filtered by product
category and store, baskets per ticket (unnumbered tickets form one basket), oversized baskets cut by
the *wrap* policy, pairs in text order with repeats, counted above a threshold. The other jobs are its
variants: category chosen by name, all four cap policies side by side, the header's intended reading
(distinct customers), and the reducer's text input.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_text, norm_label
from ..operators.caps import POLICIES, cap_rows, keeps_small_baskets
from ..operators.keys import with_basket_key
from ..operators.pairs import distinct_pairs, text_pair_counts
from ..sources import tables
from ..session import scratch_path
from ..sources.sinks import publish_result, write_result_table

DEFAULT_CATEGORIES = (1, 2, 3, 4, 5)
DEFAULT_STORES = tuple(range(1, 13))
DEFAULT_MAX_PAIRS = 500
PAIR_COLUMNS = ["pid1", "pid2", "cnt"]


def sold_lines(
    sales: DataFrame,
    items: DataFrame,
    categories: Iterable[int] = DEFAULT_CATEGORIES,
    stores: Iterable[int] = DEFAULT_STORES,
    category_names: Iterable[str] | None = None,
) -> DataFrame:
    """Sales lines whose product is in one of ``categories`` (or whose category name matches one of
    ``category_names``, ignoring case and surrounding white space) and whose store is in ``stores``.
    NULL stores, items and categories never match. The product table is a dimension, so the semi-join
    is broadcast when Spark's size check allows and shuffled otherwise."""
    if category_names is not None:
        names = sorted({n.strip().lower() for n in category_names})
        wanted = items.where(norm_label("i_category").isin(names))
    else:
        wanted = items.where(F.col("i_category_id").isin(list(categories)))
    wanted = wanted.select(F.col("i_item_sk").alias("ss_item_sk"))
    return sales.where(F.col("ss_store_sk").isin(list(stores))).join(wanted, ["ss_item_sk"], "left_semi")


def ticket_rows(lines: DataFrame) -> DataFrame:
    """Basket rows of sales lines: the null-safe ticket key, arrival line and item."""
    return with_basket_key(lines.select("ss_ticket_number", "ss_line", "ss_item_sk"), "ss_ticket_number")


def ticket_order() -> list:
    """Arrival order within a ticket: line number, then item as text."""
    return [F.col("ss_line"), as_text("ss_item_sk")]


def ticket_chunk() -> Column:
    """Splits a huge ticket along :func:`ticket_order`: by line number and the first digits of the item."""
    return F.struct("ss_line", F.substring(as_text("ss_item_sk"), 1, 2))


def sold_together(
    sales: DataFrame,
    items: DataFrame,
    categories: Iterable[int] = DEFAULT_CATEGORIES,
    stores: Iterable[int] = DEFAULT_STORES,
    max_pairs: int = DEFAULT_MAX_PAIRS,
    count_above: int = 2,
    category_names: Iterable[str] | None = None,
) -> DataFrame:
    """Product pairs often on one ticket, exactly as the original sales query computes them.

    Each ticket's kept lines are ordered by line number then item text; a ticket of ``n`` lines keeps
    its last ``n mod (L+1)`` lines (L from ``max_pairs``); items are sorted as text and every position
    pair is emitted; pairs emitted more than ``count_above`` times are returned with their count.
    """
    lines = sold_lines(sales, items, categories, stores, category_names)
    kept = cap_rows(ticket_rows(lines), max_pairs, "wrap", ticket_order(), chunk=ticket_chunk())
    counts = text_pair_counts(kept, "ss_item_sk", bounded=keeps_small_baskets(max_pairs))
    return counts.where(F.col("cnt") > F.lit(count_above)).select(*PAIR_COLUMNS)


def sold_together_over_range(
    sales: DataFrame,
    items: DataFrame,
    start: str = "2026-03-01",
    end: str = "2026-04-01",
    **kwargs,
) -> DataFrame:
    """``sold_together`` over the lines sold in ``[start, end)`` (UTC dates), for comparing periods.

    The range is a filter on the sale time that reaches the Parquet scan; baskets are the kept lines
    of each ticket within the range, so a ticket spanning the boundary contributes only its lines
    inside it."""
    low = dt.datetime.combine(dt.date.fromisoformat(start), dt.time(), dt.timezone.utc)
    high = dt.datetime.combine(dt.date.fromisoformat(end), dt.time(), dt.timezone.utc)
    in_range = sales.where((F.col("ss_sold_ts") >= F.lit(low)) & (F.col("ss_sold_ts") < F.lit(high)))
    return sold_together(in_range, items, **kwargs)


def sold_pair_counts_by_policy(
    sales: DataFrame,
    items: DataFrame,
    categories: Iterable[int] = DEFAULT_CATEGORIES,
    stores: Iterable[int] = DEFAULT_STORES,
    max_pairs: int = 6,
    count_above: int = 0,
    policies: Sequence[str] = POLICIES,
) -> DataFrame:
    """Sold-together pair counts under each oversized-basket policy, one ``policy`` column apart."""
    rows = ticket_rows(sold_lines(sales, items, categories, stores))
    kept = None
    for policy in policies:
        part = cap_rows(rows, max_pairs, policy, ticket_order(), chunk=ticket_chunk()).withColumn("policy", F.lit(policy))
        kept = part if kept is None else kept.unionByName(part)
    counts = text_pair_counts(kept, "ss_item_sk", groups=["policy"], bounded=keeps_small_baskets(max_pairs))
    return counts.where(F.col("cnt") > F.lit(count_above)).select("policy", *PAIR_COLUMNS)


def customer_pair_rows(
    sales: DataFrame,
    items: DataFrame,
    categories: Iterable[int] = DEFAULT_CATEGORIES,
    stores: Iterable[int] = DEFAULT_STORES,
    max_pairs: int = DEFAULT_MAX_PAIRS,
) -> DataFrame:
    """``(pid1, pid2, ss_customer_sk)`` for every pair ``pid1 < pid2`` of a kept ticket and every
    non-null customer on that ticket's kept lines; tickets with more than L kept lines are dropped."""
    lines = sold_lines(sales, items, categories, stores).where(F.col("ss_ticket_number").isNotNull())
    rows = lines.select(
        F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item"), "ss_customer_sk"
    )
    kept = cap_rows(rows, max_pairs, "drop", key=["ticket"])
    pairs = distinct_pairs(kept, "item", ["ticket"], bounded=keeps_small_baskets(max_pairs))
    buyers = kept.where(F.col("ss_customer_sk").isNotNull()).select("ticket", "ss_customer_sk").distinct()
    return pairs.join(buyers, ["ticket"]).select("pid1", "pid2", "ss_customer_sk")


def sold_together_by_customers(
    sales: DataFrame,
    items: DataFrame,
    categories: Iterable[int] = DEFAULT_CATEGORIES,
    stores: Iterable[int] = DEFAULT_STORES,
    max_pairs: int = DEFAULT_MAX_PAIRS,
    min_customers: int | None = 2,
) -> DataFrame:
    """Pairs of different products bought on one ticket by at least ``min_customers`` distinct
    customers: the reading the sales query's description gives.

    Tickets with more than L kept lines are dropped. For ``a < b``, ``cnt`` is the number of distinct
    customers on the kept lines of tickets holding both. ``min_customers=None`` keeps every pair.
    """
    counted = (
        customer_pair_rows(sales, items, categories, stores, max_pairs)
        .distinct()
        .groupBy("pid1", "pid2")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    if min_customers is not None:
        counted = counted.where(F.col("cnt") >= F.lit(min_customers))
    return counted.select(*PAIR_COLUMNS)


def basket_lines(
    sales: DataFrame,
    items: DataFrame,
    categories: Iterable[int] = DEFAULT_CATEGORIES,
    stores: Iterable[int] = DEFAULT_STORES,
) -> DataFrame:
    """The pair reducer's text input: ``ticket<TAB>item`` per kept line, a NULL ticket written ``\\N``.

    Keeps ``ticket``, ``ss_line`` and ``item_text`` beside ``line`` so a writer can place each
    ticket's lines together in order; select ``line`` for the plain multiset.
    """
    lines = sold_lines(sales, items, categories, stores)
    ticket = F.coalesce(as_text("ss_ticket_number"), F.lit("\\N"))
    return lines.select(
        F.concat(ticket, F.lit("\t"), as_text("ss_item_sk")).alias("line"),
        F.col("ss_ticket_number").alias("ticket"),
        "ss_line",
        as_text("ss_item_sk").alias("item_text"),
    )


def write_basket_lines(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write tab-separated text files with each ticket's lines consecutive in one file, ordered by
    line number then item text."""
    parts = [partitions] if partitions else []
    (
        lines.repartition(*parts, "ticket")
        .sortWithinPartitions("ticket", "ss_line", "item_text")
        .select("line")
        .write.mode("overwrite")
        .option("compression", "none")
        .text(path)
    )


# Jobs over a folder of tables, with the default parameters.


def _sales_and_items(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.store_sales(spark, root), tables.product_dim(spark, root)


def sold_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the table ``result_sold_together``, clustered by pair and count, and return its rows."""
    return publish_result(sold_together(*_sales_and_items(spark, root)), "sold_together", ["pid1", "cnt", "pid2"])


def sold_together_over_range_job(spark: SparkSession, root: str) -> DataFrame:
    return sold_together_over_range(*_sales_and_items(spark, root))


def sold_together_by_category_name_job(spark: SparkSession, root: str) -> DataFrame:
    return sold_together(*_sales_and_items(spark, root), category_names=("home", "books"))


def sold_pair_counts_by_policy_job(spark: SparkSession, root: str) -> DataFrame:
    return sold_pair_counts_by_policy(*_sales_and_items(spark, root))


def sold_together_by_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the table ``result_sold_together_by_customers`` and return its rows."""
    return publish_result(sold_together_by_customers(*_sales_and_items(spark, root)), "sold_together_by_customers")


def write_basket_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the text files into a new folder and return their lines."""
    path = scratch_path(spark, "basket-lines")
    write_basket_lines(basket_lines(*_sales_and_items(spark, root)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def benchmark_round_job(spark: SparkSession, root: str) -> DataFrame:
    """One timed round of the original queries, writing into a fresh folder of the checkpoint area."""
    return run_original_queries(spark, root, scratch_path(spark, "benchmark-round"))


def run_original_queries(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One timed round of the two original queries with default parameters.

    Each query's result table is dropped, recreated (also in the catalog) and filled under ``out_dir``; ``elapsed_ms`` is
    the wall time of the query including its write, ``result_rows`` the rows written.
    """
    from .clicks import viewed_together

    sales, items = _sales_and_items(spark, root)
    clicks = tables.web_clickstreams(spark, root)
    rounds = [
        ("sold_together", sold_together(sales, items), ["pid1", "cnt", "pid2"]),
        ("viewed_together", viewed_together(clicks), None),
    ]
    measured = []
    for name, df, cluster in rounds:
        start = time.perf_counter()
        path = f"{out_dir.rstrip('/')}/{name}"
        write_result_table(df, path, name=f"result_{name}", cluster_by=cluster)
        elapsed = max(1, round((time.perf_counter() - start) * 1000))
        rows = spark.read.schema(df.schema).csv(path).count()
        measured.append((name, rows, elapsed))
    return spark.createDataFrame(measured, "query string, result_rows bigint, elapsed_ms bigint")

