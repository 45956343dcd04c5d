"""Web click reports: which products are viewed together, and the click-level building blocks.

``viewed_together`` is the original click query as it really computes: a visitor's whole history is one
basket, capped by the *wrap* policy, pairs in text order with repeats, kept only when the first product
of the pair is a target, and the first rows in ascending order returned. ``top_viewed_together`` is the
reading its description gives. The other jobs size, list, number and filter visitor baskets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_text, max_basket_size, norm_label, pairs_of
from ..operators.caps import basket_sizes, cap_rows, keeps_small_baskets
from ..operators.pairs import target_pair_counts, text_pair_counts
from ..operators.sequence import CHUNK, with_position
from ..sources import tables
from ..sources.sinks import publish_result

DEFAULT_TARGETS = (137,)
DEFAULT_MAX_PAIRS = 500
VISITOR = ["wcs_user_sk"]
def click_order() -> list:
    """Arrival order within a visitor basket: click time, click id, then item as text."""
    return [F.col("wcs_click_ts"), F.col("wcs_click_sk"), as_text("wcs_item_sk")]
ACTIONS = ("view", "cart", "buy")


def product_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks by a known visitor on a product page: the rows every visitor basket is made of."""
    return clicks.where(F.col("wcs_user_sk").isNotNull() & F.col("wcs_item_sk").isNotNull())


def capped_views(clicks: DataFrame, max_pairs: int = DEFAULT_MAX_PAIRS) -> DataFrame:
    """Visitor baskets in click order, each cut to its last ``n mod (L+1)`` rows."""
    rows = product_clicks(clicks).select("wcs_user_sk", "wcs_item_sk", "wcs_click_ts", "wcs_click_sk")
    return cap_rows(rows, max_pairs, "wrap", click_order(), key=VISITOR, chunk=F.date_trunc("hour", "wcs_click_ts"))


def viewed_together(
    clicks: DataFrame,
    targets: Iterable[int] = DEFAULT_TARGETS,
    max_pairs: int = DEFAULT_MAX_PAIRS,
    limit: int = 30,
) -> DataFrame:
    """Products viewed by the same visitor as a target, as the original click query computes them.

    Only pairs whose text-smaller product is a target are kept, so partners sorting before a target
    as text are missed; the first ``limit`` rows in ascending ``(pid1, cnt, pid2)`` order are returned.
    """
    counts = target_pair_counts(capped_views(clicks, max_pairs), "wcs_item_sk", targets, key=VISITOR)
    return counts.orderBy("pid1", "cnt", "pid2").limit(limit).select("pid1", "pid2", "cnt")


def viewed_pair_counts(clicks: DataFrame, max_pairs: int = DEFAULT_MAX_PAIRS) -> DataFrame:
    """Every text-ordered pair of the capped visitor baskets, with how often it is emitted."""
    return text_pair_counts(capped_views(clicks, max_pairs), "wcs_item_sk", key=VISITOR, bounded=keeps_small_baskets(max_pairs))


def top_viewed_together(
    clicks: DataFrame,
    targets: Iterable[int] = DEFAULT_TARGETS,
    max_pairs: int = DEFAULT_MAX_PAIRS,
    k: int = 30,
) -> DataFrame:
    """For each target, the ``k`` products viewed by the most visitors who also viewed the target, in
    either order. Visitors with more than L rows are left out; ties go to the smaller product key."""
    targets = list(targets)
    rows = product_clicks(clicks).select("wcs_user_sk", "wcs_item_sk")
    kept = cap_rows(rows, max_pairs, "drop", key=VISITOR)
    seen = kept.select("wcs_user_sk", "wcs_item_sk").distinct()
    hits = seen.where(F.col("wcs_item_sk").isin(targets)).select(
        "wcs_user_sk", F.col("wcs_item_sk").alias("pid1")
    )
    partners = seen.select("wcs_user_sk", F.col("wcs_item_sk").alias("pid2"))
    counts = (
        hits.join(partners, VISITOR)
        .where(F.col("pid1") != F.col("pid2"))
        .groupBy("pid1", "pid2")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy("pid1").orderBy(F.col("cnt").desc(), F.col("pid2"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("pid1", "pid2", "cnt")


def collect_baskets(clicks: DataFrame) -> DataFrame:
    """Each visitor's viewed products as one list in click order, repeats included."""
    entries = F.struct("wcs_click_ts", "wcs_click_sk", "wcs_item_sk")
    return (
        product_clicks(clicks)
        .groupBy(F.col("wcs_user_sk").alias("basket"))
        .agg(F.sort_array(F.collect_list(entries)).alias("_e"))
        .select("basket", F.col("_e.wcs_item_sk").alias("items"))
    )


def basket_pair_budget(clicks: DataFrame, max_pairs: int = DEFAULT_MAX_PAIRS) -> DataFrame:
    """Visitor basket sizes before pairing: rows, uncapped pairs and whether the pair budget fits."""
    limit = max_basket_size(max_pairs)
    sizes = basket_sizes(product_clicks(clicks), VISITOR)
    return sizes.select(
        F.col("wcs_user_sk").alias("basket"),
        F.col("_n").alias("n"),
        pairs_of(F.col("_n")).alias("n_pairs"),
        F.lit(limit).cast("long").alias("max_items"),
        (F.col("_n") <= F.lit(limit)).alias("fits"),
    )


def number_repeat_views(clicks: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Number repeated clicks of one visitor on one product 1, 2, ... in click order.

    The numbering runs per (visitor, product) over day buckets of click time stitched together, so a
    crawler hammering one product does not put its whole history into one task.
    """
    rows = product_clicks(clicks).select("wcs_click_sk", "wcs_user_sk", "wcs_item_sk", "wcs_click_ts")
    rows = rows.withColumn(CHUNK, F.floor(F.unix_micros("wcs_click_ts") / F.lit(bucket_seconds * 1_000_000)))
    numbered = with_position(rows, ["wcs_user_sk", "wcs_item_sk"], ["wcs_click_ts", "wcs_click_sk"], "occurrence")
    return numbered.select("wcs_click_sk", "wcs_user_sk", "wcs_item_sk", "wcs_click_ts", "occurrence")


def remove_baskets(clicks: DataFrame, target: int = 137) -> DataFrame:
    """Product clicks of every visitor who never clicked ``target``: whole histories removed."""
    rows = product_clicks(clicks)
    touched = rows.where(F.col("wcs_item_sk") == F.lit(target)).select("wcs_user_sk")
    return rows.join(touched, VISITOR, "left_anti").select(*clicks.columns)


def one_basket_rows(clicks: DataFrame, basket: int = 42) -> DataFrame:
    """Every click of one visitor, unchanged; the equality is pushed down to the Parquet scan."""
    return clicks.where(F.col("wcs_user_sk") == F.lit(basket))


def with_action(clicks: DataFrame) -> DataFrame:
    """Normalise the action text: trim white space at both ends and lower-case."""
    return clicks.withColumn("wcs_action", norm_label("wcs_action"))


def viewed_not_bought(clicks: DataFrame) -> DataFrame:
    """(visitor, item) of every view row, minus every pair the visitor also bought; copies of pairs not
    bought all stay."""
    rows = with_action(product_clicks(clicks)).select(
        F.col("wcs_user_sk").alias("visitor"), F.col("wcs_item_sk").alias("item"), "wcs_action"
    )
    views = rows.where(F.col("wcs_action") == "view").select("visitor", "item")
    buys = rows.where(F.col("wcs_action") == "buy").select("visitor", "item")
    return views.join(buys, ["visitor", "item"], "left_anti")


# Jobs over a folder of tables, with the default parameters.


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return tables.web_clickstreams(spark, root)


def viewed_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the table ``result_viewed_together`` and return its rows."""
    return publish_result(viewed_together(_clicks(spark, root)), "viewed_together")


def viewed_pair_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return viewed_pair_counts(_clicks(spark, root))


def top_viewed_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the table ``result_top_viewed_together`` and return its rows."""
    return publish_result(top_viewed_together(_clicks(spark, root)), "top_viewed_together")


def collect_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return collect_baskets(_clicks(spark, root))


def basket_pair_budget_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_pair_budget(_clicks(spark, root))


def number_repeat_views_job(spark: SparkSession, root: str) -> DataFrame:
    return number_repeat_views(_clicks(spark, root))


def remove_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return remove_baskets(_clicks(spark, root))


def one_basket_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return one_basket_rows(_clicks(spark, root))


def viewed_not_bought_job(spark: SparkSession, root: str) -> DataFrame:
    return viewed_not_bought(_clicks(spark, root))
