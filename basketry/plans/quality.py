"""Loading and checking the raw tables: sales validation, click ingestion, current product versions.

Each loader reads with the declared schema, labels every row, and writes clean rows to one table and
faulty rows, with the reason, to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import norm_label, utc_date
from ..sources import tables
from ..session import scratch_path
from ..sources.sinks import stored_rows, write_split
from .clicks import ACTIONS


def validate_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Every sales line with ``status``, the first rule that applies: 'no_ticket', 'no_item',
    'unknown_item', 'bad_quantity', 'duplicate' (all but one of identical lines), else 'ok'.

    Identical lines are counted (partially in the tasks that read them) and numbered anew, so a line
    repeated a huge number of times is never gathered, and no line needs an id of its own."""
    cols = sales.columns
    known = items.select(F.col("i_item_sk").alias("ss_item_sk")).distinct().withColumn("_known", F.lit(True))
    staged = sales.join(known, ["ss_item_sk"], "left")
    early = (
        F.when(F.col("ss_ticket_number").isNull(), F.lit("no_ticket"))
        .when(F.col("ss_item_sk").isNull(), F.lit("no_item"))
        .when(F.col("_known").isNull(), F.lit("unknown_item"))
        .when(F.col("ss_quantity").isNull() | (F.col("ss_quantity") <= 0), F.lit("bad_quantity"))
    )
    counted = staged.groupBy(*cols, early.alias("_early")).agg(F.count(F.lit(1)).alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    status = F.coalesce(F.col("_early"), F.when(F.col("_copy") == 1, "ok").otherwise("duplicate"))
    return copies.select(*cols, status.alias("status"))


def normalise_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with the action trimmed and lower-cased, the UTC ``click_date`` and ``known_action``."""
    return (
        clicks.withColumn("wcs_action", norm_label("wcs_action"))
        .withColumn("click_date", utc_date("wcs_click_ts"))
        .withColumn("known_action", F.col("wcs_action").isin(list(ACTIONS)))
    )


def load_clickstreams(clicks: DataFrame) -> DataFrame:
    """Ingested clicks with a known action; the rest belong in quarantine."""
    return normalise_clicks(clicks).where(F.col("known_action")).drop("known_action")


def write_clickstreams(clicks: DataFrame, path: str, quarantine_path: str) -> None:
    """Store ingested clicks partitioned by ``click_date`` and quarantine unknown actions."""
    labelled = normalise_clicks(clicks).withColumn(
        "status", F.when(F.col("known_action"), F.lit("ok")).otherwise(F.lit("unknown_action"))
    ).drop("known_action")
    write_split(labelled, "status", path, quarantine_path, partition_by=["click_date"])


def current_item_versions(items: DataFrame) -> DataFrame:
    """The current version of every product: the open version (no end time) with the latest start,
    then the largest key; when no version is open, the latest of all versions."""
    cols = items.columns
    rank = F.struct(
        F.col("i_rec_end_ts").isNull().alias("open"), F.col("i_rec_start_ts"), F.col("i_item_sk")
    )
    best = items.groupBy("i_item_id").agg(F.max_by(F.struct(*cols), rank).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


# Jobs over a folder of tables.


def store_sales_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Write clean lines and, with their status, faulty lines to tables of their own; return all."""
    rows = stored_rows(validate_sales(tables.store_sales(spark, root), tables.product_dim(spark, root)), "labelled-sales")
    write_split(rows, "status", scratch_path(spark, "clean-sales"), scratch_path(spark, "quarantined-sales"))
    return rows


def load_clickstreams_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the clicks by date, quarantine unknown actions, and return what was stored."""
    clicks, path = tables.web_clickstreams(spark, root), scratch_path(spark, "clicks-by-date")
    write_clickstreams(clicks, path, scratch_path(spark, "quarantined-clicks"))
    schema = load_clickstreams(clicks).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def current_item_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return current_item_versions(tables.product_dim(spark, root))
