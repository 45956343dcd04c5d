"""Sold-together pair counts maintained from sales lines arriving as a stream.

A ticket's lines may arrive in several micro-batches. Each batch adds exactly the pairs its lines
create: the pairs among the new lines of a ticket, plus every pair of one new and one earlier line of
that ticket. Earlier lines are kept as per-ticket item multiplicities in an append log, one part per
micro-batch, so a replayed batch overwrites its own part and reads only the parts before it. The counts a
batch adds are a part of their own too, and reading adds the parts up, so a replay never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import as_text
from ..operators.pairs import multiplicity_contributions
from ..sources.tables import STORE_SALES
from .batches import AppendLog, arriving_files

PAIR_COUNTS = T.StructType(
    [T.StructField("pid1", T.LongType()), T.StructField("pid2", T.LongType()), T.StructField("cnt", T.LongType())]
)
TICKET_ITEMS = T.StructType(
    [T.StructField("ticket", T.LongType()), T.StructField("item", T.LongType()), T.StructField("m", T.LongType())]
)


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Sales lines arriving as Parquet files in ``folder``, read with the declared schema."""
    return arriving_files(spark, folder, STORE_SALES, files_per_batch)


def new_pair_counts(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pair counts added when lines ``new`` join tickets that already hold ``earlier`` lines; both
    are ``(ticket, item, m)`` multiplicities."""
    within = multiplicity_contributions(new, "item", ["ticket"], mult="m").select(
        "pid1", "pid2", F.col("_w").alias("cnt")
    )
    a = new.select("ticket", F.col("item").alias("_a"), F.col("m").alias("_ma"))
    b = earlier.select("ticket", F.col("item").alias("_b"), F.col("m").alias("_mb"))
    first = F.when(as_text("_a") <= as_text("_b"), F.col("_a")).otherwise(F.col("_b"))
    second = F.when(as_text("_a") <= as_text("_b"), F.col("_b")).otherwise(F.col("_a"))
    # Both sides grow with the sales, so neither is gathered for a broadcast.
    across = a.join(b.hint("merge"), ["ticket"]).select(
        first.alias("pid1"), second.alias("pid2"), (F.col("_ma") * F.col("_mb")).alias("cnt")
    )
    return within.unionByName(across).groupBy("pid1", "pid2").agg(F.sum("cnt").cast("long").alias("cnt"))


def start_sold_pair_counts(
    sales: DataFrame, table_path: str, lines_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add text-ordered pair counts of whole tickets (non-null ticket and item, uncapped,
    unfiltered) to the table at ``table_path`` as lines arrive."""
    spark = sales.sparkSession
    table = AppendLog(spark, table_path, PAIR_COUNTS)
    seen = AppendLog(spark, lines_path, TICKET_ITEMS)

    def merge(batch: DataFrame, epoch: int) -> None:
        lines = batch.where(F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull())
        new = lines.groupBy(F.col("ss_ticket_number").alias("ticket"), F.col("ss_item_sk").alias("item")).agg(
            F.count(F.lit(1)).alias("m")
        )
        seen.write(new, epoch)
        written = seen.read_part(epoch)
        table.write(new_pair_counts(written, seen.read_before(epoch)), epoch)

    writer = sales.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_sold_pair_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return AppendLog(spark, table_path, PAIR_COUNTS).totals(["pid1", "pid2"])
