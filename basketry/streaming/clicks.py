"""Structured Streaming jobs over arriving clicks.

Clicks arrive roughly in receive order, some up to two days after they happened, and some twice.
Every job writes through a checkpoint, so a stopped job restarts where it left off without losing or
repeating rows:

* :func:`start_click_dedup` - each click id once (the first received copy), appended to a table;
* :func:`start_cart_offers` - companions of every product put in a cart, appended to a table;
* :func:`start_click_sessions` - browsing sessions (thirty idle minutes close one), however late clicks arrive;
* :func:`start_session_pair_counts` - running counts of products viewed together per session;
* :func:`start_item_views` - views per product and five-minute window, added up as clicks arrive.

Click ids are remembered for 48 hours of receive time, as copies arrive within that time of the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import norm_label
from ..operators.pairs import DEFAULT_BLOCK, pair_support
from ..operators.sequence import CHUNK, segments
from ..plans.sessions import SESSION_GAP_SECONDS, dedup_clicks
from ..sources.tables import WEB_CLICKSTREAMS
from .batches import AppendLog, arriving_files

REDELIVERY_WINDOW_MS = 48 * 3600 * 1000
SLOT_SECONDS = 300


def click_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Clicks arriving as Parquet files in ``folder``, read with the declared schema."""
    return arriving_files(spark, folder, WEB_CLICKSTREAMS, files_per_batch)


CLICKS_SEEN = T.StructType([T.StructField("wcs_click_sk", T.LongType()), T.StructField("wcs_received_ts", T.TimestampType())])


def recent_ids(clicks: DataFrame, log: AppendLog, epoch: int) -> DataFrame:
    """Ids of the clicks that earlier micro-batches wrote to ``log`` and that ``clicks`` may hold copies of."""
    earlier = log.read_before(epoch)
    low = clicks.agg(F.min("wcs_received_ts")).first()[0]
    if low is not None:
        earlier = earlier.where(F.col("wcs_received_ts") >= F.lit(low - dt.timedelta(milliseconds=REDELIVERY_WINDOW_MS)))
    return earlier.select("wcs_click_sk")


def start_click_dedup(clicks: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each click id once to the Parquet table at ``sink`` (one folder per micro-batch).

    Every micro-batch is reduced to the earliest received copy of each click id (a partial ``min``,
    ties broken by the rest of the row), then click ids already written by an earlier micro-batch are
    removed. Copies arrive within 48 hours of the first, so only ids written with a receive time in
    that window are read back (partition and filter push-down keep that read small). A replayed
    micro-batch overwrites its own folder, so restarts neither lose nor repeat rows."""
    spark = clicks.sparkSession
    out = AppendLog(spark, sink, WEB_CLICKSTREAMS)

    def merge(batch: DataFrame, epoch: int) -> None:
        new = dedup_clicks(batch).join(recent_ids(batch, out, epoch), "wcs_click_sk", "left_anti")
        out.write(new.select(*WEB_CLICKSTREAMS.fieldNames()), epoch)

    writer = clicks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_dedup_clicks(spark: SparkSession, sink: str) -> DataFrame:
    return AppendLog(spark, sink, WEB_CLICKSTREAMS).read()


CART_OFFERS = T.StructType(
    [
        T.StructField("wcs_click_sk", T.LongType()),
        T.StructField("visitor", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("offer", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def start_cart_offers(
    clicks: DataFrame, companions: DataFrame, sink: str, checkpoint: str, k: int = 3, trigger: dict | None = None
) -> StreamingQuery:
    """Answer every product put in a cart with its ``k`` best ``companions`` (``item``, ``partner``, ``rank``),
    appended to the Parquet table at ``sink``.

    Only the copy of a click that was received first counts, whatever later copies say, so the ids of all clicks are
    remembered for 48 hours of receive time. ``companions`` should be a stored table: every micro-batch joins it. A
    replayed micro-batch overwrites its own offers, and no click is too late."""
    spark = clicks.sparkSession
    seen, offers = AppendLog(spark, f"{sink}/clicks", CLICKS_SEEN), AppendLog(spark, f"{sink}/offers", CART_OFFERS)
    best = companions.where(F.col("rank") <= k).select("item", F.col("partner").alias("offer"), "rank")

    def answer(batch: DataFrame, epoch: int) -> None:
        new = dedup_clicks(batch.drop("wcs_referrer")).join(recent_ids(batch, seen, epoch), "wcs_click_sk", "left_anti").persist()
        carts = new.where((norm_label("wcs_action") == "cart") & F.col("wcs_item_sk").isNotNull())
        carts = carts.select("wcs_click_sk", F.col("wcs_user_sk").alias("visitor"), F.col("wcs_item_sk").alias("item"))
        offers.write(carts.join(best, "item").select(*CART_OFFERS.fieldNames()), epoch)
        seen.write(new.select(*CLICKS_SEEN.fieldNames()), epoch)
        new.unpersist()

    writer = clicks.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_cart_offers(spark: SparkSession, sink: str) -> DataFrame:
    return AppendLog(spark, f"{sink}/offers", CART_OFFERS).read()


VISITS = T.StructType(
    [
        T.StructField("visitor", T.LongType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first", T.TimestampType()),
        T.StructField("last", T.TimestampType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
    ]
)
SESSION = ["visitor", "session_start"]


def sessions_of(visits: DataFrame) -> DataFrame:
    """``(visitor, session_start, session_end, clicks, items)`` from the visits of any number of micro-batches.

    A visit is what one batch saw of a visitor in one five-minute slot. Clicks of a slot are never in different
    sessions, so slots are put together first, and then split wherever more than thirty minutes passed."""
    union = F.array_distinct(F.flatten(F.collect_list("items")))
    slots = visits.groupBy("visitor", "slot").agg(
        F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias("_span"), F.sum("clicks").alias("clicks"), union.alias("items")
    )
    gap = F.lit(SESSION_GAP_SECONDS * 1_000_000)
    idle = lambda before, now: F.unix_micros(now["first"]) - F.unix_micros(before["last"]) > gap
    by_day = slots.withColumn(CHUNK, F.floor(F.col("slot") * SLOT_SECONDS / 86_400))
    return (
        segments(by_day, ["visitor"], ["slot"], "_span", idle)
        .groupBy("visitor", "_seg")
        .agg(
            F.min("_span.first").alias("session_start"),
            F.max("_span.last").alias("session_end"),
            F.sum("clicks").alias("clicks"),
            F.array_sort(union).alias("items"),
        )
        .drop("_seg")
    )


class VisitLog:
    """The visits of known visitors under ``path``, one part per micro-batch, and the click ids behind them."""

    def __init__(self, spark: SparkSession, path: str):
        self.visits = AppendLog(spark, f"{path}/visits", VISITS)
        self.seen = AppendLog(spark, f"{path}/clicks", CLICKS_SEEN)

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Write the visits among the clicks of ``batch`` that no earlier batch held."""
        known = batch.where(F.col("wcs_user_sk").isNotNull()).drop("wcs_referrer")
        new = dedup_clicks(known).join(recent_ids(known, self.seen, epoch), "wcs_click_sk", "left_anti").persist()
        slot = F.floor(F.unix_micros("wcs_click_ts") / (SLOT_SECONDS * 1_000_000))
        visits = new.groupBy(F.col("wcs_user_sk").alias("visitor"), slot.alias("slot")).agg(
            F.min("wcs_click_ts").alias("first"),
            F.max("wcs_click_ts").alias("last"),
            F.count(F.lit(1)).alias("clicks"),
            F.collect_set("wcs_item_sk").alias("items"),
        )
        self.visits.write(visits, epoch)
        self.seen.write(new.select(*CLICKS_SEEN.fieldNames()), epoch)
        new.unpersist()


def start_click_sessions(clicks: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the browsing sessions of known visitors at ``sink`` up to date; :func:`read_click_sessions` reads them.

    Every micro-batch appends what it saw, and sessions are put together on reading. No click is too late: it
    joins its session, or joins two sessions into one, whenever it arrives. Of the copies of a click the one received
    first counts, provided that files arrive in receive order."""
    log = VisitLog(clicks.sparkSession, sink)
    writer = clicks.writeStream.foreachBatch(log.add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_click_sessions(spark: SparkSession, sink: str, idle_since: dt.datetime | None = None) -> DataFrame:
    """All sessions so far or, given a time, those that are finished: no click in the thirty minutes before it."""
    sessions = sessions_of(VisitLog(spark, sink).visits.read())
    if idle_since is None:
        return sessions
    return sessions.where(F.col("session_end") < F.lit(idle_since - dt.timedelta(seconds=SESSION_GAP_SECONDS)))


PAIR_SESSIONS = T.StructType(
    [T.StructField("pid1", T.LongType()), T.StructField("pid2", T.LongType()), T.StructField("sessions", T.LongType())]
)


SIGNED_SESSIONS = T.StructType(
    [
        T.StructField("visitor", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("sign", T.LongType()),
    ]
)


def visits_of(sessions: DataFrame) -> DataFrame:
    """Visits without a break that make up ``sessions`` again: one for each slot from start to end, the first with all
    products. New visits join them as they would have joined the clicks."""
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    width = SLOT_SECONDS * 1_000_000
    slots = sessions.withColumn("slot", F.explode(F.sequence(F.floor(start / width), F.floor(end / width))))
    first, last = F.greatest(start, F.col("slot") * width), F.least(end, (F.col("slot") + 1) * width - 1)
    return slots.select(
        "visitor",
        "slot",
        F.timestamp_micros(first).alias("first"),
        F.timestamp_micros(last).alias("last"),
        F.lit(0).cast("long").alias("clicks"),
        F.when(first == start, F.col("items")).otherwise(F.array().cast("array<long>")).alias("items"),
    )


def start_session_pair_counts(
    clicks: DataFrame, sink: str, checkpoint: str, max_items: int = 40, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``(pid1, pid2, sessions)`` at ``sink`` up to date: how many sessions with at most ``max_items`` products
    hold both.

    A micro-batch starts sessions and changes earlier ones. It appends the pairs of the sessions as they are now,
    and takes back those of the sessions that they replace. The sessions themselves are kept in the same way. Only those
    are looked at that the batch's visitors had not ended thirty minutes before its first click."""
    spark = clicks.sparkSession
    log, counts = VisitLog(spark, sink), AppendLog(spark, f"{sink}/pairs", PAIR_SESSIONS)
    sessions = AppendLog(spark, f"{sink}/sessions", SIGNED_SESSIONS)
    session = ["visitor", "session_start", "session_end", "items"]

    def merge(batch: DataFrame, epoch: int) -> None:
        log.add(batch, epoch)
        now = log.visits.read_part(epoch)
        low = now.agg(F.min("first")).first()[0]
        before = sessions.read_before(epoch)
        if low is not None:
            before = before.where(F.col("session_end") >= F.lit(low - dt.timedelta(seconds=SESSION_GAP_SECONDS)))
        before = before.join(now.select("visitor").distinct(), "visitor", "left_semi")
        before = before.groupBy(*session).agg(F.sum("sign").alias("sign")).where("sign != 0").persist()
        after = sessions_of(visits_of(before).unionByName(now)).select(*session, F.lit(1).cast("long").alias("sign"))
        signed = after.unionByName(before.withColumn("sign", -F.col("sign")))
        sessions.write(signed.groupBy(*session).agg(F.sum("sign").alias("sign")).where("sign != 0"), epoch)
        before.unpersist()
        changed = sessions.read_part(epoch).where(F.size("items") <= max_items)
        rows = changed.select("sign", *SESSION, F.explode("items").alias("item"))
        pairs = pair_support(rows, "item", ["sign", *SESSION], groups=["sign"], bounded=max_items <= DEFAULT_BLOCK)
        delta = pairs.groupBy("pid1", "pid2").agg(F.sum(F.col("sign") * F.col("support")).alias("sessions"))
        counts.write(delta.where("sessions != 0"), epoch)

    writer = clicks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_session_pair_counts(spark: SparkSession, sink: str, min_sessions: int = 2) -> DataFrame:
    """The maintained pair counts with at least ``min_sessions`` sessions."""
    counts = AppendLog(spark, f"{sink}/pairs", PAIR_SESSIONS).totals(["pid1", "pid2"])
    return counts.where(F.col("sessions") >= F.lit(min_sessions))


ITEM_VIEWS = T.StructType(
    [
        T.StructField("item", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("views", T.LongType()),
    ]
)


def item_view_windows(clicks: DataFrame, minutes: int = 5) -> DataFrame:
    """View counts per product and ``minutes``-minute event-time window (aligned to 00:00 UTC); every copy
    counts."""
    views = clicks.where(F.col("wcs_item_sk").isNotNull() & (norm_label("wcs_action") == F.lit("view")))
    return views.groupBy(
        F.col("wcs_item_sk").alias("item"), F.window("wcs_click_ts", f"{minutes} minutes").alias("_w")
    ).agg(F.count(F.lit(1)).alias("views")).select("item", F.col("_w.start").alias("window_start"), "views")


def start_item_views(
    clicks: DataFrame,
    table_path: str,
    checkpoint: str,
    max_delay: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``(item, window_start, views)`` at ``table_path`` up to date: every micro-batch is counted on its own
    and added. No click is too late to count, unless ``max_delay`` (such as ``2 hours``) is given: then
    clicks received longer than that after they happened are dropped, whatever the batches look like."""
    table = AppendLog(clicks.sparkSession, table_path, ITEM_VIEWS)
    if max_delay:
        clicks = clicks.where(F.col("wcs_received_ts") <= F.col("wcs_click_ts") + F.expr(f"INTERVAL {max_delay}"))

    def merge(batch: DataFrame, epoch: int) -> None:
        table.write(item_view_windows(batch), epoch)

    writer = clicks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_item_views(spark: SparkSession, table_path: str) -> DataFrame:
    return AppendLog(spark, table_path, ITEM_VIEWS).totals(["item", "window_start"])
