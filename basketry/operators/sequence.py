"""Ordered scans over very large partitions: positions, previous values and running maxima.

A window ``partitionBy(p).orderBy(o)`` sorts each partition ``p`` in one task. When one partition (one
input file, one visitor) holds a large share of all rows, that task becomes the job. These helpers split
every partition into *chunks* along its order (for example ``line_no div 65536`` or five-minute buckets
of a timestamp), run the window per ``(p, chunk)``, and stitch chunks together with a small per-chunk
summary whose own window only orders chunk numbers. The result equals the single-window answer as long
as the chunk column never decreases along the order.

All helpers expect the chunk column to exist already (``_c`` by default) so that consecutive steps keep
the same ``(p, _c)`` hash partitioning and share exchanges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_c"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def with_position(
    df: DataFrame, part: Sequence[str], order: Sequence[str | Column], out: str = "_idx", chunk: str = CHUNK
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its partition in ``order``."""
    part = list(part)
    summary = df.groupBy(*part, chunk).agg(F.count(F.lit(1)).alias("_cc"))
    before = Window.partitionBy(*part).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part, chunk, F.coalesce(F.sum("_cc").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*part, chunk).orderBy(*_cols(order))
    return (
        df.join(summary, [*part, chunk])
        .withColumn(out, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop("_off")
    )


def segments(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    breaks: Callable[[Column, Column], Column],
    chunk: str = CHUNK,
    out_idx: str = "_idx",
    out_seg: str = "_seg",
) -> DataFrame:
    """Split each partition, in ``order``, into segments of consecutive rows.

    A new segment starts at the first row of a partition and wherever ``breaks(previous_value,
    value)`` is true. Adds ``out_idx`` (1-based position of the row in its partition) and ``out_seg``
    (position of the first row of its segment), so rows of one segment share ``(part, out_seg)``.

    One pass: a window per ``(part, chunk)`` finds the breaks inside chunks, a per-chunk summary (row
    count, first and last value, last break) is stitched across chunks by a window that only orders
    chunk numbers, and a join on ``(part, chunk)`` brings offsets and carried segment starts back.
    """
    part = list(part)
    within = Window.partitionBy(*part, chunk).orderBy(*_cols(order))
    local = (
        df.withColumn("_rn", F.row_number().over(within))
        .withColumn("_lv", F.lag(value).over(within))
        .withColumn("_lb", F.when((F.col("_rn") > 1) & breaks(F.col("_lv"), F.col(value)), F.col("_rn")))
    )
    summary = local.groupBy(*part, chunk).agg(
        F.count(F.lit(1)).alias("_cc"),
        F.min_by(F.col(value), F.col("_rn")).alias("_fv"),
        F.max_by(F.col(value), F.col("_rn")).alias("_lastv"),
        F.max("_lb").alias("_mlb"),
    )
    chunks = Window.partitionBy(*part).orderBy(chunk)
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        summary.withColumn("_off", F.coalesce(F.sum("_cc").over(before), F.lit(0)).cast("long"))
        .withColumn("_pv", F.lag("_lastv").over(chunks))
        .withColumn("_fb", F.col("_pv").isNull() | breaks(F.col("_pv"), F.col("_fv")))
        .withColumn(
            "_cb",
            F.coalesce(F.col("_off") + F.col("_mlb"), F.when(F.col("_fb"), F.col("_off") + 1)),
        )
        .withColumn("_carry", F.max("_cb").over(before))
        .select(*part, chunk, "_off", "_fb", "_carry")
    )
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = local.join(summary, [*part, chunk]).withColumn(out_idx, F.col("_off") + F.col("_rn"))
    is_break = ((F.col("_rn") == 1) & F.col("_fb")) | F.col("_lb").isNotNull()
    return (
        joined.withColumn("_b", F.when(is_break, F.col(out_idx)))
        .withColumn(out_seg, F.coalesce(F.max("_b").over(upto), F.col("_carry")))
        .drop("_rn", "_lv", "_lb", "_off", "_fb", "_carry", "_b")
    )


def key_runs(
    rows: DataFrame,
    part: Sequence[str],
    order: str,
    key: str,
    chunk_rows: int = 1 << 16,
) -> DataFrame:
    """Label maximal runs of equal ``key`` among consecutive rows of each partition.

    ``order`` must be an integer column (such as a line number) that is dense enough for
    ``order div chunk_rows`` to make useful chunks. Adds ``_idx`` (position of the row) and ``_run``
    (position of the run's first row); a key that returns later starts a new run.
    """
    d = rows.withColumn(CHUNK, F.floor(F.col(order) / F.lit(chunk_rows)))
    out = segments(d, part, [order], key, lambda prev, cur: prev != cur, out_seg="_run")
    return out.drop(CHUNK)


def time_sessions(
    rows: DataFrame,
    part: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    gap_seconds: int,
    bucket_seconds: int = 300,
    out: str = "_session",
) -> DataFrame:
    """Label each row with its session: ``out`` is the position of the session's first row, and
    ``_idx`` the row's own position in its partition.

    Rows of a partition in ``(ts, *tiebreak)`` order start a new session when the time since the
    previous row exceeds ``gap_seconds`` (exactly ``gap_seconds`` continues the session). Chunks are
    ``bucket_seconds`` buckets of ``ts``, so a visitor with a very long history is spread over many tasks.
    """
    d = rows.withColumn(CHUNK, F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))
    gap = F.lit(gap_seconds * 1_000_000)

    def breaks(prev: Column, cur: Column) -> Column:
        return (F.unix_micros(cur) - F.unix_micros(prev)) > gap

    out_df = segments(d, part, [ts, *tiebreak], ts, breaks, out_seg=out)
    return out_df.drop(CHUNK)
