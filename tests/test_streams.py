"""Streams over small made-up clicks, and the pair count table merged day by day."""

import datetime as dt
import itertools
import random

from basketry.plans.incremental import merge_sales, merged_pair_counts
from basketry.sources.tables import STORE_SALES, WEB_CLICKSTREAMS
from basketry.streaming import clicks as streams
from basketry.streaming.sales import new_pair_counts

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def click(number, visitor, item, minute, received):
    row = {f.name: None for f in WEB_CLICKSTREAMS.fields}
    row |= {"wcs_click_sk": number, "wcs_user_sk": visitor, "wcs_item_sk": item, "wcs_action": "view"}
    row |= {"wcs_click_ts": DAY + dt.timedelta(minutes=minute), "wcs_received_ts": DAY + dt.timedelta(minutes=received)}
    return tuple(row[f.name] for f in WEB_CLICKSTREAMS.fields)


LATE = 102 * 60
BATCHES = [
    [click(1, 7, 10, 0, 1), click(2, 7, 11, 50, 51), click(3, 8, 10, 5, 6), click(3, 8, 99, 5, 9), click(4, None, 10, 5, 6), click(9, 8, 11, 35, 36)],
    [click(3, 8, 77, 400, 400), click(4, 9, 12, 5, 500), click(5, 7, None, 3000, 3001)],
    # Arrives 102 hours late, and joins two sessions of visitor 7.
    [click(6, 7, 12, 25, 25 + LATE), click(7, 8, 12, 66, 66 + LATE)],
]


def run(spark, tmp_path, start):
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, WEB_CLICKSTREAMS).coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
        # A new start for every batch: the checkpoint carries on.
        start(streams.click_stream(spark, str(tmp_path / "in" / "*")), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    return spark.createDataFrame([r for rows in BATCHES for r in rows], WEB_CLICKSTREAMS)


def test_pairs_with_earlier_lines_are_formed_without_a_broadcast(spark, tmp_path):
    for name, rows in {"new": [(1, 5, 1), (1, 30, 2)], "earlier": [(1, 4, 1), (2, 5, 1), (1, 5, 1)]}.items():
        spark.createDataFrame(rows, "ticket long, item long, m long").write.parquet(str(tmp_path / name))
    added = new_pair_counts(*[spark.read.parquet(str(tmp_path / name)) for name in ("new", "earlier")])
    assert "Broadcast" not in added._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, added.collect())) == [(4, 5, 1), (5, 5, 1), (30, 4, 2), (30, 5, 4), (30, 30, 1)]


def test_a_batch_takes_all_files_that_arrived(spark, tmp_path):
    rows = [r for part in BATCHES for r in part]
    spark.createDataFrame(rows, WEB_CLICKSTREAMS).repartition(3, "wcs_click_sk").write.parquet(str(tmp_path / "in" / "0"))
    clicks = streams.click_stream(spark, str(tmp_path / "in" / "*"), None)
    streams.start_click_dedup(clicks, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    assert len(list((tmp_path / "in" / "0").glob("*.parquet"))) > 1
    assert [p.name for p in (tmp_path / "out").glob("part=*")] == ["part=0"]


def test_merging_a_day_again_changes_nothing(spark, tmp_path):
    def sale(ticket, line, item, day):
        row = {"ss_ticket_number": ticket, "ss_line": line, "ss_item_sk": item, "ss_sold_ts": DAY + dt.timedelta(days=day)}
        return tuple(row.get(f.name) for f in STORE_SALES.fields)

    sales = spark.createDataFrame(
        [sale(1, 1, 5, 0), sale(1, 2, 6, 0), sale(1, 3, 5, 1), sale(2, 1, 5, 1), sale(2, 2, 6, 1), sale(None, 1, 5, 0), sale(None, 2, 5, 0), sale(3, 1, None, 0)],
        STORE_SALES,
    )
    path, first = str(tmp_path / "pairs"), DAY.date()
    merge_sales(sales, path, first)
    once = sorted(merged_pair_counts(spark, path).collect())
    assert once == [(5, 5, 1), (5, 6, 1)]
    merge_sales(sales, path, first)
    assert sorted(merged_pair_counts(spark, path).collect()) == once
    merge_sales(sales, path, first + dt.timedelta(days=1))
    assert sorted(merged_pair_counts(spark, path).collect()) == [(5, 5, 1), (5, 6, 2)]
