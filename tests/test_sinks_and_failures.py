"""Writers replace their destination; the strict reducer fails on malformed records; loaders split."""

import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.plans import quality, sales
from basketry.sources import tables
from basketry.sources.sinks import write_pair_lines, write_result_table, write_split


def test_result_table_is_replaced_not_appended(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="result-"), "sold_together")
    df = sales.sold_together_job(spark, folder)
    write_result_table(df, out, name="sold_together_result", cluster_by=["pid1", "cnt", "pid2"])
    write_result_table(df, out, name="sold_together_result", cluster_by=["pid1", "cnt", "pid2"])
    back = spark.read.schema(df.schema).csv(out)
    assert back.count() == df.count()
    assert spark.table("sold_together_result").count() == df.count()
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert "\r" not in text and all(len(line.split(",")) == 3 for line in text.splitlines())


def test_pair_lines_are_tab_separated(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="pairs-"), "p")
    write_pair_lines(spark.createDataFrame([("10", "9")], "pid1 string, pid2 string"), out)
    assert spark.read.text(out).first().value == "10\t9"


def test_clickstream_load_is_partitioned_and_quarantined(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    clicks = tables.web_clickstreams(spark, folder)
    base = tempfile.mkdtemp(prefix="load-")
    quality.write_clickstreams(clicks, os.path.join(base, "clean"), os.path.join(base, "bad"))
    clean = spark.read.parquet(os.path.join(base, "clean"))
    bad = spark.read.parquet(os.path.join(base, "bad"))
    assert clean.count() + bad.count() == clicks.count()
    assert set(r.wcs_action for r in clean.select("wcs_action").distinct().collect()) <= {"view", "cart", "buy"}
    assert any(name.startswith("click_date=") for name in os.listdir(os.path.join(base, "clean")))


def test_sales_validation_split(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    base = tempfile.mkdtemp(prefix="validate-")
    sales_df, items = tables.store_sales(spark, folder), tables.product_dim(spark, folder)
    write_split(quality.validate_sales(sales_df, items), "status", os.path.join(base, "clean"), os.path.join(base, "bad"))
    clean = spark.read.parquet(os.path.join(base, "clean"))
    bad = spark.read.parquet(os.path.join(base, "bad"))
    assert clean.count() + bad.count() == sales_df.count()
    assert clean.count() == clean.distinct().count()


def test_basket_lines_keep_each_ticket_together(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="lines-"), "lines")
    lines = sales.basket_lines(tables.store_sales(spark, folder), tables.product_dim(spark, folder))
    sales.write_basket_lines(lines, out, partitions=4)
    seen_in = {}
    total = 0
    for name in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        keys = [line.split("\t", 1)[0] for line in open(os.path.join(out, name)).read().splitlines()]
        total += len(keys)
        # each ticket appears in one file only, as one consecutive block
        for key, block in itertools.groupby(keys):
            assert key not in seen_in, key
            seen_in[key] = name
    assert total == lines.count()


def test_benchmark_round_records_written_rows(spark, data_dir):
    from basketry.plans import clicks

    folder = os.path.join(data_dir, "sf0.01")
    out = tempfile.mkdtemp(prefix="round-")
    got = {r.query: (r.result_rows, r.elapsed_ms) for r in sales.run_original_queries(spark, folder, out).collect()}
    s, p = tables.store_sales(spark, folder), tables.product_dim(spark, folder)
    assert got["sold_together"][0] == sales.sold_together(s, p).count()
    assert got["viewed_together"][0] == clicks.viewed_together(tables.web_clickstreams(spark, folder)).count()
    assert all(ms > 0 for _, ms in got.values())
    # a second round replaces the result tables instead of adding to them
    again = {r.query: r.result_rows for r in sales.run_original_queries(spark, folder, out).collect()}
    assert again == {k: v[0] for k, v in got.items()}


def brute_force_reducer(files):
    """The reducer, line by line: strip, skip lines without a tab, runs of equal keys per file,
    every text-ordered position pair of a run."""
    out = []
    for lines in files.values():
        runs, last = [], object()
        for raw in lines:
            line = raw.strip("".join(chr(c) for c in range(0x21)))
            if "\t" not in line:
                continue
            key, value = line.split("\t", 1)
            if key != last:
                runs.append([])
                last = key
            runs[-1].append(value)
        for values in runs:
            s = sorted(values, key=lambda v: v.encode("utf-8"))
            out += [(s[i], s[j]) for i in range(len(s)) for j in range(i + 1, len(s))]
    return out


def test_jobs_replace_their_result_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = sales.sold_together_job(spark, folder)
    rows, place = first.count(), {os.path.dirname(path) for path in first.inputFiles()}
    again = sales.sold_together_job(spark, folder)
    assert again.count() == rows == spark.table("result_sold_together").count() > 0
    assert {os.path.dirname(path) for path in again.inputFiles()} == place and len(place) == 1
    for path in again.inputFiles():
        rows = [tuple(map(int, line.split(","))) for line in open(path.removeprefix("file://"))]
        assert rows == sorted(rows, key=lambda r: (r[0], r[2], r[1]))


def test_labelled_sales_survive_shuffled_input(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    lines, items = tables.store_sales(spark, folder), tables.product_dim(spark, folder)
    plain = quality.validate_sales(lines, items)
    shuffled = quality.validate_sales(lines.repartition(7, F.rand()), items)
    assert plain.count() == lines.count() and plain.exceptAll(shuffled).isEmpty()
