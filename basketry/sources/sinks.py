"""Writers for results: delimited result tables, pair text files and clean/quarantine splits.

Every writer replaces what is at its destination (``mode("overwrite")``), so a rerun never appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def write_result_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    fmt: str = "csv",
    cluster_by: Sequence[str] | None = None,
) -> None:
    """Drop and recreate a result table at ``path``: comma-separated, newline-terminated, unquoted
    where possible, uncompressed. ``cluster_by`` hash-partitions the files on those columns and sorts
    each file by them (no global order). With ``name`` the table is also (re)registered in the catalog.
    """
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", False).option("sep", ",").option("lineSep", "\n")
    writer = writer.option("compression", "none")
    if name:
        spark = df.sparkSession
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        writer.option("path", path).saveAsTable(name)
    else:
        writer.save(path)


def publish_result(df: DataFrame, name: str, cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Drop and recreate the result table ``result_<name>`` and return its rows.

    The table always lies in ``results/<name>`` of the session's warehouse folder, so a rerun replaces the result
    and a reader of that folder finds the current one only. Rows returned by an earlier run can't be read any more."""
    path = f"{df.sparkSession.conf.get('spark.sql.warehouse.dir').rstrip('/')}/results/{name}"
    write_result_table(df, path, name=f"result_{name}", cluster_by=cluster_by)
    return df.sparkSession.read.schema(df.schema).csv(path)


def stored_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into a Parquet folder of its own, to be written in several forms."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_pair_lines(pairs: DataFrame, path: str, first: str = "pid1", second: str = "pid2") -> None:
    """Write pairs as unquoted ``first<TAB>second`` text lines."""
    (
        pairs.select(F.concat_ws("\t", F.col(first), F.col(second)).alias("value"))
        .write.mode("overwrite")
        .option("compression", "none")
        .text(path)
    )


def write_split(
    df: DataFrame,
    status: str,
    clean_path: str,
    quarantine_path: str,
    ok_value: str = "ok",
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write rows whose ``status`` is ``ok_value`` (without the status column) to ``clean_path`` and
    all other rows, with their status, to ``quarantine_path``."""
    clean = df.where(F.col(status) == F.lit(ok_value)).drop(status)
    bad = df.where(F.col(status).isNull() | (F.col(status) != F.lit(ok_value)))
    writer = clean.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(clean_path)
    bad.write.mode("overwrite").format(fmt).save(quarantine_path)
