"""The pair reducer applied to raw text files as they land in a folder.

Each arriving file (in Parquet, its lines with their line numbers) is reduced
exactly as the batch reducer does. The file source records which files it has processed in the
checkpoint, so each file is reduced once; a micro-batch replayed after a restart overwrites its own
output folder instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import DEFAULT_MAX_PAIRS
from ..plans.reducer import reduce_kv_file_pairs
from ..sources.tables import KV_LINES
from .batches import arriving_files

FILE_PAIRS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("pid1", T.StringType()), T.StructField("pid2", T.StringType())]
)


def kv_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Lines of text files arriving as Parquet parts in ``folder``. All lines of a text file must come in one
    micro-batch: in one part or, with ``files_per_batch`` None, in any number of parts that arrive together."""
    return arriving_files(spark, folder, KV_LINES, files_per_batch)


def start_kv_file_reduce(
    lines: DataFrame, out_path: str, checkpoint: str, max_pairs: int = DEFAULT_MAX_PAIRS, trigger: dict | None = None
) -> StreamingQuery:
    """Reduce every arriving file; writes ``pid1<TAB>pid2`` text lines per source file under
    ``<out_path>/text/batch=<id>/file_name=<name>`` and the same pairs as Parquet under
    ``<out_path>/pairs`` for exact reading (values may themselves hold tabs)."""
    root = out_path.rstrip("/")

    def reduce(batch: DataFrame, epoch: int) -> None:
        pairs = reduce_kv_file_pairs(batch, max_pairs)
        pairs.write.mode("overwrite").parquet(f"{root}/pairs/batch={epoch}")
        written = batch.sparkSession.read.schema(FILE_PAIRS).parquet(f"{root}/pairs/batch={epoch}")
        (
            written.select(F.concat_ws("\t", "pid1", "pid2").alias("value"), "file_name")
            .write.mode("overwrite")
            .partitionBy("file_name")
            .option("compression", "none")
            .text(f"{root}/text/batch={epoch}")
        )

    writer = lines.writeStream.foreachBatch(reduce).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_kv_file_pairs(spark: SparkSession, out_path: str) -> DataFrame:
    try:
        return spark.read.schema(FILE_PAIRS).parquet(f"{out_path.rstrip('/')}/pairs").select("file_name", "pid1", "pid2")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], FILE_PAIRS)
        raise
